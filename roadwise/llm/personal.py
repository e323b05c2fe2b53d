"""Finding personal data by fixed patterns and by boosted trees over loose candidates.

Loose patterns propose everything that may be an address, number or account, overlaps
included. Boosted trees judge each proposal by its format and the words around it, and a
threshold set on held-out examples decides. The trees learn from texts of the corpus into which
made-up personal data and harmless look-alikes are written.
"""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from roadwise.llm.spans import Marked, Span

KINDS = ("email", "ip", "card", "phone")

EMAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
EMAIL_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_byte(digits: str) -> bool:
    """Whether a number of any length is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) < 3 or (len(digits) == 3 and digits <= "255")


def _digits(text: str) -> str:
    return "".join(re.findall("[0-9]", text))


def _emails(text: str) -> list[Span]:
    """Matches of name, ``@`` and host, found from each ``@`` outwards."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in EMAIL_NAME:
            start -= 1
        host = EMAIL_HOST.match(text, at + 1)
        if host and start < at:
            found.append(Span(start, host.end(), "email"))
            free = host.end()
        at = text.find("@", at + 1)
    return found


def by_pattern(text: str) -> list[Span]:
    """Mail addresses, IP addresses, card numbers and international phone numbers."""
    found = _emails(text)
    found += [Span(*m.span(), "ip") for m in IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append(Span(*m.span(), "card"))
    found += [Span(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


#: Loose patterns, each with the kind it proposes.
PROPOSALS = (
    ("email", re.compile(r"(?<![\w.+-])[\w.+-]++ ?(?:[(\[{<] ?(?:at|@) ?[)\]}>]|@| at (?=[\w-]+ ?(?:[(\[{] ?dot|dot ))) ?[\w-]+(?: ?(?:[(\[{] ?(?:dot|\.) ?[)\]}]|\.| dot ) ?[A-Za-z]{2,})+", re.I)),
    ("ip", re.compile(r"(?<![\w:])(?:[0-9a-f]{1,4}:){3,7}:?[0-9a-f]{1,4}(?![\w:])", re.I)),
    ("card", re.compile(r"(?<![\w.])[0-9]{4}(?:[ ./-]?[0-9]{4}){2}[ ./-]?[0-9]{1,7}(?![\w])")),
    ("phone", re.compile(r"(?<![\w.(])\(?[0-9][0-9 ()./-]{5,18}[0-9](?!\w)")),
)
#: A text without any of these has no mail address that ``PROPOSALS`` would propose.
AT_SIGNS = re.compile(r"@|[(\[{<] ?at ?[)\]}>]| at [\w-]+ ?(?:[(\[{] ?)?dot", re.I)
#: Words before a span that speak for personal data, and words that speak against it.
CUES = re.compile(r"(?:tel|phone|call|fax|mobile|cell|card|visa|account|mail|contact|reach|write|host|address|ip)\W*(?:\w+\W+)?$", re.I)
COUNTER_CUES = re.compile(r"(?:no|nr|version|v|isbn|issn|order|invoice|page|pages|part|item|section|year|doi|id|sum|total|[$€£#§])\W*$", re.I)


def propose(text: str) -> list[Span]:
    """Everything that may be personal data, overlapping spans of different kinds included."""
    found = []
    for kind, pattern in PROPOSALS:
        if kind != "email" or AT_SIGNS.search(text):
            found += [Span(*m.span(), kind) for m in pattern.finditer(text)]
    return found


def features(text: str, span: Span) -> list[float]:
    """Format of a span, what it touches and what the words before it say."""
    value, before = text[span.start : span.end], text[max(0, span.start - 30) : span.start]
    groups = re.findall("[0-9]+", value)
    digits = "".join(groups)
    sizes = list(map(len, groups)) or [0]
    near = text[max(0, span.start - 40) : span.end + 40]
    return [
        KINDS.index(span.kind),
        len(value),
        len(digits),
        len(groups),
        max(sizes),
        min(sizes),
        sizes[0],
        sizes[-1],
        *(value.count(c) for c in " .-/:()@"),
        sum(map(str.isalpha, value)),
        luhn(digits) if digits else 0,
        groups[0][0] == "0" if groups else 0,
        groups[0][:2] in ("19", "20") if groups else 0,
        bool(CUES.search(before)),
        bool(COUNTER_CUES.search(before)),
        before[-1:] in "\n.,;:" if before else 1,
        sum(map(str.isdigit, near)) - len(digits),
    ]


@dataclass
class Trees:
    """Boosted decision trees of equal depth for a yes-or-no question.

    Each tree holds, level by level, the feature and bound of every inner node and then the
    value of every leaf.
    """

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    threshold: float = 0.5

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability that each row is a yes."""
        total = np.zeros(len(x))
        for feature, bound, leaf in self.trees:
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > bound[node])
            total += leaf[node - len(feature)] if len(node) else 0
        return 1 / (1 + np.exp(-total))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 4, rate: float = 0.3) -> Trees:
        """Newton boosting of the log loss, with the best split of each node."""
        model, inner = cls([]), 2**depth - 1
        bounds = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[:-1])) for column in x.T]
        for _ in range(rounds):
            chance = model.scores(x)
            slope, curve = y - chance, chance * (1 - chance) + 1e-6
            feature, bound, leaf = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner + 1)
            rows = {0: np.arange(len(x))}
            for node in range(inner):
                mine = rows.pop(node)
                g, h = slope[mine], curve[mine]
                best = g.sum() ** 2 / (h.sum() + 1) + 1e-6
                for f, cuts in enumerate(bounds):
                    right = x[mine, f][:, None] > cuts
                    gr, hr = g @ right, h @ right
                    gain = gr**2 / (hr + 1) + (g.sum() - gr) ** 2 / (h.sum() - hr + 1)
                    if gain.max() > best:
                        best, feature[node], bound[node] = gain.max(), f, cuts[gain.argmax()]
                right = x[mine, feature[node]] > bound[node]
                rows[2 * node + 1], rows[2 * node + 2] = mine[~right], mine[right]
            for node, mine in rows.items():
                leaf[node - inner] = rate * slope[mine].sum() / (curve[mine].sum() + 1)
            model.trees.append((feature, bound, leaf))
        return model


def _number(r: random.Random, form: str) -> str:
    """``form`` with each ``9`` replaced by a digit."""
    return "".join(str(r.randrange(10)) if c == "9" else c for c in form)


def _private(r: random.Random) -> str:
    """A made-up piece of personal data in a form that the fixed patterns miss."""
    name, host = r.choice(["anna", "j.doe", "mark_1", "info", "k.lee"]), r.choice(["mail", "post", "web-1"])
    at, dot = r.choice([(" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", "."), ("(at)", ".")])
    return r.choice([
        f"{name}{at}{host}{dot}{r.choice(['com', 'org', 'net', 'de'])}",
        r.choice(["", "phone ", "Tel. ", "call "]) + _number(r, r.choice(["(999) 999-9999", "999-999-9999", "(099) 9999999", "099 999 9999", "099/9999999"])),
        r.choice(["", "card ", "Visa "]) + _number(r, r.choice(["9999 9999 9999 9999", "9999-9999-9999-9999", "9999.9999.9999.9999", "9999999999999999"])),
        ":".join(f"{r.randrange(1, 65536):x}" for _ in range(8)),
    ])


def _harmless(r: random.Random) -> str:
    """A made-up string that only looks like personal data."""
    return r.choice([
        _number(r, r.choice(["2099-09-09", "09.09.2099", "09/09/1999", "1999-2009", "2099-09-09 09", "1999/2000"])),
        r.choice(["ISBN ", "order ", "No. ", "item ", "id "]) + _number(r, r.choice(["999-9-99-999999-9", "9999999999", "99999999", "999-999999", "9999 9999 9999"])),
        r.choice(["$", "€ ", "total "]) + _number(r, r.choice(["9.999.999", "9 999 999", "999 999 999"])),
        _number(r, r.choice(["99999999", "999999999", "9 99 999 9 99", "99 99 99 99", "999 999 999 999 999", "9.9 99.9 9.99"])),
        _number(r, "09:09:09:09"),
        r.choice(["look at that dot", "was at home. Then", "met at noon.", "at the dot matrix"]),
    ])


def train(texts: Sequence[str], examples: int = 3000, precision: float = 0.99, seed: int = 1) -> Trees:
    """Trees for ``propose``, from made-up examples written into the given texts.

    A quarter of the examples is held out to set the threshold: the lowest at which the given share
    of the accepted ones is right.
    """
    r, x, y = random.Random(seed), [], []
    contexts = [t for t in texts if t] or [""]
    for i in range(examples):
        text = r.choice(contexts)
        at = text.find(" ", r.randrange(len(text) + 1)) + 1
        left, right = text[max(0, at - 60) : at], text[at : at + 60]
        value = _private(r) if i % 2 else _harmless(r)
        whole = f"{left}{value} {right}"
        inserted = Marked(whole, [Span(len(left), len(left) + len(value), "")])
        for span in propose(whole):
            if inserted.touches(span):
                x.append(features(whole, span))
                y.append(i % 2)
    x, y = np.array(x, float), np.array(y, float)
    cut = len(x) * 3 // 4
    model = Trees.fit(x[:cut], y[:cut])
    scores, right = model.scores(x[cut:]), y[cut:]
    order = np.argsort(-scores)
    good = np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= precision
    model.threshold = max(0.5, float(scores[order][np.flatnonzero(good)[-1]])) if good.any() else 1.0
    return model


def finder(model: Trees):
    """A function that returns a text's spans by pattern and those that the trees add."""

    def find(text: str) -> tuple[list[Span], list[Span]]:
        base = by_pattern(text)
        marked = Marked(text, base)
        open_ = [span for span in propose(text) if not marked.touches(span)]
        if not open_:
            return base, []
        scores = model.scores(np.array([features(text, span) for span in open_], float))
        added: list[Span] = []
        for i in np.argsort(-scores, kind="stable"):
            if scores[i] >= model.threshold and not marked.touches(open_[i]):
                added.append(open_[i])
                marked.add(open_[i])
        return base, added

    return find
