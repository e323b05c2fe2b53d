"""Finding credentials in texts by fixed patterns and by how badly a string compresses.

A key or password is new to its surroundings: a compressor that already knows the text
around it and the usual identifiers can't shorten it. Strings on both sides of a sensitive word
are measured that way, and those that stay as long as they were are reported. A string that is
wrapped over several lines, such as a private key, is reported as a whole.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import zstandard

from roadwise.llm.spans import Marked, Span

KINDS, NOVEL = ("assign", "access", "hex"), "novel"

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: What every match of ``ASSIGN`` holds, in lower case.
ASSIGN_SIGNS = ("passw", "secret", "token", "api")

#: Words near which a string may be a credential.
SENSITIVE = re.compile(r"(?ai:passw|passphrase|pwd|secret|token|bearer|credential|api.?key|private.?key|access.?key|authorization)")
SENSITIVE_SIGNS = ("passw", "passphrase", "pwd", "secret", "token", "bearer", "credential", "key", "authorization")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.~!@$^&*-]{12,}")
#: Marks that may stand around a credential within a candidate, and the parts that they leave.
MARKS = "+/_=.~!@$^&*-"
PART = re.compile(r"(?=[A-Za-z]*[0-9])[A-Za-z0-9]{12,}")
#: Neighbouring lines of base64 and nothing else. Line feeds may be written as escapes.
WRAPPED = re.compile(r"(?:(?<![\w+/\\])|(?<=\\n))[A-Za-z0-9+/]{16,}(?:(?:\r?\n|(?:\\r)?\\n)[\x20\t]*[A-Za-z0-9+/]+={0,2}(?=[\s\\\"'`]|$))+")
LINE = re.compile(r"(?:(?<=\\n)|(?<![\w+/\\]))[A-Za-z0-9+/]+={0,2}")
KEY_END = re.compile(r"(?:\s|\\[rn])*-----END")
#: Characters after a sensitive word in which candidates start, and before it in which they end.
REACH = 60
#: Characters of text on either side that the compressor knows.
SURROUNDINGS = 1000
#: Compressed bytes that a candidate adds for each of its characters.
NOVELTY = 0.8
#: Identifiers that the compressor knows, as source code and settings use them.
IDENTIFIERS = b"""
username password passphrase secret_key access_token refresh_token client_secret client_id api_key
private_key public_key authorization bearer credentials session_id database_url connection_string
localhost example.com http:// https:// www. .json .yaml .config process.env os.environ getenv
string boolean integer function return import export default undefined null true false
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ changeme placeholder xxxxxxxxxxxx
"""


def by_pattern(text: str) -> list[Span]:
    """Assigned credentials, cloud access ids and long hexadecimal strings."""
    found = [Span(*m.span(), "hex") for m in HEX.finditer(text)]
    found += [Span(*m.span(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    lower = text.lower()
    if any(sign in lower for sign in ASSIGN_SIGNS):
        found += [Span(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    return found


def novelty(text: str, start: int, end: int) -> float:
    """Bytes that a stretch adds to its compressed surroundings, for each character.

    Other copies of it don't count as surroundings, whatever marks stand around them.
    """
    size = end - start
    before, after = text[max(0, start - SURROUNDINGS - size) : start], text[end : end + SURROUNDINGS + size]
    for part in {text[start:end].strip(MARKS), *PART.findall(text, start, end)} - {""}:
        before, after = (side.replace(part, " " * len(part)) for side in (before, after))
    around = before[-SURROUNDINGS:] + "\n" + after[:SURROUNDINGS]
    known = zstandard.ZstdCompressionDict(IDENTIFIERS + around.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_dict_id=False)
    empty = len(packer.compress(b""))
    return (len(packer.compress(text[start:end].encode())) - empty) / (end - start)


def wrapped(text: str) -> list[tuple[int, int]]:
    """Start and end of each string that is wrapped over lines of the same length.

    A shorter line ends it. After a single full line, that one counts only if it ends in padding
    or the end marker of a key follows, as it could be any word.
    """
    found = []
    for block in WRAPPED.finditer(text):
        lines = [m.span() for m in LINE.finditer(text, *block.span())]
        width, at = lines[0][1] - lines[0][0], 0
        while at < len(lines) and lines[at][1] - lines[at][0] == width:
            at += 1
        if at < len(lines) and lines[at][1] - lines[at][0] < width:
            end = lines[at][1]
            at += at > 1 or text[end - 1] == "=" or KEY_END.match(text, end) is not None
        if at > 1:
            found.append((lines[0][0], lines[at - 1][1]))
    return found


def find(text: str) -> tuple[list[Span], list[Span]]:
    """Spans by pattern, and novel strings near sensitive words that no pattern marks."""
    base, added = by_pattern(text), []
    lower = text.lower()
    if not any(sign in lower for sign in SENSITIVE_SIGNS):
        return base, added
    marked, blocks = Marked(text, base), wrapped(text)
    strings = [m.span() for m in CANDIDATE.finditer(text)]
    ends, block_ends = [end for _, end in strings], [end for _, end in blocks]
    for word in SENSITIVE.finditer(text):
        near = strings[bisect_left(ends, word.start() - REACH) : bisect_left(ends, word.start())]
        for begin in CANDIDATE.finditer(text, word.end(), word.end() + REACH + 12):
            near.append(CANDIDATE.match(text, begin.start()).span())  # the whole string, beyond the reach too
        for start, end in near:
            mixed = re.search("[0-9]", text[start:end]) and re.search("[A-Za-z]", text[start:end])
            if mixed and not marked.touches(Span(start, end, NOVEL)) and novelty(text, start, end) >= NOVELTY:
                at = bisect_left(block_ends, start + 1)
                if at < len(blocks) and blocks[at][0] < end:
                    start, end = min(start, blocks[at][0]), max(end, blocks[at][1])
                added.append(Span(start, end, NOVEL))
                marked.add(added[-1])
    return base, added
