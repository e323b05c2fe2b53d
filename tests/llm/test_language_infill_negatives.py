"""Language identification, texts for filling in the middle, and hard negatives."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadwise.llm import corpus, infill, language, negatives
from roadwise.runtime import new_work_dir
from tests.llm.rows import SCHEMA, odd


def made_up_text(letters: str, seed: int, words: int = 60) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randrange(2, 8))) for _ in range(words))


def test_trees_give_the_bits_of_a_plain_recursion(monkeypatch):
    monkeypatch.setattr(language, "BLOCK", 50)
    texts = {name: [made_up_text(letters, i) for i in range(3)] for name, letters in (("x", "aabcé"), ("y", "abbbdé"))}
    counts = {}
    for name, some in texts.items():
        datas = [t.encode() for t in some]
        counts[name] = Counter(d[i : i + size] for d in datas for size in range(1, 5) for i in range(len(d) - size + 1))
    rows = [(name, len(g), int.from_bytes(g, "big"), n) for name, c in counts.items() for g, n in c.items()]
    trees = language.Trees(pd.DataFrame(rows, columns=["lang", "size", "gram", "n"]))

    def bits(name: str, context: bytes, byte: int) -> float:
        after = {g[-1]: n for g, n in counts[name].items() if g[:-1] == context and len(g) == len(context) + 1}
        total, kinds = sum(after.values()), len(after)
        if byte in after:
            return math.log2((total + kinds) / after[byte])
        leaving = math.log2((total + kinds) / kinds) if kinds else 0
        return leaving + (bits(name, context[1:], byte) if context else 8)

    for text in ("", "a", "ab", "zé", "abcab", made_up_text("abczdéq", 9, 30)):
        data = text.encode()
        want = [sum(bits(name, data[max(0, i - 3) : i], data[i]) for i in range(len(data))) for name in "xy"]
        assert trees.lengths(np.frombuffer(data, np.uint8)) == pytest.approx(want)


def test_languages_are_told_apart_on_held_out_texts(spark):
    letters = {"one": "aeioubcd", "two": "aeiouklm", "three": "äöåprst"}
    rows = [(i, made_up_text(letters[name], i), name, None, 0) for i, name in enumerate(list(letters) * 40)]
    rows += [(500, None, "one", None, 0), (501, "12 34 !!", "one", None, 0), (502, "", None, None, 0), (503, "abba", None, None, 0)]
    folder = new_work_dir(spark, "languages")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    found = {r["doc_id"]: r for r in corpus.document_languages(spark, folder).collect()}
    assert len(found) == len(rows)
    held_out = [row for row in rows[:120] if found[row[0]]["held_out"]]
    assert held_out and all(found[i]["lang_pred"] == name and 0.5 < found[i]["score"] <= 1 for i, _, name, *_ in held_out)
    assert [found[i]["lang_pred"] for i in (500, 501, 502)] == ["und"] * 3 and found[503]["lang_pred"] in letters


def test_rearranged_texts_equal_a_plain_version_and_come_back(monkeypatch):
    monkeypatch.setattr(infill, "BLOCK", 7)
    r = random.Random(3)
    pieces = ["a", "é", " ", "\n", "<P", "<", "<S", "日 ", "\xa0", "<M>"]
    texts = ["".join(r.choice(pieces[: r.choice([3, 9, 10])]) for _ in range(r.randrange(40))) for _ in range(2000)]
    datas = [t.encode() for t in texts]
    plans = [infill.plan(i, 42, d) for i, d in enumerate(datas)]
    outputs = infill.rearranged(datas, [p[1] for p in plans], [p[2:] for p in plans])
    assert infill.restored(outputs, [p[1] for p in plans]) == datas
    assert {p[1] for p in plans} == {"plain", "psm", "spm"}
    for i, (text, plan, output) in enumerate(zip(texts, plans, outputs, strict=True)):
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        digest = hashlib.sha256(f"42:{i}".encode()).hexdigest()
        a, b, c, d = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
        first, second = sorted((a % (len(units) + 1), b % (len(units) + 1)))
        parts = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
        want = text
        if text and not re.search("<[PSM]>", text) and c % 100 < 50:
            want = "<S>{2}<P>{0}<M>{1}".format(*parts) if d % 100 < 80 else "<P>{0}<S>{2}<M>{1}".format(*parts)
        assert (plan[0], output.decode()) == (len(units), want)


def test_texts_for_filling_in_come_back_from_odd_rows(spark):
    docs = odd(spark)
    made = docs.select("text", infill.with_middle_last(F.col("text"), F.col("doc_id"), 42).alias("m"))
    rows = made.select("text", "m.*", infill.original_text(F.col("m.output"), F.col("m.form")).alias("back")).collect()
    assert len(rows) == docs.count() and all(r["back"] == (r["text"] or "") for r in rows)
    assert all((r["prefix_chars"] is None) == (r["form"] == "plain") for r in rows)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    r = np.random.default_rng(4)
    middles = r.normal(size=(12, 8))
    rows = [(i, (middles[i % 12] + r.normal(size=8) * 0.3).tolist(), int(i * 7 % 5)) for i in range(400)]
    rows += [(400 + i, rows[i][1], (rows[i][2] + i) % 5) for i in range(40)]  # equal vectors, so equal scores
    odd_rows = [(900, None, 1), (901, [None, *[0.1] * 7], 1), (902, [float("nan")] * 8, 1), (903, [0.1] * 8, None), (904, [], 2), (None, [0.1] * 8, 2)]
    table = spark.createDataFrame(rows + odd_rows, "id long, v array<double>, kind int")
    monkeypatch.setattr(negatives, "PART", 90)
    monkeypatch.setattr(negatives, "TREE", 7)
    found = negatives.hard_negatives(table, "id", "v", "kind", F.col("id") % 10 == 0)
    got = sorted(tuple(x) for x in found.collect())
    points = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows} | {904: np.zeros(8, int)}
    kinds, want = {i: k for i, _, k in rows} | {904: 2}, []
    for anchor in (i for i in points if i % 10 == 0):
        scores = {i: int(p @ points[anchor]) for i, p in points.items() if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if kinds[i] == kinds[anchor]][:5]:
            top = scores[positive]
            fit = [i for i in order if kinds[i] != kinds[anchor] and 50 * top <= 100 * scores[i] <= 95 * top][:3]
            want += [(anchor, positive, n, i, top, scores[i]) for n, i in enumerate(fit, 1)]
    assert want and got == sorted(want)
    assert negatives.hard_negatives(table.limit(0), "id", "v", "kind", F.col("id") % 10 == 0).count() == 0


def test_bounds_leave_most_rows_of_tight_clusters_unscored():
    r = np.random.default_rng(5)
    points = np.floor(256 * (np.repeat(r.normal(size=(2, 6)) * 4, 20, axis=0) + r.normal(size=(40, 6)) * 0.01))
    tree = negatives.spanning_tree(points)
    assert sorted(tree.order) == list(range(40)) and np.sort(tree.length)[-2] < tree.length.max() / 5
    low, high = np.full(40, 1e5), np.full(40, np.inf)
    rows = np.floor(256 * r.normal(size=(300, 6)))
    for i, close, scores in negatives.in_window(rows, tree, low, high):
        every = rows @ points[i]
        assert close.tolist() == np.flatnonzero(every >= 1e5).tolist() and (scores == every[close]).all()


