"""Small tables for the corpus tests. All texts are made up."""

import random

WORDS = "river stone light paper garden window music letter train market bridge forest engine bottle carpet".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Sentences of random words, the same for the same seed."""
    r = random.Random(seed)
    some = [r.choice(WORDS) + str(r.randrange(900)) for _ in range(words)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(some))


def documents(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd(spark):
    """Nulls in every column, empty and long texts, ties, repeated rows and a null id."""
    texts = [None, "", " \n\t ", "one", prose(1, 80), prose(1, 80), prose(2, 6000), "é日本 " * 60]
    df = documents(spark, texts)
    return df.union(df.limit(5)).union(spark.createDataFrame([(None, None, None, None, None), (None, prose(3, 70), None, None, None)], SCHEMA))
