"""The corpus operators over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwise.llm import decontaminate, infill, language, mixing, pages, passages, personal, quality, secrets, simhash, substrings, tokens
from roadwise.llm.common import read_table, stored
from roadwise.llm.spans import report
from roadwise.runtime import new_work_dir

#: Words in a shingle and bits that may differ for near-duplicate documents.
SIMHASH_SHINGLE, SIMHASH_DISTANCE = 3, 2
#: The id that ends each document in the token shards.
END_ID = 0
#: Seed of the cuts that part documents into prefix, middle and suffix.
INFILL_SEED = 42
#: Documents and pages whose text surrounds made-up training examples.
TRAINING_TEXTS = 500


def byte_tokenizer() -> str:
    """Path of the byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all documents takes from each, to give sources set weights.

    One row per document: its ``size`` in words, its source's size and target, and the
    words ``taken``, repeats counted.
    """
    docs = read_table(spark, folder, "documents")
    sized = stored(docs.select("doc_id", F.array("source").alias("sources"), mixing.word_count(F.col("text")).alias("size")))
    plan = mixing.plan_mix(sized)
    sources = [{"name": n, "source_size": s, "target": t} for n, s, t in zip(plan.names, plan.sizes, plan.targets, strict=True)]
    table = mixing.small_table(spark, sources, "name string, source_size long, target double")
    mixed = mixing.mix(sized, "doc_id", plan)
    joined = mixed.join(table, F.col("sources")[0].eqNullSafe(F.col("name")))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text figures of every document and whether it passes the quality rules."""
    docs = read_table(spark, folder, "documents")
    cascade = quality.plan_cascade(docs, "text")
    figures = docs.select("doc_id", quality.measured(F.col("text"), cascade).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return figures.select("doc_id", *quality.FIGURES, failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    table = read_table(spark, folder, "pages")
    some = [text for row in table.select("html").limit(TRAINING_TEXTS).collect() for node, text in pages.parse(row[0] or "").pieces if node >= 0]
    text = pages.main_text(F.col("html"), pages.train_on_layouts(some))
    return table.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that repeat an earlier one."""
    return passages.without_repeats(read_table(spark, folder, "documents"), "doc_id", "text")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by pattern and the places of all of it."""
    docs = read_table(spark, folder, "documents")
    some = [row[0] for row in docs.select("text").limit(TRAINING_TEXTS).collect()]
    found = report(F.col("text"), personal.finder(personal.train(some)), personal.KINDS)
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by pattern and the places of all of them."""
    docs = read_table(spark, folder, "documents")
    found = report(F.col("text"), secrets.find, secrets.KINDS, [secrets.NOVEL])
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item and how much they repeat."""
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return decontaminate.find_leaks(docs, "doc_id", "text", items, "item_id", "text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and the least id of its group of near copies."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = stored(simhash.with_fingerprints(docs, "text", SIMHASH_SHINGLE).select("doc_id", "fingerprint"))
    groups = simhash.near_duplicate_groups(marked, "doc_id", "fingerprint", SIMHASH_DISTANCE)
    named = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return marked.join(groups, "fingerprint").select("doc_id", named.alias("fingerprint"), F.col("least").alias("component_id"))


def uncopied_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the 400-byte strings that occur elsewhere too."""
    return substrings.without_copies(read_table(spark, folder, "documents"), "doc_id", "text")


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards and look every one up in the files.

    One row per document: where its ids start among those of all documents, how many it
    has and their CRC-32.
    """
    docs = read_table(spark, folder, "documents")
    return encoded(docs, new_work_dir(spark, "token-shards"))


def encoded(docs: DataFrame, out: str) -> DataFrame:
    """Token shards of ``docs`` in the folder ``out``, described document by document."""
    records = tokens.write_shards(docs, "doc_id", "text", byte_tokenizer(), out, END_ID)
    return tokens.read_records(records, out).withColumnRenamed("key", "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them.

    The documents that take no part in training are ``held_out``. A null text gives ``und``.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    answer = language.identified(F.col("text"), language.train(docs.where(~held_out), "text", "lang"))
    named = docs.select("doc_id", held_out.alias("held_out"), answer.alias("a"))
    return named.select("doc_id", "held_out", F.col("a.lang").alias("lang_pred"), F.col("a.score").alias("score"))


def middle_last_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a training text for filling in the middle, described by hashes.

    ``restored_sha256`` is that of the text taken back out of the training text. Null counts as empty.
    """
    docs = read_table(spark, folder, "documents")
    made = docs.select("doc_id", infill.with_middle_last(F.col("text"), F.col("doc_id"), INFILL_SEED).alias("m")).select("doc_id", "m.*")
    hashes = F.sha2("output", 256).alias("output_sha256"), F.sha2(infill.original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *hashes)
