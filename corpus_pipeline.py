"""From raw documents to token shards: the stages of a training corpus.

Each stage gets the documents that the one before kept. ``run`` stores the result of every
stage as Parquet and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwise.llm import corpus, decontaminate, mixing, quality, simhash
from roadwise.llm.common import free_name, read_table, stored
from roadwise.runtime import new_work_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects. A null text counts as empty and goes."""
    return docs.where(quality.passes(F.col("text"), quality.plan_cascade(docs, "text")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the least id.

    Rows that repeat an id and its text count as one document. A null id comes last.
    """
    code = free_name(docs, "text_code")
    coded = docs.withColumn(code, F.xxhash64("text"))
    narrow = simhash.with_fingerprints(coded.select("doc_id", code, "text"), "text", corpus.SIMHASH_SHINGLE)
    order = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), F.col(code).alias("code"))
    marked = stored(narrow.select("fingerprint", order.alias("document")))
    groups = simhash.near_duplicate_groups(marked, "document", "fingerprint", corpus.SIMHASH_DISTANCE)
    kept = groups.select("least.id", "least.code").distinct()
    same = coded["doc_id"].eqNullSafe(kept["id"]) & (coded[code] == kept["code"])
    return coded.join(kept, same, "left_semi").dropDuplicates(["doc_id", code]).drop(code)


def drop_leaked_tests(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat an item of the table ``benchmark``."""
    return decontaminate.without_leaks(docs, "text", read_table(spark, folder, "benchmark"), "item_id", "text")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the words.

    Rows that share an id are used equally often.
    """
    sized = docs.select("doc_id", F.array("source").alias("sources"), mixing.word_count(F.col("text")).alias("size"))
    sized = stored(sized)
    mixed = mixing.mix(sized, "doc_id", mixing.plan_mix(sized))
    uses = mixed.groupBy(F.col("doc_id").alias("used_id")).agg(F.max("copies").alias("copies")).where("copies > 0")
    copy = free_name(docs, "copy")
    repeated = docs.join(uses, docs["doc_id"].eqNullSafe(uses["used_id"]))
    return repeated.select(docs["*"], F.explode(F.sequence(F.lit(1), uses["copies"])).alias(copy)).drop(copy)


def write_token_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents as token shards and describe each by what the files hold."""
    return corpus.encoded(docs, new_work_dir(spark, "token-shards"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_tests),
    ("source mix", mix_sources),
    ("token shards", write_token_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = read_table(spark, folder, "documents")
    out = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
