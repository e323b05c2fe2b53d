"""The stages from raw documents to token shards."""

import corpus_pipeline as pipeline
from roadwise.runtime import new_work_dir
from tests.llm.rows import SCHEMA, documents, odd, prose


def folder_with(spark, docs):
    folder = new_work_dir(spark, "tables")
    docs.write.parquet(f"{folder}/documents.parquet")
    items = [(i, prose(1000 + i, 30)) for i in range(5)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_only_what_it_should(spark):
    texts = [prose(i, 400) for i in range(12)] + [prose(0, 400), "too short", prose(50, 100) + " " + prose(1002, 30)]
    docs = documents(spark, texts, ["a"])
    folder = folder_with(spark, docs)
    left = []
    for _, stage in pipeline.STAGES[:3]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), SCHEMA)
        left.append({r["doc_id"] for r in docs.collect()})
    assert left == [set(range(15)) - {13}, set(range(15)) - {12, 13}, set(range(12))]
    assert {r["doc_id"] for r in pipeline.mix_sources(spark, docs, folder).collect()} == set(range(12))


def test_stages_take_odd_and_empty_tables_and_clashing_names(spark):
    for docs in (odd(spark), spark.createDataFrame([], SCHEMA)):
        docs = docs.selectExpr("*", "1 AS copy", "2 AS text_code", "3 AS copies", "4 AS used_id", "5 AS id", "6 AS size")
        folder = folder_with(spark, docs)
        for _, stage in pipeline.STAGES[:-1]:
            assert stage(spark, docs, folder).columns == docs.columns
            stage(spark, docs, folder).collect()
        assert pipeline.run(spark, folder).count() >= 0


def test_repeated_rows_leave_one_document(spark):
    docs = documents(spark, [prose(1, 60)]).union(documents(spark, [prose(1, 60)]))
    assert pipeline.keep_one_of_each_group(spark, docs, "").count() == 1
