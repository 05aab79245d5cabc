"""The corpus pipeline on a small table with made-up odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_keeps_columns_and_clean_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    prose = lambda i, n: " ".join(f"word{i}x{k}" for k in range(n))
    base = prose(0, 200)
    # Made up: copies, a near copy, a credential that opens nothing, and rows with NULLs.
    made = [(-1, base), (-2, base + " "), (-2, base + " "), (-3, base + " more"), (-4, prose(4, 80) + " password: hunter2hunter2 " + prose(5, 20)),
            (-5, None), (None, prose(6, 90)), (-7, "")]
    odd = spark.createDataFrame(made, "doc_id long, text string")
    for name, kind in documents.dtypes[2:]:
        odd = odd.withColumn(name, F.lit(None).cast(kind))
    documents = odd.select(documents.columns).unionByName(documents)
    for name in ("chosen", "judged", "removed_lines", "kept", "row"):
        documents = documents.withColumn(name, F.lit("clash"))
    columns, documents = documents.columns, documents.persist()
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, None).persist()
        assert documents.columns == columns
        seen[name] = {r["doc_id"]: r["text"] for r in documents.collect()}
        assert len(seen[name]) == documents.count() or name == "quality rules"
    assert seen["quality rules"].keys() >= {-1, -2, -3, -4, None} and not seen["quality rules"].keys() & {-5, -7}
    assert {-2, -3, -4, None} <= seen["exact copies"].keys() and -1 not in seen["exact copies"]
    assert {-3, -4, None} <= seen["near copies"].keys() and -2 not in seen["near copies"]
    assert seen["secret scan"].keys() == seen["near copies"].keys() and "hunter2" not in seen["secret scan"][-4]
    packed = corpus_pipeline.STAGES[-1][1](spark, documents, None)
    assert {r[0] for r in packed.select("doc_id").collect()} == seen["secret scan"].keys()


def test_documents_without_a_key_of_their_own_stay(spark):
    """Made-up texts that differ, one with a copy, under missing and repeated keys."""
    prose = lambda i: " ".join(f"word{i}x{k}" for k in range(80))
    rows = [(None, prose(i)) for i in range(5)] + [(7, prose(i)) for i in range(5, 9)] + [(None, prose(0)), (None, "too short"), (7, "short")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("s")).repartition(3)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, None)
        left = sorted((r["doc_id"] or 0, r["text"]) for r in documents.collect())
        assert left == sorted((k or 0, text) for k, text in rows[:10 if name == "quality rules" else 9]), name


def test_run(spark, data_dir):
    assert corpus_pipeline.run(spark, f"{data_dir}/sf0.001").where("batch is not null").count() > 100


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, None).count() == 0
