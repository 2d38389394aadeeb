"""The corpus pipeline over tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root


def test_leaks_without_an_id_go(spark, tmp_path):
    # Passages made up for the test.
    leak, clean = (" ".join(f"{word}{i}" for i in range(20)) for word in ("asked", "other"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, leak), (None, clean), (1, leak), (2, clean), (3, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == {(None, clean), (2, clean), (3, None)}


def test_stages_keep_columns_and_shrink(spark):
    root = str(data_root() / "odd")
    docs = before = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root).cache()
        assert kept.columns == before.columns, name
        assert 0 < kept.count() <= docs.count(), name
        docs = kept
    packed = corpus_pipeline.run(spark, root)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    totals = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert totals.agg(F.max("n")).first()[0] <= 2048
