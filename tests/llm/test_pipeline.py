"""The whole pipeline on a small corpus, and each stage on what the one before it kept."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from conftest import documents
from pyspark.sql import functions as F


def test_stages(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    packed = corpus_pipeline.run(spark, base)
    rows = packed.groupBy("sequence_id").sum("length").collect()
    assert max(r[1] for r in rows) <= 4096
    assert 0.5 * docs.count() < packed.select("doc_id").distinct().count() < docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.dtypes == docs.dtypes, name
        assert kept.join(docs, "doc_id", "left_anti").isEmpty()


def test_missing_and_repeated_ids(spark, tmp_path):
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    a, b, c, d, e, item = (text(60) for _ in range(6))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [a, a, b, f"{c} {item}", d, e, f"{e} {item}"], [1, None, None, None, 7, 7, 7])
    for name in ("own_id", "first_id", "first_hash", "text_hash", "component_id"):
        docs = docs.withColumn(name, F.lit(1))
    for stage in (corpus_pipeline.quality_stage, corpus_pipeline.near_duplicate_stage, corpus_pipeline.benchmark_stage):
        docs = stage(spark, docs, str(tmp_path))
    assert {(r.doc_id, r.text) for r in docs.collect()} == {(1, a), (None, b), (7, d), (7, e)}
    assert docs.count() == 4 and docs.columns[-1] == "component_id"


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([(1, "some words of an item")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.count() == 0 and "sequence_id" in docs.columns
