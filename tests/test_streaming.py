"""Streaming jobs across two landing batches and a restart between them.

Each input table lands as a folder that first holds one half of its rows
(split by a hash of the key, so sessions arrive after their conversions and
cost rows before their sessions) and then receives the other half. The stream
runs once, stops, and runs again from its checkpoint; its final result must
equal the batch job over both halves.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

import oracle
from creditpath.plans import jobs

TABLES = {
    "session_sources": "session_id",
    "session_costs": "session_id",
    "conversions": "conv_id",
    "scorer_responses": "conversion_id",
}
FIXED = ["channel_weights", "redistribution_rules"]


def _land(spark, source, landing, half, streamed=tuple(TABLES)):
    for name in streamed:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        part = df.where(F.pmod(F.xxhash64(TABLES[name]), F.lit(2)) == half)
        part.coalesce(1).write.mode("append").parquet(f"{landing}/{name}.parquet")
    if half == 0:
        whole = FIXED + [t for t in TABLES if t not in streamed]
        for name in whole:
            spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{landing}/{name}.parquet")


@pytest.fixture(scope="module")
def landing(spark, small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landing"
    _land(spark, small, folder, 0)
    return folder


CASES = [
    ("stream_journeys_corrected", lambda s, b: jobs.journeys_corrected(s, b).drop("conversion")),
    ("stream_channel_day_costs", lambda s, b: jobs.channel_report_corrected(s, b).select("channel_name", "date", "cost")),
    ("stream_channel_report_corrected", jobs.channel_report_corrected),
    ("stream_scorer_responses", jobs.parse_scorer_responses),
]


def test_streams_resume_after_a_second_batch(spark, small, landing):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {}
    for name, batch in CASES:
        df = getattr(jobs, name)(spark, landing, out_dir=f"{out}/{name}")
        cols = batch(spark, landing).columns
        oracle.assert_same_rows(oracle.spark_rows(df, cols), oracle.spark_rows(batch(spark, landing), cols))
        first[name] = df.count()
    _land(spark, small, landing, 1)
    for name, batch in CASES:
        df = getattr(jobs, name)(spark, landing, out_dir=f"{out}/{name}")
        expected = batch(spark, landing)
        cols = expected.columns
        try:
            oracle.assert_same_rows(oracle.spark_rows(df, cols), oracle.spark_rows(expected, cols))
        except AssertionError as err:
            raise AssertionError(f"{name}: {err}") from err
        assert df.count() >= first[name]
    again = jobs.stream_journeys_corrected(spark, landing, out_dir=f"{out}/stream_journeys_corrected")
    assert again.count() == jobs.journeys_corrected(spark, landing).count()


def test_requests_stream_sends_each_conversion_once(spark, small):
    """Conversions arrive in two halves against static sessions; each is sent once."""
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landing"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/requests"
    _land(spark, small, landing, 0, streamed=("conversions",))
    first = jobs.stream_scoring_requests(spark, landing, out_dir=out).count()
    _land(spark, small, landing, 1, streamed=("conversions",))
    docs = jobs.stream_scoring_requests(spark, landing, out_dir=out)
    expected = jobs.scoring_request_documents(spark, landing)
    oracle.assert_same_rows(oracle.spark_rows(docs), oracle.spark_rows(expected, docs.columns))
    assert docs.select("conversion_id").distinct().count() == docs.count() >= first


def _batches(spark, path):
    return spark.read.parquet(path).select("batch_id").distinct().count()


def test_many_small_files_share_a_batch(spark, small):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{landing}/{name}.parquet")
    for name in FIXED:
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{landing}/{name}.parquet")
    streamed = jobs.stream_journeys_corrected(spark, landing, out_dir=out)
    assert _batches(spark, f"{out}/sessions") == 1
    assert streamed.count() == jobs.journeys_corrected(spark, small).count()


def test_streams_go_on_from_one_delivered_folder_to_the_next(spark, small):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("session_sources", "session_costs", "conversions"):
        for delivery in jobs.DELIVERIES:
            rows = spark.read.parquet(f"{small}/{name}{delivery}.parquet")
            rows.repartition(2).write.parquet(f"{landing}/{name}{delivery}.parquet")
    spark.read.parquet(f"{small}/channel_weights.parquet").write.parquet(f"{landing}/channel_weights.parquet")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    from_folders = jobs.stream_channel_report_corrected_multi_batch(spark, landing, out_dir=f"{out}/folders")
    from_files = jobs.stream_channel_report_corrected_multi_batch(spark, small, out_dir=f"{out}/files")
    oracle.assert_same_rows(oracle.spark_rows(from_folders), oracle.spark_rows(from_files, from_folders.columns))
