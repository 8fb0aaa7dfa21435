"""Updates after each delivery equal a run over everything delivered so far."""

from __future__ import annotations

import tempfile
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import oracle
from creditpath import schemas
from creditpath.plans import jobs
from creditpath.sources import catalog
from creditpath.sources.tables import read_table

NAMES = ("session_sources", "session_costs", "conversions")


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def so_far(spark, small):
    """A folder for each delivery, with the rows of all deliveries up to it."""
    out = _scratch()
    for n in (1, 2, 3):
        for name in NAMES:
            parts = [read_table(spark, small, name, d) for d in jobs.DELIVERIES[:n]]
            rows = reduce(DataFrame.unionByName, parts).dropDuplicates(schemas.key_of(name))
            rows.write.parquet(f"{out}/{n}/{name}.parquet")
        spark.read.parquet(f"{small}/channel_weights.parquet").write.parquet(f"{out}/{n}/channel_weights.parquet")
    return out


def _same(actual, expected):
    oracle.assert_same_rows(oracle.spark_rows(actual, expected.columns), oracle.spark_rows(expected))


def test_updates_equal_a_run_over_all_deliveries(spark, small, so_far):
    out = _scratch()
    for _ in range(2):  # a repeated update changes nothing
        rows = jobs.attribution_update_after_landing(spark, small, out_dir=out)
        _same(rows, jobs.attribution_corrected(spark, f"{so_far}/3"))
        _same(spark.read.parquet(f"{out}/channel_reporting"), jobs.channel_report_corrected(spark, f"{so_far}/3"))
    came = {}
    for n in (3, 2, 1):
        for name, key in (("session_sources", "session_id"), ("conversions", "conv_id")):
            came |= {r[0]: n for r in read_table(spark, small, name, jobs.DELIVERIES[n - 1]).select(key).collect()}
    last, found = {}, rows.collect()
    for r in found:
        last[r.conv_id] = max(last.get(r.conv_id, 0), came[r.conv_id], came[r.session_id])
    assert {(r.conv_id, r.landing) for r in found} == set(last.items())
    assert set(last.values()) == {1, 2, 3}


def test_streamed_report_after_each_delivery(spark, small, so_far):
    out = _scratch()
    for _ in range(2):
        rows = jobs.stream_channel_report_corrected_multi_batch(spark, small, out_dir=out)
        for n in (1, 2, 3):
            _same(rows.where(F.col("landing") == n), jobs.channel_report_corrected(spark, f"{so_far}/{n}"))
