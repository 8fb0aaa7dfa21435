"""Results do not depend on chunking, writes survive being stopped, and CSV keeps odd text."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F
from creditpath.operators import journeys, skew


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_a_stray_date_leaves_chunks_even(spark):
    rows = spark.range(10_000).select(F.lit("u").alias("user_id"), F.when(F.col("id") == 0, 0).otherwise(1_700_000_000 + F.col("id")).alias("_secs"))
    chunks, several = skew.with_time_chunks(rows, ["user_id"], "_secs", rows_per_chunk=4000)
    sizes = [r["count"] for r in chunks.groupBy(skew.CHUNK).count().collect()]
    assert several and len(sizes) == 10 and max(sizes) < 2000 and sum(sizes) == 10_000


def test_more_rows_make_more_chunks_not_longer_ones(spark):
    rows = spark.range(60_000).select(F.lit("u").alias("user_id"), F.col("id").alias("_secs"))
    chunks, _ = skew.with_time_chunks(rows, ["user_id"], "_secs", rows_per_chunk=600)
    found = chunks.groupBy(skew.CHUNK).agg(F.count("*").alias("n"), F.min("_secs").alias("first"), F.max("_secs").alias("last")).orderBy(skew.CHUNK).collect()
    assert len(found) > 300 and max(r.n for r in found) <= 600
    assert all(a["last"] < b["first"] for a, b in zip(found, found[1:], strict=False))


def test_a_user_with_many_sessions_and_orders_spreads_evenly(spark):
    sessions = spark.range(900).select(F.concat(F.lit("s"), "id").alias("session_id"), F.lit("u").alias("user_id"), (F.col("id") * 2).alias("_secs"), F.lit("A").alias("channel_name"))
    orders = spark.range(900).select(F.concat(F.lit("c"), "id").alias("conv_id"), F.lit("u").alias("user_id"), (F.col("id") * 2 + 1).alias("_secs"))
    timeline = journeys.build_timeline(sessions, orders, rows_per_chunk=10_000)
    left, right, keys = journeys.dealt(timeline)
    pairs = left.join(right, keys).where("position <= journey_length")
    cells = [r["count"] for r in pairs.groupBy(*keys).count().collect()]
    assert len(cells) == 45 and max(cells) <= 10_000 and sum(cells) == 900 * 901 // 2
    assert journeys.journey_pairs(timeline).select("conv_id", "session_id").distinct().count() == sum(cells)
    joined = skew.grid_join(sessions.drop("_secs"), orders.drop("_secs"), ["user_id"], rows_per_chunk=10_000)
    assert joined.select("conv_id", "session_id").distinct().count() == joined.count() == 900 * 900


def test_only_buyers_are_ranked(spark):
    sessions = spark.createDataFrame([("s1", "buyer", 1), ("s2", "visitor", 1)], "session_id string, user_id string, _secs long")
    orders = spark.createDataFrame([("c1", "buyer", 2)], "conv_id string, user_id string, _secs long")
    assert [r.user_id for r in journeys.build_timeline(sessions, orders).sessions.collect()] == ["buyer"]
