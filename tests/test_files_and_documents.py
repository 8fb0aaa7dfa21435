"""File sinks and readers, request documents and nested journeys: exact round trips and laws."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import oracle
from creditpath.operators import journeys
from creditpath.plans import jobs

BOM = "﻿"


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def _metrics(spark):
    rows = [
        ("Zeta", "2024-05-02", 5.0, 0.0, 0.0),
        ("Alpha, Inc", "2024-05-01", 0.0, 2.5, 10.123456789012345),
        ("Alpha, Inc", "2024-04-30", -1.0, 0.0, 0.0),
        ("Café", "2024-05-01", 0.0, 0.0, 0.0),
        (" Spaced", "2024-05-01", 1234567.891, 3.0, 0.5),
    ]
    df = spark.createDataFrame(rows, "channel_name string, d string, cost double, ihc double, ihc_revenue double")
    report = df.select("channel_name", F.col("d").cast("date").alias("date"), "cost", "ihc", "ihc_revenue")
    from creditpath.operators.reporting import with_ratios

    return with_ratios(report)


def test_batches_hold_whole_journeys(spark, small):
    docs = jobs.request_batches(spark, small, max_journeys=7).collect()
    seen = []
    for d in docs:
        rows = json.loads(d["request"])["customer_journeys"]
        convs = [r["conversion_id"] for r in rows]
        order = list(dict.fromkeys(convs))
        assert convs == sorted(convs, key=order.index), "a conversion's rows are not contiguous"
        assert 1 <= d["journeys"] <= 7 and len(order) == d["journeys"] and len(rows) == d["sessions"]
        seen.extend(order)
    with_journeys = jobs.journeys_corrected(spark, small).select("conversion_id").distinct().count()
    assert len(seen) == len(set(seen)) == with_journeys
    again = sorted((d["batch_id"], d["request"]) for d in jobs.request_batches(spark, small, max_journeys=7).collect())
    assert again == sorted((d["batch_id"], d["request"]) for d in docs)


def test_nested_journeys_flatten_back(spark, small):
    nested = jobs.nest_journeys(spark, small)
    flat = nested.select("conversion_id", F.inline("sessions"))
    expected = jobs.journeys_corrected(spark, small)
    cols = expected.columns
    oracle.assert_same_rows(oracle.spark_rows(flat, cols), oracle.spark_rows(expected, cols), rel=0.0)
    for row in nested.collect():
        keys = [(s["timestamp"], s["session_id"]) for s in row["sessions"]]
        assert keys == sorted(keys)


def _only_for(ids, journey_pairs):
    def checked(timeline):
        assert {r["conv_id"] for r in timeline.conversions.select("conv_id").collect()} == ids
        return journey_pairs(timeline)

    return checked
