"""The generic option plan agrees with the dedicated plans of both presets."""

from __future__ import annotations

import pytest

import oracle
from creditpath.plans import jobs


def test_one_report_per_changed_option(spark, small):
    runs = jobs.attribution_run_with_options(spark, small)
    corrected = jobs.channel_metrics_corrected(spark, small)
    unchanged = runs.where("changed_option = 'conversion_flag'")
    oracle.assert_same_rows(oracle.spark_rows(unchanged, corrected.columns), oracle.spark_rows(corrected))
    counts = {r["changed_option"]: r["count"] for r in runs.groupBy("changed_option").count().collect()}
    assert counts == dict.fromkeys(["side", "clock", "require_cost_row", "conversion_flag", "revenue_key"], corrected.count())
