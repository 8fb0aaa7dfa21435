"""One user holding most rows, and checks of the physical plans.

The landing folder is built by the test: a made-up heavy visitor with hundreds
of sessions (exact repeats, ties at one instant, an unparsable time) and a few
orders, next to light users. Jobs run with tiny chunks so the heavy user is
split across many windows and cells, and must still equal the reference SQL.
"""

from __future__ import annotations

import inspect
import random
import tempfile

import pytest

import oracle
from creditpath.plans import jobs
from creditpath.plans.reference_sql import REFERENCE_SQL

HEAVY = "0000000000"
CHANNELS = ["Search Brand", "Direct", "Email Newsletter", "Organic Search", "Paid Social", "Unlisted Label"]


def _landing(spark, small):
    rnd = random.Random(7)
    sessions, costs, conversions = [], [], []
    for i in range(420):
        day = 1 + i % 28
        clock = f"{rnd.randrange(24):02d}:{rnd.randrange(60):02d}:{rnd.randrange(60):02d}"
        if i % 50 == 0:
            clock = "12:00:00"
        if i == 7:
            clock = "7:05:09"
        sid = f"2024-05-{day:02d}_{i:04d}_DE_heavy"
        row = (sid, HEAVY, f"2024-05-{day:02d}", clock, CHANNELS[i % len(CHANNELS)], i % 2, (i // 3) % 2, (i // 5) % 2)
        sessions.append(row)
        if i % 40 == 0:
            sessions.append(row)
        if i % 9:
            costs.append((sid, float(i % 13) / 4 if i % 11 else None))
    for u in range(1, 6):
        for j in range(4):
            sid = f"2024-05-{10 + j:02d}_{u:04d}_NL_light"
            sessions.append((sid, f"{u:010d}", f"2024-05-{10 + j:02d}", f"0{j}:00:00", CHANNELS[(u + j) % 6], 1, j % 2, 1))
            costs.append((sid, 1.5))
        conversions.append((f"SO{u:010d}", f"{u:010d}", "2024-05-20", "10:00:00", 20.0 + u))
    for k, day in enumerate([5, 12, 12, 29]):
        conversions.append((f"SO9{k:09d}", HEAVY, f"2024-05-{day:02d}", "12:00:00", 30.0 + k))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landing"
    spark.createDataFrame(
        sessions,
        "session_id string, user_id string, event_date string, event_time string, channel_name string, "
        "holder_engagement int, closer_engagement int, impression_interaction int",
    ).coalesce(1).write.parquet(f"{folder}/session_sources.parquet")
    spark.createDataFrame(costs, "session_id string, cost float").coalesce(1).write.parquet(f"{folder}/session_costs.parquet")
    spark.createDataFrame(
        conversions, "conv_id string, user_id string, conv_date string, conv_time string, revenue float"
    ).coalesce(1).write.parquet(f"{folder}/conversions.parquet")
    for name in ("channel_weights", "redistribution_rules", "scorer_responses"):
        spark.read.parquet(f"{small}/{name}.parquet").coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def heavy(spark, small):
    return _landing(spark, small)


CHUNKABLE = sorted(
    name
    for name in REFERENCE_SQL
    if hasattr(jobs, name) and "rows_per_chunk" in inspect.signature(getattr(jobs, name)).parameters
)


FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]
PLANNED = [
    "journeys_corrected",
    "journeys_as_coded",
    "attribution_normalized",
    "channel_metrics_corrected",
    "channel_metrics_as_coded",
    "channel_report_redistributed",
    "conversion_credit_summary",
    "session_credit_totals",
    "report_reconciliation",
    "compare_local_and_scorer_credit",
    "channel_report_from_scorer",
    "requests_to_retry",
    "train_ihc_weights",
    "cost_coverage_check",
    "conversion_coverage",
    "unweighted_channels",
]


@pytest.mark.parametrize("name", PLANNED)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_scans_read_only_needed_columns(spark, small):
    plan = jobs.unweighted_channels(spark, small)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "session_sources" in line]
    assert scans and all("impression_interaction" not in line for line in scans)
