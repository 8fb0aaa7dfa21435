"""Attribution models against journeys that are followed row by row, and the retraining run."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

import oracle
from creditpath.operators import journeys, models
from creditpath.plans import jobs
from creditpath.sources.tables import load_inputs

TIMED = """
SELECT DISTINCT user_id, session_id, channel_name, CAST(event_date || ' ' || event_time AS TIMESTAMP) AS ts
FROM session_sources
WHERE regexp_full_match(event_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND TRY_CAST(event_date AS DATE) IS NOT NULL
"""


@pytest.fixture(scope="module")
def paths(medium):
    """Every journey with its revenue, and every path of a user without one, as lists of labels."""
    rows = oracle.duck(medium, oracle.sql_text("journeys_corrected")).sort_values(["conversion_id", "timestamp", "session_id"])
    orders = oracle.duck(medium, "SELECT DISTINCT conv_id, user_id, revenue FROM conversions").set_index("conv_id")
    journeys = [(list(g["channel_label"]), float(orders["revenue"][conv])) for conv, g in rows.groupby("conversion_id")]
    buyers = set(orders["user_id"][rows["conversion_id"].unique()])
    visits = oracle.duck(medium, TIMED).sort_values(["user_id", "ts", "session_id"])
    visits = visits[~visits["user_id"].isin(buyers)]
    return journeys, [list(g["channel_name"]) for _, g in visits.groupby("user_id")]


def order_chance(journeys, visitors, removed=None):
    """How likely a walk from the start ends in an order, by following all walks step by step."""
    labels = sorted({label for path, _ in journeys for label in path} | {label for path in visitors for label in path})
    place = {label: i + 3 for i, label in enumerate(labels)}  # 0 start, 1 order, 2 left
    steps = np.zeros((len(labels) + 3, len(labels) + 3))
    for path, end in [(p, 1) for p, _ in journeys] + [(p, 2) for p in visitors]:
        stops = [0, *[place[label] for label in path], end]
        np.add.at(steps, (stops[:-1], stops[1:]), 1)
    steps[1, 1] = steps[2, 2] = 1
    steps /= steps.sum(axis=1, keepdims=True)
    if removed is not None:
        steps[place[removed]] = 0
        steps[place[removed], 2] = 1
    return np.linalg.matrix_power(steps, 2**16)[0, 1], labels


@pytest.mark.parametrize("rows_per_chunk", [40, 1_000_000])
def test_markov_credit(spark, medium, paths, rows_per_chunk):
    journeys, visitors = paths
    found = jobs.markov_channel_attribution(spark, medium, rows_per_chunk).toPandas().set_index("channel_name")
    chance, labels = order_chance(journeys, visitors)
    assert sorted(found.index) == labels
    effect = pd.Series({label: 1 - order_chance(journeys, visitors, label)[0] / chance for label in labels})
    share = effect / effect.sum()
    for column, expected in {
        "removal_effect": effect,
        "conversions": share * len(journeys),
        "revenue": share * sum(revenue for _, revenue in journeys),
    }.items():
        np.testing.assert_allclose(found[column][labels], expected[labels], rtol=1e-9, atol=1e-12)


def test_no_orders(spark):
    from creditpath.operators import models

    steps = "from_channel string, to_channel string, steps long, conversions long, revenue double"
    left = spark.createDataFrame([(None, "Direct", 1, 1, 0.0), ("Direct", None, 1, 1, 0.0)], steps)
    assert models.removal_effects(left.limit(0), left).count() == 0


def test_visits_of_people_without_orders_are_found_once(spark, medium, monkeypatch):
    t = load_inputs(spark, medium)
    sessions = journeys.timed_sessions(t.sessions)
    timeline = journeys.build_timeline(sessions, journeys.timed_conversions(t.conversions))
    plans, build = [], journeys.build_timeline

    def noted(visits, leaving, **options):
        plans.append(visits._jdf.queryExecution().optimizedPlan().toString())
        return build(visits, leaving, **options)

    monkeypatch.setattr(journeys, "build_timeline", noted)
    assert models.visitor_steps(sessions, timeline).count() > 0
    assert len(plans) == 1 and "Join" not in plans[0]
