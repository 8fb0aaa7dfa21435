"""Hand-worked cases: journeys, credit and reports of both presets on a few rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from creditpath import schemas
from creditpath.operators import attribution as attr
from creditpath.operators import credit, journeys, reporting, summaries

CONVERSIONS = [
    ("c1", "u1", "2024-03-02", "12:00:00", 100.0),
    ("c2", "u1", "2024-03-03", "09:00:00", 50.0),
    ("c3", "u2", "2024-03-02", "10:00:00", 30.0),
    ("c4", "u4", "2024-03-02", "08:00:00", 70.0),
]
SESSIONS = [
    ("s1", "u1", "2024-03-01", "15:00:00", "A", 1, 0, 1),
    ("s2", "u1", "2024-03-02", "08:00:00", "B", 1, 1, 0),
    ("s3", "u1", "2024-03-02", "12:00:00", "A", 1, 1, 0),
    ("s4", "u1", "2024-03-01", "20:00:00", "B", 1, 0, 0),
    ("s5", "u2", "2024-03-01", "11:00:00", "X", 1, 1, 0),
    ("s6", "u2", "2024-03-03", "18:00:00", "B", 0, 1, 0),
    ("s7", "u3", "2024-03-01", "09:00:00", "A", 1, 0, 0),
    ("s8", "u3", "2024-03-02", "09:30:00", "X", 0, 0, 0),
]
COSTS = [("s1", 2.0), ("s2", None), ("s3", 4.0), ("s5", 3.0), ("s6", None), ("s7", 5.0)]
WEIGHTS = [("A", 1.2, 0.9, 1.5), ("B", 0.6, 1.2, 0.3)]


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "conversions": spark.createDataFrame(CONVERSIONS, schemas.CONVERSIONS),
        # One exact repeat of a session row, which must count once.
        "sessions": spark.createDataFrame(SESSIONS + [SESSIONS[0]], schemas.SESSION_SOURCES),
        "costs": spark.createDataFrame(COSTS, schemas.SESSION_COSTS),
        "weights": spark.createDataFrame(WEIGHTS, schemas.CHANNEL_WEIGHTS),
    }


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) < 1e-9


@pytest.mark.parametrize("rows_per_chunk", [1_000_000, 2])
def test_corrected_journeys_and_credit(spark, tables, rows_per_chunk):
    pairs = attr.credited_pairs(tables["sessions"], tables["conversions"], tables["weights"], rows_per_chunk)
    got = {
        (r["conv_id"], r["session_id"]): (r["ihc"], r["conversion"], r["position"])
        for r in pairs.select("conv_id", "session_id", "ihc", "conversion", "position").collect()
    }
    expected = {
        ("c1", "s1"): (0.7, 0, 1),
        ("c1", "s4"): (0.4, 0, 2),
        ("c1", "s2"): (0.5, 1, 3),
        ("c2", "s1"): (0.7, 0, 1),
        ("c2", "s4"): (0.4, 0, 2),
        ("c2", "s2"): (0.5, 0, 3),
        ("c2", "s3"): (0.8, 1, 4),
        ("c3", "s5"): (None, 1, 1),
    }
    assert set(got) == set(expected)
    for k, (ihc, flag, pos) in expected.items():
        assert _close(got[k][0], ihc) and got[k][1] == flag and got[k][2] == pos, k


def test_as_coded_journeys(spark, tables):
    pairs = journeys.as_coded_pairs(tables["sessions"], tables["costs"], tables["conversions"])
    scored = credit.with_ihc(credit.with_phase_credits(pairs, tables["weights"]))
    got = {(r["conv_id"], r["session_id"]): (r["ihc"], r["conversion"]) for r in scored.collect()}
    expected = {
        ("c1", "s1"): (0.7, 1),
        ("c1", "s3"): (0.8, 1),
        ("c2", "s1"): (0.7, 1),
        ("c2", "s3"): (0.8, 1),
        ("c3", "s5"): (None, 1),
        ("c3", "s6"): (0.1, 0),
    }
    assert set(got) == set(expected)
    for k, (ihc, flag) in expected.items():
        assert _close(got[k][0], ihc) and got[k][1] == flag, k


REPORT_CORRECTED = {
    ("A", "2024-03-01"): (7, 1.4, 105, 5, 15),
    ("A", "2024-03-02"): (4, 0.8, 40, 5, 10),
    ("B", "2024-03-01"): (0, 0.8, 60, 0, math.inf),
    ("B", "2024-03-02"): (0, 1.0, 75, 0, math.inf),
    ("B", "2024-03-03"): (0, 0, 0, None, None),
    ("X", "2024-03-01"): (3, 0, 0, math.inf, 0),
    ("X", "2024-03-02"): (0, 0, 0, None, None),
}
REPORT_AS_CODED = {
    ("A", "2024-03-01"): (13, 2.8, 210, 13 / 2.8, 210 / 13),
    ("A", "2024-03-02"): (16, 3.2, 240, 5, 15),
    ("B", "2024-03-01"): (0, 0, 0, None, None),
    ("B", "2024-03-02"): (0, 0, 0, None, None),
    ("B", "2024-03-03"): (0, 0.1, 3, 0, math.inf),
    ("X", "2024-03-01"): (3, 0, 0, math.inf, 0),
    ("X", "2024-03-02"): (0, 0, 0, None, None),
}


def _report_rows(df):
    return {
        (r["channel_name"], r["date"].isoformat()): (r["cost"], r["ihc"], r["ihc_revenue"], r["CPO"], r["ROAS"])
        for r in df.collect()
    }


def _assert_report(got, expected):
    assert set(got) == set(expected)
    for k, want in expected.items():
        for a, b in zip(got[k], want):
            assert _close(a, b), (k, got[k], want)


@pytest.mark.parametrize("rows_per_chunk", [1_000_000, 2])
def test_corrected_report(spark, tables, rows_per_chunk):
    pairs = attr.credited_pairs(tables["sessions"], tables["conversions"], tables["weights"], rows_per_chunk)
    rows = pairs.select("channel_name", "event_date", "ihc", "revenue")
    report = reporting.with_ratios(reporting.channel_report(tables["sessions"], tables["costs"], rows))
    _assert_report(_report_rows(report), REPORT_CORRECTED)


def test_as_coded_report(spark, tables):
    pairs = journeys.as_coded_pairs(tables["sessions"], tables["costs"], tables["conversions"])
    att = credit.with_ihc(credit.with_phase_credits(pairs, tables["weights"])).select("conv_id", "session_id", "ihc")
    report = reporting.with_ratios(
        reporting.channel_report_as_coded(tables["sessions"], tables["costs"], att, tables["conversions"])
    )
    _assert_report(_report_rows(report), REPORT_AS_CODED)


def test_corrected_cost_equals_input_cost(spark, tables):
    pairs = attr.credited_pairs(tables["sessions"], tables["conversions"], tables["weights"])
    rows = pairs.select("channel_name", "event_date", "ihc", "revenue")
    total = reporting.channel_report(tables["sessions"], tables["costs"], rows).agg(F.sum("cost")).first()[0]
    assert _close(total, 2 + 4 + 3 + 5)


def test_summaries_from_ranks(spark, tables):
    tl = attr.credited_timeline(tables["sessions"], tables["conversions"], tables["weights"], rows_per_chunk=2)
    summary = {r["conv_id"]: r for r in summaries.conversion_credit_summary(tl).collect()}
    assert set(summary) == {"c1", "c2", "c3"}
    assert summary["c1"]["sessions"] == 3
    assert summary["c1"]["first_channel"] == "A" and summary["c1"]["last_channel"] == "B"
    assert summary["c1"]["days_to_convert"] == 0
    assert summary["c2"]["days_to_convert"] == 1
    assert _close(summary["c2"]["ihc"], 0.7 + 0.4 + 0.5 + 0.8)
    assert _close(summary["c3"]["ihc"], 0.0)
    sessions, conversions = journeys.timed_sessions(tables["sessions"]), journeys.timed_conversions(tables["conversions"])
    credited = attr.credit_in_journeys(sessions, conversions, tables["weights"], rows_per_chunk=2)
    totals = {r["session_id"]: r for r in summaries.session_credit_totals(credited).collect()}
    assert totals["s1"]["journeys"] == 2 and _close(totals["s1"]["ihc_revenue"], 0.7 * 150)
    assert totals["s3"]["journeys"] == 1 and _close(totals["s3"]["ihc"], 0.8)
    assert "s6" not in totals and "s7" not in totals


CASE_LABELS = ["P", "Q", "DONOR", "R"]
CASE_CREDITS = [0.2, 0.6, 0.4, 0.2]


def _case_pairs(spark, chunked):
    rows = [
        ("c", i + 1, CASE_LABELS[i], CASE_CREDITS[i], (i // 2) if chunked else 0) for i in range(4)
    ]
    rows.append(("d", 1, "P", None, 0))
    return spark.createDataFrame(rows, "conv_id string, position int, channel_label string, initializer double, _chunk int")


def test_empty_inputs_give_typed_empty_outputs(spark):
    empty = {
        "sessions": spark.createDataFrame([], schemas.SESSION_SOURCES),
        "conversions": spark.createDataFrame([], schemas.CONVERSIONS),
        "costs": spark.createDataFrame([], schemas.SESSION_COSTS),
        "weights": spark.createDataFrame(WEIGHTS, schemas.CHANNEL_WEIGHTS),
    }
    pairs = attr.credited_pairs(empty["sessions"], empty["conversions"], empty["weights"])
    assert pairs.count() == 0
    rows = pairs.select("channel_name", "event_date", "ihc", "revenue")
    report = reporting.with_ratios(reporting.channel_report(empty["sessions"], empty["costs"], rows))
    assert report.count() == 0
    assert [f.name for f in report.schema.fields] == [f.name for f in schemas.CHANNEL_METRICS.fields]
