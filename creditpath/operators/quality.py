"""Data-quality checks of the landed inputs and of the report against its inputs.

The table definitions declare keys and NOT NULL columns but nothing enforces
them on landed files, so these jobs count and quarantine what breaks them.
Every check is one aggregate pass (partial, then final) per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditpath import schemas
from creditpath.functions.clock import is_clock, is_date, to_date
from creditpath.functions.ratios import valid_amount
from creditpath.sources.tables import once

# Date and time text columns of each input table.
DATE_COLUMNS = {"session_sources": "event_date", "conversions": "conv_date"}
TIME_COLUMNS = {"session_sources": "event_time", "conversions": "conv_time"}
# Quarantine reasons, in the order a row's first fault is chosen.
REASONS = ["null_required", "bad_date", "bad_time", "conflicting_key"]


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and check: rows breaking NOT NULL columns, and repeated keys.

    ``null:<column>`` counts null values (NaN is not null); ``key`` counts rows
    minus distinct key values, so exact repeats count too.
    """
    parts = []
    for name, df in tables.items():
        key = schemas.key_of(name)
        required = schemas.REQUIRED[name]
        aggs = [F.count(F.lit(1)).alias("_rows"), F.count_distinct(*key).alias("_keys")]
        aggs += [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in required]
        counted = df.agg(*aggs)
        checks = [F.struct(F.lit(f"null:{c}").alias("check"), F.col(f"`null:{c}`").alias("violations")) for c in required]
        checks.append(F.struct(F.lit("key").alias("check"), (F.col("_rows") - F.col("_keys")).alias("violations")))
        parts.append(
            counted.select(F.lit(name).alias("table_name"), F.explode(F.array(*checks)).alias("_c")).select(
                "table_name", F.col("_c.check").alias("check"), F.col("_c.violations").cast("long").alias("violations")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def unparsable_times(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Distinct session and conversion rows whose time text is not a valid ``HH:mm:ss``."""
    s = once(sessions, ["session_id"]).where(~is_clock("event_time")).select(
        F.lit("session_sources").alias("source_table"),
        F.col("session_id").alias("row_key"),
        F.col("event_time").alias("time_text"),
    )
    c = once(conversions, ["conv_id"]).where(~is_clock("conv_time")).select(
        F.lit("conversions").alias("source_table"),
        F.col("conv_id").alias("row_key"),
        F.col("conv_time").alias("time_text"),
    )
    return s.unionByName(c)


def cost_coverage(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Per session date: sessions without cost rows, with null/NaN or negative cost;
    plus one null-date row counting cost rows that name no session."""
    s = once(sessions, ["session_id"]).select("session_id", "event_date", F.lit(True).alias("_session"))
    c = once(costs, ["session_id"]).select("session_id", "cost", F.lit(True).alias("_cost_row"))
    j = s.join(c, "session_id", "full_outer")
    present = F.col("_session").isNotNull()
    has_row = F.col("_cost_row").isNotNull()
    agg = j.groupBy(F.when(present, F.col("event_date")).alias("event_date"), present.alias("_present")).agg(
        F.count_if(present).alias("sessions"),
        F.count_if(present & ~has_row).alias("without_cost_row"),
        F.count_if(present & has_row & valid_amount("cost").isNull()).alias("null_cost"),
        F.count_if(present & (F.col("cost") < 0)).alias("negative_cost"),
        F.count_if(~present).alias("orphan_cost_rows"),
    )
    return agg.select(
        to_date("event_date").alias("date"),
        *[F.col(c).cast("long").alias(c) for c in ["sessions", "without_cost_row", "null_cost", "negative_cost", "orphan_cost_rows"]],
    )


def conversion_coverage(conversions: DataFrame, sessions: DataFrame, timed_convs_with_length: DataFrame) -> DataFrame:
    """Per conversion date: conversions, those with journeys, and why the others have none.

    ``timed_convs_with_length`` holds conv_id and journey_length of conversions
    with a valid instant (from the timeline).
    """
    c = once(conversions, ["conv_id"])
    users = sessions.select("user_id").distinct().withColumn("_has_sessions", F.lit(True))
    lengths = timed_convs_with_length.select("conv_id", "journey_length")
    j = c.join(users, "user_id", "left").join(lengths, "conv_id", "left")
    valid = is_clock("conv_time")
    with_journey = F.coalesce(F.col("journey_length"), F.lit(0)) > 0
    has_sessions = F.col("_has_sessions").isNotNull()
    agg = j.groupBy("conv_date").agg(
        F.count(F.lit(1)).alias("conversions"),
        F.count_if(with_journey).alias("with_journey"),
        F.count_if(~valid).alias("bad_time"),
        F.count_if(valid & ~has_sessions).alias("no_sessions"),
        F.count_if(valid & has_sessions & ~with_journey).alias("no_earlier_session"),
    )
    return agg.select(
        to_date("conv_date").alias("date"),
        *[F.col(c).cast("long").alias(c) for c in ["conversions", "with_journey", "bad_time", "no_sessions", "no_earlier_session"]],
    )


def unweighted_channels(sessions_with_cost: DataFrame, weights: DataFrame) -> DataFrame:
    """Channel labels of sessions that match no weights row as exact text."""
    labels = F.broadcast(weights.select(F.col("channel").alias("channel_name")).distinct())
    unmatched = sessions_with_cost.join(labels, "channel_name", "left_anti")
    return unmatched.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min(to_date("event_date")).alias("first_date"),
        F.max(to_date("event_date")).alias("last_date"),
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost"),
    )


def within(a: Column, b: Column, tol: float = 1e-6) -> Column:
    """True when two amounts agree within ``tol`` absolute or relative."""
    diff = F.abs(a - b)
    return F.coalesce((diff <= tol) | (diff <= tol * F.greatest(F.abs(a), F.abs(b))), F.lit(False))


def report_reconciliation(report: DataFrame, spend_by_date: DataFrame, credit_by_date: DataFrame, dates: DataFrame) -> DataFrame:
    """Report totals per date next to the same totals taken from the inputs."""
    r = report.groupBy("date").agg(
        F.sum("cost").alias("report_cost"),
        F.sum("ihc").alias("report_ihc"),
        F.sum("ihc_revenue").alias("report_ihc_revenue"),
    )
    j = dates.join(r, "date", "left").join(spend_by_date, "date", "left").join(credit_by_date, "date", "left")
    zero = F.lit(0.0)
    cols = {
        "report_cost": F.coalesce(F.col("report_cost"), zero),
        "input_cost": F.coalesce(F.col("input_cost"), zero),
        "report_ihc": F.coalesce(F.col("report_ihc"), zero),
        "journey_ihc": F.coalesce(F.col("journey_ihc"), zero),
        "report_ihc_revenue": F.coalesce(F.col("report_ihc_revenue"), zero),
        "journey_ihc_revenue": F.coalesce(F.col("journey_ihc_revenue"), zero),
    }
    out = j.select("date", *[v.alias(k) for k, v in cols.items()])
    ok = (
        within(F.col("report_cost"), F.col("input_cost"))
        & within(F.col("report_ihc"), F.col("journey_ihc"))
        & within(F.col("report_ihc_revenue"), F.col("journey_ihc_revenue"))
    )
    return out.withColumn("ok", ok)


def classify_rows(name: str, df: DataFrame) -> DataFrame:
    """Exact repeats once, each row with its first fault as ``reason`` (null when clean).

    Faults: a null required column, a date that is not a real ``yyyy-MM-dd``
    date, a time text that is not exactly ``HH:mm:ss``, or a key that repeats
    with different values.
    """
    key = schemas.key_of(name)
    rows = df.distinct()
    conflicts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    marked = rows.join(conflicts, key, "left")
    null_required = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in schemas.REQUIRED[name]])
    reason = F.when(null_required, F.lit("null_required"))
    if name in DATE_COLUMNS:
        reason = reason.when(~is_date(DATE_COLUMNS[name]), F.lit("bad_date"))
    if name in TIME_COLUMNS:
        reason = reason.when(~is_clock(TIME_COLUMNS[name]), F.lit("bad_time"))
    reason = reason.when(F.col("_copies").isNotNull(), F.lit("conflicting_key"))
    return marked.withColumn("reason", reason).drop("_copies").select(*df.columns, "reason")


def published(name: str, classified: DataFrame) -> DataFrame:
    """The clean rows of a classified table; NaN cost becomes null."""
    clean = classified.where(F.col("reason").isNull()).drop("reason")
    if "cost" in clean.columns:
        clean = clean.withColumn("cost", valid_amount("cost"))
    return clean


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, filled and distinct values, and the characters of text or the sum of numbers.

    Equal values are counted before they are summed up, so a value that fills half the
    column is one row of each task. NaN is one value and adds nothing to the sum.
    """
    numeric = {f.name: isinstance(f.dataType, T.NumericType) for f in df.schema}
    nothing = F.lit(None)
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            (nothing if numeric[c] else F.col(c)).cast("string").alias("text"),
            (F.col(c) if numeric[c] else nothing).cast("double").alias("number"),
        )
        for c in df.columns
    ]
    values = df.select(F.inline(F.array(*cells))).groupBy("column_name", "text", "number").agg(F.count(F.lit(1)).alias("n"))
    filled = F.col("text").isNotNull() | F.col("number").isNotNull()
    sums = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(filled, F.col("n"))).alias("filled"),
        F.count_if(filled).alias("distinct_values"),
        F.sum(F.col("n") * F.length("text")).alias("characters"),
        F.sum(F.col("n") * F.nanvl("number", F.lit(0.0))).alias("total"),
    )
    columns = df.sparkSession.createDataFrame(list(numeric.items()), "column_name string, numeric boolean")
    or_zero = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind)
    return columns.join(sums, "column_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        *[or_zero(c, "long").alias(c) for c in ("row_count", "filled", "distinct_values")],
        F.when(~F.col("numeric"), or_zero("characters", "long")).alias("characters"),
        F.when(F.col("numeric"), or_zero("total", "double")).alias("total"),
    )
