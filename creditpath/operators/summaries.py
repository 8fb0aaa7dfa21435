"""Journey summaries computed from the ranked timeline, not from journey rows.

A corrected journey is the prefix of its user's sessions up to the journey
length, so its length, first and last session, and which conversions contain a
given session all follow from the ranks. None of these summaries needs the
journey join, whose output grows as sessions times conversions per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditpath.functions.clock import SECONDS_PER_DAY, to_date
from creditpath.operators import attribution as attr
from creditpath.operators import journeys
from creditpath.sources.tables import once


def with_journeys(timeline: journeys.Timeline) -> DataFrame:
    """Conversions that have at least one journey row."""
    return timeline.conversions.where(F.col("journey_length") > 0)


def _session_at(timeline: journeys.Timeline, position_col: str, prefix: str) -> DataFrame:
    s = timeline.sessions.select(
        "user_id",
        F.col("position").alias(position_col),
        F.col("channel_name").alias(f"{prefix}_channel"),
        F.col("_secs").alias(f"_{prefix}_secs"),
    )
    return s


def conversion_credit_summary(timeline: journeys.Timeline) -> DataFrame:
    """Per conversion with a journey: length, first and last channel, days to convert, credit.

    First and last session are looked up by (user_id, position), a unique key, so
    a user with many sessions causes no skew. Needs a credited timeline.
    """
    convs = with_journeys(timeline).withColumn("_first_position", F.lit(1).cast("long"))
    first = _session_at(timeline, "_first_position", "first")
    last = _session_at(timeline, "journey_length", "last")
    joined = convs.join(first, ["user_id", "_first_position"], "left").join(last, ["user_id", "journey_length"], "left")
    total = F.coalesce(F.col(f"{attr.CREDIT_TOTAL}_before").cast("double"), F.lit(0.0))
    return joined.select(
        "conv_id",
        "user_id",
        F.col("journey_length").cast("long").alias("sessions"),
        "first_channel",
        "last_channel",
        F.floor((F.col("_conv_secs") - F.col("_first_secs")) / SECONDS_PER_DAY).cast("int").alias("days_to_convert"),
        total.alias("ihc"),
        "revenue",
        (total * F.col("revenue")).alias("ihc_revenue"),
    )


def journey_length_distribution(timeline: journeys.Timeline) -> DataFrame:
    """Number of conversions and their revenue per journey length."""
    return (
        with_journeys(timeline)
        .groupBy(F.col("journey_length").cast("long").alias("sessions"))
        .agg(F.count(F.lit(1)).alias("conversions"), F.sum("revenue").alias("revenue"))
    )


def top_users_by_journey_rows(timeline: journeys.Timeline, limit: int = 20) -> DataFrame:
    """Users whose conversions produce the most journey rows, ranked from 1.

    A user's journeys are prefixes of one session list, so the distinct sessions
    they use are as many as the longest journey.
    """
    per_user = (
        with_journeys(timeline)
        .groupBy("user_id")
        .agg(
            F.sum("journey_length").cast("long").alias("journey_rows"),
            F.count(F.lit(1)).alias("conversions"),
            F.max("journey_length").cast("long").alias("sessions"),
        )
    )
    top = per_user.orderBy(F.col("journey_rows").desc(), F.col("user_id").asc()).limit(limit)
    ranked = Window.orderBy(F.col("journey_rows").desc(), F.col("user_id").asc())
    return top.select("*", F.row_number().over(ranked).alias("rank")).select(
        "user_id", "journey_rows", "conversions", "sessions", "rank"
    )


def session_credit_totals(credited: DataFrame) -> DataFrame:
    """Per session in at least one journey: how many journeys hold it, its credit and credited revenue.

    ``credited`` is the result of :func:`creditpath.operators.attribution.credit_in_journeys`.
    """
    return credited.select(
        "session_id",
        "channel_name",
        to_date("event_date").alias("date"),
        "journeys",
        F.coalesce("ihc", F.lit(0.0)).alias("ihc"),
        F.coalesce("ihc_revenue", F.lit(0.0)).alias("ihc_revenue"),
    )


def channel_transitions(timeline: journeys.Timeline, in_journeys: DataFrame) -> DataFrame:
    """Steps between consecutive sessions of journeys per pair of channels, start and conversion included.

    A user's journeys are prefixes of one session list, so a step from one session to the
    next belongs to every journey that holds the second, and the journeys with at least one
    step of a pair of channels are those that hold its earliest. ``in_journeys`` has
    session_id, journeys and revenue: the number and revenue of the conversions whose
    journeys hold each session. from_channel is null at the start, to_channel at the conversion.
    """
    sessions = timeline.sessions.select("session_id", "user_id", "position", F.col("channel_name").alias("to_channel"))
    before = sessions.select("user_id", (F.col("position") + 1).alias("position"), F.col("to_channel").alias("from_channel"))
    steps = sessions.join(in_journeys, "session_id").join(before, ["user_id", "position"], "left")
    pair = ["from_channel", "to_channel"]
    per_user = steps.groupBy("user_id", *pair).agg(
        F.sum("journeys").alias("steps"),
        F.max("journeys").alias("conversions"),
        F.min_by("revenue", "position").alias("revenue"),
    )
    last = sessions.select("user_id", F.col("position").alias("journey_length"), F.col("to_channel").alias("from_channel"))
    final = with_journeys(timeline).join(last, ["user_id", "journey_length"]).select(
        "from_channel",
        F.lit(None).cast("string").alias("to_channel"),
        F.lit(1).cast("long").alias("steps"),
        F.lit(1).cast("long").alias("conversions"),
        "revenue",
    )
    both = per_user.drop("user_id").unionByName(final)
    return both.groupBy(*pair).agg(*[F.sum(c).alias(c) for c in ("steps", "conversions", "revenue")])


def approx_journey_length_quantiles(timeline: journeys.Timeline, accuracy: int = 10000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of journey length per conversion date."""
    q = F.percentile_approx("journey_length", [0.5, 0.9, 0.99], accuracy)
    agg = with_journeys(timeline).groupBy("conv_date").agg(F.count(F.lit(1)).alias("conversions"), q.alias("_q"))
    return agg.select(
        to_date("conv_date").alias("date"),
        "conversions",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def approx_distinct_users(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Sessions and an approximate count of distinct users per channel and day (HyperLogLog++)."""
    return (
        once(sessions, ["session_id"])
        .groupBy("channel_name", "event_date")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.approx_count_distinct("user_id", rsd).cast("double").alias("users"),
        )
        .select("channel_name", to_date("event_date").alias("date"), "sessions", "users")
    )
