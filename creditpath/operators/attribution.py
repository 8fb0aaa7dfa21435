"""Corrected attribution: credited sessions ranked on the timeline, paired with conversions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditpath.operators import credit, journeys, skew

CREDIT_TOTAL = "ihc_sum"
CREDIT_COUNT = "ihc_count"


def credited_sessions(sessions: DataFrame, weights: DataFrame) -> DataFrame:
    """Timed sessions with their phase credits and ihc."""
    timed = journeys.timed_sessions(sessions)
    return credit.with_ihc(credit.with_phase_credits(timed, weights, label="channel_name"))


def credited_timeline(
    sessions: DataFrame,
    conversions: DataFrame,
    weights: DataFrame,
    rows_per_chunk: int = skew.DEFAULT_ROWS_PER_CHUNK,
    running: dict[str, Column] | None = None,
    columns: list[str] | None = None,
) -> journeys.Timeline:
    """Timeline whose conversions also carry their journey's credit total and non-null count.

    The ranked sessions are stored; ``columns`` says which of theirs to keep, all by default.
    """
    values = {CREDIT_TOTAL: F.col("ihc"), CREDIT_COUNT: F.col("ihc").isNotNull().cast("int")}
    values.update(running or {})
    credited = credited_sessions(sessions, weights)
    return journeys.build_timeline(
        credited.select(*columns) if columns else credited,
        journeys.timed_conversions(conversions),
        values,
        rows_per_chunk,
    )


def credited_pairs(
    sessions: DataFrame,
    conversions: DataFrame,
    weights: DataFrame,
    rows_per_chunk: int = skew.DEFAULT_ROWS_PER_CHUNK,
    columns: list[str] | None = None,
) -> DataFrame:
    """Corrected journey rows with initializer, holder, closer, ihc, revenue and the
    journey's credit total ``ihc_sum_before`` and non-null count ``ihc_count_before``.

    For ``columns`` see :func:`credited_timeline`.
    """
    return journeys.journey_pairs(credited_timeline(sessions, conversions, weights, rows_per_chunk, columns=columns))


def credit_in_journeys(
    sessions: DataFrame,
    conversions: DataFrame,
    weights: DataFrame,
    later: bool = True,
    rows_per_chunk: int = skew.DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Per session in a journey: ``journeys`` that hold it, ``ihc`` and ``ihc_revenue`` over all of them.

    Credit depends on the session alone, so its sum over journeys is a product. Sessions and
    conversions carry their moment as ``_secs``; for ``later`` see
    :func:`creditpath.operators.journeys.with_conversion_sums`.
    """
    s = sessions.select("session_id", "user_id", "_secs", "channel_name", "event_date", *credit.PHASE_FLAGS.values())
    c = conversions.select("user_id", "conv_id", "_secs", "revenue")
    values = {"journeys": F.lit(1), "_revenue": F.col("revenue")}
    held = journeys.with_conversion_sums(s, c, values, later, rows_per_chunk).where("journeys > 0")
    scored = credit.with_ihc(credit.with_phase_credits(held, weights, label="channel_name"))
    return scored.select(
        "session_id",
        "channel_name",
        "event_date",
        "journeys",
        (F.col("ihc") * F.col("journeys")).alias("ihc"),
        (F.col("ihc") * F.col("_revenue")).alias("ihc_revenue"),
    )


def normalized_credit_in_journeys(
    sessions: DataFrame,
    conversions: DataFrame,
    weights: DataFrame,
    rows_per_chunk: int = skew.DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Like :func:`credit_in_journeys` with each conversion's credit rescaled to sum to 1.

    A session's rescaled credit is its own over the conversion's total, so its sum over
    journeys needs only the sum of ``1 / total`` (and ``revenue / total``) of later conversions.
    """
    columns = ["session_id", "user_id", "_secs", "channel_name", "event_date", "ihc"]
    tl = credited_timeline(sessions, conversions, weights, rows_per_chunk, columns=columns)
    one = tl.conversions.withColumn("_one", F.lit(1.0))
    share = credit.normalized("_one", f"{CREDIT_TOTAL}_before", f"{CREDIT_COUNT}_before")
    c = one.select("user_id", "conv_id", F.col("_conv_secs").alias("_secs"), "revenue", share.alias("_share"))
    s = tl.sessions.select("session_id", "user_id", "_secs", "channel_name", "event_date", F.col("ihc").alias("_credit"))
    values = {"_shares": F.col("_share"), "_revenue": F.col("_share") * F.col("revenue")}
    held = journeys.with_conversion_sums(s, c, values, rows_per_chunk=rows_per_chunk)
    return held.select(
        "session_id",
        "channel_name",
        "event_date",
        (F.col("_credit") * F.col("_shares")).alias("ihc"),
        (F.col("_credit") * F.col("_revenue")).alias("ihc_revenue"),
    )


def attribution(pairs: DataFrame) -> DataFrame:
    """conv_id, session_id, ihc of credited journey rows."""
    return pairs.select("conv_id", "session_id", "ihc")


def normalized_attribution(pairs: DataFrame) -> DataFrame:
    """Credit rescaled by the journey's total so that each conversion's credit sums to 1."""
    return pairs.select(
        "conv_id",
        "session_id",
        "ihc",
        credit.normalized("ihc", f"{CREDIT_TOTAL}_before", f"{CREDIT_COUNT}_before").alias("ihc_normalized"),
    )
