"""Channel-day report: cost, credit and credited revenue per channel and session date.

The report is built from two small aggregates rather than from one wide join:

* spend: sessions (once each) left-joined to their cost row on session_id, both
  sides already hash partitioned by that key, then summed per channel and day;
* credit: each session's credit over all journeys that hold it, summed per
  channel and day. It comes from sums along the users' timelines, so journey rows
  are never made for a report.

The as-coded report multiplies spend and credit through a user-level join. It is
computed with eager aggregation: per session the credit rows are counted, per
(user, channel, day) the session terms are summed, and only then is each user's
conversion count and revenue applied, so the hot placeholder user contributes a
handful of rows to that join instead of all of its sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpath.functions.clock import to_date
from creditpath.functions.ratios import cost_per_order, return_on_ad_spend, valid_amount
from creditpath.sources.tables import once

REPORT_KEY = ["channel_name", "event_date"]


def sessions_with_cost(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Every session once with its cost (null when missing, null or NaN)."""
    s = once(sessions, ["session_id"])
    c = once(costs, ["session_id"]).select("session_id", valid_amount("cost").alias("cost"))
    return s.join(c, "session_id", "left")


def spend_by_channel_day(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """channel_name, event_date, cost and sessions for every channel-day with a session."""
    return sessions_with_cost(sessions, costs).groupBy(*REPORT_KEY).agg(
        F.sum("cost").alias("cost"), F.count(F.lit(1)).alias("sessions")
    )


def spend_by_channel(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """channel_name and cost over the whole period, for every channel with a session."""
    total = F.coalesce(F.sum("cost").cast("double"), F.lit(0.0))
    return sessions_with_cost(sessions, costs).groupBy("channel_name").agg(total.alias("cost"))


def credit_by_channel_day(credit_rows: DataFrame, ihc: str = "ihc", revenue: str = "revenue") -> DataFrame:
    """Sum of credit and credit times revenue per session channel and day.

    ``credit_rows`` has channel_name, event_date, a credit column and the revenue
    of the credit's own conversion.
    """
    credit = F.col(ihc)
    return sum_by_channel_day(credit_rows.select(*REPORT_KEY, credit.alias("ihc"), (credit * F.col(revenue)).alias("ihc_revenue")))


def sum_by_channel_day(credited: DataFrame) -> DataFrame:
    return credited.groupBy(*REPORT_KEY).agg(F.sum("ihc").alias("ihc"), F.sum("ihc_revenue").alias("ihc_revenue"))


def combine(spend: DataFrame, credit: DataFrame) -> DataFrame:
    """Report rows: one per channel-day of spend, with credit where any; sums over nothing are 0."""
    joined = spend.join(credit, REPORT_KEY, "left")
    sums = [c for c in joined.columns if c not in REPORT_KEY]
    return joined.select(
        "channel_name",
        to_date("event_date").alias("date"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in sums],
    )


def channel_report(sessions: DataFrame, costs: DataFrame, credit_rows: DataFrame) -> DataFrame:
    """Corrected report: each session's cost once; credit meets only its own conversion's revenue."""
    return combine(spend_by_channel_day(sessions, costs).drop("sessions"), credit_by_channel_day(credit_rows))


def session_report(sessions: DataFrame, costs: DataFrame, credited: DataFrame, spend: DataFrame | None = None) -> DataFrame:
    """Corrected report from ``ihc`` and ``ihc_revenue`` already summed per session.

    Several reports of the same sessions can share their ``spend`` (see :func:`spend_by_channel_day`).
    """
    spend = spend_by_channel_day(sessions, costs) if spend is None else spend
    return combine(spend.drop("sessions"), sum_by_channel_day(credited))


def channel_report_as_coded(
    sessions: DataFrame, costs: DataFrame, attribution: DataFrame, conversions: DataFrame
) -> DataFrame:
    """As-coded report of attribution rows (session_id, ihc), one per journey row."""
    credited = attribution.groupBy("session_id").agg(F.count(F.lit(1)).alias("journeys"), F.sum("ihc").alias("ihc"))
    return session_report_as_coded(sessions, costs, credited, conversions)


def session_report_as_coded(
    sessions: DataFrame, costs: DataFrame, credited: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Report as the original job computes it.

    For a session with cost x, n credit rows whose non-null ihc sum to A, and a
    user with m conversions of total revenue R, the session adds
    x * max(n, 1) * max(m, 1) to cost, A * max(m, 1) to ihc and A * R to ihc_revenue.
    ``credited`` has n as journeys and A as ihc, one row per session with credit rows.
    """
    per_session = credited.select("session_id", F.col("journeys").alias("_n"), F.col("ihc").alias("_a"))
    s = sessions_with_cost(sessions, costs).join(per_session, "session_id", "left")
    by_user = s.groupBy("user_id", *REPORT_KEY).agg(
        F.sum(F.col("cost") * F.greatest(F.coalesce(F.col("_n"), F.lit(0)), F.lit(1))).alias("_cost"),
        F.sum("_a").alias("_a"),
    )
    users = once(conversions, ["conv_id"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_m"), F.sum("revenue").alias("_r")
    )
    scaled = by_user.join(users, "user_id", "left").select(
        *REPORT_KEY,
        (F.col("_cost") * F.greatest(F.coalesce(F.col("_m"), F.lit(0)), F.lit(1))).alias("_cost"),
        (F.col("_a") * F.greatest(F.coalesce(F.col("_m"), F.lit(0)), F.lit(1))).alias("_ihc"),
        (F.col("_a") * F.coalesce(F.col("_r"), F.lit(0.0))).alias("_rev"),
    )
    summed = scaled.groupBy(*REPORT_KEY).agg(
        F.sum("_cost").alias("cost"), F.sum("_ihc").alias("ihc"), F.sum("_rev").alias("ihc_revenue")
    )
    return summed.select(
        "channel_name",
        to_date("event_date").alias("date"),
        F.coalesce(F.col("cost").cast("double"), F.lit(0.0)).alias("cost"),
        F.coalesce(F.col("ihc").cast("double"), F.lit(0.0)).alias("ihc"),
        F.coalesce(F.col("ihc_revenue").cast("double"), F.lit(0.0)).alias("ihc_revenue"),
    )


def with_ratios(report: DataFrame) -> DataFrame:
    """Add CPO = cost / ihc and ROAS = ihc_revenue / cost, with +-Infinity over 0."""
    return report.withColumns({"CPO": cost_per_order(), "ROAS": return_on_ad_spend()})


def period_totals(report: DataFrame) -> DataFrame:
    """Per channel over all its dates: first and last date, summed columns and their ratios."""
    totals = report.groupBy("channel_name").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("cost").alias("cost"),
        F.sum("ihc").alias("ihc"),
        F.sum("ihc_revenue").alias("ihc_revenue"),
    )
    return with_ratios(totals)
