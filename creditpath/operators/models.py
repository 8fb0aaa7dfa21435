"""Attribution models that divide every order among the channels of its journey.

``first`` and ``last`` give the whole order to the earliest or latest session, ``even``
equal parts to all, ``ihc`` the normalised credit of the channel weights. ``markov``
credits a channel by the orders that would be lost without it: people are taken to move
from channel to channel with the observed probabilities, and every step into the removed
channel ends their path without an order.

No model needs journey rows. What a session earns over all its journeys comes from sums
along its user's timeline, and the first and last sessions are the first and last steps
of :func:`creditpath.operators.summaries.channel_transitions`.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditpath.functions.ratios import cost_per_order, return_on_ad_spend
from creditpath.operators import attribution as attr
from creditpath.operators import credit, journeys, skew, summaries

MODELS = ["first", "last", "even", "ihc", "markov"]

# The transition matrix is solved on the driver: 4,000 labels make 128 MB of numbers.
MAX_LABELS = 4_000

REMOVAL_SCHEMA = "channel_name string, removal_effect double, conversions double, revenue double"


def journey_steps(timeline: journeys.Timeline, rows_per_chunk: int = skew.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Steps from channel to channel in all journeys of a timeline, its start and orders included."""
    sessions = timeline.sessions.select("session_id", "user_id", "_secs")
    conversions = timeline.conversions.select("user_id", "conv_id", F.col("_conv_secs").alias("_secs"), "revenue")
    values = {"journeys": F.lit(1), "revenue_after": F.col("revenue")}
    held = journeys.with_conversion_sums(sessions, conversions, values, rows_per_chunk=rows_per_chunk).where("journeys > 0")
    return summaries.channel_transitions(timeline, held.select("session_id", "journeys", F.col("revenue_after").alias("revenue")))


def visitor_steps(
    sessions: DataFrame, timeline: journeys.Timeline, rows_per_chunk: int = skew.DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """Steps of users without any journey, over all their timed sessions, up to their leaving.

    Leaving is put on the timeline like an order after the last session, so that heavy
    users are ranked in chunks here too.
    """
    buyers = summaries.with_journeys(timeline).select("user_id").distinct()
    visits = sessions.select("session_id", "user_id", "_secs", "channel_name").join(buyers, "user_id", "left_anti")
    # Kept once: most users never order, and ranking them reads their visits several times.
    visits = skew.cut_lineage(visits)
    leaving = visits.groupBy("user_id").agg((F.max("_secs") + 1).alias("_secs"))
    leaving = leaving.select("user_id", F.col("user_id").alias("conv_id"), "_secs", F.lit(0.0).alias("revenue"))
    paths = journeys.build_timeline(visits, leaving, rows_per_chunk=rows_per_chunk)
    held = paths.sessions.select("session_id", F.lit(1).cast("long").alias("journeys"), F.lit(0.0).alias("revenue"))
    return summaries.channel_transitions(paths, held)


def removal_effects(ordering: DataFrame, leaving: DataFrame) -> DataFrame:
    """Per channel its removal effect and its share of all orders and their revenue.

    ``ordering`` holds the steps of paths that end in an order, ``leaving`` those of the
    others; both are small tables of label pairs. A walk is lost to a removed channel
    exactly if it would visit it and later order, so one inverse of the transition matrix
    serves all channels. Without any order there are no rows.
    """
    spark = ordering.sparkSession
    both = ordering.withColumn("_orders", F.lit(True)).unionByName(leaving.withColumn("_orders", F.lit(False)))
    steps = skew.cut_lineage(both.select("from_channel", "to_channel", "_orders", "steps", "conversions", "revenue"))
    names = steps.where("to_channel is not null").select("to_channel").distinct().orderBy("to_channel").limit(MAX_LABELS + 1)
    labels = [r["to_channel"] for r in names.collect()]
    if len(labels) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} channel labels: clean the labels first")
    place = {label: i for i, label in enumerate(labels, 1)}
    place[None] = 0  # the start
    moves = np.zeros((len(labels) + 1, len(labels) + 1))
    order, leave = np.zeros(len(labels) + 1), np.zeros(len(labels) + 1)
    orders, revenue = 0, 0.0
    for r in steps.toLocalIterator():
        at = place[r["from_channel"]]
        if r["to_channel"] is not None:
            moves[at, place[r["to_channel"]]] += r["steps"]
        elif r["_orders"]:
            order[at] += r["steps"]
            orders, revenue = orders + r["conversions"], revenue + (r["revenue"] or 0.0)
        else:
            leave[at] += r["steps"]
    if orders == 0:
        return spark.createDataFrame([], REMOVAL_SCHEMA)
    out = moves.sum(axis=1) + order + leave
    visits = np.linalg.inv(np.eye(len(out)) - moves / out[:, None])  # expected visits from each label to each
    ends_in_order = visits @ (order / out)
    ever_visited = visits[0] / visits.diagonal()
    effect = (ever_visited * ends_in_order / ends_in_order[0])[1:]
    share = effect / effect.sum()
    rows = [(c, float(e), float(s * orders), float(s * revenue)) for c, e, s in zip(labels, effect, share)]
    return spark.createDataFrame(rows, REMOVAL_SCHEMA)


def divided_orders(timeline: journeys.Timeline, rows_per_chunk: int = skew.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Conversions and revenue per channel under the models ``even`` and ``ihc``.

    Needs a credited timeline. A session's part of an order is its own credit (or 1) over
    the order's total (or length), so its sum over journeys is a product.
    """
    one = summaries.with_journeys(timeline).withColumn("_one", F.lit(1.0))
    per_credit = credit.normalized("_one", f"{attr.CREDIT_TOTAL}_before", f"{attr.CREDIT_COUNT}_before")
    parts = {"even": F.col("_one") / F.col("journey_length"), "ihc": per_credit}
    c = one.select("user_id", "conv_id", F.col("_conv_secs").alias("_secs"), "revenue", *[p.alias(f"_{m}") for m, p in parts.items()])
    s = timeline.sessions.select("session_id", "user_id", "_secs", "channel_name", F.col("ihc").alias("_credit"))
    values: dict[str, Column] = {}
    for m in parts:
        values |= {f"_{m}_orders": F.col(f"_{m}"), f"_{m}_revenue": F.col(f"_{m}") * F.col("revenue")}
    held = journeys.with_conversion_sums(s, c, values, rows_per_chunk=rows_per_chunk)
    own = {"even": F.lit(1.0), "ihc": F.col("_credit")}
    earned = [
        F.struct(F.lit(m).alias("model"), (own[m] * F.col(f"_{m}_orders")).alias("conversions"), (own[m] * F.col(f"_{m}_revenue")).alias("revenue"))
        for m in parts
    ]
    return (
        held.select("channel_name", F.explode(F.array(*earned)).alias("_e"))
        .groupBy("_e.model", "channel_name")
        .agg(F.sum("_e.conversions").alias("conversions"), F.sum("_e.revenue").alias("revenue"))
    )


def compare_models(spend: DataFrame, steps: DataFrame, divided: DataFrame, markov: DataFrame) -> DataFrame:
    """Every channel of ``spend`` (channel_name, cost) under each model, with CPO and ROAS.

    ``steps`` are those of :func:`journey_steps`, ``divided`` the result of
    :func:`divided_orders` and ``markov`` that of :func:`removal_effects`.
    """
    columns = ["model", "channel_name", "conversions", "revenue"]
    first = steps.where("from_channel is null").select(F.lit("first").alias("model"), F.col("to_channel").alias("channel_name"), "conversions", "revenue")
    last = steps.where("to_channel is null").select(F.lit("last").alias("model"), F.col("from_channel").alias("channel_name"), "conversions", "revenue")
    earned = first.unionByName(last).unionByName(divided.select(*columns))
    earned = earned.unionByName(markov.withColumn("model", F.lit("markov")).select(*columns))
    every = spend.withColumn("model", F.explode(F.array(*[F.lit(m) for m in MODELS])))
    amounts = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("conversions", "revenue")]
    totals = every.join(earned, ["model", "channel_name"], "left").select("model", "channel_name", "cost", *amounts)
    return totals.withColumns({"CPO": cost_per_order("cost", "conversions"), "ROAS": return_on_ad_spend("revenue", "cost")})
