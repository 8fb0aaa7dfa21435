"""Learning per-channel initializer, holder and closer weights from journeys.

Each phase has a role in a journey: the initializer opens it (first session),
the closer ends it (last session, the one flagged as conversion) and the holder
keeps it going (every session in between; a one-session journey has none). A
channel's weight for a phase is its lift in that role: how often its sessions
with the phase's engagement flag sit in the role, against how often they would
if the role were filled in proportion to the flagged sessions overall.

    weight(c, p) = (observed(c, p) + prior) / (expected(c, p) + prior)
    expected(c, p) = flagged(c, p) * role_total(p) / flagged_total(p)

``prior`` pulls channels with little data towards 1, the neutral weight. No journey rows
are made for the counts: a session is in the journeys of all its user's later
conversions, so they follow from sums per user and channel and from each
conversion's last session.
The totals over all channels are read from the small result as six numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpath.operators import journeys, skew

DEFAULT_PRIOR = 10.0
# Engagement flag of each phase and the journey role in which it earns credit.
PHASE_FLAGS = {
    "initializer": "impression_interaction",
    "holder": "holder_engagement",
    "closer": "closer_engagement",
}


def role_counts(timeline: journeys.Timeline) -> DataFrame:
    """Per channel: its journey rows, those flagged for each phase, and the flagged ones in the phase's role.

    A user's journeys are the starts of one session list, so a session has as many journey
    rows as conversions after it: all of the user's less those before it.
    """
    flagged = {phase: F.col(flag) > 0 for phase, flag in PHASE_FLAGS.items()}
    cases = {"journey_rows": F.lit(True)} | {f"_flagged_{p}": is_flagged for p, is_flagged in flagged.items()}
    cases["_in_role_initializer"] = flagged["initializer"] & (F.col("position") == 1)
    cases["_in_role_holder"] = flagged["holder"] & (F.col("position") > 1)
    sums = []
    for name, case in cases.items():
        sums += [F.count_if(case).alias(f"{name}_n"), F.sum(F.when(case, F.col("_orders")).otherwise(0)).alias(f"{name}_before")]
    per_user = timeline.sessions.groupBy("user_id", "channel_name").agg(*sums).join(timeline.users, "user_id")
    held = per_user.select("channel_name", *[(F.col(f"{n}_n") * F.col("_all_orders") - F.col(f"{n}_before")).alias(n) for n in cases])

    # The last session of a journey closes it, and so does not keep it going.
    last = timeline.sessions.select("user_id", F.col("position").alias("journey_length"), "channel_name", *PHASE_FLAGS.values())
    closing = timeline.conversions.select("user_id", "journey_length").join(last, ["user_id", "journey_length"]).select(
        "channel_name",
        F.when(flagged["closer"], 1).otherwise(0).alias("_in_role_closer"),
        F.when(flagged["holder"] & (F.col("journey_length") > 1), -1).otherwise(0).alias("_in_role_holder"),
    )
    both = held.unionByName(closing, allowMissingColumns=True)
    totals = both.groupBy(F.col("channel_name").alias("channel_label")).agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in [*cases, "_in_role_closer"]])
    return totals.where("journey_rows > 0")


def learn_weights(counts: DataFrame, prior: float = DEFAULT_PRIOR) -> DataFrame:
    """Per channel label: journey_rows and the learned weight of each phase, from :func:`role_counts`."""
    # One row per channel, kept so that the journeys are read once.
    per_channel = skew.cut_lineage(counts)
    # The six totals over all channels are one aggregated row, read as plain numbers.
    totals = per_channel.agg(
        *[F.sum(f"_flagged_{p}").alias(f"flagged_{p}") for p in PHASE_FLAGS],
        *[F.sum(f"_in_role_{p}").alias(f"in_role_{p}") for p in PHASE_FLAGS],
    ).first()
    joined = per_channel
    weights = {}
    for p in PHASE_FLAGS:
        flagged_total = totals[f"flagged_{p}"] or 0
        in_role_total = totals[f"in_role_{p}"] or 0
        share = in_role_total / flagged_total if flagged_total else 0.0
        expected = F.col(f"_flagged_{p}") * F.lit(float(share))
        weights[f"{p}_weight"] = (F.col(f"_in_role_{p}") + F.lit(prior)) / (expected + F.lit(prior))
    return joined.select(
        F.col("channel_label").alias("channel"),
        F.col("journey_rows").cast("long").alias("journey_rows"),
        *[w.alias(name) for name, w in weights.items()],
    )
