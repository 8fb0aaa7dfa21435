"""Per-channel credit: initializer, holder and closer credit and their mean, ihc.

A session's credit depends only on its own channel and engagement flags, never
on its place in the journey, so it is computed once per session (or journey
row) with a broadcast lookup of the small, fixed weights table. Labels match the
weights as exact text; a label without weights gets null credit and keeps its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpath.operators import skew

WEIGHT_COLUMNS = ["initializer_weight", "holder_weight", "closer_weight"]
PHASES = ["initializer", "holder", "closer"]
# Engagement flag that scales each phase's weight.
PHASE_FLAGS = {
    "initializer": "impression_interaction",
    "holder": "holder_engagement",
    "closer": "closer_engagement",
}


def weights_lookup(weights: DataFrame) -> DataFrame:
    """The weights as a join side, broadcast after its row count is checked."""
    side = weights.select(
        F.col("channel").alias("_weights_channel"),
        *[F.col(c).cast("double").alias(c) for c in WEIGHT_COLUMNS],
    )
    hinted, _ = skew.sized_broadcast(side)
    return hinted


def with_phase_credits(df: DataFrame, weights: DataFrame, label: str = "channel_label") -> DataFrame:
    """Add ``initializer``, ``holder`` and ``closer`` credit: engagement flag times weight.

    Flags are integers, so a 2 doubles the credit. Null when the label has no weights.
    """
    joined = df.join(weights_lookup(weights), F.col(label) == F.col("_weights_channel"), "left")
    credits = {
        phase: F.col(PHASE_FLAGS[phase]).cast("double") * F.col(f"{phase}_weight") for phase in PHASES
    }
    return joined.withColumns(credits).drop("_weights_channel", *WEIGHT_COLUMNS)


def ihc(initializer: str = "initializer", holder: str = "holder", closer: str = "closer"):
    """The credit score: mean of the three phase credits, null if any is null."""
    return (F.col(initializer) + F.col(holder) + F.col(closer)) / F.lit(3.0)


def with_ihc(df: DataFrame) -> DataFrame:
    return df.withColumn("ihc", ihc())


def normalized(ihc_col: str, total_col: str, nonnull_col: str):
    """Credit divided by its conversion's total; null when the total is 0 or all credit is null."""
    return F.when(
        (F.col(total_col) != 0) & (F.col(nonnull_col) > 0) & F.col(ihc_col).isNotNull(),
        F.col(ihc_col) / F.col(total_col),
    )
