"""Credit of journeys that were sent to the scorer in parts.

A journey may have been cut more than once, each time into another number of parts. A
cut counts once every one of its parts has a usable reply. The scorer credits each part
like a whole journey, so a part's credit is scaled by its share of the journey's sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpath.operators import scorer
from creditpath.operators.credit import PHASES

CUT = ["conversion_id", "parts"]
CREDITS = [*PHASES, "ihc"]


def latest_parts(replies: DataFrame) -> DataFrame:
    """The latest usable reply to each part: its ``elements``, each once, and how many there are (``_n``)."""
    usable = scorer.with_reply(replies).where(scorer.is_usable() & F.col("part_no").between(1, F.col("parts")))
    latest = F.max_by(F.struct("_reply"), F.struct("received_at", "response_id"))
    elements = F.array_distinct(F.coalesce(F.col("_best._reply.value"), F.array()))
    parts = usable.groupBy(*CUT, "part_no").agg(latest.alias("_best")).select(*CUT, "part_no", elements.alias("elements"))
    return parts.withColumn("_n", F.size("elements"))


def complete_cuts(parts: DataFrame) -> DataFrame:
    """Per conversion the complete cut with most parts, with the sessions (``_all``) in it."""
    cuts = parts.groupBy(*CUT).agg(F.count(F.lit(1)).alias("_answered"), F.sum("_n").alias("_all"))
    whole = cuts.where(F.col("_answered") == F.col("parts"))
    return whole.groupBy("conversion_id").agg(F.max("parts").alias("parts"), F.max_by("_all", "parts").alias("_all"))


def combined_credit(parts: DataFrame) -> DataFrame:
    """One credit row per conversion and session from the parts of its complete cut.

    ``parts`` is the result of :func:`latest_parts`. A session in several parts gets the
    sum; a credit that is null in all of them stays null.
    """
    chosen = parts.join(complete_cuts(parts), CUT)
    rows = chosen.select(*CUT, (F.col("_n") / F.col("_all")).alias("_share"), F.explode("elements").alias("_e"))
    sums = [F.sum(F.col(f"_e.{c}") * F.col("_share")).alias(c) for c in CREDITS]
    per_session = rows.groupBy("conversion_id", F.col("_e.session_id").alias("session_id"), "parts").agg(*sums)
    return per_session.select("conversion_id", "session_id", *CREDITS, "parts")


def missing_parts(replies: DataFrame, parts: DataFrame) -> DataFrame:
    """Parts without a usable reply; ``needed`` unless another cut of the conversion is complete."""
    sent = replies.where(F.col("parts") >= 1).select(*CUT).distinct()
    expected = sent.withColumn("part_no", F.explode(F.sequence(F.lit(1), F.col("parts"))))
    missing = expected.join(parts, [*CUT, "part_no"], "left_anti")
    answered = complete_cuts(parts).select("conversion_id", F.lit(False).alias("_needed"))
    needed = F.coalesce("_needed", F.lit(True)).alias("needed")
    return missing.join(answered, "conversion_id", "left").select(*CUT, "part_no", needed)
