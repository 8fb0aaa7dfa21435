"""Work that grows with journey rows or reports is done once, on few columns, or not at all."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from creditpath.operators import journeys, training
from creditpath.plans import jobs
from creditpath.sources.tables import load_inputs


def test_weights_are_learned_without_journey_rows(spark, small, monkeypatch):
    t = load_inputs(spark, small)
    tl = journeys.build_timeline(journeys.timed_sessions(t.sessions), journeys.timed_conversions(t.conversions))
    opens, closes = F.col("position") == 1, F.col("position") == F.col("journey_length")
    roles = {"initializer": opens, "holder": ~opens & ~closes, "closer": closes}
    counts = [F.count(F.lit(1)).alias("journey_rows")]
    for phase, flag in training.PHASE_FLAGS.items():
        counts.append(F.count_if(F.col(flag) > 0).alias(f"_flagged_{phase}"))
        counts.append(F.count_if((F.col(flag) > 0) & roles[phase]).alias(f"_in_role_{phase}"))
    expected = journeys.journey_pairs(tl).groupBy("channel_label").agg(*counts)
    found = training.role_counts(tl).select(expected.columns)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))

    monkeypatch.setattr(journeys, "journey_pairs", None)
    assert jobs.train_ihc_weights(spark, small).count() == expected.count()
