"""Attribution appended conversion by conversion."""

from __future__ import annotations

import tempfile

from creditpath import schemas
from creditpath.plans import incremental


def _inputs(spark, weight: float):
    sessions = spark.createDataFrame([("s1", "u", "2024-05-01", "10:00:00", "A", 1, 1, 1)], schemas.SESSION_SOURCES)
    weights = spark.createDataFrame([("A", weight, weight, weight)], schemas.CHANNEL_WEIGHTS)
    return sessions, weights


def _orders(spark, *names: str):
    return spark.createDataFrame([(name, "u", "2024-05-02", "10:00:00", 5.0) for name in names], schemas.CONVERSIONS)


def test_a_table_started_anew_has_no_old_credit(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    for weight in (0.3, 0.9):
        spark.createDataFrame([], schemas.ATTRIBUTION).write.mode("overwrite").parquet(path)
        sessions, weights = _inputs(spark, weight)
        rows = incremental.append_new_conversions(spark, sessions, _orders(spark, "c1"), weights, path).collect()
        assert [(r.conv_id, round(r.ihc, 6)) for r in rows] == [("c1", weight)]


def test_a_stopped_append_is_finished_once(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    sessions, weights = _inputs(spark, 0.5)
    # The rows of c1 were written aside, but the append never began.
    spark.createDataFrame([("c1", "s1", 0.5)], schemas.ATTRIBUTION).write.parquet(f"{path}_pending")
    for _ in range(2):
        rows = incremental.append_new_conversions(spark, sessions, _orders(spark, "c1", "c2"), weights, path).collect()
        assert sorted(r.conv_id for r in rows) == ["c1", "c2"]
