"""Catalog table creation and the key-range predicates of parallel database extracts."""

from __future__ import annotations

import tempfile

from creditpath import schemas
from creditpath.sources import catalog, jdbc


def test_create_tables_is_idempotent(spark):
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tables"
    database = "creditpath_catalog_check"
    assert catalog.create_tables(spark, location, database) == list(catalog.TABLES)
    catalog.create_tables(spark, location, database)
    got = spark.table(f"{database}.session_sources").schema
    assert [f.name for f in got.fields] == [f.name for f in schemas.SESSION_SOURCES.fields]
    assert spark.table(f"{database}.channel_reporting").count() == 0


def test_key_range_predicates_cover_every_key_once(spark):
    keys = ["0000000000", "0000012345", "a'b", "zz", None, "0000012344", "m"]
    df = spark.createDataFrame([(k,) for k in keys], "user_id string")
    clauses = jdbc.key_range_predicates("user_id", ["0000012345", "m"])
    seen = []
    for clause in clauses:
        seen += [r["user_id"] for r in df.where(clause).collect()]
    assert sorted(seen, key=lambda v: (v is None, v or "")) == sorted(keys, key=lambda v: (v is None, v or ""))
