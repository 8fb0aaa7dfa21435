"""Readers for the landed input tables, with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditpath import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns, in its order, cast to its types.

    Landed files may store amounts as 32-bit floats; the API works in doubles.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(base_dir: str, name: str) -> str:
    """Location of a table stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, delivery: str = "") -> DataFrame:
    """Read one input table from Parquet and conform it to its declared schema.

    ``delivery`` is what a later delivery of the table has behind its name, such as ``_2``.
    """
    schema = schemas.INPUTS[name][0]
    return conform(spark.read.parquet(table_path(base_dir, name + delivery)), schema)


def once(df: DataFrame, key: list[str]) -> DataFrame:
    """Keep one copy of rows repeated under a key whose repeats are exact copies.

    Deduplicating on the key (not on every column) leaves the result hash
    partitioned by that key, so a following join on it needs no new exchange.
    """
    return df.dropDuplicates(key)


@dataclass(frozen=True)
class Inputs:
    """The input tables of one landing folder, read lazily with declared schemas."""

    spark: SparkSession
    base_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def sessions(self) -> DataFrame:
        return self.table("session_sources")

    @property
    def costs(self) -> DataFrame:
        return self.table("session_costs")

    @property
    def conversions(self) -> DataFrame:
        return self.table("conversions")

    @property
    def weights(self) -> DataFrame:
        return self.table("channel_weights")

    @property
    def rules(self) -> DataFrame:
        return self.table("redistribution_rules")

    @property
    def rule_drafts(self) -> DataFrame:
        return self.table("rule_drafts")

    @property
    def responses(self) -> DataFrame:
        return self.table("scorer_responses")

    @property
    def part_responses(self) -> DataFrame:
        return self.table("scorer_part_responses")


def load_inputs(spark: SparkSession, base_dir: str) -> Inputs:
    return Inputs(spark, base_dir)
