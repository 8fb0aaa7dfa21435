"""Catalog tables of the attribution data model, created if absent.

The five tables the data model declares (three inputs, two outputs) are made as
Parquet tables under one location. Spark does not enforce their keys, so the
key and NOT NULL checks run as jobs (``constraint_violations``) and the
replace helpers refuse to store a repeated key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditpath import schemas
from creditpath.sources import files, store

TABLES = {
    "conversions": schemas.CONVERSIONS,
    "session_costs": schemas.SESSION_COSTS,
    "session_sources": schemas.SESSION_SOURCES,
    "attribution_customer_journey": schemas.ATTRIBUTION,
    "channel_reporting": schemas.CHANNEL_REPORT,
}


def create_tables(spark: SparkSession, location: str, database: str | None = None) -> list[str]:
    """Create the five tables under ``location`` unless they exist; return their names.

    With ``database`` the tables go into that database, created if absent.
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    made = []
    for name, schema in TABLES.items():
        qualified = f"`{database}`.`{name}`" if database else f"`{name}`"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified} ({columns}) USING parquet LOCATION '{location.rstrip('/')}/{name}'"
        )
        made.append(name)
    return made


def load_csv_files(spark: SparkSession, paths: dict[str, str], location: str, database: str | None = None) -> dict[str, DataFrame]:
    """Create the tables where absent and append the rows of CSV files to them; return all five.

    ``paths`` maps table names to CSV files with a header. Of each key one row is stored,
    so loading the same files again adds nothing.
    """
    names = create_tables(spark, location, database)
    for name, path in paths.items():
        store.append_new_keys(files.read_csv(spark, path, TABLES[name]), f"{location.rstrip('/')}/{name}", schemas.key_of(name))
    qualified = {name: f"{database}.{name}" if database else name for name in names}
    for name in paths:
        spark.catalog.refreshTable(qualified[name])
    return {name: spark.table(where) for name, where in qualified.items()}
