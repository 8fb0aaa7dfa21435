"""Incremental maintenance of the stored outputs.

* New conversions only: score the conversions whose conv_id is not yet in the
  stored attribution table and append their rows. New rows are first written to a
  folder of their own, which is emptied after the append; if the append stops part-way,
  the next run finds them there and adds those that are missing, by their full key.
* Report merge: recompute the corrected report and upsert it by channel and date,
  so that late sessions and conversions update past days.
* Landing: validate input tables, keep exact repeats once, quarantine faulty rows
  and publish the clean rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpath import schemas
from creditpath.operators import attribution as attr
from creditpath.operators import quality, skew
from creditpath.sources import store


def append_new_conversions(
    spark: SparkSession,
    sessions: DataFrame,
    conversions: DataFrame,
    weights: DataFrame,
    table_path: str,
    rows_per_chunk: int = skew.DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Append attribution rows of conversions absent from the stored table; return the table.

    Journeys depend only on the buyer's sessions, so scoring the new conversions
    alone gives the same rows as scoring everything.
    """
    pending = f"{table_path}_pending"
    key = schemas.key_of("attribution_customer_journey")
    if store.is_complete(spark, pending):
        stored = store.read_stored(spark, table_path, schemas.ATTRIBUTION)
        missing = spark.read.schema(schemas.ATTRIBUTION).parquet(pending).join(stored.select(*key), key, "left_anti")
        skew.cut_lineage(missing).select(*schemas.ATTRIBUTION.names).write.mode("append").parquet(table_path)
    stored = store.read_stored(spark, table_path, schemas.ATTRIBUTION)
    done = stored.select("conv_id").distinct()
    new = conversions.join(done, "conv_id", "left_anti")
    rows = attr.attribution(attr.credited_pairs(sessions, new, weights, rows_per_chunk))
    rows.write.mode("overwrite").parquet(pending)
    spark.read.schema(schemas.ATTRIBUTION).parquet(pending).write.mode("append").parquet(table_path)
    clear_pending(spark, table_path)
    return spark.read.schema(schemas.ATTRIBUTION).parquet(table_path)


def clear_pending(spark: SparkSession, table_path: str) -> None:
    """Forget rows that wait for an append to the table: it has them, or starts anew."""
    spark.createDataFrame([], schemas.ATTRIBUTION).write.mode("overwrite").parquet(f"{table_path}_pending")


def merge_report(spark: SparkSession, report: DataFrame, table_path: str) -> tuple[DataFrame, dict[str, int]]:
    """Upsert a channel report into the stored report by (channel_name, date)."""
    changes = store.merge_by_key(spark, report, table_path, schemas.key_of("channel_reporting"))
    return spark.read.schema(schemas.CHANNEL_REPORT).parquet(table_path), changes


def load_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Publish clean input tables and quarantine faulty rows with their reason.

    Returns one row per table and reason with the number of distinct quarantined rows.
    """
    parts = []
    for name, df in tables.items():
        classified = quality.classify_rows(name, df)
        path = f"{out_dir}/_classified/{name}"
        classified.write.mode("overwrite").parquet(path)
        saved = spark.read.parquet(path)
        quality.published(name, saved).write.mode("overwrite").parquet(f"{out_dir}/published/{name}")
        saved.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine/{name}")
        q = spark.read.parquet(f"{out_dir}/quarantine/{name}")
        parts.append(
            q.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "reason", "rows")
        )
    return reduce(DataFrame.unionByName, parts)
