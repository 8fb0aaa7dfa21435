"""Skew-safe building blocks: size-checked broadcasts, time chunks of hot keys, running
sums that never put a whole hot key into one task, and joins over a grid.

A single key (the placeholder visitor id, a heavy buyer) may hold a large share
of all rows. Windows partitioned by such a key would sort all of its rows in one
task, so instead:

* the rows of keys with more than ``rows_per_chunk`` of them are range partitioned by
  key and time; a partition is a chunk, and more rows make more chunks, not longer ones
  (ties stay together);
* running sums are computed per ``(key, chunk)`` window and then shifted by the
  total of the key's earlier chunks, taken from a small per-chunk aggregate.

A join makes as many rows of a key as its rows on one side times those on the other.
Keys with more than ``rows_per_chunk`` such pairs are dealt over the cells of a grid,
in which both sides are split.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditpath.session import checkpoint_dir

# A task sorts at most about this many rows of one key, and joins about as many pairs.
DEFAULT_ROWS_PER_CHUNK = 1_000_000
# Hot keys are cut into this many times more chunks than their row count needs.
OVERSPLIT = 4
# Largest row count of a lookup side that is broadcast to every executor.
MAX_BROADCAST_ROWS = 1_000_000

CHUNK = "_chunk"
CELL = ["_across", "_down"]


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """Broadcast hint for a lookup side whose row count is checked first.

    Returns the (possibly hinted) frame and its row count. Beyond ``max_rows`` the
    frame is returned unhinted and the planner picks a shuffle join.
    """
    n = df.count()
    return (F.broadcast(df) if n <= max_rows else df), n


def hot_table(df: DataFrame) -> tuple[DataFrame, int]:
    """Statistics of hot keys, computed once, as a join side; and how many there are, mostly none."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = kept.count()
    side = cut_lineage(kept) if n else df
    kept.unpersist()
    return (F.broadcast(side) if n <= MAX_BROADCAST_ROWS else side), n


def with_time_chunks(df: DataFrame, key: list[str], time: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> tuple[DataFrame, bool]:
    """Add ``_chunk``, which grows with ``time`` within a key, and tell whether any key has several.

    The counts are a partial-then-final aggregate, so a hot key is
    pre-aggregated in every task before the shuffle.
    """
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_chunk)
    hot, n = hot_table(counts)
    if n == 0:
        return df.withColumn(CHUNK, F.lit(0)), False
    chunks = math.ceil(hot.agg(F.sum("_n")).first()[0] * OVERSPLIT / rows_per_chunk)
    hot = hot.select(*key)
    # Kept once: choosing the ranges, filling them and every sum over the other keys read all rows.
    df = cut_lineage(df)
    ranges = df.join(hot, key, "left_semi").repartitionByRange(chunks, *key, time)
    # Kept once, so that every reader sees the same chunks.
    ranges = cut_lineage(ranges.withColumn(CHUNK, F.spark_partition_id()))
    return df.join(hot, key, "left_anti").withColumn(CHUNK, F.lit(0)).unionByName(ranges), True


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, computing it only once.

    A reliable checkpoint writes its partitions in a second job; persisting first
    lets that job read the computed rows instead of recomputing them. The
    checkpointed frame keeps ``df``'s partitioning, so joins on the same key need
    no new shuffle.
    """
    checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out


def running_sums(
    df: DataFrame,
    key: list[str],
    order: list[Column],
    values: dict[str, Column],
    chunked: bool = True,
    totals: bool = False,
    backwards: bool = False,
) -> DataFrame:
    """Inclusive running sums of ``values`` along ``order`` within ``key``, from its end if ``backwards``.

    Rows must carry ``_chunk`` (see :func:`with_time_chunks`): chunks of one key must
    follow the order. Each ``(key, chunk)`` is windowed on its own and shifted by
    the sum of the key's earlier chunks. With ``totals`` every row also gets
    ``<name>_total``, the sum over the whole key. Null values count as 0.
    """
    local_key = [*key, CHUNK] if chunked else list(key)
    order = [c.desc() for c in order] if backwards else order
    w = Window.partitionBy(*local_key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = {name: F.coalesce(v, F.lit(0)) for name, v in values.items()}
    local = df.select("*", *[F.sum(v).over(w).alias(f"_local_{n}") for n, v in filled.items()])
    if not chunked:
        out = local
        for n in filled:
            out = out.withColumnRenamed(f"_local_{n}", n)
        if totals:
            wk = Window.partitionBy(*key)
            out = out.select("*", *[F.sum(v).over(wk).alias(f"{n}_total") for n, v in filled.items()])
        return out
    per_chunk = df.groupBy(*local_key).agg(*[F.sum(v).alias(f"_chunk_{n}") for n, v in filled.items()])
    before = Window.partitionBy(*key).orderBy(F.col(CHUNK).desc() if backwards else F.col(CHUNK)).rowsBetween(Window.unboundedPreceding, -1)
    offsets_cols = [F.coalesce(F.sum(f"_chunk_{n}").over(before), F.lit(0)).alias(f"_offset_{n}") for n in filled]
    if totals:
        whole = Window.partitionBy(*key)
        offsets_cols += [F.sum(f"_chunk_{n}").over(whole).alias(f"{n}_total") for n in filled]
    offsets = per_chunk.select(*local_key, *offsets_cols)
    out = local.join(offsets, local_key, "inner")
    out = out.select(
        *[c for c in local.columns if not c.startswith("_local_")],
        *[(F.col(f"_local_{n}") + F.col(f"_offset_{n}")).alias(n) for n in filled],
        *([F.col(f"{n}_total") for n in filled] if totals else []),
    )
    return out


def cell_side(rows_per_chunk: int) -> int:
    """Rows of either side in one cell, so that a cell has at most ``rows_per_chunk`` pairs."""
    return max(1, math.isqrt(rows_per_chunk))


def grid_join(
    left: DataFrame,
    right: DataFrame,
    key: list[str],
    condition: Column | None = None,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Inner join in which no task makes all pairs of a hot key.

    A key with many pairs gets a grid. Each row of it goes to one column (left side) or
    one row (right side) of cells, by hash, and is copied along it; so every pair meets
    in exactly one cell. ``condition`` filters the joined rows. ``stats_from`` may name a
    cheaper frame whose key counts bound the left side's (such as the raw table before
    deduplication and joins).
    """
    wide = (left if stats_from is None else stats_from).groupBy(*key).agg(F.count(F.lit(1)).alias("_wide"))
    tall = right.groupBy(*key).agg(F.count(F.lit(1)).alias("_tall"))
    hot, n = hot_table(wide.join(tall, key).where(F.col("_wide") * F.col("_tall") > rows_per_chunk))
    if n == 0:
        joined = left.join(right, key, "inner")
    else:
        sizes = [F.coalesce(F.ceil(F.col(c) / cell_side(rows_per_chunk)), F.lit(1)) for c in ("_wide", "_tall")]

        def dealt(df: DataFrame, own: int) -> DataFrame:
            place = F.pmod(F.xxhash64(*df.columns), sizes[own])
            rows = df.join(hot, key, "left").withColumn(CELL[own], place)
            return rows.withColumn(CELL[1 - own], F.explode(F.sequence(F.lit(0).cast("long"), sizes[1 - own] - 1))).drop("_wide", "_tall")

        joined = dealt(left, 0).join(dealt(right, 1), [*key, *CELL], "inner").drop(*CELL)
    return joined.where(condition) if condition is not None else joined
