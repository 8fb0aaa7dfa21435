"""Scorer requests that never exceed a size in bytes.

A request's text is a fixed frame around its journey rows, so its size is a sum. Short
journeys are packed together: journeys of at most half the room are laid end to end, and
those that start in the same half-room stretch share a request. They fit, since the last
of them reaches at most another half beyond it, and every request but the last is half
full on average. Longer journeys get a request of their own.

Journeys too large for one request are cut into runs of sessions, each as long as fits.
That is done separately per stretch of eight requests' size, so no task follows a whole
long journey. Where two stretches meet, the last run of one and the first of the next
are joined if they fit; every stretch holds several runs, so no run is joined twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditpath.operators import scorer, skew
from creditpath.operators.redistribution import Rule

REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("request", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("journeys", T.IntegerType()),
        T.StructField("conversion_id", T.StringType()),
        T.StructField("part_no", T.IntegerType()),
        T.StructField("parts", T.IntegerType()),
    ]
)

REQUESTS_PER_STRETCH = 8
# Shuffles get more partitions with more text, so that a task sorts about this much of it.
BYTES_PER_TASK = 64_000_000
KEEP_NULLS = {"ignoreNullFields": "false"}
JOURNEY_KEY = ["conversion_id"]


@dataclass(frozen=True)
class Requests:
    """``requests`` to send, and ``set_aside``: sessions too large for any request."""

    requests: DataFrame
    set_aside: DataFrame


def _frame(rules: list[Rule]) -> tuple[Column, Column]:
    """The text before and after a request's journey rows."""
    after = F.concat(F.lit('],"redistribution_parameter":'), F.to_json(scorer.rules_parameter(rules), KEEP_NULLS), F.lit("}"))
    return F.lit('{"customer_journeys":['), after


def _cut(rows: DataFrame, room: int, rows_per_chunk: int, tasks: int) -> DataFrame:
    """Rows of too large journeys with the ``part_no`` they go to and the number of ``parts``."""
    chunked = rows.withColumn(skew.CHUNK, F.floor(F.col("position") / rows_per_chunk)).repartition(tasks, *JOURNEY_KEY, skew.CHUNK)
    placed = skew.running_sums(chunked, JOURNEY_KEY, [F.col("position")], {"_end": F.col("_size")})
    placed = placed.withColumn("_stretch", F.floor((F.col("_end") - F.col("_size")) / (room * REQUESTS_PER_STRETCH)))
    placed = placed.repartition(tasks, *JOURNEY_KEY, "_stretch")

    def extend(runs: Column, row: Column) -> Column:
        last = F.try_element_at(runs, F.lit(-1))
        alone = F.struct(row["position"].alias("first"), row["_size"].alias("size"))
        longer = F.struct(last["first"].alias("first"), (last["size"] + row["_size"]).alias("size"))
        fits = F.coalesce(last["size"] + row["_size"] <= room, F.lit(False))
        return F.when(fits, F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(longer))).otherwise(F.concat(runs, F.array(alone)))

    in_order = F.array_sort(F.collect_list(F.struct("position", "_size")))
    no_runs = F.array().cast("array<struct<first:bigint,size:bigint>>")
    stretches = placed.groupBy(*JOURNEY_KEY, "_stretch").agg(F.aggregate(in_order, no_runs, extend).alias("_runs"))
    runs = stretches.select(*JOURNEY_KEY, "_stretch", F.explode("_runs").alias("_run")).select(*JOURNEY_KEY, "_stretch", "_run.*")

    # One small row for each run, not for each session.
    along = Window.partitionBy(*JOURNEY_KEY).orderBy("first")
    starts_stretch = F.lag("_stretch").over(along) != F.col("_stretch")
    joins_previous = F.coalesce(starts_stretch & (F.lag("size").over(along) + F.col("size") <= room), F.lit(False))
    runs = runs.withColumns({"_new": (~joins_previous).cast("int"), "_next": F.lead("first").over(along)})
    runs = runs.withColumn("part_no", F.sum("_new").over(along).cast("int"))
    parts = runs.groupBy(*JOURNEY_KEY).agg(F.max("part_no").alias("parts"))
    runs = runs.join(parts, JOURNEY_KEY).select(*JOURNEY_KEY, "_stretch", "first", "_next", "part_no", "parts")
    in_run = (F.col("position") >= F.col("first")) & (F.col("_next").isNull() | (F.col("position") < F.col("_next")))
    return placed.join(runs, [*JOURNEY_KEY, "_stretch"]).where(in_run)


def requests_within(
    pairs: DataFrame, rules: list[Rule], max_bytes: int, rows_per_chunk: int = skew.DEFAULT_ROWS_PER_CHUNK
) -> Requests:
    """Corrected journey rows as scorer requests of at most ``max_bytes`` bytes of UTF-8.

    Whole journeys have null ``conversion_id``, ``part_no`` and ``parts``. The same
    journeys always give the same requests.
    """
    before, after = _frame(rules)
    frame = pairs.sparkSession.range(1).select(F.octet_length(F.concat(before, after))).first()[0]
    room = max_bytes - frame + 1  # every row but the first has a comma before it
    if room < 2:
        raise ValueError(f"max_bytes must be over {frame}, the size of a request without sessions")
    record = F.to_json(scorer.journey_record(), KEEP_NULLS)
    rows = pairs.select("conversion_id", "session_id", F.col("position").cast("long").alias("position"), record.alias("_record"))
    # Kept once: as large as the requests themselves, and read for sizes, cuts and texts.
    rows = skew.cut_lineage(rows.withColumn("_size", F.octet_length("_record").cast("long") + 1))
    sendable = rows.where(F.col("_size") <= room)

    journeys = sendable.groupBy(*JOURNEY_KEY).agg(F.sum("_size").alias("_total"))
    n, text = journeys.agg(F.count(F.lit(1)), F.coalesce(F.sum("_total"), F.lit(0))).first()
    tasks = max(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-text // BYTES_PER_TASK))
    too_large = journeys.where(F.col("_total") > room).select(*JOURNEY_KEY)
    cut = skew.cut_lineage(_cut(sendable.join(too_large, JOURNEY_KEY, "left_semi"), room, rows_per_chunk, tasks))
    journeys = journeys.join(cut.select(*JOURNEY_KEY, "parts").distinct(), JOURNEY_KEY, "left")

    # Requests are numbered along all journeys; three kinds of them take turns in the ids.
    half = room // 2
    small, whole = F.col("_total") <= half, F.col("_total") <= room
    chunks = -(-n // rows_per_chunk) or 1
    spread = journeys.withColumn(skew.CHUNK, F.pmod(F.xxhash64(*JOURNEY_KEY), F.lit(chunks)))
    counts = {"_laid": F.when(small, F.col("_total")), "_alone": F.when(~small & whole, F.lit(1)), "_parts": F.col("parts")}
    numbered = skew.running_sums(spread, [], [F.col(c) for c in JOURNEY_KEY], counts)
    shared = F.floor((F.col("_laid") - F.col("_total")) / half) * 3
    first_id = F.when(small, shared).when(whole, F.col("_alone") * 3 + 1).otherwise((F.col("_parts") - F.col("parts")) * 3 + 2)
    numbered = numbered.select(*JOURNEY_KEY, first_id.cast("long").alias("_first_id"))

    columns = ["conversion_id", "position", "_record", "part_no", "parts"]
    uncut = sendable.join(too_large, JOURNEY_KEY, "left_anti").withColumns({c: F.lit(None).cast("int") for c in ("part_no", "parts")})
    placed = uncut.select(*columns).unionByName(cut.select(*columns)).join(numbered, JOURNEY_KEY)
    request_id = F.col("_first_id") + 3 * F.coalesce(F.col("part_no") - 1, F.lit(0))
    in_order = F.array_sort(F.collect_list(F.struct("conversion_id", "position", "_record")))
    placed = placed.withColumn("request_id", request_id).repartition(tasks, "request_id")
    requests = placed.groupBy("request_id", "part_no", "parts").agg(in_order.alias("_rows"))
    text = F.concat(before, F.array_join(F.transform("_rows", lambda r: r["_record"]), ","), after)
    ids = F.array_distinct(F.transform("_rows", lambda r: r["conversion_id"]))
    requests = requests.select("request_id", text.alias("request"), ids.alias("_ids"), "part_no", "parts").select(
        "request_id",
        "request",
        F.octet_length("request").cast("long").alias("bytes"),
        F.size("_ids").alias("journeys"),
        F.when(F.col("part_no").isNotNull(), F.col("_ids")[0]).alias("conversion_id"),
        "part_no",
        "parts",
    )
    return Requests(requests, rows.where(F.col("_size") > room).select("conversion_id", "session_id", F.col("_record").alias("record")))
