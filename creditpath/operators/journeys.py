"""Customer journeys: each conversion paired with its buyer's sessions.

Corrected journeys hold every session of the buyer strictly before the
conversion (date and clock time combined), and flag the last one. As-coded
journeys reproduce the original job: sessions with a cost row whose clock time
is at or after the conversion's clock time, dates ignored.

The corrected build never windows a whole journey. Sessions and conversions of
a user are merged into one timeline ordered by (instant, kind, id), where a
conversion sorts before a session of the same instant. A running count along
that timeline gives each session its position among the user's sessions and
each conversion the number of sessions before it, its journey length. A
session belongs to a conversion's journey exactly when its position is at most
that length, and it is the journey's last session when the two are equal.
Running sums of session credit along the same timeline give each conversion's
total credit without grouping journey rows, and sums of conversions against time
give each session the number and revenue of the journeys that hold it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditpath import schemas
from creditpath.functions.clock import clock_seconds, instant, instant_seconds, is_clock, seconds_to_timestamp
from creditpath.functions.ratios import valid_amount
from creditpath.operators import skew
from creditpath.sources.tables import once

SESSION_KIND = 1
CONVERSION_KIND = 0

SESSION_COLUMNS = [f.name for f in schemas.SESSION_SOURCES.fields]
CONVERSION_COLUMNS = [f.name for f in schemas.CONVERSIONS.fields]


def timed_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions with their instant; rows without a valid instant are dropped.

    Exact repeats are kept here and dropped by :func:`build_timeline`, where a
    copy sorts next to its original, so no shuffle on the session key is needed.
    """
    return (
        sessions.withColumn("_secs", instant_seconds("event_date", "event_time"))
        .where(F.col("_secs").isNotNull())
        .withColumn("timestamp", seconds_to_timestamp("_secs"))
    )


def timed_conversions(conversions: DataFrame) -> DataFrame:
    """Conversions with their instant; rows without a valid instant are dropped (repeats as above)."""
    return (
        conversions.withColumn("_secs", instant_seconds("conv_date", "conv_time"))
        .where(F.col("_secs").isNotNull())
        .withColumn("conv_timestamp", seconds_to_timestamp("_secs"))
    )


@dataclass(frozen=True)
class Timeline:
    """Ranked sessions and conversions of every user.

    ``sessions``: session columns, ``timestamp``, ``position`` (1-based rank among
    the user's timed sessions by timestamp then session_id) and, for every running
    value, its inclusive sum up to this session.

    ``conversions``: conversion columns, ``conv_timestamp``, ``journey_length``
    (sessions strictly before it) and, for every running value, its sum over those
    sessions, named ``<name>_before``.

    ``users``: the rows and journey rows of every user. ``chunked``: some users' sessions
    lie in several time chunks, given by ``_chunk``.
    """

    sessions: DataFrame
    conversions: DataFrame
    users: DataFrame
    chunked: bool
    rows_per_chunk: int


TIME_ORDER = ["_secs", "_kind", "_id"]


def timeline_rows(
    sessions: DataFrame, conversions: DataFrame, rows_per_chunk: int, backwards: bool = False
) -> tuple[DataFrame, bool]:
    """Sessions and conversions of every buyer in one table, each once, ready for running sums.

    Sessions of users without a conversion are in no journey and go first: at the scan if
    the buyers are few enough to broadcast, else in the shuffle that the sums need anyway.
    Exact repeats share (instant, kind, id), so each copy follows its original in the
    window order; dropping them here reuses the shuffle and sort of the running sums,
    which must run in the same direction for that.
    """
    buyers = conversions.select("user_id")
    s = sessions.join(buyers, "user_id", "left_semi").withColumns({"_kind": F.lit(SESSION_KIND), "_id": F.col("session_id")})
    c = conversions.withColumns({"_kind": F.lit(CONVERSION_KIND), "_id": F.col("conv_id")})
    both = s.unionByName(c, allowMissingColumns=True)
    both, chunked = skew.with_time_chunks(both, ["user_id"], "_secs", rows_per_chunk)
    order = [F.col(c).desc() if backwards else F.col(c) for c in TIME_ORDER]
    same_order = Window.partitionBy(*(["user_id", skew.CHUNK] if chunked else ["user_id"])).orderBy(*order)
    row_id = F.struct("_kind", "_id")
    copy = F.coalesce(F.lag(row_id).over(same_order) == row_id, F.lit(False))
    return both.withColumn("_copy", copy).where(~F.col("_copy")).drop("_copy"), chunked


def with_conversion_sums(
    sessions: DataFrame,
    conversions: DataFrame,
    values: dict[str, Column],
    later: bool = True,
    rows_per_chunk: int = skew.DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Every session of a buyer once, with sums of ``values`` over the conversions whose journeys hold it.

    Those are the user's conversions after the session or, without ``later``, the ones
    up to and including its moment. Both sides carry that moment as ``_secs``. The sums
    run along the timeline, so no row is made for a pair of session and conversion.
    """
    both, chunked = timeline_rows(sessions, conversions, rows_per_chunk, backwards=later)
    of_conversions = {n: F.when(F.col("_kind") == CONVERSION_KIND, v) for n, v in values.items()}
    order = [F.col(c) for c in TIME_ORDER]
    summed = skew.running_sums(both, ["user_id"], order, of_conversions, chunked=chunked, backwards=later)
    return summed.where(F.col("_kind") == SESSION_KIND).select(*sessions.columns, *values)


def build_timeline(
    sessions: DataFrame,
    conversions: DataFrame,
    running: dict[str, Column] | None = None,
    rows_per_chunk: int = skew.DEFAULT_ROWS_PER_CHUNK,
) -> Timeline:
    """Rank sessions and conversions per user along time (see module docs).

    ``sessions`` may carry extra columns (such as credit); ``running`` maps names
    to expressions over session columns whose running sums are wanted.
    ``sessions`` and ``conversions`` must already be timed (see
    :func:`timed_sessions`, :func:`timed_conversions`).
    """
    running = dict(running or {})
    both, chunked = timeline_rows(sessions, conversions, rows_per_chunk)
    is_session = F.col("_kind") == SESSION_KIND
    values = {"position": F.when(is_session, F.lit(1)), "_orders": F.when(~is_session, F.lit(1))}
    for name, expr in running.items():
        values[name] = F.when(is_session, expr)
    order = [F.col(c) for c in TIME_ORDER]
    ranked = skew.running_sums(both, ["user_id"], order, values, chunked=chunked)
    # Both sides of the journey join read this one copy: the ranking is computed
    # once and the lineage is cut before the pairs are produced.
    ranked = skew.cut_lineage(ranked)
    ranked_sessions = ranked.where(is_session).select(*sessions.columns, skew.CHUNK, "position", "_orders", *running)
    ranked_conversions = ranked.where(~is_session).select(
        *[c for c in conversions.columns if c != "_secs"],
        F.col("_secs").alias("_conv_secs"),
        F.col("position").alias("journey_length"),
        (F.col("_orders") - 1).alias("_order"),
        *[F.col(n).alias(f"{n}_before") for n in running],
    )
    journey_rows = F.sum(F.when(~is_session, F.col("position"))).alias("_pairs")
    users = ranked.groupBy("user_id").agg(journey_rows, F.count(F.lit(1)).alias("_rows"), F.max("_orders").alias("_all_orders"))
    return Timeline(ranked_sessions, ranked_conversions, users, chunked, rows_per_chunk)


def request_timeline(
    sessions: DataFrame, conversions: DataFrame, rows_per_chunk: int = skew.DEFAULT_ROWS_PER_CHUNK
) -> Timeline:
    """A timeline for scorer requests: sessions as they came, and of a conversion only its place."""
    s = timed_sessions(sessions).drop("timestamp")
    return build_timeline(s, timed_conversions(conversions).select("user_id", "conv_id", "_secs"), rows_per_chunk=rows_per_chunk)


def dealt(timeline: Timeline) -> tuple[DataFrame, DataFrame, list[str]]:
    """Sessions and conversions ready to be joined on the returned columns.

    Users with many journey rows get a grid of cells, each for a run of their sessions and
    a run of their conversions. As a journey is the start of the session list, a session
    is copied to the runs from its next conversion on, and a conversion to the runs up to
    its last session.
    """
    busy, n = skew.hot_table(timeline.users.where(F.greatest("_pairs", "_rows") > timeline.rows_per_chunk))
    if n == 0:
        return timeline.sessions.drop("_orders"), timeline.conversions.drop("_order"), ["user_id"]
    side = skew.cell_side(timeline.rows_per_chunk)
    lone, only = F.col("_all_orders").isNull(), F.lit(0).cast("long")

    def run(place: Column) -> Column:
        return F.floor(place / side)

    def runs(first: Column, last: Column) -> Column:
        none = F.array().cast("array<bigint>")
        return F.explode(F.when(lone, F.array(only)).when(first <= last, F.sequence(run(first), run(last))).otherwise(none))

    busy = busy.select("user_id", "_all_orders")
    s = timeline.sessions.join(busy, "user_id", "left")
    s = s.withColumn("_across", F.when(lone, only).otherwise(run(F.col("position") - 1)))
    s = s.withColumn("_down", runs(F.col("_orders"), F.col("_all_orders") - 1))
    c = timeline.conversions.join(busy, "user_id", "left")
    c = c.withColumn("_down", F.when(lone, only).otherwise(run(F.col("_order"))))
    c = c.withColumn("_across", runs(F.lit(0), F.col("journey_length") - 1))
    return s.drop("_orders", "_all_orders"), c.drop("_order", "_all_orders"), ["user_id", *skew.CELL]


def journey_pairs(timeline: Timeline) -> DataFrame:
    """All (conversion, session) pairs of the corrected journeys, with helper columns."""
    sessions, conversions, keys = dealt(timeline)
    pairs = sessions.join(conversions, keys, "inner").where(F.col("position") <= F.col("journey_length")).drop(*skew.CELL)
    return pairs.withColumns(
        {
            "conversion_id": F.col("conv_id"),
            "channel_label": F.col("channel_name"),
            "conversion": (F.col("position") == F.col("journey_length")).cast("int"),
        }
    )


def corrected_journeys(
    sessions: DataFrame,
    conversions: DataFrame,
    rows_per_chunk: int = skew.DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Corrected journeys in the journey schema (one row per conversion and session)."""
    tl = build_timeline(timed_sessions(sessions), timed_conversions(conversions), rows_per_chunk=rows_per_chunk)
    return journey_pairs(tl).select(*schemas.JOURNEY_COLUMNS)


def journey_positions(
    sessions: DataFrame,
    conversions: DataFrame,
    rows_per_chunk: int = skew.DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Position of each session in its corrected journey, with first and last marks."""
    tl = build_timeline(timed_sessions(sessions), timed_conversions(conversions), rows_per_chunk=rows_per_chunk)
    return journey_pairs(tl).select(
        "conversion_id",
        "session_id",
        F.col("position").cast("int").alias("position"),
        F.col("journey_length").cast("int").alias("journey_length"),
        (F.col("position") == 1).alias("is_first"),
        (F.col("position") == F.col("journey_length")).alias("is_last"),
    )


def as_coded_pairs(
    sessions: DataFrame,
    costs: DataFrame,
    conversions: DataFrame,
    rows_per_chunk: int = skew.DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Journey pairs as the original job builds them, with helper columns.

    Sessions need a cost row and a valid clock time; conversions a valid clock
    time; a pair needs the session's time of day at or after the conversion's.
    The comparison has no order to exploit, so a hot user's sessions and conversions
    are spread over a grid by hash.
    """
    s = (
        once(sessions, ["session_id"])
        .join(once(costs, ["session_id"]), "session_id", "inner")
        .where(is_clock("event_time"))
        .withColumn("_tod", clock_seconds("event_time"))
        .withColumn("timestamp", instant("event_date", "event_time"))
    )
    c = once(conversions, ["conv_id"]).where(is_clock("conv_time")).withColumn("_conv_tod", clock_seconds("conv_time"))
    pairs = skew.grid_join(
        s,
        c,
        ["user_id"],
        F.col("_tod") >= F.col("_conv_tod"),
        rows_per_chunk,
        stats_from=sessions.select("user_id"),
    )
    return pairs.withColumns(
        {
            "conversion_id": F.col("conv_id"),
            "channel_label": F.col("channel_name"),
            "conversion": F.when(valid_amount("cost").isNull(), F.lit(0)).otherwise(F.lit(1)),
        }
    )


def as_coded_journeys(
    sessions: DataFrame,
    costs: DataFrame,
    conversions: DataFrame,
    rows_per_chunk: int = skew.DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """As-coded journeys in the journey schema."""
    return as_coded_pairs(sessions, costs, conversions, rows_per_chunk).select(*schemas.JOURNEY_COLUMNS)


def nest_journeys(journeys: DataFrame) -> DataFrame:
    """One row per conversion with its journey as a list of session records in time order.

    The list is the output itself, so one conversion's records meet in one row;
    collection is an aggregate with no sort of the journey rows beforehand.
    """
    record = F.struct(
        F.col("timestamp").alias("_t"),
        F.col("session_id").alias("_s"),
        F.struct(
            "session_id",
            "timestamp",
            "channel_label",
            "holder_engagement",
            "closer_engagement",
            "conversion",
            "impression_interaction",
        ).alias("_r"),
    )
    nested = journeys.groupBy("conversion_id").agg(F.array_sort(F.collect_list(record)).alias("_records"))
    return nested.select("conversion_id", F.transform("_records", lambda r: r["_r"]).alias("sessions"))


def pairs_before(sessions: DataFrame, conversions: DataFrame, rows_per_chunk: int = skew.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Journey rows (without the last-session flag) of timed sessions and timed conversions.

    A plain range join on user and instant, spread over a grid for hot users; used where new
    rows must be paired with stored ones, as in incremental and streaming runs.
    """
    c = conversions.select(
        "user_id", "conv_id", "conv_date", "conv_time", "revenue", "conv_timestamp", F.col("_secs").alias("_conv_secs")
    )
    pairs = skew.grid_join(
        sessions, c, ["user_id"], F.col("_secs") < F.col("_conv_secs"), rows_per_chunk
    )
    return pairs.withColumns({"conversion_id": F.col("conv_id"), "channel_label": F.col("channel_name")})
