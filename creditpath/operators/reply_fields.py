"""Every field that scorer replies hold, found without naming any beforehand.

Replies are walked as VARIANT values, one level of nesting at a time: each step turns
a value into itself and its members. All steps run in one pass over the replies; how
many are needed follows from the deepest nesting, read from the brackets of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A quoted JSON string, in a form that needs no backtracking on long texts.
QUOTED = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"'

TYPE_NAMES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def nesting(json: Column) -> Column:
    """How many lists and objects lie around the innermost value of a JSON text."""
    brackets = F.regexp_replace(F.regexp_replace(json, QUOTED, ""), r"[^\[\]{}]", "")
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))

    def step(depth: Column, bracket: Column) -> Column:
        now = depth["now"] + F.when(bracket.isin("[", "{"), 1).when(bracket.isin("]", "}"), -1).otherwise(0)
        return F.struct(now.alias("now"), F.greatest(depth["most"], now).alias("most"))

    return F.aggregate(F.split(brackets, ""), start, step, lambda depth: depth["most"])


def json_type(value: Column) -> Column:
    """object, array, string, number, boolean or null."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    name = F.lit("number")
    for variant_type, json_name in TYPE_NAMES.items():
        name = F.when(kind == variant_type, json_name).otherwise(name)
    return name


def reply_values(replies: DataFrame) -> DataFrame:
    """One row per JSON value of every ``body`` that is whole JSON, with its ``path`` and ``type``.

    ``$`` is the whole body, ``.name`` a member of an object and ``[]`` any element of a
    list. Other columns are kept. Bodies that are null or not whole JSON give no rows.
    """
    kept = [c for c in replies.columns if c != "body"]
    whole = replies.withColumn("_value", F.try_parse_json("body")).where(F.col("_value").isNotNull())
    levels = whole.agg(F.max(nesting(F.col("body")))).first()[0] or 0
    # A value is open until its members have been taken out of it.
    rows = whole.select(*kept, F.lit("$").alias("path"), json_type(F.col("_value")).alias("type"), F.col("_value").alias("_open"))
    members = replies.sparkSession.tvf.variant_explode_outer
    for _ in range(levels):
        nested = F.col("_open").isNotNull() & F.col("type").isin("object", "array")
        closed = F.struct(F.lit(None).cast("variant").alias("open"))
        itself_and_inside = F.when(nested, F.array(closed, F.struct(F.col("_open").alias("open")))).otherwise(F.array(closed))
        rows = rows.select(*kept, "path", "type", F.explode(itself_and_inside).alias("_at"))
        rows = rows.select(*kept, "path", "type", F.col("_at.open").alias("_open"))
        rows = rows.lateralJoin(members(F.col("_open").outer()))
        step = F.when(F.col("key").isNull(), "[]").otherwise(F.concat(F.lit("."), F.col("key")))
        inside = F.col("_open").isNotNull()
        # An empty list or object has no members.
        rows = rows.where(~inside | F.col("value").isNotNull()).select(
            *kept,
            F.when(inside, F.concat("path", step)).otherwise(F.col("path")).alias("path"),
            F.when(inside, json_type(F.col("value"))).otherwise(F.col("type")).alias("type"),
            F.when(inside, F.col("value")).alias("_open"),
        )
    return rows.drop("_open")


def fields(replies: DataFrame) -> DataFrame:
    """Per path and type: how often it occurs, in how many replies, and when first and last.

    ``replies`` has response_id, received_at and body. Values are counted per reply
    first, so a path that every element of a long list has is summed before it is shuffled.
    """
    values = reply_values(replies.select("response_id", "received_at", "body"))
    per_reply = values.groupBy("response_id", "received_at", "path", "type").agg(F.count(F.lit(1)).alias("_n"))
    return per_reply.groupBy("path", "type").agg(
        F.sum("_n").alias("occurrences"),
        F.count(F.lit(1)).alias("replies"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
