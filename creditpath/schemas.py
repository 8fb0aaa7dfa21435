"""Declared schemas, keys and required columns of the attribution tables."""

from __future__ import annotations

from pyspark.sql import types as T

SESSION_SOURCES = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("holder_engagement", T.IntegerType()),
        T.StructField("closer_engagement", T.IntegerType()),
        T.StructField("impression_interaction", T.IntegerType()),
    ]
)

SESSION_COSTS = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("cost", T.DoubleType()),
    ]
)

CONVERSIONS = T.StructType(
    [
        T.StructField("conv_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("conv_date", T.StringType()),
        T.StructField("conv_time", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)

CHANNEL_WEIGHTS = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("initializer_weight", T.DoubleType()),
        T.StructField("holder_weight", T.DoubleType()),
        T.StructField("closer_weight", T.DoubleType()),
    ]
)

WEIGHT_DECIMAL = T.DecimalType(9, 4)

CHANNEL_WEIGHTS_DECIMAL = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("initializer_weight", WEIGHT_DECIMAL),
        T.StructField("holder_weight", WEIGHT_DECIMAL),
        T.StructField("closer_weight", WEIGHT_DECIMAL),
    ]
)

REDISTRIBUTION_RULES = T.StructType(
    [
        T.StructField("rule_id", T.StringType()),
        T.StructField("rule_set", T.StringType()),
        T.StructField("phase", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("receive_threshold", T.DoubleType()),
        T.StructField("redistribution_channel_labels", T.ArrayType(T.StringType())),
    ]
)

SCORER_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("conversion_id", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

SCORER_PART_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("conversion_id", T.StringType()),
        T.StructField("part_no", T.IntegerType()),
        T.StructField("parts", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

JOURNEY = T.StructType(
    [
        T.StructField("conversion_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("channel_label", T.StringType()),
        T.StructField("holder_engagement", T.IntegerType()),
        T.StructField("closer_engagement", T.IntegerType()),
        T.StructField("conversion", T.IntegerType()),
        T.StructField("impression_interaction", T.IntegerType()),
    ]
)

JOURNEY_COLUMNS = [f.name for f in JOURNEY.fields]

ATTRIBUTION = T.StructType(
    [
        T.StructField("conv_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("ihc", T.DoubleType()),
    ]
)

CHANNEL_REPORT = T.StructType(
    [
        T.StructField("channel_name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("ihc", T.DoubleType()),
        T.StructField("ihc_revenue", T.DoubleType()),
    ]
)

CHANNEL_METRICS = T.StructType(
    CHANNEL_REPORT.fields
    + [
        T.StructField("CPO", T.DoubleType()),
        T.StructField("ROAS", T.DoubleType()),
    ]
)

# Input tables: schema, primary key and the columns the table definitions declare NOT NULL.
INPUTS = {
    "session_sources": (SESSION_SOURCES, ["session_id"]),
    "session_costs": (SESSION_COSTS, ["session_id"]),
    "conversions": (CONVERSIONS, ["conv_id"]),
    "channel_weights": (CHANNEL_WEIGHTS, ["channel"]),
    "redistribution_rules": (REDISTRIBUTION_RULES, ["rule_id"]),
    "rule_drafts": (REDISTRIBUTION_RULES, ["rule_id"]),
    "scorer_responses": (SCORER_RESPONSES, ["response_id"]),
    "scorer_part_responses": (SCORER_PART_RESPONSES, ["response_id"]),
}

REQUIRED = {
    "session_sources": [f.name for f in SESSION_SOURCES.fields],
    "conversions": [f.name for f in CONVERSIONS.fields],
    "session_costs": ["session_id"],
}

# Output tables and their primary keys.
OUTPUTS = {
    "attribution_customer_journey": (ATTRIBUTION, ["conv_id", "session_id"]),
    "channel_reporting": (CHANNEL_REPORT, ["channel_name", "date"]),
}


def key_of(table: str) -> list[str]:
    """Primary key columns of an input or output table."""
    if table in INPUTS:
        return list(INPUTS[table][1])
    return list(OUTPUTS[table][1])
