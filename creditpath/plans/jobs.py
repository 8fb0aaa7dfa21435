"""The attribution jobs, each a function of a Spark session and a landing folder.

Each job reads the input tables it needs from ``<base_dir>/<table>.parquet`` with
their declared schemas and returns a lazy DataFrame. Jobs that store tables or
files write them before returning and return what they read back.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditpath import schemas

from creditpath.functions.clock import to_date
from creditpath.operators import attribution as attr
from creditpath.operators import (
    credit,
    journeys,
    models,
    part_replies,
    quality,
    redistribution,
    reply_fields,
    reporting,
    request_packing,
    scorer,
    skew,
    summaries,
    training,
)
from creditpath.plans import deliveries, incremental, presets, run
from creditpath.session import output_dir
from creditpath.sources import files, store
from creditpath.sources.tables import load_inputs, read_table
from creditpath.streaming import jobs as stream_jobs

ROWS_PER_CHUNK = skew.DEFAULT_ROWS_PER_CHUNK

REQUEST_DOCUMENT = T.StructType(
    [T.StructField("conversion_id", T.StringType()), T.StructField("request", T.StringType())]
)


def _out(spark: SparkSession, base_dir: str, name: str) -> str:
    """Default output folder of a job, distinct per landing folder."""
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{output_dir(spark, tag)}/{name}"


# ---------------------------------------------------------------- journeys


def journeys_corrected(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Each conversion with all of its buyer's sessions strictly before it; the last one flagged."""
    t = load_inputs(spark, base_dir)
    return journeys.corrected_journeys(t.sessions, t.conversions, rows_per_chunk)


def journeys_as_coded(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Same-user sessions with a cost row whose clock time is at or after the conversion's."""
    t = load_inputs(spark, base_dir)
    return journeys.as_coded_journeys(t.sessions, t.costs, t.conversions, rows_per_chunk)


def journey_positions(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Position of every session in its corrected journey, with first and last marks."""
    t = load_inputs(spark, base_dir)
    return journeys.journey_positions(t.sessions, t.conversions, rows_per_chunk)


def nest_journeys(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """One row per conversion holding its corrected journey as an ordered list of records."""
    return journeys.nest_journeys(journeys_corrected(spark, base_dir, rows_per_chunk))


# ---------------------------------------------------------------- credit


def _credited_pairs(spark: SparkSession, base_dir: str, rows_per_chunk: int) -> DataFrame:
    t = load_inputs(spark, base_dir)
    return attr.credited_pairs(t.sessions, t.conversions, t.weights, rows_per_chunk)


def phase_credits(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Initializer, holder and closer credit of every corrected journey row."""
    return _credited_pairs(spark, base_dir, rows_per_chunk).select(
        "conv_id", "session_id", "channel_label", *credit.PHASES
    )


def attribution_corrected(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """ihc of every corrected journey row: the mean of its three phase credits."""
    return attr.attribution(_credited_pairs(spark, base_dir, rows_per_chunk))


def attribution_normalized(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Corrected credit rescaled so that each conversion's credits sum to one."""
    return attr.normalized_attribution(_credited_pairs(spark, base_dir, rows_per_chunk))


def _as_coded_attribution(t, rows_per_chunk: int) -> DataFrame:
    pairs = journeys.as_coded_pairs(t.sessions, t.costs, t.conversions, rows_per_chunk)
    scored = credit.with_ihc(credit.with_phase_credits(pairs, t.weights, label="channel_label"))
    return scored.select("conv_id", "session_id", "ihc")


def attribution_as_coded(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """ihc of every as-coded journey row, as the original job computes it."""
    return _as_coded_attribution(load_inputs(spark, base_dir), rows_per_chunk)


# ---------------------------------------------------------------- reports


def _report(spark: SparkSession, base_dir: str, preset: str, rows_per_chunk: int) -> DataFrame:
    t = load_inputs(spark, base_dir)
    return presets.report_with(t.sessions, t.costs, t.conversions, t.weights, preset, rows_per_chunk)


def channel_report_corrected(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Cost, credit and credited revenue per channel and session date (corrected)."""
    return _report(spark, base_dir, "corrected", rows_per_chunk)


def channel_report_as_coded(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Channel-day report with cost and credit multiplied through the user-level join."""
    return _report(spark, base_dir, "as_coded", rows_per_chunk)


def channel_report_normalized(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Corrected report whose credit is normalised per conversion."""
    t = load_inputs(spark, base_dir)
    credited = attr.normalized_credit_in_journeys(t.sessions, t.conversions, t.weights, rows_per_chunk)
    return reporting.session_report(t.sessions, t.costs, credited)


def attribution_run_with_options(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """What each way of building journeys and the report does to it: five reports, one option changed in each."""
    t = load_inputs(spark, base_dir)
    return presets.metrics_per_changed_option(t.sessions, t.costs, t.conversions, t.weights, rows_per_chunk)


def channel_metrics_corrected(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Corrected channel-day report with CPO and ROAS."""
    return reporting.with_ratios(channel_report_corrected(spark, base_dir, rows_per_chunk))


def channel_metrics_as_coded(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """As-coded channel-day report with CPO and ROAS."""
    return reporting.with_ratios(channel_report_as_coded(spark, base_dir, rows_per_chunk))


def channel_period_totals(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Corrected cost, credit, credited revenue, CPO and ROAS per channel over the whole period."""
    return reporting.period_totals(channel_report_corrected(spark, base_dir, rows_per_chunk))


# ---------------------------------------------------------------- summaries


def _credited_timeline(t, rows_per_chunk: int) -> journeys.Timeline:
    """A timeline for summaries of credit: of a session only its place, channel and credit are kept."""
    columns = ["session_id", "user_id", "_secs", "channel_name", "ihc"]
    return attr.credited_timeline(t.sessions, t.conversions, t.weights, rows_per_chunk, columns=columns)


def _lengths(t, rows_per_chunk: int) -> journeys.Timeline:
    """A timeline for summaries of conversions: no more of a session than its place is kept."""
    sessions = journeys.timed_sessions(t.sessions.select("session_id", "user_id", "event_date", "event_time"))
    return journeys.build_timeline(
        sessions.select("session_id", "user_id", "_secs"), journeys.timed_conversions(t.conversions), rows_per_chunk=rows_per_chunk
    )


def _timeline(t, rows_per_chunk: int) -> journeys.Timeline:
    return journeys.build_timeline(
        journeys.timed_sessions(t.sessions), journeys.timed_conversions(t.conversions), rows_per_chunk=rows_per_chunk
    )


def conversion_credit_summary(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Per conversion: journey length, first and last channel, days to convert and credit."""
    return summaries.conversion_credit_summary(_credited_timeline(load_inputs(spark, base_dir), rows_per_chunk))


def journey_length_distribution(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Conversions and revenue per corrected journey length."""
    return summaries.journey_length_distribution(_lengths(load_inputs(spark, base_dir), rows_per_chunk))


def top_users_by_journey_rows(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK, limit: int = 20) -> DataFrame:
    """The users whose conversions produce the most corrected journey rows."""
    return summaries.top_users_by_journey_rows(_lengths(load_inputs(spark, base_dir), rows_per_chunk), limit)


def session_credit_totals(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Total corrected credit and credited revenue of each session over all its journeys."""
    t = load_inputs(spark, base_dir)
    s, c = journeys.timed_sessions(t.sessions), journeys.timed_conversions(t.conversions)
    return summaries.session_credit_totals(attr.credit_in_journeys(s, c, t.weights, rows_per_chunk=rows_per_chunk))


def channel_transitions(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """How buyers move from channel to channel on the way to an order."""
    t = load_inputs(spark, base_dir)
    s = journeys.timed_sessions(t.sessions).select("session_id", "user_id", "_secs", "channel_name")
    c = journeys.timed_conversions(t.conversions).select("user_id", "conv_id", "_secs", "revenue")
    values = {"journeys": F.lit(1), "revenue_after": F.col("revenue")}
    held = journeys.with_conversion_sums(s, c, values, rows_per_chunk=rows_per_chunk).where("journeys > 0")
    in_journeys = held.select("session_id", "journeys", F.col("revenue_after").alias("revenue"))
    return summaries.channel_transitions(journeys.build_timeline(s, c, rows_per_chunk=rows_per_chunk), in_journeys)


def approx_journey_length_quantiles(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Approximate median, 90th and 99th percentile of journey length per conversion date."""
    return summaries.approx_journey_length_quantiles(_lengths(load_inputs(spark, base_dir), rows_per_chunk))


def approx_distinct_users_per_channel_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions and approximate distinct users per channel and session date."""
    return summaries.approx_distinct_users(load_inputs(spark, base_dir).sessions)


# ---------------------------------------------------------------- data quality


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null required columns and repeated keys of each input table."""
    t = load_inputs(spark, base_dir)
    return quality.constraint_violations(
        {"session_sources": t.sessions, "conversions": t.conversions, "session_costs": t.costs}
    )


def quarantine_unparsable_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session and conversion rows whose time text is not a valid HH:mm:ss."""
    t = load_inputs(spark, base_dir)
    return quality.unparsable_times(t.sessions, t.conversions)


def cost_coverage_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions without cost rows, null/NaN and negative costs per date, and orphan cost rows."""
    t = load_inputs(spark, base_dir)
    return quality.cost_coverage(t.sessions, t.costs)


def conversion_coverage(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Per conversion date: conversions with journeys and why the others have none."""
    t = load_inputs(spark, base_dir)
    tl = _lengths(t, rows_per_chunk)
    return quality.conversion_coverage(t.conversions, t.sessions, tl.conversions)


def unweighted_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session channel labels with no weights row, with counts, dates and cost."""
    t = load_inputs(spark, base_dir)
    return quality.unweighted_channels(reporting.sessions_with_cost(t.sessions, t.costs), t.weights)


def redistribution_rule_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Faults of redistribution rules, in use and drafted, found before a run would meet them."""
    t = load_inputs(spark, base_dir)
    return redistribution.rule_faults(t.rules.unionByName(t.rule_drafts), t.sessions.select("channel_name"))


def report_reconciliation(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """The corrected report's totals per date against the same totals from the inputs."""
    t = load_inputs(spark, base_dir)
    # The report never makes journey rows; the other side sums them one by one.
    report = presets.report_with(t.sessions, t.costs, t.conversions, t.weights, "corrected", rows_per_chunk)
    columns = ["session_id", "user_id", "_secs", "channel_name", "event_date", "ihc"]
    pairs = attr.credited_pairs(t.sessions, t.conversions, t.weights, rows_per_chunk, columns)
    with_cost = reporting.sessions_with_cost(t.sessions, t.costs)
    dates = with_cost.select(to_date("event_date").alias("date")).distinct()
    spend = with_cost.groupBy(to_date("event_date").alias("date")).agg(F.sum("cost").alias("input_cost"))
    credit_by_date = pairs.groupBy(to_date("event_date").alias("date")).agg(
        F.sum("ihc").alias("journey_ihc"), F.sum(F.col("ihc") * F.col("revenue")).alias("journey_ihc_revenue")
    )
    return quality.report_reconciliation(report, spend, credit_by_date, dates)


# ---------------------------------------------------------------- redistribution


def _redistributed_pairs(t, rules, rows_per_chunk: int):
    tl = attr.credited_timeline(t.sessions, t.conversions, t.weights, rows_per_chunk)
    pairs = journeys.journey_pairs(tl)
    return redistribution.redistribute(pairs, rules, chunked=tl.chunked)


def _redistribute_one(spark: SparkSession, base_dir: str, rule_id: str, rows_per_chunk: int) -> DataFrame:
    t = load_inputs(spark, base_dir)
    rules = redistribution.load_rules(t.rules, rule_id=rule_id)
    phase = rules[0].phase
    out = _redistributed_pairs(t, rules, rows_per_chunk)
    return out.select(
        "conv_id",
        "session_id",
        F.lit(phase).alias("phase"),
        F.col(phase).alias("credit"),
        F.col(f"{phase}_redistributed").alias("redistributed"),
    )


def redistribute_earlier(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK, rule_id: str = "R001") -> DataFrame:
    """Move a phase's credit of listed channels to earlier sessions of the same journey (rule R001)."""
    return _redistribute_one(spark, base_dir, rule_id, rows_per_chunk)


def redistribute_any(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK, rule_id: str = "R002") -> DataFrame:
    """Move a phase's credit of listed channels to any eligible session of the journey (rule R002)."""
    return _redistribute_one(spark, base_dir, rule_id, rows_per_chunk)


def redistribute_later(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK, rule_id: str = "R003") -> DataFrame:
    """Move a phase's credit of listed channels to later sessions of the same journey (rule R003)."""
    return _redistribute_one(spark, base_dir, rule_id, rows_per_chunk)


def attribution_with_rule_set(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK, rule_set: str = "standard") -> DataFrame:
    """Corrected credit after a rule set redistributes each phase, then averaged into ihc."""
    t = load_inputs(spark, base_dir)
    rules = redistribution.load_rules(t.rules, rule_set=rule_set)
    out = _redistributed_pairs(t, rules, rows_per_chunk)
    phases = {r.phase for r in rules}
    parts = [F.col(f"{p}_redistributed") if p in phases else F.col(p) for p in credit.PHASES]
    ihc = (parts[0] + parts[1] + parts[2]) / F.lit(3.0)
    return out.select("conv_id", "session_id", F.lit(rule_set).alias("rule_set"), ihc.alias("ihc"))


def channel_report_redistributed(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK, rule_set: str = "standard") -> DataFrame:
    """Corrected channel-day report whose credit is the rule set's redistributed credit."""
    t = load_inputs(spark, base_dir)
    rules = redistribution.load_rules(t.rules, rule_set=rule_set)
    sessions, conversions = attr.credited_sessions(t.sessions, t.weights), journeys.timed_conversions(t.conversions)
    credited = redistribution.redistributed_credit_in_journeys(sessions, conversions, rules, rows_per_chunk)
    return reporting.session_report(t.sessions, t.costs, credited)


# ---------------------------------------------------------------- scorer exchange


def _standard_rules(t, rule_set: str = "standard"):
    return redistribution.load_rules(t.rules, rule_set=rule_set)


def parse_scorer_responses(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Credit rows of each conversion's latest usable scorer reply.

    Writes the parsed credit table and, apart from it, the unusable replies with
    their response_id and reason; returns the parsed table read back.
    """
    t = load_inputs(spark, base_dir)
    out = out_dir or _out(spark, base_dir, "scorer_credit")
    scorer.parsed_credit(t.responses).write.mode("overwrite").parquet(f"{out}/parsed_credit")
    scorer.unusable_replies(t.responses).write.mode("overwrite").parquet(f"{out}/unusable_replies")
    return spark.read.parquet(f"{out}/parsed_credit").select(*scorer.PARSED_CREDIT_COLUMNS)


def scorer_partial_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every failure the scorer reported, one row per reported error."""
    return scorer.partial_failures(load_inputs(spark, base_dir).responses)


def requests_to_retry(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Conversions with journeys that have no usable scorer reply yet."""
    t = load_inputs(spark, base_dir)
    candidates = summaries.with_journeys(_timeline(t, rows_per_chunk)).select("conv_id")
    return scorer.requests_to_retry(candidates, t.responses)


def channel_report_from_scorer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel-day report whose credit comes from the scorer's parsed replies."""
    t = load_inputs(spark, base_dir)
    credited = run.scorer_credit_rows(t, scorer.parsed_credit(t.responses))
    return reporting.channel_report(t.sessions, t.costs, credited.select("channel_name", "event_date", "ihc", "revenue"))


def compare_local_and_scorer_credit(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Local corrected credit next to the scorer's, per conversion and session with a usable reply."""
    t = load_inputs(spark, base_dir)
    parsed = scorer.parsed_credit(t.responses).select(
        F.col("conversion_id").alias("conv_id"), "session_id", F.col("ihc").alias("scorer_ihc")
    )
    replied = parsed.select("conv_id").distinct()
    convs = t.conversions.join(replied, "conv_id", "left_semi")
    local = attr.attribution(attr.credited_pairs(t.sessions, convs, t.weights, rows_per_chunk)).select(
        "conv_id", "session_id", F.col("ihc").alias("local_ihc"), F.lit(True).alias("_local")
    )
    j = local.join(parsed.withColumn("_scorer", F.lit(True)), ["conv_id", "session_id"], "full_outer")
    status = (
        F.when(F.col("_local").isNotNull() & F.col("_scorer").isNotNull(), F.lit("both"))
        .when(F.col("_local").isNotNull(), F.lit("local_only"))
        .otherwise(F.lit("scorer_only"))
    )
    return j.select(
        "conv_id",
        "session_id",
        "local_ihc",
        "scorer_ihc",
        status.alias("status"),
        (F.col("scorer_ihc") - F.col("local_ihc")).alias("difference"),
    )


def scoring_request_documents(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK, out_dir: str | None = None) -> DataFrame:
    """One JSON scorer request per conversion with a corrected journey, written as JSON files."""
    t = load_inputs(spark, base_dir)
    docs = scorer.timeline_documents(journeys.request_timeline(t.sessions, t.conversions, rows_per_chunk), _standard_rules(t))
    out = out_dir or _out(spark, base_dir, "request_documents")
    files.write_documents_json(docs, out)
    return files.read_documents_json(spark, out, REQUEST_DOCUMENT)


def request_batches(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK, max_journeys: int = 100) -> DataFrame:
    """Whole corrected journeys packed into request documents of at most ``max_journeys`` conversions."""
    t = load_inputs(spark, base_dir)
    tl = _timeline(t, rows_per_chunk)
    lengths = summaries.with_journeys(tl).select("conv_id", "journey_length")
    n = lengths.count()
    # Each hash bucket holds about eight full batches, so numbering stays bucket-local.
    buckets = max(1, -(-n // (max_journeys * 8)))
    batches = skew.cut_lineage(scorer.numbered_batches(lengths, max_journeys, buckets))
    # Conversions take their batch along into their journeys, whose many rows then need no join with the batches.
    tl = replace(tl, conversions=tl.conversions.join(batches.drop("journey_length"), "conv_id"))
    return scorer.request_batches(journeys.journey_pairs(tl), batches, _standard_rules(t))


def scoring_requests_within_limit(
    spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK, max_bytes: int = 20_000, out_dir: str | None = None
) -> DataFrame:
    """Scorer requests of at most ``max_bytes``, written as JSON files.

    Short journeys share a request and too long ones are cut into numbered parts. Sessions
    too large for any request are written apart, to ``set_aside``.
    """
    t = load_inputs(spark, base_dir)
    out = out_dir or _out(spark, base_dir, "requests_within_limit")
    pairs = journeys.journey_pairs(_timeline(t, rows_per_chunk))
    packed = request_packing.requests_within(pairs, _standard_rules(t), max_bytes, rows_per_chunk)
    files.write_documents_json(packed.set_aside, f"{out}/set_aside")
    files.write_documents_json(packed.requests, f"{out}/requests")
    return files.read_documents_json(spark, f"{out}/requests", request_packing.REQUEST)


def combine_part_replies(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Credit of journeys that were sent to the scorer in parts, one row per conversion and session.

    Writes the combined credit and, apart from it, the parts that still lack a usable
    reply and the unusable replies with their response_id and reason.
    """
    t = load_inputs(spark, base_dir)
    out = out_dir or _out(spark, base_dir, "part_credit")
    parts = skew.cut_lineage(part_replies.latest_parts(t.part_responses))
    part_replies.combined_credit(parts).write.mode("overwrite").parquet(f"{out}/combined_credit")
    part_replies.missing_parts(t.part_responses, parts).write.mode("overwrite").parquet(f"{out}/missing_parts")
    scorer.unusable_replies(t.part_responses).write.mode("overwrite").parquet(f"{out}/unusable_replies")
    return spark.read.parquet(f"{out}/combined_credit")


def scorer_reply_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field that the scorer's replies hold, known or new, with its type and first arrival."""
    t = load_inputs(spark, base_dir)
    columns = ["response_id", "received_at", "body"]
    return reply_fields.fields(t.responses.select(*columns).unionByName(t.part_responses.select(*columns)))


# ---------------------------------------------------------------- files and stored tables


def export_channel_metrics_csv(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK, path: str | None = None) -> DataFrame:
    """Write the corrected report with ratios as one header-led CSV file, then read it back."""
    path = path or _out(spark, base_dir, "channel_reporting_with_metrics.csv")
    files.write_metrics_csv(channel_metrics_corrected(spark, base_dir, rows_per_chunk), path)
    return files.read_metrics_csv(spark, path)


def export_training_set(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK, path: str | None = None) -> DataFrame:
    """Write corrected journeys as the CSV training set, then read it back with the journey schema."""
    path = path or _out(spark, base_dir, "ihc_parameter_training_set.csv")
    files.write_journeys_csv(journeys_corrected(spark, base_dir, rows_per_chunk), path)
    return files.read_journeys_csv(spark, path)


def attribution_from_saved_journeys(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Score journeys read back from the saved training set with the weights."""
    saved = export_training_set(spark, base_dir, rows_per_chunk)
    weights = load_inputs(spark, base_dir).weights
    scored = credit.with_ihc(credit.with_phase_credits(saved, weights, label="channel_label"))
    return scored.select(F.col("conversion_id").alias("conv_id"), "session_id", "ihc")


def replace_output_tables(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK, out_dir: str | None = None) -> DataFrame:
    """Replace the stored attribution and channel report tables; report their sizes and keys."""
    out = out_dir or _out(spark, base_dir, "tables")
    att = attribution_corrected(spark, base_dir, rows_per_chunk)
    rep = channel_report_corrected(spark, base_dir, rows_per_chunk)
    results = []
    for name, df in (("attribution_customer_journey", att), ("channel_reporting", rep)):
        key = schemas.key_of(name)
        stored = store.replace_table(df, name, f"{out}/{name}", key)
        results.append(store.key_counts(stored, key).select(F.lit(name).alias("table_name"), "row_count", "distinct_keys"))
    return results[0].unionByName(results[1])


def extract_input_snapshot(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy the three input tables whole into snapshot tables; report rows, keys and null costs."""
    t = load_inputs(spark, base_dir)
    out = out_dir or _out(spark, base_dir, "snapshot")
    parts = []
    for name in ("conversions", "session_sources", "session_costs"):
        path = f"{out}/{name}"
        t.table(name).write.mode("overwrite").parquet(path)
        snap = spark.read.schema(schemas.INPUTS[name][0]).parquet(path)
        key = schemas.key_of(name)
        null_costs = F.count_if(F.col("cost").isNull()) if name == "session_costs" else F.lit(0)
        parts.append(
            snap.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(*key).alias("distinct_keys"),
                null_costs.cast("long").alias("null_costs"),
            ).select(F.lit(name).alias("table_name"), "row_count", "distinct_keys", "null_costs")
        )
    return reduce(DataFrame.unionByName, parts)


def append_input_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append landed rows to empty keyed tables, rejecting repeated keys; count both per table."""
    t = load_inputs(spark, base_dir)
    out = out_dir or _out(spark, base_dir, "appended")
    parts = []
    for name in ("session_sources", "conversions", "session_costs"):
        target = f"{out}/{name}"
        batch = t.table(name)
        spark.createDataFrame([], batch.schema).write.mode("overwrite").parquet(target)
        no_rejects = spark.createDataFrame([], batch.schema).withColumn("reason", F.lit("duplicate_key"))
        no_rejects.write.mode("overwrite").parquet(f"{out}/{name}_rejects_tmp")
        store.append_new_keys(batch, target, schemas.key_of(name), f"{out}/{name}_rejects_tmp")
        stored = spark.read.parquet(target).select(F.lit(True).alias("_stored"))
        landed = batch.select(F.lit(False).alias("_stored"))
        counts = stored.unionByName(landed).agg(
            F.count_if(F.col("_stored")).alias("appended"), F.count_if(~F.col("_stored")).alias("_rows")
        )
        parts.append(
            counts.select(
                F.lit(name).alias("table_name"), "appended", (F.col("_rows") - F.col("appended")).alias("rejected")
            )
        )
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- whole runs and landing


def attribution_run_corrected(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK, out_dir: str | None = None) -> DataFrame:
    """The whole corrected run: stored tables, CSV exports; returns the report with ratios."""
    out = out_dir or _out(spark, base_dir, "run_corrected")
    return run.run(spark, load_inputs(spark, base_dir), out, "corrected", rows_per_chunk)


def attribution_run_as_coded(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK, out_dir: str | None = None) -> DataFrame:
    """The whole run reproducing the original job's behaviour; returns its report with ratios."""
    out = out_dir or _out(spark, base_dir, "run_as_coded")
    return run.run(spark, load_inputs(spark, base_dir), out, "as_coded", rows_per_chunk)


def attribution_run_with_scorer(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK, out_dir: str | None = None) -> DataFrame:
    """The whole run on the scorer's credit, with local credit where it has not answered."""
    out = out_dir or _out(spark, base_dir, "run_with_scorer")
    return run.run_with_scorer(spark, load_inputs(spark, base_dir), out, rows_per_chunk=rows_per_chunk)


#: What successive deliveries of the input tables have behind their names.
DELIVERIES = ("", "_2", "_3")


def attribution_update_after_landing(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK, out_dir: str | None = None) -> DataFrame:
    """Stored attribution after each delivery has rescored the conversions it touches."""
    out = out_dir or _out(spark, base_dir, "deliveries")
    weights = load_inputs(spark, base_dir).weights
    for landing, delivery in enumerate(DELIVERIES, 1):
        tables = {name: read_table(spark, base_dir, name, delivery) for name in stream_jobs.REPORT_INPUTS}
        deliveries.update(tables, landing, weights, out, rows_per_chunk)
    return deliveries.stored_attribution(spark, out)


def load_input_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the landed inputs, publish clean tables, quarantine faulty rows; count per reason."""
    t = load_inputs(spark, base_dir)
    out = out_dir or _out(spark, base_dir, "landing")
    return incremental.load_tables(
        spark, {"session_sources": t.sessions, "conversions": t.conversions, "session_costs": t.costs}, out
    )


# ---------------------------------------------------------------- streams


def stream_channel_day_costs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running spend per channel and session date while sessions and costs stream in."""
    return stream_jobs.channel_day_costs(spark, base_dir, out_dir or _out(spark, base_dir, "stream_channel_day_costs"))


def stream_journeys_corrected(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Corrected journey rows emitted as sessions and conversions stream in."""
    return stream_jobs.journeys_stream(spark, base_dir, out_dir or _out(spark, base_dir, "stream_journeys_corrected"))


def stream_channel_report_corrected(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The corrected channel-day report kept current while its inputs stream in."""
    weights = load_inputs(spark, base_dir).weights
    return stream_jobs.channel_report_stream(
        spark, base_dir, out_dir or _out(spark, base_dir, "stream_channel_report_corrected"), weights
    )


def stream_channel_report_corrected_multi_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The streamed channel-day report as it stood after each delivery, with a restart between them."""
    out = out_dir or _out(spark, base_dir, "stream_report_by_delivery")
    return stream_jobs.channel_report_by_delivery(spark, base_dir, out, load_inputs(spark, base_dir).weights, DELIVERIES)


def stream_scorer_responses(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed credit of the latest usable scorer reply per conversion, as replies stream in."""
    return stream_jobs.scorer_responses_stream(spark, base_dir, out_dir or _out(spark, base_dir, "stream_scorer_responses"))


def stream_scoring_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One scorer request document per conversion as conversions stream in, never twice."""
    t = load_inputs(spark, base_dir)
    return stream_jobs.scoring_requests_stream(
        spark, base_dir, out_dir or _out(spark, base_dir, "stream_scoring_requests"), t.sessions, t.rules
    )


# ---------------------------------------------------------------- weight training


def train_ihc_weights(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK, prior: float = training.DEFAULT_PRIOR) -> DataFrame:
    """Learn per-channel initializer, holder and closer weights from the corrected journeys."""
    t = load_inputs(spark, base_dir)
    s = journeys.timed_sessions(t.sessions).select("session_id", "user_id", "_secs", "channel_name", *credit.PHASE_FLAGS.values())
    tl = journeys.build_timeline(s, journeys.timed_conversions(t.conversions), rows_per_chunk=rows_per_chunk)
    return training.learn_weights(training.role_counts(tl), prior)


def weights_retraining_run(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK, out_dir: str | None = None) -> DataFrame:
    """Totals per channel with the weights in use (``stored``) beside those with newly learned ones (``trained``).

    The learned weights are written as a CSV file like the one that weights are loaded
    from. The weights in use stay as they are.
    """
    t = load_inputs(spark, base_dir)
    trained = skew.cut_lineage(train_ihc_weights(spark, base_dir, rows_per_chunk))
    files.write_weights_csv(trained, f"{out_dir or _out(spark, base_dir, 'retraining')}/channel_weights.csv")
    versions = []
    spend = skew.cut_lineage(reporting.spend_by_channel_day(t.sessions, t.costs))  # a row for each channel and day
    for name, weights in (("stored", t.weights), ("trained", trained)):
        report = presets.report_with(t.sessions, t.costs, t.conversions, weights, "corrected", rows_per_chunk, spend)
        versions.append(reporting.period_totals(report).drop("first_date", "last_date").select(F.lit(name).alias("weights"), "*"))
    return versions[0].unionByName(versions[1])


# ---------------------------------------------------------------- attribution models


def markov_channel_attribution(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Credit channels by how many orders would be lost without them."""
    t = load_inputs(spark, base_dir)
    s = journeys.timed_sessions(t.sessions).select("session_id", "user_id", "_secs", "channel_name")
    tl = journeys.build_timeline(s, journeys.timed_conversions(t.conversions), rows_per_chunk=rows_per_chunk)
    return models.removal_effects(models.journey_steps(tl, rows_per_chunk), models.visitor_steps(s, tl, rows_per_chunk))


def attribution_model_comparison(spark: SparkSession, base_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """What each channel earns and costs per order if orders go to first, last, all, credited or needed channels."""
    t = load_inputs(spark, base_dir)
    tl = _credited_timeline(t, rows_per_chunk)
    steps = skew.cut_lineage(models.journey_steps(tl, rows_per_chunk))
    markov = models.removal_effects(steps, models.visitor_steps(journeys.timed_sessions(t.sessions), tl, rows_per_chunk))
    spend = reporting.spend_by_channel(t.sessions, t.costs)
    return models.compare_models(spend, steps, models.divided_orders(tl, rows_per_chunk), markov)
