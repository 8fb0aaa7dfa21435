"""Reference SQL stating what each job returns, for testing the Spark plans.

The SQL is written for DuckDB over views named like the input tables, and
states each result the direct way (literal joins, windows over whole journeys,
pairwise redistribution), independently of the Spark plan that computes it.
Several jobs return the same rows as another job and share its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"

REFERENCE_SQL = {
    "journeys_corrected": "journeys_corrected",
    "journeys_as_coded": "journeys_as_coded",
    "phase_credits": "phase_credits",
    "attribution_corrected": "attribution_corrected",
    "attribution_as_coded": "attribution_as_coded",
    "attribution_normalized": "attribution_normalized",
    "channel_report_corrected": "channel_report_corrected",
    "channel_report_as_coded": "channel_report_as_coded",
    "channel_report_normalized": "channel_report_normalized",
    "channel_metrics_corrected": "channel_metrics_corrected",
    "channel_metrics_as_coded": "channel_metrics_as_coded",
    "channel_period_totals": "channel_period_totals",
    "journey_positions": "journey_positions",
    "conversion_credit_summary": "conversion_credit_summary",
    "journey_length_distribution": "journey_length_distribution",
    "top_users_by_journey_rows": "top_users_by_journey_rows",
    "session_credit_totals": "session_credit_totals",
    "channel_transitions": "channel_transitions",
    "constraint_violations": "constraint_violations",
    "quarantine_unparsable_times": "quarantine_unparsable_times",
    "cost_coverage_check": "cost_coverage_check",
    "conversion_coverage": "conversion_coverage",
    "unweighted_channels": "unweighted_channels",
    "redistribution_rule_check": "redistribution_rule_check",
    "redistribute_earlier": "redistribute_earlier",
    "redistribute_any": "redistribute_any",
    "redistribute_later": "redistribute_later",
    "attribution_with_rule_set": "attribution_with_rule_set",
    "channel_report_redistributed": "channel_report_redistributed",
    "parse_scorer_responses": "parse_scorer_responses",
    "scorer_partial_failures": "scorer_partial_failures",
    "requests_to_retry": "requests_to_retry",
    "channel_report_from_scorer": "channel_report_from_scorer",
    "compare_local_and_scorer_credit": "compare_local_and_scorer_credit",
    "export_channel_metrics_csv": "channel_metrics_corrected",
    "export_training_set": "journeys_corrected",
    "attribution_from_saved_journeys": "attribution_corrected",
    "extract_input_snapshot": "extract_input_snapshot",
    "append_input_rows": "append_input_rows",
    "attribution_run_corrected": "channel_metrics_corrected",
    "attribution_run_as_coded": "channel_metrics_as_coded",
    "append_new_conversion_attribution": "attribution_corrected",
    "stream_channel_day_costs": "channel_day_costs",
    "stream_journeys_corrected": "journey_rows_unflagged",
    "stream_channel_report_corrected": "channel_report_corrected",
    "stream_scorer_responses": "parse_scorer_responses",
    "train_ihc_weights": "train_ihc_weights",
    "load_input_tables": "load_input_tables",
    "replace_output_tables": "replace_output_tables",
    "combine_part_replies": "combine_part_replies",
}


def sql_for(job: str) -> str:
    """The reference SQL text of a job."""
    return (SQL_DIR / f"{REFERENCE_SQL[job]}.sql").read_text()
