"""Parse stored quality summaries, evaluate the quality gate and build diagnosis requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    size,
    struct,
    to_json,
    transform,
)

from batchward.functions import documents
from batchward.functions.documents import as_integer, as_string, build_variant_schema
from batchward.functions.text import first_matching_label
from batchward.operators.rules import ANOMALY, FAILED, SUMMARY_COUNTS, SUMMARY_FIELDS

GATE_SUCCESS = "success"
GATE_DIAGNOSE = "diagnose"
GATE_UNREADABLE = "unreadable"
GATE_JOB_FAILED = "job_failed"

# Constants shared by all LLM requests.
PROMPT_PREFIX = "Analyze data quality issues: "
MESSAGE_ROLE = "user"
MAX_REPLY_TOKENS = 2048

REQUEST_FIELDS = ("message_role", "max_tokens", "prompt")


def gate_status(has_summary: Column) -> Column:
    """Return a run's gate status. A count above 0 triggers diagnosis even if the other is null."""
    failed_rules = col("failed_rules")
    anomalies = col("anomalies_detected")
    status_conditions = {
        GATE_JOB_FAILED: ~has_summary,
        GATE_DIAGNOSE: (anomalies > 0) | (failed_rules > 0),
        GATE_UNREADABLE: anomalies.isNull() | failed_rules.isNull(),
    }
    return first_matching_label(status_conditions, GATE_SUCCESS)


def parse_summaries(runs: DataFrame) -> DataFrame:
    """Add each run's four summary counts, ``gate`` status and ``consistent`` flag.

    A count is null unless ``summary_json`` is a single valid object containing it as an integer,
    so malformed JSON is flagged instead of failing the job.
    """
    total, *subtotals = (col(name).cast("decimal(20,0)") for name in SUMMARY_COUNTS)
    return (
        documents.with_json_object(
            runs, "_counts", col("summary_json"), build_variant_schema(*SUMMARY_COUNTS)
        )
        .withColumns(
            {name: as_integer(col("_counts")[name]) for name in SUMMARY_COUNTS}
        )
        .drop("_counts")
        .withColumn("gate", gate_status(col("summary_json").isNotNull()))
        .withColumn("consistent", (sum(subtotals) == total).eqNullSafe(True))
    )


def filter_runs_to_diagnose(runs: DataFrame) -> DataFrame:
    """Return the runs whose summary reports a failed rule or an anomaly."""
    return (
        parse_summaries(runs).where(col("gate") == GATE_DIAGNOSE).select(runs.columns)
    )


def build_run_diagnosis_requests(runs: DataFrame) -> DataFrame:
    """Build an LLM request for each run that needs a diagnosis."""
    request_cols = _request_columns(documents.minify_json(col("summary_json")))
    return filter_runs_to_diagnose(runs).select("run_id", "dataset_id", *request_cols)


def build_batch_diagnosis_requests(summaries: DataFrame) -> DataFrame:
    """Build an LLM request from the summary of each batch that needs a diagnosis."""
    flagged_df = summaries.where(gate_status(has_summary=lit(True)) == GATE_DIAGNOSE)
    return flagged_df.select("batch_id", *_request_columns(_summary_json()))


def _request_columns(summary_json: Column) -> list[Column]:
    values = (MESSAGE_ROLE, MAX_REPLY_TOKENS, concat(lit(PROMPT_PREFIX), summary_json))
    return [
        lit(value).alias(name)
        for name, value in zip(REQUEST_FIELDS, values, strict=True)
    ]


def _summary_json() -> Column:
    return to_json(struct(*SUMMARY_FIELDS), {"ignoreNullFields": "false"})


def with_breaches(runs: DataFrame) -> DataFrame:
    """Add ``breaches``: the well-formed failed or anomalous entries of each run's summary."""

    def parse_entry(element: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("entry_no"),
            as_string(element.rule).alias("rule_name"),
            as_string(element.outcome).alias("outcome"),
            as_string(element.actual_value).alias("actual_value"),
        )

    def is_breach(entry: Column) -> Column:
        return entry.rule_name.isNotNull() & entry.outcome.isin(FAILED, ANOMALY)

    schema = f"struct<anomaly_details: array<{build_variant_schema('rule', 'outcome', 'actual_value')}>>"
    parsed_df = documents.with_json_object(
        runs, "_summary", col("summary_json"), schema
    )
    details = col("_summary.anomaly_details")
    breaches = coalesce(F.filter(transform(details, parse_entry), is_breach), array())
    return documents.with_non_inlined_column(parsed_df, "breaches", breaches).drop(
        "_summary"
    )


def build_summary_documents(summaries: DataFrame) -> DataFrame:
    """Serialize each batch's summary to JSON and add a comma-separated list of breached rules."""
    labels = transform("anomaly_details", lambda d: concat_ws(":", d.rule, d.outcome))
    return summaries.select(
        "batch_id",
        size("anomaly_details").cast("bigint").alias("detail_count"),
        array_join(labels, ",").alias("failing_rules"),
        _summary_json().alias("summary_json"),
    )
