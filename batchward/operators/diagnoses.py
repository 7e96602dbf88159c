"""Parse free-text LLM replies into typed diagnoses and apply guardrails to their actions.

All parsing uses column expressions, so it runs in the JVM before any shuffle and only the few
extracted fields are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from batchward.functions import documents
from batchward.functions.documents import as_number, as_string, get_field
from batchward.functions.text import PLAIN_DECIMAL, first_matching_label, map_lookup
from batchward.operators.keys import get_latest_per_key
from batchward.operators.summaries import parse_summaries

AUTO_FIX = "AUTO_FIX"
QUARANTINE = "QUARANTINE"
ROLLBACK = "ROLLBACK"
ALERT_ONLY = "ALERT_ONLY"
CRITICAL = "critical"

# Accepted aliases for each severity and action.
SEVERITY_ALIASES = {
    CRITICAL: ("critical", "crit"),
    "high": ("high", "hi"),
    "medium": ("medium", "med"),
    "low": ("low", "lo"),
}
ACTION_ALIASES = {
    AUTO_FIX: ("auto_fix", "autofix", "fix"),
    QUARANTINE: ("quarantine", "isolate"),
    ROLLBACK: ("rollback", "revert"),
    ALERT_ONLY: ("alert", "alert_only", "notify"),
}

# Defaults for fields missing from the reply's JSON.
DEFAULT_CAUSE = "Unknown"
DEFAULT_SEVERITY = "medium"
DEFAULT_ACTION = ALERT_ONLY
DEFAULT_CONFIDENCE = 0.5

# Fallback for replies without valid JSON: infer the cause from keywords. The first match wins.
KEYWORD_CAUSES = {
    "Missing or null values detected": ("null", "missing"),
    "Negative values in non-negative field": ("negative",),
    "Duplicate records detected": ("duplicate",),
    "Schema or data type mismatch": ("schema", "type"),
}
UNPARSED_CAUSE = "Unable to parse"
UNPARSED_CONFIDENCE = 0.3

# Guardrail thresholds and the message recorded when each guardrail triggers.
MIN_AUTO_FIX_CONFIDENCE = 0.8
MAX_FAILED_RATIO = 0.1
CRITICAL_MESSAGE = "Critical issues require human review"
LOW_CONFIDENCE_MESSAGE = "Confidence too low for auto-fix"
TOO_MANY_FAILED_MESSAGE = "Too many rules failed - quarantining data"

DIAGNOSIS_FIELDS = ("root_cause", "severity", "recommended_action", "confidence_score")


def parse_replies(replies: DataFrame) -> DataFrame:
    """Replace the ``diagnosis`` text column with the fields parsed from it.

    Adds ``DIAGNOSIS_FIELDS``, a typed ``fix`` struct and four parse status flags: ``has_braces``,
    ``parsed`` (the braces enclose one valid JSON object), and ``severity_stated`` and
    ``action_stated`` (the value matches a known alias).
    """
    text, reply = col("diagnosis"), col("_reply")
    is_parsed = reply.isNotNull()

    severity = _canonicalize(lower(as_string(reply.severity)), SEVERITY_ALIASES)
    action_text = translate(lower(as_string(reply.recommended_action)), " ", "_")
    action = _canonicalize(action_text, ACTION_ALIASES)
    score = reply.confidence_score
    score_from_string = when(
        as_string(score).rlike(PLAIN_DECIMAL), score.try_cast("double")
    )
    confidence = coalesce(as_number(score), score_from_string, lit(DEFAULT_CONFIDENCE))
    cause = coalesce(as_string(reply.root_cause), lit(DEFAULT_CAUSE))

    schema = documents.build_variant_schema(*DIAGNOSIS_FIELDS, "fix_instructions")
    with_span = replies.withColumn("_span", documents.extract_brace_span(text))
    return (
        documents.with_json_object(with_span, "_reply", col("_span"), schema)
        .withColumn("_prose", when(~is_parsed, lower(text)))
        .select(
            *[name for name in replies.columns if name != "diagnosis"],
            col("_span").isNotNull().alias("has_braces"),
            is_parsed.alias("parsed"),
            when(is_parsed, cause)
            .otherwise(_infer_cause_from_keywords(col("_prose")))
            .alias("root_cause"),
            coalesce(severity, lit(DEFAULT_SEVERITY)).alias("severity"),
            coalesce(action, lit(DEFAULT_ACTION)).alias("recommended_action"),
            when(is_parsed, confidence)
            .otherwise(UNPARSED_CONFIDENCE)
            .alias("confidence_score"),
            _parse_fix_instructions(reply.fix_instructions).alias("fix"),
            severity.isNotNull().alias("severity_stated"),
            action.isNotNull().alias("action_stated"),
        )
    )


def _canonicalize(text: Column, aliases: Mapping[str, Sequence[str]]) -> Column:
    lookup = {
        alias: canonical
        for canonical, variants in aliases.items()
        for alias in variants
    }
    return map_lookup(text, lookup)


def _infer_cause_from_keywords(text: Column) -> Column:
    matches = [
        when(text.contains(keyword), cause)
        for cause, keywords in KEYWORD_CAUSES.items()
        for keyword in keywords
    ]
    return coalesce(*matches, lit(UNPARSED_CAUSE))


def _parse_fix_instructions(instructions: Column) -> Column:
    """Parse instructions into a repair request struct; fields of the wrong JSON type are null."""

    def get_string(key: str) -> Column:
        return as_string(get_field(instructions, key))

    key_columns = documents.as_array(get_field(instructions, "key_columns"))
    fix = struct(
        get_string("type").alias("fix_type"),
        get_string("column").alias("column_name"),
        get_string("strategy").alias("strategy"),
        as_number(get_field(instructions, "value")).alias("fill_value"),
        get_string("action").alias("negative_action"),
        transform(key_columns, as_string).alias("key_columns"),
        get_string("keep").alias("keep_which"),
        get_string("method").alias("outlier_method"),
        as_number(get_field(instructions, "threshold")).alias("threshold"),
        get_string("to_type").alias("to_type"),
    )
    return when(documents.is_non_empty_object(instructions), fix)


def deduplicate_diagnoses(replies: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``response_id`` and ``fields`` for each parsed reply, dropping duplicates."""
    return parse_replies(replies).select("response_id", *fields).distinct()


def get_latest_diagnoses(
    replies: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Return ``response_id``, ``received_at`` and ``fields`` of the latest reply per ``key``."""
    diagnoses = parse_replies(replies).select(
        key, "response_id", "received_at", *fields
    )
    return get_latest_per_key(diagnoses, [key], ["received_at", "response_id"])


def apply_guardrails(diagnoses: DataFrame) -> DataFrame:
    """Add ``final_action`` and ``guardrail_applied`` from each diagnosis and its run's rule counts.

    The highest-priority matching guardrail applies. Too many failed rules force a quarantine
    regardless of the model's recommendation. Otherwise, critical issues and low-confidence
    auto-fixes are escalated for human review. A missing diagnosis is treated as an empty reply.
    """
    proposed_action = coalesce("recommended_action", lit(DEFAULT_ACTION))
    failed = coalesce("failed_rules", lit(0))
    total = coalesce("total_rules", lit(1))
    is_low_confidence = col("confidence_score") < MIN_AUTO_FIX_CONFIDENCE
    guardrails_by_priority = {
        TOO_MANY_FAILED_MESSAGE: (total > 0)
        & (try_divide(failed, total) > MAX_FAILED_RATIO),
        CRITICAL_MESSAGE: col("severity") == CRITICAL,
        LOW_CONFIDENCE_MESSAGE: (proposed_action == AUTO_FIX) & is_low_confidence,
    }
    guardrail = col("guardrail_applied")
    final_action = (
        when(guardrail.isNull(), proposed_action)
        .when(guardrail == TOO_MANY_FAILED_MESSAGE, QUARANTINE)
        .otherwise(ALERT_ONLY)
    )
    with_guardrail = diagnoses.withColumn(
        "guardrail_applied", first_matching_label(guardrails_by_priority)
    )
    return with_guardrail.withColumn("final_action", final_action)


def decide_actions(diagnoses: DataFrame, runs: DataFrame) -> DataFrame:
    """Apply the guardrails to each diagnosis, using its run's stored summary when available."""
    rule_counts = parse_summaries(runs).select("run_id", "failed_rules", "total_rules")
    # Runs with no failed rules cannot trigger the failure ratio guardrail, so skip them in the join.
    runs_with_failures = rule_counts.where(col("failed_rules") > 0)
    return apply_guardrails(diagnoses.join(runs_with_failures, "run_id", "left"))


def as_decisions(diagnoses: DataFrame) -> DataFrame:
    """Replace ``recommended_action`` with ``final_action`` for downstream consumers."""
    return diagnoses.withColumn("recommended_action", col("final_action")).drop(
        "final_action"
    )


def get_rollback_decisions(replies: DataFrame) -> DataFrame:
    """Return each batch's latest diagnosis if it recommends a rollback.

    Critical diagnoses are excluded because they require human review.
    """
    latest = get_latest_diagnoses(replies, "batch_id", DIAGNOSIS_FIELDS)
    return latest.where(
        (col("recommended_action") == ROLLBACK) & (col("severity") != CRITICAL)
    )
