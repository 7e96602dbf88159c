"""Route runs after their quality check, and build the resulting alerts and incident records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when
from pyspark.sql.types import StructType

from batchward.functions.text import first_matching_label
from batchward.operators import diagnoses, repair_requests, summaries
from batchward.operators.diagnoses import DIAGNOSIS_FIELDS
from batchward.operators.repairs import VARIANTS

PUBLISH = "publish"
REPAIR = "repair"
QUARANTINE = "quarantine"
ALERT = "alert"

SUCCESS = "SUCCESS"
FAILED = "FAILED"
QUARANTINED = "QUARANTINED"
ALERTED = "ALERTED"

# Defaults used in alerts and manifests when a run has no diagnosis.
DEFAULT_REASON = "Unknown"
DEFAULT_SEVERITY = "unknown"


def route_runs(runs: DataFrame, replies: DataFrame) -> DataFrame:
    """Route logged runs by their stored summary and latest diagnosis reply.

    Row-level data is unavailable, so a repair counts as a success if its type can be dispatched.
    """
    diagnoses_df = diagnoses.get_latest_diagnoses(
        replies, "run_id", [*DIAGNOSIS_FIELDS, "fix.fix_type"]
    )
    routed_df = _route(summaries.parse_summaries(runs), diagnoses_df, "run_id")
    return routed_df.withColumn(
        "outcome", _route_outcome(col("fix_type").isin(*VARIANTS))
    )


def route_batches(
    summaries_df: DataFrame,
    replies: DataFrame,
    schema: StructType,
    allowed_casts: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Route batches by their summary and latest diagnosis reply.

    The reply's ``fix`` is validated against the ``schema`` of the batch data and against
    ``allowed_casts``. A rejected repair has the outcome ``FAILED``.
    """
    diagnoses_df = diagnoses.get_latest_diagnoses(
        replies, "batch_id", [*DIAGNOSIS_FIELDS, "fix"]
    )
    gated_df = summaries_df.withColumn(
        "gate", summaries.gate_status(col("total_rules").isNotNull())
    )
    validated_df = repair_requests.validate(
        _route(gated_df, diagnoses_df, "batch_id"), schema, allowed_casts
    )
    return validated_df.withColumn(
        "outcome", _route_outcome(col("status") == repair_requests.OK)
    )


def _route(gated_df: DataFrame, diagnoses_df: DataFrame, join_key: str) -> DataFrame:
    """Add the diagnosis, ``final_action`` and ``route``; replies apply only to ``GATE_DIAGNOSE``."""
    needs_diagnosis = col("gate") == summaries.GATE_DIAGNOSE
    diagnosis_columns = {
        name: when(needs_diagnosis, col(name))
        for name in diagnoses_df.columns
        if name != join_key
    }
    routes = {
        PUBLISH: col("gate") == summaries.GATE_SUCCESS,
        REPAIR: col("final_action") == diagnoses.AUTO_FIX,
        QUARANTINE: col("final_action") == diagnoses.QUARANTINE,
    }
    return (
        diagnoses.apply_guardrails(
            gated_df.join(diagnoses_df, join_key, "left").withColumns(diagnosis_columns)
        )
        .withColumn("final_action", when(needs_diagnosis, col("final_action")))
        .withColumn("route", first_matching_label(routes, ALERT))
    )


def _route_outcome(repair_is_valid: Column) -> Column:
    route = col("route")
    outcomes = {
        SUCCESS: (route == PUBLISH) | ((route == REPAIR) & repair_is_valid),
        QUARANTINED: route == QUARANTINE,
        ALERTED: (route == ALERT) & (col("gate") == summaries.GATE_DIAGNOSE),
    }
    return first_matching_label(outcomes, FAILED)


def reported_reason() -> Column:
    """Return a routed run's root cause, falling back to ``DEFAULT_REASON``."""
    return coalesce("root_cause", lit(DEFAULT_REASON))


def reported_severity() -> Column:
    """Return a routed run's severity, falling back to ``DEFAULT_SEVERITY``."""
    return coalesce("severity", lit(DEFAULT_SEVERITY))


def alerts(
    routed_df: DataFrame, id_columns: list[str], timestamp_column: str
) -> DataFrame:
    """Build one alert per unsuccessful run, identified by ``id_columns``."""
    alert_kinds = {
        "job_failure": col("gate") != summaries.GATE_DIAGNOSE,
        "repair_failure": col("route") == REPAIR,
        "quarantined": col("route") == QUARANTINE,
    }
    is_critical = col("severity") == diagnoses.CRITICAL
    return routed_df.where(col("outcome") != SUCCESS).select(
        *id_columns,
        col(timestamp_column).alias("raised_at"),
        first_matching_label(alert_kinds, "review").alias("alert_kind"),
        reported_severity().alias("severity"),
        reported_reason().alias("reason"),
        when(is_critical, "critical").otherwise("alerts").alias("channel"),
    )


def build_incident_records(
    routed_df: DataFrame,
    prefix: str,
    key: str,
    timestamp_column: str,
    id_columns: list[str],
) -> DataFrame:
    """Build one incident record per run, regardless of outcome, with ID ``<prefix>-<key>``."""
    return routed_df.select(
        concat_ws("-", lit(prefix), key).alias("incident_id"),
        col(timestamp_column).alias("incident_at"),
        *id_columns,
        "outcome",
        col("final_action").alias("action_taken"),
        "root_cause",
        "severity",
        "confidence_score",
    )
