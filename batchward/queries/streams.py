"""Backfills that replay the stored tables through the streaming jobs in chunks.

Each job restarts from its checkpoint for every chunk, as it would under a scheduler.
"""

from pyspark.sql import DataFrame, SparkSession

from batchward.streaming.catalog import STREAMS, replay


def stream_quality_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each batch on its arrival event, then publish or quarantine it immediately."""
    return replay(spark, data_dir, STREAMS["quality_gate"], output)


def stream_batch_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each batch's analyzer metrics as its rows arrive."""
    return replay(spark, data_dir, STREAMS["batch_metrics"], output)


def stream_hourly_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count rule violations per feed in hourly windows of order time, including late rows."""
    return replay(spark, data_dir, STREAMS["hourly_quality"], output)


def stream_deduplicate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate orders across all retries and resends, keeping the first occurrence."""
    return replay(spark, data_dir, STREAMS["deduplicate"], output).select(
        "order_id", "row_id", "batch_id", "customer_id", "order_total", "order_date"
    )


def stream_row_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route each order to curated or quarantine so that invalid rows do not block valid ones."""
    return replay(spark, data_dir, STREAMS["row_quarantine"], output).select(
        "row_id", "batch_id", "order_id", "order_total", "destination", "reason"
    )


def stream_diagnosis_decisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply guardrails to replies as they arrive, keeping the latest decision for each run."""
    return replay(spark, data_dir, STREAMS["diagnosis_decisions"], output).select(
        "run_id",
        "response_id",
        "root_cause",
        "severity",
        "recommended_action",
        "guardrail_applied",
    )


def stream_diagnosis_timeouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join failing runs to their replies and flag runs with no reply within two hours."""
    return replay(spark, data_dir, STREAMS["diagnosis_timeouts"], output)


def stream_metric_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect anomalies by comparing each incoming metric with recent values in its series."""
    return replay(spark, data_dir, STREAMS["metric_anomalies"], output)


def stream_incident_episodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each dataset's incidents into episodes so that a burst raises one notification."""
    return replay(spark, data_dir, STREAMS["incident_episodes"], output)
