"""Models trained on data before the ``learn_before`` cutoff and applied to all later data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from batchward.functions.temporal import timestamp_literal
from batchward.learning import batch_anomalies, fix_success
from batchward.learning.cause_clusters import cluster_causes
from batchward.learning.metric_bounds import MIN_SEASONAL_POINTS, flag_outside_bounds
from batchward.learning.root_cause import predict_causes
from batchward.learning.rule_suggestions import suggest_rules
from batchward.operators.anomalies import POINT_KEY, get_latest_points
from batchward.operators.incidents import (
    INCIDENT_KEY,
    get_latest_incidents,
    get_completed_attempts,
)
from batchward.sources.tables import (
    INCIDENT_WRITES,
    METRIC_HISTORY,
    QUALITY_RULES,
    read_orders_and_batches,
    read_run_diagnoses,
)


def learned_metric_bounds(
    spark: SparkSession,
    data_dir: str,
    learn_before: str = "2025-06-01",
    min_seasonal_points: int = MIN_SEASONAL_POINTS,
) -> DataFrame:
    """Fit each series' normal range and weekly seasonality, and flag later out-of-bounds points."""
    points = get_latest_points(METRIC_HISTORY.read(spark, data_dir))
    cutoff = timestamp_literal(learn_before)
    return flag_outside_bounds(
        points, cutoff, min_seasonal_points=min_seasonal_points
    ).select(
        *POINT_KEY,
        "metric_value",
        "lower_bound",
        "expected",
        "upper_bound",
        "is_anomaly"
    )


def learned_root_cause(
    spark: SparkSession, data_dir: str, learn_before: str = "2025-06-01"
) -> DataFrame:
    """Train a root cause classifier on hand-labelled replies and classify each later reply."""
    replies = read_run_diagnoses(spark, data_dir)
    is_before_cutoff = col("received_at") < timestamp_literal(learn_before)
    training_df = replies.where(
        is_before_cutoff & col("reviewed_cause").isNotNull()
    ).distinct()
    scoring_df = replies.where(~is_before_cutoff).select(
        "response_id", "run_id", "diagnosis"
    )
    return predict_causes(training_df, scoring_df).distinct()


def learned_fix_success(
    spark: SparkSession, data_dir: str, learn_before: str = "2025-04-01"
) -> DataFrame:
    """Predict repair success probability, a better gating signal than the reported confidence."""
    attempts = get_completed_attempts(
        get_latest_incidents(INCIDENT_WRITES.read(spark, data_dir))
    )
    is_before_cutoff = col("incident_at") < timestamp_literal(learn_before)
    scored = fix_success.predict_success(
        attempts.where(is_before_cutoff), attempts.where(~is_before_cutoff)
    )
    return scored.select(*INCIDENT_KEY, "fix_type", "success_chance")


def incident_cause_clusters(
    spark: SparkSession, data_dir: str, clusters: int | None = None
) -> DataFrame:
    """Cluster incidents whose root causes describe the same failure in different words."""
    incidents = get_latest_incidents(INCIDENT_WRITES.read(spark, data_dir))
    clustered = cluster_causes(incidents.drop("root_cause"), clusters)
    return clustered.select(
        *INCIDENT_KEY, "dataset_id", "cause", "cluster_id", "cluster_label"
    )


def learned_batch_anomalies(
    spark: SparkSession,
    data_dir: str,
    learn_before: str = "2025-06-16",
    min_batches: int = batch_anomalies.MIN_TRAINING_BATCHES,
) -> DataFrame:
    """Fit a per-feed multivariate model of volume, missingness and totals; score later batches."""
    profiles = batch_anomalies.profile_batches(
        *read_orders_and_batches(spark, data_dir)
    )
    return batch_anomalies.score_batches(
        profiles, timestamp_literal(learn_before), min_batches=min_batches
    )


def suggested_rules(
    spark: SparkSession, data_dir: str, learn_before: str = "2025-06-16"
) -> DataFrame:
    """Suggest rules satisfied by a feed's earlier batches and evaluate them on its later ones."""
    orders, batches = read_orders_and_batches(spark, data_dir)
    configured_rules = QUALITY_RULES.read(spark, data_dir)
    return suggest_rules(
        orders, batches, configured_rules, timestamp_literal(learn_before)
    )
