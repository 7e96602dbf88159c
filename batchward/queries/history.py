"""Jobs that maintain and query incident history and published metric history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from batchward.operators import anomalies, diagnoses, incidents, routing, run_history
from batchward.operators.anomalies import POINT_KEY, SERIES_KEY
from batchward.operators.clean_baseline import detect_clean_baseline_anomalies
from batchward.operators.incidents import INCIDENT_KEY
from batchward.operators.keys import get_latest_per_key, split_by_range
from batchward.plans import stores
from batchward.plans.outputs import Outputs
from batchward.sources.tables import (
    INCIDENT_WRITES,
    METRIC_HISTORY,
    PAST_RUNS,
    read_run_diagnoses,
    read_runs,
)


def incident_store_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 2
) -> DataFrame:
    """Incrementally upsert the write log into the incident table, keeping the latest per key."""
    path = Outputs.for_input(spark, data_dir, output).path("incident_store")
    store = stores.open_incident_store(spark, path)
    writes = INCIDENT_WRITES.read(spark, data_dir)
    for load in split_by_range(writes, "write_id", loads):
        store.upsert(load)
    return store.read().select(*INCIDENT_KEY, *writes.drop(*INCIDENT_KEY).columns)


def incident_log_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each run's action and outcome into the audit log, seeded with historical incidents."""
    log = Outputs.for_input(spark, data_dir, output).incident_log
    if not log.load_count():
        historical_writes = INCIDENT_WRITES.read(spark, data_dir)
        log.upsert(get_latest_per_key(historical_writes, INCIDENT_KEY, ["write_id"]))
    routed = routing.route_runs(
        read_runs(spark, data_dir), read_run_diagnoses(spark, data_dir)
    )
    log.upsert(
        routing.build_incident_records(
            routed, "run", "run_id", "started_at", ["dataset_id"]
        )
    )
    return log.read().select(
        *INCIDENT_KEY, "dataset_id", "outcome", "action_taken", "root_cause", "severity"
    )


def _read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.get_latest_incidents(INCIDENT_WRITES.read(spark, data_dir))


def incident_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incidents by cause, severity and action, with repeat rate and last-seen time."""
    return incidents.summarize_patterns(_read_incidents(spark, data_dir))


def fix_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repair success rates and seven-day recurrence counts by cause and fix type."""
    return incidents.fix_effectiveness(_read_incidents(spark, data_dir))


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed repair success rates per confidence bucket, for tuning that guardrail."""
    return incidents.compute_confidence_calibration(_read_incidents(spark, data_dir))


def known_fix_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest successful repair for each reply's cause, preferring the same dataset."""
    replies = read_run_diagnoses(spark, data_dir)
    parsed = diagnoses.deduplicate_diagnoses(
        replies, ["run_id", "received_at", "root_cause"]
    )
    datasets = PAST_RUNS.read(spark, data_dir).select("run_id", "dataset_id")
    lookup_requests = parsed.join(datasets, "run_id", "left")
    return incidents.find_known_fixes(lookup_requests, _read_incidents(spark, data_dir))


def incident_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when one cause affected unusually many datasets, suggesting a shared failure."""
    return incidents.detect_spikes(_read_incidents(spark, data_dir))


def metric_store_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 2
) -> DataFrame:
    """Incrementally upsert published points into the metric table, including late corrections."""
    path = Outputs.for_input(spark, data_dir, output).path("metric_store")
    store = stores.metric_store(spark, path)
    for load in split_by_range(METRIC_HISTORY.read(spark, data_dir), "point_id", loads):
        store.upsert(stores.prepare_metric_load(load))
    is_corrected = (col("point_id") != col("first_point_id")).alias("corrected")
    return store.read().select(
        *POINT_KEY, "point_id", "metric_value", "first_value", is_corrected
    )


def _read_metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    points = anomalies.get_latest_points(METRIC_HISTORY.read(spark, data_dir))
    return points.select(*POINT_KEY, "metric_value")


def metric_history_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag points more than three standard deviations from the mean of the previous seven."""
    return anomalies.detect_rolling_anomalies(
        _read_metric_points(spark, data_dir), SERIES_KEY, ["measured_at"]
    )


def metric_anomalies_clean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag points against an anomaly-free baseline that adapts to sustained level shifts."""
    return detect_clean_baseline_anomalies(
        _read_metric_points(spark, data_dir), SERIES_KEY, ["measured_at"]
    )


def failure_warning_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each failing run to its dataset's latest metric anomaly in the preceding 24 hours."""
    anomalous_points = metric_history_anomalies(spark, data_dir).where("is_anomaly")
    return run_history.find_preceding_anomalies(
        read_runs(spark, data_dir), anomalous_points
    )
