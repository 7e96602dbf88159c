"""Queries that build diagnoses, decisions, alerts and reports from logged quality run summaries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json, try_parse_json

from batchward.operators import (
    diagnoses,
    diagnosis_reports,
    quarantine,
    routing,
    run_history,
    summaries,
)
from batchward.operators.diagnoses import DIAGNOSIS_FIELDS
from batchward.operators.rules import SUMMARY_COUNTS
from batchward.plans.model_calls import (
    DEFAULT_POLICY,
    CallPolicy,
    Model,
    collect_replies,
)
from batchward.plans.outputs import Outputs
from batchward.sinks.record_log import AppendOnlyLog
from batchward.sources.tables import PAST_RUNS, read_run_diagnoses, read_runs


def summary_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each run from its JSON summary as successful, needing diagnosis or errored."""
    parsed = summaries.parse_summaries(read_runs(spark, data_dir))
    return parsed.select("run_id", "dataset_id", *SUMMARY_COUNTS, "gate", "consistent")


def diagnosis_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an LLM request for each run that needs a diagnosis, in JSON Lines format."""
    path = Outputs.for_input(spark, data_dir, output).path("diagnosis_requests")
    log = AppendOnlyLog(spark, path, "run_id", file_format="json")
    requests = summaries.build_run_diagnosis_requests(read_runs(spark, data_dir))
    log.append(requests)
    return log.read(requests.schema)


def diagnosis_model_replies(
    spark: SparkSession,
    data_dir: str,
    connect: Callable[[], Model],
    output: str | None = None,
    policy: CallPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Call the LLM for each failing run that has no reply yet, and store the replies."""
    path = Outputs.for_input(spark, data_dir, output).path("model_replies")
    requests = summaries.build_run_diagnosis_requests(read_runs(spark, data_dir))
    return collect_replies(
        requests, connect, AppendOnlyLog(spark, path, "run_id"), policy
    )


def diagnosis_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reply into a normalised diagnosis, using keyword matching if JSON is invalid."""
    replies = read_run_diagnoses(spark, data_dir)
    return diagnoses.deduplicate_diagnoses(
        replies, ["run_id", "parsed", *DIAGNOSIS_FIELDS]
    )


def diagnosis_fix_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a typed repair request from each reply that contains fix instructions."""
    fixes = diagnoses.deduplicate_diagnoses(
        read_run_diagnoses(spark, data_dir), ["run_id", "fix"]
    )
    return fixes.where(col("fix").isNotNull()).select("response_id", "run_id", "fix.*")


def diagnosis_parse_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of replies with valid JSON and of silent fallbacks to defaults."""
    return diagnosis_reports.summarize_parse_health(read_run_diagnoses(spark, data_dir))


def diagnosis_decision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide the action for each reply, applying safety guardrails based on its run's summary."""
    replies = read_run_diagnoses(spark, data_dir)
    parsed = diagnoses.deduplicate_diagnoses(replies, ["run_id", *DIAGNOSIS_FIELDS])
    decisions = diagnoses.as_decisions(
        diagnoses.decide_actions(parsed, read_runs(spark, data_dir))
    )
    return decisions.select(
        "response_id", "run_id", *DIAGNOSIS_FIELDS, "guardrail_applied"
    )


def guardrail_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each guardrail overrides the model's proposed action."""
    replies = read_run_diagnoses(spark, data_dir)
    return diagnosis_reports.summarize_guardrail_impact(
        replies, read_runs(spark, data_dir)
    )


def _read_and_route_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.route_runs(
        read_runs(spark, data_dir), read_run_diagnoses(spark, data_dir)
    )


def run_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each run to publish, repair, quarantine or alert by its summary and latest reply."""
    columns = ["run_id", "gate", "response_id", "final_action", "route", "outcome"]
    return _read_and_route_runs(spark, data_dir).select(columns)


def alert_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one alert per unsuccessful run, partitioned by channel (general or critical)."""
    path = Outputs.for_input(spark, data_dir, output).path("run_alerts")
    log = AppendOnlyLog(spark, path, "run_id", partition_by=("channel",))
    alerts = routing.alerts(
        _read_and_route_runs(spark, data_dir), ["run_id", "dataset_id"], "started_at"
    )
    log.append(alerts)
    return log.read(alerts.schema)


def quarantine_manifests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a JSON manifest for each quarantined run and count manifest path collisions."""
    path = Outputs.for_input(spark, data_dir, output).path("run_manifests")
    log = AppendOnlyLog(spark, path, "run_id", file_format="json")
    summary = try_parse_json("summary_json")
    quarantined = quarantine.manifests(
        _read_and_route_runs(spark, data_dir), "started_at", summary
    )
    manifests = quarantined.select(
        "run_id", "manifest_path", *quarantine.MANIFEST_FIELDS
    )
    log.append(manifests)
    return quarantine.with_manifest_collision_count(log.read(manifests.schema)).select(
        "run_id",
        "original_path",
        "quarantine_timestamp",
        "quarantine_path",
        "manifest_path",
        "sharing_runs",
        "reason",
        "severity",
        to_json(struct(*quarantine.MANIFEST_FIELDS)).alias("manifest_json"),
    )


def failing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each failed or anomalous rule in the stored summaries."""
    return run_history.failing_rules(read_runs(spark, data_dir))


def rule_failure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequently breached rules for each dataset."""
    return run_history.rank_breached_rules(read_runs(spark, data_dir))


def rule_cofailure_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of rules that frequently fail together, which indicate recurring issues."""
    return run_history.find_cofailure_sets(read_runs(spark, data_dir))


def dataset_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's weekly clean run rate alongside the previous week's."""
    return run_history.build_weekly_scorecard(read_runs(spark, data_dir))


def outage_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each dataset's outages (consecutive unsuccessful runs) and their time to recovery."""
    return run_history.find_outages(read_runs(spark, data_dir))


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each dataset's run schedule, which quality rules cannot detect."""
    return run_history.find_schedule_gaps(PAST_RUNS.read(spark, data_dir))
