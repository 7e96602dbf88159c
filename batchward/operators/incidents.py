"""Incident history analytics: recurring causes, fix effectiveness, spikes and episodes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    make_dt_interval,
    nullif,
    struct,
    try_divide,
    unix_date,
    when,
)

from batchward.functions.temporal import to_day
from batchward.functions.text import first_matching_label, normalize_cause
from batchward.operators.diagnoses import AUTO_FIX, CRITICAL
from batchward.operators.keys import get_latest_per_key
from batchward.operators.routing import FAILED, SUCCESS
from batchward.operators.series import with_forward_fill

INCIDENT_KEY = ("incident_id", "incident_at")
UNKNOWN = "unknown"


def get_latest_incidents(writes: DataFrame) -> DataFrame:
    """Return the latest write per incident, adding its normalized ``cause`` (null if empty)."""
    cause = nullif(normalize_cause(col("root_cause")), lit(""))
    return get_latest_per_key(writes, INCIDENT_KEY, ["write_id"]).withColumn(
        "cause", cause
    )


def _is_fix_attempt() -> Column:
    return (col("action_taken") == AUTO_FIX) & col("fix_type").isNotNull()


def summarize_patterns(incidents: DataFrame) -> DataFrame:
    """Aggregate incidents by cause, severity and action.

    ``repeat_rate`` is the fraction of a group's incidents that recur on an already affected dataset.
    """
    keys = [
        coalesce(n, lit(UNKNOWN)).alias(n)
        for n in ("cause", "severity", "action_taken")
    ]
    attributed_count = count("dataset_id")
    dataset_count = count_distinct("dataset_id")
    return incidents.groupBy(*keys).agg(
        count("*").alias("incidents"),
        dataset_count.alias("datasets"),
        try_divide(attributed_count - dataset_count, attributed_count).alias(
            "repeat_rate"
        ),
        F.min("incident_at").alias("first_seen"),
        F.max("incident_at").alias("last_seen"),
    )


def fix_effectiveness(incidents: DataFrame, recurrence_days: int = 7) -> DataFrame:
    """Count attempts, successes and recurrences per cause and fix type.

    ``relapses`` counts successful fixes followed within ``recurrence_days`` by an incident with the
    same dataset and cause. Only the next such incident matters, so a forward fill in reverse time
    order finds it without a self-join.
    """
    incident_at = col("incident_at")
    with_cause = incidents.where(col("cause").isNotNull())
    # Every incident emits an occurrence row (is_sighting), and fix attempts also emit a lookup row.
    # Lookup rows sort first on timestamp ties, so they only match strictly later occurrences.
    occurrence_flags = when(_is_fix_attempt(), lit([False, True])).otherwise(
        lit([True])
    )
    events = with_cause.withColumn("is_sighting", explode(occurrence_flags)).select(
        "dataset_id",
        "cause",
        "write_id",
        "incident_at",
        "is_sighting",
        "fix_type",
        (col("outcome") == SUCCESS).alias("succeeded"),
        (
            lit("1970-01-01").cast(incidents.schema["incident_at"].dataType)
            - incident_at
        ).alias("back"),
        when(col("is_sighting") & col("dataset_id").isNotNull(), incident_at).alias(
            "seen_at"
        ),
    )
    with_next_incident = with_forward_fill(
        events,
        ["dataset_id", "cause"],
        ["back", "is_sighting", "write_id"],
        "seen_at",
        "next_at",
    )
    has_recurred = col("next_at") - incident_at <= make_dt_interval(
        days=lit(recurrence_days)
    )
    return (
        with_next_incident.where(~col("is_sighting"))
        .groupBy("cause", "fix_type")
        .agg(
            count("*").alias("attempts"),
            count_if("succeeded").alias("successes"),
            (count_if("succeeded") / count("*")).alias("success_rate"),
            count_if(col("succeeded") & has_recurred).alias("relapses"),
        )
    )


def get_completed_attempts(incidents: DataFrame) -> DataFrame:
    """Return incidents whose auto-fix either succeeded or failed."""
    is_completed = col("outcome").isin(SUCCESS, FAILED)
    return incidents.where((col("action_taken") == AUTO_FIX) & is_completed)


def compute_confidence_calibration(
    incidents: DataFrame, bucket_percent: int = 5
) -> DataFrame:
    """Compute the observed success rate per fix type and confidence bucket.

    The ``*_from_here`` columns aggregate a bucket with all higher ones, showing what a confidence
    guardrail at ``from_percent`` would allow. Scores outside [0, 1] are ignored.
    """
    score = col("confidence_score")
    attempts = col("attempts")
    successes = col("successes")
    # Cast to decimal because 0.55 * 100 is not exactly 55 in floating point.
    percent = least(floor(score.cast("decimal(10,9)") * 100), lit(99))
    bucket = (floor(percent / bucket_percent) * bucket_percent).cast("int")
    cumulative_window = Window.partitionBy("fix_type").orderBy(desc("from_percent"))
    return (
        get_completed_attempts(incidents)
        .where(score.between(0, 1) & col("fix_type").isNotNull())
        .groupBy("fix_type", bucket.alias("from_percent"))
        .agg(
            count("*").alias("attempts"),
            count_if(col("outcome") == SUCCESS).alias("successes"),
            avg(score).alias("mean_confidence"),
        )
        .withColumn("success_rate", successes / attempts)
        .withColumn("attempts_from_here", F.sum(attempts).over(cumulative_window))
        .withColumn(
            "success_rate_from_here",
            F.sum(successes).over(cumulative_window) / col("attempts_from_here"),
        )
    )


def find_known_fixes(diagnoses: DataFrame, incidents: DataFrame) -> DataFrame:
    """Find the latest successful fix for each diagnosis's cause as of the time it was received.

    ``diagnoses`` must have ``response_id``, ``received_at``, ``root_cause`` and ``dataset_id``.
    Fixes on the same dataset take precedence. The as-of join is implemented as a union and forward
    fill, so a frequent cause never leads to join fan-out.
    """
    fix = struct("incident_id", "incident_at", "fix_type")
    successful_fixes = incidents.where(
        _is_fix_attempt() & (col("outcome") == SUCCESS) & col("cause").isNotNull()
    ).select(
        "cause",
        "dataset_id",
        col("incident_at").alias("moment"),
        lit(False).alias("is_question"),
        col("write_id").alias("id"),
        fix.alias("repair"),
    )
    lookups = diagnoses.select(
        normalize_cause(col("root_cause")).alias("cause"),
        "dataset_id",
        col("received_at").alias("moment"),
        lit(True).alias("is_question"),
        col("response_id").alias("id"),
    )
    order_by = ["moment", "is_question", "id"]
    timeline = successful_fixes.unionByName(lookups, allowMissingColumns=True)
    timeline = with_forward_fill(
        timeline, ["cause", "dataset_id"], order_by, "repair", "own"
    )
    timeline = with_forward_fill(timeline, ["cause"], order_by, "repair", "anyones")

    same_dataset_fix = when(col("dataset_id").isNotNull(), col("own"))
    scopes = {
        "dataset": same_dataset_fix.isNotNull(),
        "any": col("anyones").isNotNull(),
    }
    return (
        timeline.where("is_question")
        .withColumn("best", coalesce(same_dataset_fix, "anyones"))
        .select(
            col("id").alias("response_id"),
            "cause",
            first_matching_label(scopes, "none").alias("match_scope"),
            "best.*",
        )
    )


def detect_spikes(
    incidents: DataFrame,
    lookback_days: int = 14,
    factor: int = 3,
    min_datasets: int = 3,
) -> DataFrame:
    """Flag days when a cause's dataset count exceeds ``factor`` times its trailing average."""
    cause_window = Window.partitionBy("cause").orderBy(unix_date("incident_day"))
    lookback_window = cause_window.rangeBetween(-lookback_days, -1)
    dataset_count = col("datasets")
    lookback_total = coalesce(F.sum(dataset_count).over(lookback_window), lit(0))
    return (
        incidents.where(col("cause").isNotNull() & col("dataset_id").isNotNull())
        .groupBy("cause", to_day(col("incident_at")).alias("incident_day"))
        .agg(count_distinct("dataset_id").alias("datasets"))
        .withColumns(
            {
                "usual_datasets": lookback_total / lookback_days,
                "is_spike": (dataset_count >= min_datasets)
                & (dataset_count * lookback_days > lookback_total * factor),
            }
        )
    )


def as_episodes(writes: DataFrame) -> DataFrame:
    """Convert each write with a ``dataset_id`` to a single-write episode for ``unite_episodes``.

    ``writes`` must already be deduplicated.
    """
    return writes.where(col("dataset_id").isNotNull()).select(
        "dataset_id",
        col("incident_at").alias("began_at"),
        col("incident_at").alias("ended_at"),
        lit(1).cast("bigint").alias("writes"),
        col("severity").eqNullSafe(CRITICAL).cast("bigint").alias("critical_writes"),
    )


def unite_episodes(episodes: DataFrame) -> DataFrame:
    """Merge each dataset's episodes that overlap or are less than 24 hours apart.

    Episodes that start on the same calendar day always merge. Pre-aggregating them limits the
    window input to one row per day, even for a high-volume dataset.
    """
    aggregations = [
        F.min("began_at").alias("began_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("writes").alias("writes"),
        F.sum("critical_writes").alias("critical_writes"),
    ]
    dataset_window = Window.partitionBy("dataset_id").orderBy("began_at")
    previous_end = F.max("ended_at").over(
        dataset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = col("began_at") - previous_end >= make_dt_interval(days=lit(1))
    return (
        episodes.groupBy("dataset_id", to_day(col("began_at")).alias("day"))
        .agg(*aggregations)
        .withColumn("starts_anew", is_new_episode)
        .withColumn("episode", count_if("starts_anew").over(dataset_window))
        .groupBy("dataset_id", "episode")
        .agg(*aggregations)
        .drop("episode")
    )
