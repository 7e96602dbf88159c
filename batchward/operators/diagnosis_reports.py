"""Reports on LLM replies: parse health, latency and guardrail overrides."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    make_dt_interval,
    struct,
)

from batchward.functions.numeric import weighted_mean
from batchward.functions.temporal import to_day, seconds_between
from batchward.operators.diagnoses import decide_actions, deduplicate_diagnoses

RUN_TIME_LIMIT_HOURS = 2


def summarize_parse_health(replies: DataFrame) -> DataFrame:
    """Count replies per day by parse status, including those that silently used a default."""
    flags = ["has_braces", "parsed", "severity_stated", "action_stated"]
    has_braces, is_parsed, severity_stated, action_stated = map(col, flags)
    return (
        deduplicate_diagnoses(replies, ["received_at", *flags])
        .groupBy(to_day(col("received_at")).alias("received_day"))
        .agg(
            count("*").alias("responses"),
            count_if(~has_braces).alias("no_json"),
            count_if(has_braces & ~is_parsed).alias("bad_json"),
            count_if(is_parsed).alias("valid_json"),
            count_if(is_parsed & ~severity_stated).alias("odd_severity"),
            count_if(is_parsed & ~action_stated).alias("odd_action"),
        )
    )


def summarize_guardrail_impact(replies: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize replies by proposed action, final action and guardrail applied.

    Equivalent replies within a run are pre-aggregated before the join to the run summary.
    """
    group_keys = ["run_id", "recommended_action", "severity", "confidence_score"]
    reply_counts = (
        deduplicate_diagnoses(replies, group_keys).groupBy(group_keys).count()
    )
    action_window = Window.partitionBy("proposed_action")
    return (
        decide_actions(reply_counts, runs)
        .groupBy(
            col("recommended_action").alias("proposed_action"),
            "final_action",
            coalesce("guardrail_applied", lit("none")).alias("guardrail"),
        )
        .agg(
            F.sum("count").alias("responses"),
            count_distinct("run_id").alias("runs"),
            weighted_mean(col("confidence_score"), col("count")).alias(
                "mean_confidence"
            ),
        )
        .withColumn("share", col("responses") / F.sum("responses").over(action_window))
    )


def compute_reply_latency(
    runs: DataFrame, replies: DataFrame, limit_hours: int = RUN_TIME_LIMIT_HOURS
) -> DataFrame:
    """Return each run's reply count and first-reply latency within ``limit_hours`` of its start."""
    runs = runs.select("run_id", "started_at").distinct()
    started_at = col("started_at")
    deadline = started_at + make_dt_interval(hours=lit(limit_hours))
    reply_stats = (
        replies.select("run_id", "response_id", "received_at")
        .join(runs, "run_id")
        .where(col("received_at").between(started_at, deadline))
        # Shuffling by response_id here also lets Spark split skewed run_id partitions in the join.
        .dropDuplicates(["response_id"])
        .groupBy("run_id")
        .agg(
            count("*").alias("timely_responses"),
            F.min(struct("received_at", "response_id")).alias("first"),
        )
    )
    return runs.join(reply_stats, "run_id", "left").select(
        "run_id",
        "started_at",
        coalesce("timely_responses", lit(0)).alias("timely_responses"),
        "first.response_id",
        seconds_between(started_at, col("first.received_at")).alias("wait_seconds"),
        col("first").isNull().alias("timed_out"),
    )
