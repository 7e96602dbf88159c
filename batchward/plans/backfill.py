"""Backfill an existing curated table after a rule change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when, zeroifnull

from batchward.functions.text import first_matching_label
from batchward.operators.feed_rules import FeedRules
from batchward.operators.joins import filter_by_batches
from batchward.operators.metrics import measure, order_analyzers, row_count
from batchward.operators.rules import SUMMARY_FIELDS
from batchward.plans.outputs import Outputs
from batchward.plans.quality import QualityJob
from batchward.workspace import checkpoint_eagerly


def apply_rule_change(
    rows: DataFrame, batches: DataFrame, rules: FeedRules, outputs: Outputs
) -> DataFrame:
    """Recheck ``batches`` against new ``rules``, publishing or withdrawing each accordingly.

    Only batches whose stored rows must change are written. Each batch's check record is upserted
    last and identifies the rule set, so an interrupted backfill can be rerun and rerunning a
    completed one is a no-op. Returns one row per batch with its ``action`` and before/after counts.
    """
    rule_set = rules.fingerprint()
    checks = outputs.checks.read()
    previous_df = checks.select(
        "batch_id",
        col("failed_rules").alias("failed_before"),
        col("curated_rows").alias("rows_before"),
        (col("rule_set") if "rule_set" in checks.columns else lit("")).alias("applied"),
    )
    is_stale = ~col("applied").eqNullSafe(rule_set)
    stale_batches = checkpoint_eagerly(
        batches.join(previous_df, "batch_id", "left").where(is_stale).drop("applied")
    )
    if not stale_batches.isEmpty():
        _recheck_batches(
            filter_by_batches(rows, stale_batches),
            stale_batches,
            rules,
            rule_set,
            outputs,
        )

    current_df = outputs.checks.read().join(batches, "batch_id", "left_semi")
    report_df = current_df.unionByName(
        previous_df.where("false"), allowMissingColumns=True
    ).select(
        "batch_id",
        "failed_before",
        col("failed_rules").alias("failed_now"),
        _backfill_action().alias("action"),
        zeroifnull("rows_before").alias("rows_before"),
    )
    return _with_curated_row_count(report_df, outputs).withColumnRenamed(
        "curated_rows", "rows_after"
    )


def _recheck_batches(
    rows: DataFrame,
    batches: DataFrame,
    rules: FeedRules,
    rule_set: str,
    outputs: Outputs,
) -> None:
    job = QualityJob(outputs, rules)
    metadata_cols = {"rule_set": lit(rule_set), "start_no": lit(job.next_start_no())}
    results = rules.assess(rows, batches, order_analyzers()).withColumns(metadata_cols)
    curated_counts = _with_curated_row_count(batches.select("batch_id"), outputs)
    results = checkpoint_eagerly(results.join(curated_counts, "batch_id"))
    outputs.summaries.put(results.select("batch_id", *SUMMARY_FIELDS))

    # Comparing actual row counts, not check records, also recovers from an interrupted backfill.
    expected_count = when(col("failed_rules") == 0, col("row_count")).otherwise(0)
    job.publish(rows, results.where(col("curated_rows") != expected_count))
    changes = results.select(
        concat_ws("-", "batch_id", "start_no", "rule_set").alias("change_id"),
        *("batch_id", "feed", "rule_set", "failed_before", "failed_rules"),
        _backfill_action().alias("action"),
    )
    changes = changes.where(col("action").isin("published", "withdrawn"))
    outputs.rule_changes.append(outputs.revisions.missing(changes, "batch_id"))
    outputs.checks.upsert(
        _with_curated_row_count(results.drop("curated_rows"), outputs)
    )


def _backfill_action() -> Column:
    passed_before = col("failed_before") == 0
    passes_now = col("failed_rules") == 0
    return first_matching_label(
        {
            "kept": passed_before & passes_now,
            "published": passes_now,
            "withdrawn": passed_before,
        },
        "held",
    )


def _with_curated_row_count(batches: DataFrame, outputs: Outputs) -> DataFrame:
    curated_df = outputs.curated.read("batch_id bigint", batches)
    return measure(curated_df, batches, [row_count("curated_rows")])
