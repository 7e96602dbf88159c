"""Quarantine data with its failure reason, and salvage valid rows from failed batches."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from batchward.functions.addresses import build_manifest_path, build_quarantine_path
from batchward.functions.temporal import format_compact_timestamp
from batchward.functions.types import get_quoted_columns
from batchward.operators import routing
from batchward.operators.joins import join_batches, join_on_batch_id, with_group_stats
from batchward.operators.keys import is_retained_row, mark_duplicates
from batchward.operators.metrics import Metric, measure, row_count
from batchward.operators.rules import (
    ORDER_RULES,
    IsFresh,
    IsUnique,
    Rule,
    first_violated_rule,
)
from batchward.workspace import checkpoint_eagerly

# The fields of a quarantine manifest.
MANIFEST_FIELDS = (
    "original_path",
    "quarantine_path",
    "quarantine_timestamp",
    "reason",
    "severity",
    "quality_results",
)


def manifests(
    routed_df: DataFrame, timestamp_column: str, quality_results: Column
) -> DataFrame:
    """Return the runs routed to quarantine, with ``MANIFEST_FIELDS`` and ``manifest_path`` added.

    Uses the run's timestamp rather than the current time, so reruns produce the same manifest.
    """
    input_path = col("input_path")
    timestamp = format_compact_timestamp(col(timestamp_column))
    return routed_df.where(col("route") == routing.QUARANTINE).withColumns(
        {
            "original_path": input_path,
            "quarantine_timestamp": timestamp,
            "quarantine_path": build_quarantine_path(input_path, timestamp),
            "manifest_path": build_manifest_path(input_path, timestamp),
            "reason": routing.reported_reason(),
            "severity": routing.reported_severity(),
            "quality_results": quality_results,
        }
    )


def with_manifest_collision_count(manifests_df: DataFrame) -> DataFrame:
    """Add ``sharing_runs``: how many runs started in the same second and share a manifest path."""
    collisions_df = (
        manifests_df.groupBy("manifest_path")
        .agg(count("*").alias("sharing_runs"))
        .where(col("sharing_runs") > 1)
    )
    counted_df = with_group_stats(
        manifests_df, collisions_df, "manifest_path", "sharing_runs", spread_by="run_id"
    )
    return counted_df.fillna({"sharing_runs": 1})


def with_quarantine_metadata(
    df: DataFrame, quarantined_batches_df: DataFrame
) -> DataFrame:
    """Add the batch's quarantine reason, timestamp and failure counts to each row.

    An existing ``quarantine_reason`` column in ``df`` is preserved.
    """
    metadata_df = quarantined_batches_df.select(
        "batch_id",
        col("reason").alias("quarantine_reason"),
        format_compact_timestamp(col("arrived_at")).alias("quarantine_timestamp"),
        "failed_rules",
        "anomalies_detected",
    )
    lookup_df = (
        metadata_df.drop("quarantine_reason")
        if "quarantine_reason" in df.columns
        else metadata_df
    )
    data_columns = get_quoted_columns(df.drop("quarantine_reason"))
    return join_on_batch_id(df, lookup_df).select(
        *data_columns, *metadata_df.columns[1:]
    )


class SalvageResult(NamedTuple):
    """The rows to publish, the quarantined rows with their reason, and one report row per batch."""

    released: DataFrame
    held: DataFrame
    report: DataFrame


def salvage_valid_rows(
    df: DataFrame, batches_df: DataFrame, rules: Sequence[Rule] = ORDER_RULES
) -> SalvageResult:
    """Split each failing batch into publishable and quarantined rows.

    Rows that violate a row-level rule are quarantined, and the rest are deduplicated, keeping the
    last row per key. The remaining rows are released if they pass the batch freshness check.
    ``rules`` must contain exactly one uniqueness rule and one freshness rule.
    """
    (uniqueness_rule,) = (rule for rule in rules if isinstance(rule, IsUnique))
    (freshness_rule,) = (rule for rule in rules if isinstance(rule, IsFresh))
    reason = col("quarantine_reason")
    marked_df = mark_duplicates(
        df.withColumn("quarantine_reason", first_violated_rule(rules)),
        [col(uniqueness_rule.column)],
        keep_last=True,
        exempt=reason.isNotNull(),
        reused=True,
    ).withColumn(
        "quarantine_reason",
        when(is_retained_row(), reason).otherwise(uniqueness_rule.name),
    )

    metrics = [
        row_count(),
        Metric("invalid_rows", count_if(reason != uniqueness_rule.name), if_empty=0),
        Metric("duplicate_rows", count_if(reason == uniqueness_rule.name), if_empty=0),
        Metric("newest", F.max(when(reason.isNull(), col(freshness_rule.column)))),
    ]
    rejected_count = col("invalid_rows") + col("duplicate_rows")
    is_released = col("released")
    report_df = checkpoint_eagerly(
        measure(marked_df, batches_df.select("batch_id", "arrived_at"), metrics)
        .withColumn(
            "released",
            freshness_rule.accepts(freshness_rule.actual(col("newest"))).eqNullSafe(
                True
            ),
        )
        .where((rejected_count > 0) | ~is_released)
        .withColumn(
            "released_rows",
            when(is_released, col("row_count") - rejected_count).otherwise(0),
        )
        .withColumn("held_rows", col("row_count") - col("released_rows"))
        .drop("arrived_at", "newest")
    )

    classified_df = join_batches(
        marked_df, report_df.select("batch_id", "released")
    ).withColumn(
        "quarantine_reason", coalesce(reason, when(~is_released, freshness_rule.name))
    )
    return SalvageResult(
        classified_df.where(reason.isNull()).select(get_quoted_columns(df)),
        classified_df.where(reason.isNotNull()).select(*get_quoted_columns(df), reason),
        report_df,
    )
