"""Iterative repairs that run until a batch converges.

Regardless of the number of passes, a batch's rows are read twice: once to compute value counts,
and once to apply the combined result of all passes.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, bool_or, col, concat, count, lit, when
from pyspark.sql.types import DoubleType

from batchward.functions import cells
from batchward.functions.numeric import finite_or_null, weighted_mean
from batchward.operators.joins import join_on_batch_id
from batchward.operators.keys import is_retained_row, mark_duplicates
from batchward.operators.metrics import count_values
from batchward.operators.trimming import compute_trimmed_ranges
from batchward.workspace import checkpoint_eagerly


class RepairLoopResult(NamedTuple):
    """The repaired ``rows``, and a ``report`` with one row per batch."""

    rows: DataFrame
    report: DataFrame


def filter_until_stable(
    df: DataFrame, column: str, z_threshold: float = 3.0, max_passes: int = 30
) -> RepairLoopResult:
    """Apply the z-score filter iteratively, so that extreme outliers cannot mask smaller ones.

    The report has ``passes`` (the number that dropped rows), ``stable`` (whether the batch
    converged) and ``rows_before`` (the number of input rows with a finite value).
    """
    value = finite_or_null(col(column).cast("double"))
    value_counts_df = checkpoint_eagerly(count_values(df, value))
    sizes_df = value_counts_df.groupBy("batch_id").agg(
        F.sum("copies").alias("rows_before")
    )
    pass_limits_df = sizes_df.withColumn("max_passes", lit(max_passes))
    ranges_df = checkpoint_eagerly(
        compute_trimmed_ranges(value_counts_df, pass_limits_df, z_threshold)
    )
    filtered_df = (
        join_on_batch_id(df, ranges_df)
        .where(value.between(col("low"), col("high")))
        .select(df.columns)
    )
    return RepairLoopResult(
        filtered_df,
        ranges_df.select("batch_id", "passes", "stable").join(sizes_df, "batch_id"),
    )


def repair_until_clean(
    df: DataFrame, key: str, column: str, ceiling: float, max_passes: int = 10
) -> RepairLoopResult:
    """Repeatedly repair each batch's first violation until the batch is ``clean`` or ``stuck``.

    The violations and their repairs, in order: duplicate non-null ``key`` (``deduplicate``),
    negative value (``absolute``), value above ``ceiling`` (``outlier``), missing value (``fill``).
    No repair reintroduces an earlier violation, so only the outlier filter can run more than once.
    The report has each batch's ``status`` and the array of ``repairs`` that changed its data.
    """
    if max_passes < 2:
        raise ValueError(
            "max_passes must leave room for deduplication and the sign repair"
        )
    value = col(column)
    data_type = df.schema[column].dataType
    abs_value = cells.made_absolute(value, data_type)
    deduplicated_df = mark_duplicates(df, [col(key)], exempt=col(key).isNull()).where(
        is_retained_row()
    )
    value_counts_df = checkpoint_eagerly(
        deduplicated_df.groupBy(
            "batch_id", abs_value.cast("double").alias("value")
        ).agg(
            bool_or(col("copies") > 1).alias("had_copies"),
            bool_or((value < 0).eqNullSafe(True)).alias("had_negatives"),
            count("*").alias("copies"),
        )
    )
    plans_df = checkpoint_eagerly(
        _plan_repair_sequences(value_counts_df, ceiling, max_passes)
    )

    is_outlier = ~abs_value.between(col("low"), col("high"))
    repaired_df = (
        join_on_batch_id(deduplicated_df, plans_df.drop("status", "repairs"))
        .where(cells.is_missing(abs_value, data_type) | ~is_outlier)
        .withColumn(column, cells.fill_missing(abs_value, data_type, col("fill")))
        .select(df.columns)
    )
    return RepairLoopResult(
        repaired_df, plans_df.select("batch_id", "status", "repairs")
    )


def _plan_repair_sequences(
    value_counts_df: DataFrame, ceiling: float, max_passes: int
) -> DataFrame:
    """Compute each batch's repair sequence, final status, retained value range and fill value."""
    value = col("value")
    is_missing = cells.is_missing(value, DoubleType())
    non_missing_df = value_counts_df.where(~is_missing).select(
        "batch_id", "value", "copies"
    )
    violations_df = value_counts_df.groupBy("batch_id").agg(
        bool_or("had_copies").cast("int").alias("deduplicate"),
        bool_or("had_negatives").cast("int").alias("absolute"),
        bool_or(~is_missing & (value > ceiling)).alias("was_too_high"),
        bool_or(is_missing).alias("has_gaps"),
    )
    remaining_passes = max_passes - col("deduplicate") - col("absolute")
    pass_limits_df = violations_df.where("was_too_high").withColumn(
        "max_passes", remaining_passes
    )
    ranges_df = checkpoint_eagerly(
        violations_df.join(
            compute_trimmed_ranges(non_missing_df, pass_limits_df, ceiling=ceiling),
            "batch_id",
            "left",
        ).fillna({"passes": 0, "low": float("-inf"), "high": float("inf")})
    )
    inlier_stats_df = (
        join_on_batch_id(non_missing_df, ranges_df)
        .where(value.between(col("low"), col("high")))
        .groupBy("batch_id")
        .agg(
            weighted_mean(value, col("copies")).alias("mean"),
            F.max(value).alias("greatest"),
        )
    )

    exceeds_ceiling = (col("greatest") > ceiling).eqNullSafe(True)
    can_fill = col("mean").isNotNull() & (col("passes") < remaining_passes)
    should_fill = col("has_gaps") & ~exceeds_ceiling & can_fill
    repair_counts = {
        "deduplicate": col("deduplicate"),
        "absolute": col("absolute"),
        "outlier": col("passes"),
        "fill": should_fill.cast("int"),
    }
    is_stuck = exceeds_ceiling | (col("has_gaps") & ~should_fill)
    return ranges_df.join(inlier_stats_df, "batch_id", "left").select(
        "batch_id",
        when(is_stuck, "stuck").otherwise("clean").alias("status"),
        concat(
            *[array_repeat(lit(name), n) for name, n in repair_counts.items()]
        ).alias("repairs"),
        "low",
        "high",
        when(should_fill, col("mean")).alias("fill"),
    )
