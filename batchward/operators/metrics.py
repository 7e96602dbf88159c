"""Per-batch metrics and their rollups over longer periods."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from batchward.functions import numeric
from batchward.functions.temporal import truncate_to_period

# 2^14 registers give a standard error of 0.8% in at most 16 KiB per batch.
_SKETCH_BITS = 14


@dataclass(frozen=True, eq=False)
class Metric:
    """A named aggregate over a batch's rows.

    If ``over_values_of`` is set, the aggregate runs over that column's distinct non-null values,
    with their counts in ``copies``. ``if_empty`` is the default for a batch with no input.
    """

    name: str
    aggregate: Column
    over_values_of: str | None = None
    if_empty: int | None = None


def row_count(name: str = "row_count") -> Metric:
    """Return a metric for the number of rows."""
    return Metric(name, count("*"), if_empty=0)


def completeness(name: str, column: str) -> Metric:
    """Return a metric for the fraction of non-null values. NaN counts as non-null."""
    return Metric(name, count(column) / count("*"))


def mean(name: str, column: str) -> Metric:
    """Return a metric for the mean of the finite values."""
    return Metric(name, numeric.mean(numeric.finite_or_null(col(column))))


def stddev(name: str, column: str) -> Metric:
    """Return a metric for the population standard deviation of the finite values."""
    return Metric(name, numeric.stddev(numeric.finite_or_null(col(column))))


def distinct_count(name: str, column: str) -> Metric:
    """Return a metric for the exact number of distinct non-null values."""
    return Metric(name, count("*"), over_values_of=column, if_empty=0)


def uniqueness(name: str, column: str) -> Metric:
    """Return a metric for the fraction of non-null rows whose value occurs exactly once."""
    return Metric(
        name, count_if(col("copies") == 1) / F.sum("copies"), over_values_of=column
    )


def order_analyzers() -> list[Metric]:
    """Return the five metrics recorded for every batch of orders."""
    return [
        row_count(),
        completeness("total_completeness", "order_total"),
        mean("total_mean", "order_total"),
        stddev("total_stddev", "order_total"),
        distinct_count("distinct_customers", "customer_id"),
    ]


def measure(
    df: DataFrame, batches_df: DataFrame, metrics: Iterable[Metric]
) -> DataFrame:
    """Return ``batches_df``, including empty batches, with a column for each metric.

    All row-level metrics share one scan and shuffle one row per task and batch. Each column with
    value-level metrics adds a scan of just that column, shuffled by batch and value to avoid skew
    from large batches or frequent values.
    """
    metrics = list(metrics)
    aggregates_by_column = defaultdict(list)
    for metric in metrics:
        aggregates_by_column[metric.over_values_of].append(
            metric.aggregate.alias(metric.name)
        )

    metrics_df = batches_df
    for column, aggregates in aggregates_by_column.items():
        source_df = df if column is None else count_values(df, col(column))
        metrics_df = metrics_df.join(
            source_df.groupBy("batch_id").agg(*aggregates), "batch_id", "left"
        )
    return metrics_df.select(
        *batches_df.columns,
        *[
            coalesce(metric.name, lit(metric.if_empty)).alias(metric.name)
            for metric in metrics
        ],
    )


def count_values(df: DataFrame, value: Column) -> DataFrame:
    """Count the occurrences of each non-null ``value`` per batch, as ``copies``."""
    return (
        df.where(value.isNotNull())
        .groupBy("batch_id", value.alias("value"))
        .agg(count("*").alias("copies"))
    )


def feed_arrival_window() -> WindowSpec:
    """Return a window over each feed's batches in arrival order. Expects one row per batch."""
    return Window.partitionBy("feed").orderBy("arrived_at", "batch_id")


def mergeable_metrics(column: str) -> list[Metric]:
    """Return partial aggregates that ``merge_metrics`` can combine across groups of rows."""
    value = numeric.finite_or_null(col(column))
    return [
        row_count(),
        Metric("present_count", count(column), if_empty=0),
        Metric("finite_count", count(value), if_empty=0),
        mean("mean", column),
        stddev("stddev", column),
        Metric("min", F.min(value)),
        Metric("max", F.max(value)),
    ]


def merge_metrics(
    partials_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge ``mergeable_metrics`` per key as if computed over all rows, and add ``extra_aggs``.

    The combined variance is the within-group variance plus the between-group variance, which is
    more numerically stable than a difference of sums of squares.
    """
    key_window = Window.partitionBy(*keys)
    weight = col("finite_count")
    min_value = F.min("min").over(key_window)
    max_value = F.max("max").over(key_window)
    may_overflow = greatest(-min_value, max_value) > numeric.OVERFLOW_THRESHOLD
    scale = col("unit")
    scaled_mean = col("mean") / scale
    scaled_stddev = col("stddev") / scale
    weighted_mean = try_divide(
        F.sum(scaled_mean * weight).over(key_window), F.sum(weight).over(key_window)
    )
    variance_term = scaled_stddev**2 + (scaled_mean - col("pooled_mean") / scale) ** 2
    merged_stddev = sqrt(try_divide(F.sum(variance_term * weight), F.sum(weight)))
    return (
        partials_df.withColumn(
            "unit", when(may_overflow, numeric.OVERFLOW_SCALE).otherwise(1.0)
        )
        .withColumn(
            "pooled_mean", numeric.clamp(weighted_mean * scale, min_value, max_value)
        )
        .groupBy(*keys)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("row_count", "present_count", "finite_count")
            ],
            F.min("pooled_mean").alias("mean"),
            (merged_stddev * F.max(scale)).alias("stddev"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
            *extra_aggs,
        )
    )


def merged_completeness() -> Column:
    """Compute the fraction of non-null values from the ``mergeable_metrics`` columns."""
    return try_divide("present_count", "row_count")


def roll_up(
    metrics_df: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Merge batch metrics by feed and arrival period, with the batch count in ``batches``."""
    period_structs = [
        struct(
            lit(period).alias("period_kind"),
            truncate_to_period(col("arrived_at"), period).alias("period_start"),
        )
        for period in periods
    ]
    periods_df = metrics_df.select("*", inline(array(*period_structs)))
    return merge_metrics(
        periods_df, ["feed", "period_kind", "period_start"], count("*").alias("batches")
    )


def distinct_sketch(column: str) -> Metric:
    """Return a metric for a column's HyperLogLog sketch, which ``estimate_distinct`` can merge."""
    return Metric("sketch", hll_sketch_agg(column, _SKETCH_BITS))


def estimate_distinct(sketches_df: DataFrame, window_size: int = 7) -> DataFrame:
    """Estimate distinct values in each batch and in its feed's last ``window_size`` batches."""
    trailing_window = feed_arrival_window().rowsBetween(
        1 - window_size, Window.currentRow
    )
    return sketches_df.select(
        "batch_id",
        count("*").over(trailing_window).cast("int").alias("span_batches"),
        coalesce(hll_sketch_estimate("sketch"), lit(0)).alias("in_batch"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            "in_span"
        ),
    )
