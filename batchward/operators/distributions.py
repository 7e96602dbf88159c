"""Per-batch distribution statistics and drift detection for numeric columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    first,
    lag,
    sqrt,
    try_divide,
    when,
)

from batchward.functions.numeric import (
    finite_or_null,
    is_finite,
    lower_median,
    quartile_fences,
)
from batchward.operators.joins import join_batches, filter_by_batches, with_batch_stats
from batchward.operators.metrics import Metric, feed_arrival_window, measure
from batchward.operators.rules import ANOMALY, PASSED
from batchward.operators.series import with_running_totals
from batchward.operators.statistics import QUARTILES, compute_percentiles
from batchward.workspace import checkpoint_eagerly

# The two-sample Kolmogorov-Smirnov coefficient for a significance level of 0.001.
KS_COEFFICIENT = 1.95


def compute_quartile_report(
    rows: DataFrame, column: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute each batch's exact quartiles and IQR fences, and count its finite outliers."""
    value = col(column)
    lower, upper = quartile_fences(col("q1"), col("q3"), iqr_multiplier)
    fences = compute_percentiles(rows, value, QUARTILES, exact=True).withColumns(
        {"lower_fence": lower, "upper_fence": upper}
    )
    return (
        with_batch_stats(rows.where(is_finite(value)), fences, "inner")
        .groupBy("batch_id")
        .agg(
            *[first(name).alias(name) for name in fences.columns if name != "batch_id"],
            count_if(value < col("lower_fence")).alias("below_count"),
            count_if(value > col("upper_fence")).alias("above_count"),
        )
    )


def compute_drift(rows: DataFrame, batches: DataFrame, column: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from each batch to its feed's previous batch.

    Batches with no finite values are skipped. Values are counted per batch pair, with each batch
    in at most two pairs. Cumulative counts then give both empirical CDFs.
    """
    values = rows.where(is_finite(col(column))).select(
        "batch_id", col(column).alias("value")
    )
    batch_pairs = (
        batches.join(values.select("batch_id").distinct(), "batch_id")
        .select(
            col("batch_id").alias("later"),
            lag("batch_id").over(feed_arrival_window()).alias("earlier"),
        )
        .where(col("earlier").isNotNull())
        .withColumn("batch_id", explode(array("later", "earlier")))
    )
    is_later = col("batch_id") == col("later")
    value_counts = (
        with_batch_stats(values, batch_pairs, "inner")
        .groupBy("later", "earlier", "value")
        .agg(count_if(is_later).alias("n"), count_if(~is_later).alias("m"))
    )
    cdf_diff = col("n_so_far") / col("n_overall") - col("m_so_far") / col("m_overall")
    critical_value = KS_COEFFICIENT * sqrt(
        1 / col("value_count") + 1 / col("previous_count")
    )
    return (
        with_running_totals(value_counts, ["later"], ["value"], ["n", "m"])
        .groupBy(
            col("later").alias("batch_id"), col("earlier").alias("previous_batch_id")
        )
        .agg(
            F.sum("n").alias("value_count"),
            F.sum("m").alias("previous_count"),
            F.max(F.abs(cdf_diff)).alias("distance"),
        )
        .withColumn("drifted", col("distance") > critical_value)
    )


def compute_baseline_ranges(
    rows: DataFrame, batches: DataFrame, column: str
) -> DataFrame:
    """Compute each feed's baseline range as the medians of its batches' 1st and 99th percentiles.

    Taking medians across batches keeps a few bad batches from widening the range.
    """
    batch_rows = filter_by_batches(rows, batches)
    percentiles = compute_percentiles(
        batch_rows, col(column), {"low": 1, "high": 99}, exact=True
    )
    return (
        batches.join(percentiles, "batch_id")
        .groupBy("feed")
        .agg(
            lower_median("low").alias("lower_bound"),
            lower_median("high").alias("upper_bound"),
        )
    )


def check_ranges(
    rows: DataFrame,
    batches: DataFrame,
    ranges: DataFrame,
    column: str,
    threshold: float = 0.95,
) -> DataFrame:
    """Flag a batch as anomalous if at most ``threshold`` of its values are in its feed's range."""
    bounds = checkpoint_eagerly(
        batches.join(ranges, "feed", "left").select(
            "batch_id", "lower_bound", "upper_bound"
        )
    )
    value = finite_or_null(col(column))
    is_in_range = value.between(col("lower_bound"), col("upper_bound"))
    metrics = [
        Metric("value_count", count(value), if_empty=0),
        Metric("in_range_share", try_divide(count_if(is_in_range), count(is_in_range))),
    ]
    return measure(join_batches(rows, bounds), bounds, metrics).withColumn(
        "outcome", when(col("in_range_share") <= threshold, ANOMALY).otherwise(PASSED)
    )
