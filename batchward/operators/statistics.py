"""Per-batch column statistics. Nulls are ignored; use ``finite_or_null`` to ignore NaN/inf too."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    floor,
    greatest,
    lit,
    log1p,
    percentile_approx,
    signum,
    struct,
    when,
)

from batchward.functions import numeric
from batchward.operators.joins import with_batch_stats
from batchward.operators.metrics import count_values
from batchward.operators.series import with_running_totals

QUARTILES = {"q1": 25, "median": 50, "q3": 75}

# Estimates guarantee a rank error of at most 0.01. The sketch is ten times more accurate to allow
# for the error introduced by merging many partial sketches.
_SKETCH_ACCURACY = 1000

# Histogram buckets are about 3% wide, so fewer than 46,000 cover the full range of doubles.
_BUCKETS_PER_LOG_UNIT = 32


def compute_moments(df: DataFrame, value: Column) -> DataFrame:
    """Compute each batch's ``batch_mean`` and population ``batch_stddev``."""
    return df.groupBy("batch_id").agg(
        numeric.mean(value).alias("batch_mean"),
        numeric.stddev(value).alias("batch_stddev"),
    )


def compute_modes(df: DataFrame, value: Column) -> DataFrame:
    """Compute each batch's most frequent value as ``mode``, breaking ties by the smallest value."""
    mode = F.min(struct(-col("copies"), "value"))["value"]
    return count_values(df, value).groupBy("batch_id").agg(mode.alias("mode"))


def approx_percentiles(value: Column, percentiles: Mapping[str, int]) -> list[Column]:
    """Return one aggregate expression per percentile, with a rank error of at most 1%."""
    fractions = [percent / 100 for percent in percentiles.values()]
    estimates = percentile_approx(value, fractions, _SKETCH_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(percentiles)]


def estimated_median(value: Column) -> Column:
    """Return an aggregate expression for the median, with a rank error of at most 1%."""
    return percentile_approx(value, 0.5, _SKETCH_ACCURACY)


def compute_percentiles(
    df: DataFrame, value: Column, percentiles: Mapping[str, int], exact: bool = False
) -> DataFrame:
    """Compute ``value_count`` and the given ``percentiles`` over each batch's finite values.

    An exact percentile is the value at rank ceil(n * percent / 100) and takes two scans; an
    approximate percentile takes one. Neither sorts or shuffles the input rows.
    """
    values = df.select("batch_id", value.alias("value")).where(
        numeric.is_finite(col("value"))
    )
    if exact:
        return _compute_exact_percentiles(values, percentiles)
    percentile_aggs = approx_percentiles(col("value"), percentiles)
    return values.groupBy("batch_id").agg(
        count("*").alias("value_count"), *percentile_aggs
    )


def _compute_exact_percentiles(
    values: DataFrame, percentiles: Mapping[str, int]
) -> DataFrame:
    """Find the histogram bucket for each target rank, then rank only those buckets' values."""
    signed_log = signum("value") * log1p(F.abs(col("value").cast("double")))
    bucketed_df = values.withColumn("bucket", floor(signed_log * _BUCKETS_PER_LOG_UNIT))
    ranks = {
        name: greatest(ceil(col("value_count") * percent / 100), lit(1))
        for name, percent in percentiles.items()
    }

    batch_window = Window.partitionBy("batch_id")
    offset = col("below")
    size = col("inside")
    target_buckets = (
        bucketed_df.groupBy("batch_id", "bucket")
        .agg(count("*").alias("inside"))
        .withColumn("value_count", F.sum(size).over(batch_window))
        .withColumn("below", F.sum(size).over(batch_window.orderBy("bucket")) - size)
        .where(
            exists(
                array(*ranks.values()), lambda rank: (rank - offset).between(1, size)
            )
        )
    )
    candidates = (
        with_batch_stats(bucketed_df, target_buckets, "inner", also_on=["bucket"])
        .groupBy("batch_id", "bucket", "below", "value_count", "value")
        .agg(count("*").alias("copies"))
    )
    percentile_aggs = [
        F.min(when(offset + col("copies_so_far") >= rank, col("value"))).alias(name)
        for name, rank in ranks.items()
    ]
    ranked_df = with_running_totals(
        candidates, ["batch_id", "bucket"], ["value"], ["copies"]
    )
    return ranked_df.groupBy("batch_id", "value_count").agg(*percentile_aggs)
