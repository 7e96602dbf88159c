"""Iterative z-score outlier removal (sigma clipping), computed on value counts instead of rows.

The values remaining after any number of passes form a contiguous range, so the passes run on each
batch's value counts and the rows are filtered once, by the final range. A batch whose distinct
values fit in the memory limit is processed in a single task; larger batches are processed
together, one distributed pass at a time.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from batchward import settings
from batchward.functions.numeric import (
    OVERFLOW_THRESHOLD,
    OVERFLOW_SCALE,
    LIMIT_TOLERANCE_FACTOR,
    sigma_fences,
)
from batchward.operators.joins import broadcast_if_small
from batchward.operators.metrics import merge_metrics, mergeable_metrics
from batchward.workspace import checkpoint_eagerly

_RESULT_SCHEMA = "batch_id bigint, passes int, stable boolean, low double, high double"
_RESULT_COLUMNS = ["batch_id", "passes", "stable", "low", "high"]


def compute_trimmed_ranges(
    value_counts: DataFrame,
    pass_limits: DataFrame,
    sigmas: float = 3.0,
    ceiling: float = -math.inf,
) -> DataFrame:
    """Iteratively drop outliers from each batch in ``pass_limits`` and return the remaining range.

    ``value_counts`` holds each batch's distinct ``value`` (never null or NaN) and its frequency,
    ``copies``; it is read several times. Each pass drops infinite values and those more than
    ``sigmas`` standard deviations from the mean of the finite values. A batch stops when a pass
    would drop nothing (``stable``), when it reaches ``max_passes``, or when no value exceeds
    ``ceiling``. The remaining range is ``low`` to ``high``, inclusive.
    """
    sizes = value_counts.groupBy("batch_id").agg(count("*").alias("distinct_values"))
    pass_limits = checkpoint_eagerly(
        pass_limits.select("batch_id", "max_passes").join(sizes, "batch_id")
    )
    fits_in_memory = col("distinct_values") <= settings.max_values_in_memory(
        value_counts.sparkSession
    )
    ranges = (
        value_counts.join(
            broadcast_if_small(pass_limits.where(fits_in_memory)), "batch_id"
        )
        .select("batch_id", "value", "copies", "max_passes")
        .groupBy("batch_id")
        .applyInPandas(_make_trim_udf(sigmas, ceiling), _RESULT_SCHEMA)
    )

    active_df = pass_limits.where(~fits_in_memory).select(
        "batch_id",
        "max_passes",
        lit(0).alias("passes"),
        lit(-math.inf).alias("low"),
        lit(math.inf).alias("high"),
    )
    while not active_df.isEmpty():
        next_pass_df = checkpoint_eagerly(
            _with_next_pass_range(value_counts, active_df, sigmas)
        )
        should_stop = (
            col("stable")
            | (col("passes") >= col("max_passes"))
            | (col("greatest") <= ceiling)
        )
        ranges = ranges.unionByName(
            next_pass_df.where(should_stop).select(_RESULT_COLUMNS)
        )
        active_df = next_pass_df.where(~should_stop).select(
            "batch_id",
            "max_passes",
            (col("passes") + 1).alias("passes"),
            col("next_low").alias("low"),
            col("next_high").alias("high"),
        )
    return ranges


def _with_next_pass_range(
    value_counts: DataFrame, active_df: DataFrame, sigmas: float
) -> DataFrame:
    """Add each active batch's range after one more pass and a flag for whether it has converged."""
    value = col("value")
    # Spark has no weighted moments, so aggregate values with the same frequency together.
    metrics_by_frequency = (
        value_counts.join(broadcast_if_small(active_df), "batch_id")
        .where(value.between(col("low"), col("high")))
        .groupBy("batch_id", "copies")
        .agg(
            *[
                metric.aggregate.alias(metric.name)
                for metric in mergeable_metrics("value")
            ],
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
        .withColumn("finite_count", col("finite_count") * col("copies"))
    )
    min_max_aggs = (F.min("least").alias("least"), F.max("greatest").alias("greatest"))
    lower, upper = sigma_fences(col("mean"), col("stddev"), sigmas)
    converged = (col("next_low") <= col("least")) & (
        col("greatest") <= col("next_high")
    )
    return (
        active_df.join(
            merge_metrics(metrics_by_frequency, ["batch_id"], *min_max_aggs),
            "batch_id",
            "left",
        )
        .withColumn("next_low", coalesce(greatest(lower, "min"), lit(math.inf)))
        .withColumn("next_high", coalesce(least(upper, "max"), lit(-math.inf)))
        .withColumn("stable", coalesce(converged, lit(True)))
    )


def _make_trim_udf(sigmas: float, ceiling: float):
    """Build the ``applyInPandas`` function as a closure, so executors do not need this package."""
    z_threshold = sigmas * LIMIT_TOLERANCE_FACTOR

    def get_inlier_mask(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        is_finite = np.isfinite(values)
        if is_finite.sum() < 2:
            return is_finite
        if np.abs(values[is_finite]).max() > OVERFLOW_THRESHOLD:
            values = values / OVERFLOW_SCALE
        mean = np.average(values[is_finite], weights=counts[is_finite])
        stddev = math.sqrt(
            np.average((values[is_finite] - mean) ** 2, weights=counts[is_finite])
        )
        return is_finite & (np.abs(values - mean) <= z_threshold * stddev)

    def trim_batch(batch: pd.DataFrame) -> pd.DataFrame:
        values = batch["value"].to_numpy(float)
        counts = batch["copies"].to_numpy()
        passes, max_passes = 0, batch["max_passes"].iat[0]
        is_inlier = get_inlier_mask(values, counts)
        while not is_inlier.all() and passes < max_passes and values.max() > ceiling:
            values = values[is_inlier]
            counts = counts[is_inlier]
            passes = passes + 1
            is_inlier = get_inlier_mask(values, counts)
        low = values.min(initial=math.inf)
        high = values.max(initial=-math.inf)
        return pd.DataFrame(
            [(batch["batch_id"].iat[0], passes, is_inlier.all(), low, high)]
        )

    return trim_batch
