"""Anomaly detection for metric time series using a rolling baseline."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, last, max_by, stddev_pop, when

from batchward.functions.numeric import (
    exceeds_sigmas,
    scale_down,
    is_finite,
    with_overflow_fallback,
)
from batchward.operators.series import with_rolling_aggregates

SERIES_KEY = ("dataset_id", "metric")
POINT_KEY = (*SERIES_KEY, "measured_at")


@dataclass(frozen=True)
class Baseline:
    """Settings for a rolling baseline over the previous ``length`` values.

    A value is anomalous if it is more than ``sigmas`` standard deviations from the baseline mean.
    Nothing is flagged while the baseline has fewer than ``min_length`` values.
    """

    length: int = 7
    min_length: int = 3
    sigmas: float = 3.0


DEFAULT_BASELINE = Baseline()


def get_latest_points(points: DataFrame) -> DataFrame:
    """Deduplicate points to their latest published version, then drop non-finite values."""
    non_key_cols = [name for name in points.columns if name not in POINT_KEY]
    return (
        points.groupBy(*POINT_KEY)
        .agg(*[max_by(name, "point_id").alias(name) for name in non_key_cols])
        .where(is_finite(col("metric_value")))
    )


def detect_rolling_anomalies(
    points: DataFrame,
    series_cols: Sequence[str],
    order_cols: Sequence[str],
    baseline: Baseline = DEFAULT_BASELINE,
) -> DataFrame:
    """Compare each finite ``metric_value`` with a window of the preceding values in its series.

    Adds ``history_count``, ``history_mean``, ``history_stddev`` and ``is_anomaly``.
    """
    value = col("metric_value")
    history_aggs = {
        "history_count": F.count(value),
        "history_mean": avg(value),
        "history_stddev": stddev_pop(value),
        "_huge_mean": avg(scale_down(value)),
        "_huge_stddev": stddev_pop(scale_down(value)),
        "_previous": last(value),
    }
    count, mean, stddev, scaled_mean, scaled_stddev, previous = map(col, history_aggs)
    finite_moments = {
        "history_mean": with_overflow_fallback(mean, scaled_mean),
        "history_stddev": with_overflow_fallback(stddev, scaled_stddev),
    }
    has_min_history = count >= baseline.min_length
    # Constant values have a stddev of exactly 0, but their mean may have rounding error.
    output_cols = {
        "history_count": count.cast("int"),
        "history_mean": when(
            has_min_history, when(stddev == 0, previous).otherwise(mean)
        ),
        "history_stddev": when(has_min_history, stddev),
    }
    return (
        with_rolling_aggregates(
            points, series_cols, order_cols, baseline.length, history_aggs
        )
        .withColumns(finite_moments)
        .withColumns(output_cols)
        .withColumn(
            "is_anomaly",
            has_min_history & exceeds_sigmas(value, mean, stddev, baseline.sigmas),
        )
        .drop("_huge_mean", "_huge_stddev", "_previous")
    )


def detect_batch_anomalies(
    metrics_df: DataFrame,
    metric_cols: Sequence[str],
    baseline: Baseline = DEFAULT_BASELINE,
) -> DataFrame:
    """Compare each batch's non-null metrics with those of the preceding batches in its feed."""
    points = metrics_df.unpivot(
        ["batch_id", "feed", "arrived_at"],
        [col(name).cast("double") for name in metric_cols],
        "metric",
        "metric_value",
    ).where(col("metric_value").isNotNull())
    flagged_df = detect_rolling_anomalies(
        points, ["feed", "metric"], ["arrived_at", "batch_id"], baseline
    )
    return flagged_df.drop("feed", "arrived_at")
