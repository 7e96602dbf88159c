"""Per-feed batch anomaly detection across volume, completeness and distribution features.

Raw rows are aggregated into one profile per batch in a single scan. Each feed's model consists of
a robust center and scale per feature, plus the correlations between features. The score is the
Mahalanobis distance, which also detects unusual combinations of individually normal features.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    count_if,
    greatest,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    transform,
    try_element_at,
    zip_with,
)

from batchward.functions.numeric import clamp, finite_or_null
from batchward.operators.joins import with_group_stats
from batchward.operators.metrics import Metric, measure
from batchward.operators.statistics import estimated_median
from batchward.workspace import checkpoint_eagerly

# Minimum scale per feature: the smallest meaningful change, even for a feed with zero variance.
FEATURE_FLOORS = {
    "volume": 0.05,
    "id_completeness": 0.005,
    "customer_completeness": 0.005,
    "total_completeness": 0.005,
    "date_completeness": 0.005,
    "negative_share": 0.005,
    "total_level": 0.05,
    "total_spread": 0.05,
    "total_tail": 0.25,
}
MIN_TRAINING_BATCHES = 5

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
_MODEL = "feed string, center array<double>, scale array<double>, precision array<array<double>>"


def profile_batches(df: DataFrame, batches: DataFrame) -> DataFrame:
    """Add a ``features`` array to ``batches``, in the order of ``FEATURE_FLOORS``."""
    total = finite_or_null(col("order_total"))
    log_total = log1p(F.abs(total))
    aggregates = {
        "volume": log1p(F.count("*")),
        "id_completeness": F.count("order_id") / F.count("*"),
        "customer_completeness": F.count("customer_id") / F.count("*"),
        "total_completeness": F.count(total) / F.count("*"),
        "date_completeness": F.count("order_date") / F.count("*"),
        "negative_share": count_if(total < 0) / F.count("*"),
        "total_level": avg(log_total),
        "total_spread": stddev_pop(log_total),
        "total_tail": F.max(log_total) - avg(log_total),
    }
    metrics = [Metric(name, aggregates[name], if_empty=0) for name in FEATURE_FLOORS]
    profiled = measure(df, batches, metrics)
    return profiled.select(*batches.columns, array(*FEATURE_FLOORS).alias("features"))


def score_batches(
    profiles: DataFrame,
    cutoff: Column,
    max_score: float = 7.0,
    min_batches: int = MIN_TRAINING_BATCHES,
) -> DataFrame:
    """Fit a model per feed on all batches before ``cutoff`` and score the remaining batches.

    ``top_feature`` is the feature with the largest absolute z-score. Both it and ``score`` are
    null for feeds with fewer than ``min_batches`` training batches.
    """
    profiles = checkpoint_eagerly(profiles)
    is_training = col("arrived_at") < cutoff
    models = _fit(profiles.where(is_training), min_batches)

    def dot(left: Column, right: Column) -> Column:
        products = zip_with(left, right, lambda x, y: x * y)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    z = col("z")
    abs_z = transform(z, lambda x: F.abs(x))
    top_position = array_position(abs_z, array_max(abs_z)).cast("int")
    return (
        profiles.where(~is_training)
        .join(models, "feed", "left")
        .withColumn("z", _standardize_features())
        .withColumn(
            "score", sqrt(dot(z, transform("precision", lambda row: dot(row, z))))
        )
        .select(
            "batch_id",
            "feed",
            "score",
            try_element_at(lit([*FEATURE_FLOORS]), top_position).alias("top_feature"),
            (col("score") > max_score).eqNullSafe(True).alias("is_anomaly"),
        )
    )


def _standardize_features() -> Column:
    offsets = zip_with("features", "center", lambda value, center: value - center)
    return zip_with(offsets, "scale", lambda offset, scale: offset / scale)


def _fit(history: DataFrame, min_batches: int) -> DataFrame:
    """Fit each feed's centers, scales and covariance matrix in three aggregations.

    The covariance matrices are then inverted on the executors.
    """
    floors = list(FEATURE_FLOORS.values())
    num_features = len(floors)
    features = col("features")
    count = F.count("*")

    def with_feed_stats(
        batches: DataFrame, name: str, stats: list[Column]
    ) -> DataFrame:
        by_feed = batches.groupBy("feed").agg(
            array(*stats).alias(name), count.alias("_count")
        )
        return with_group_stats(batches, by_feed, "feed", "_count", "batch_id").drop(
            "_count"
        )

    def estimate_scale(i: int) -> Column:
        mad = estimated_median(F.abs(features[i] - col("center")[i]))
        return greatest(_MAD_TO_SIGMA * mad, lit(floors[i]))

    def estimate_covariance(row: int, column: int) -> Column:
        # Shrink toward the identity matrix for small samples, which also keeps it invertible.
        products = F.sum(col("z")[row] * col("z")[column])
        return (products + num_features * (row == column)) / (count + num_features)

    centers = [estimated_median(features[i]) for i in range(num_features)]
    centered = with_feed_stats(history, "center", centers)
    scaled = with_feed_stats(
        centered, "scale", [estimate_scale(i) for i in range(num_features)]
    )
    # Clip z-scores so that historical outliers are not learned as normal.
    clipped = transform(
        _standardize_features(), lambda z: clamp(z, lit(-3.0), lit(3.0))
    )
    matrix = array(
        *(
            estimate_covariance(*sorted(cell))
            for cell in product(range(num_features), repeat=2)
        )
    )
    return (
        scaled.withColumn("z", clipped)
        .groupBy("feed", "center", "scale")
        .agg(matrix.alias("precision"), count.alias("batches"))
        .where(col("batches") >= min_batches)
        .drop("batches")
        .mapInPandas(_invert_covariances, _MODEL)
    )


def _invert_covariances(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    shape = (len(FEATURE_FLOORS),) * 2
    for models in chunks:
        inverses = [
            np.linalg.inv(matrix.reshape(shape)).tolist()
            for matrix in models["precision"]
        ]
        yield models.assign(precision=inverses)
