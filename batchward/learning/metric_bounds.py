"""Prediction intervals for metric series, modelled as weekday levels, a linear trend and noise.

Each series gets its own least-squares fit, but all are fitted together from sums and covariances,
so the job scales with both the number of series and their length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    covar_pop,
    forall,
    greatest,
    lit,
    map_from_entries,
    nullif,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    var_pop,
    weekday,
    when,
)

from batchward.functions import numeric
from batchward.functions.temporal import hours_between
from batchward.operators.anomalies import SERIES_KEY
from batchward.operators.joins import with_group_stats
from batchward.workspace import checkpoint_eagerly

MIN_POINTS = 3
# Weekday levels and a trend are eight parameters; a shorter series gets a single constant level.
MIN_SEASONAL_POINTS = 21

# Before each refit, points further than this many standard deviations from the fit are excluded.
# The first thresholds are tighter, because unlabelled anomalies still inflate the deviation.
_TRIM_SIGMAS = (2.5, 2.5, 3.0)
_ALL_WEEKDAYS = -1


def flag_outside_bounds(
    points: DataFrame,
    cutoff: Column,
    sigmas: float = 3.5,
    min_seasonal_points: int = MIN_SEASONAL_POINTS,
) -> DataFrame:
    """Train on the finite ``points`` before ``cutoff`` and flag anomalies in the remaining ones.

    Adds ``lower_bound``, ``expected``, ``upper_bound`` and ``is_anomaly``. The bounds widen with
    the uncertainty of the fit, so they grow with the distance from the training period. A series
    with fewer than ``min_seasonal_points`` is fitted with a constant level.
    """
    is_training = col("measured_at") < cutoff
    features = points.withColumns(
        {
            "_series": struct(*SERIES_KEY),
            "_day": hours_between(cutoff, col("measured_at")) / 24,
            "_weekday": weekday("measured_at"),
        }
    )
    if "reviewed_anomaly" not in points.columns:
        features = features.withColumn("reviewed_anomaly", lit(False))
    models = _fit_robustly(
        checkpoint_eagerly(features.where(is_training)), min_seasonal_points
    )

    model = col("model")
    expected = _expected_value()
    leverage = try_divide((col("_day") - model.mean_day) ** 2, model.day_squares)
    variance_factor = 1 + size(model.levels) / model.fitted + coalesce(leverage, lit(0))
    margin = _bound_margin(expected, sigmas * sqrt(variance_factor))
    fitted_band = array(expected - margin, expected, expected + margin)
    observed_band = array(
        model.least, model.least / 2 + model.greatest / 2, model.greatest
    )
    band = when(forall(fitted_band, numeric.is_finite), fitted_band).otherwise(
        observed_band
    )
    in_bounds = col("metric_value").between(col("lower_bound"), col("upper_bound"))
    names = ("lower_bound", "expected", "upper_bound")
    return (
        _with_model(features.where(~is_training), models)
        .withColumn("_band", when(col("points") >= MIN_POINTS, band))
        .select(
            *points.columns,
            *[col("_band")[i].alias(name) for i, name in enumerate(names)]
        )
        .withColumn("is_anomaly", in_bounds.eqNullSafe(False))
    )


def _with_model(points: DataFrame, models: DataFrame) -> DataFrame:
    return with_group_stats(
        points, models, "_series", "points", spread_by="measured_at"
    )


def _expected_value() -> Column:
    model = col("model")
    level = coalesce(try_element_at(model.levels, col("_weekday")), model.level)
    return level + model.slope * col("_day")


def _bound_margin(expected: Column, sigmas: Column | float) -> Column:
    return col("model.noise") * sigmas + F.abs(expected) * (
        numeric.LIMIT_TOLERANCE_FACTOR - 1
    )


def _fit_robustly(training: DataFrame, min_seasonal_points: int) -> DataFrame:
    """Fit a constant level to all points, then refit without labelled anomalies and outliers."""
    is_labelled = col("reviewed_anomaly").eqNullSafe(True)
    models = _fit(training, lit(True), lit(False))
    for sigmas in _TRIM_SIGMAS:
        expected = _expected_value()
        is_outlier = F.abs(col("metric_value") - expected) > _bound_margin(
            expected, sigmas
        )
        # Exclude labelled anomalies only if most of the series remains for training.
        is_excluded = is_outlier | (is_labelled & (col("labelled") * 2 < col("points")))
        is_seasonal = col("points") - col("labelled") >= min_seasonal_points
        models = _fit(_with_model(training, models), ~is_excluded, is_seasonal)
    return models


def _fit(training: DataFrame, is_included: Column, is_seasonal: Column) -> DataFrame:
    """Fit one ``model`` per series on the points where ``is_included`` is true."""
    value = col("value")
    day = col("day")
    count = F.count("value")
    season_stats = (
        training.select(
            "_series",
            "metric_value",
            "reviewed_anomaly",
            when(is_seasonal, col("_weekday")).otherwise(_ALL_WEEKDAYS).alias("season"),
            when(is_included, col("metric_value")).alias("value"),
            when(is_included, when(is_seasonal, col("_day")).otherwise(0.0)).alias(
                "day"
            ),
        )
        .groupBy("_series", "season")
        .agg(
            F.count("*").alias("points"),
            count_if("reviewed_anomaly").alias("labelled"),
            count.alias("fitted"),
            numeric.mean(value).alias("mean"),
            avg(day).alias("mean_day"),
            F.min("metric_value").alias("least"),
            F.max("metric_value").alias("greatest"),
            (var_pop(day) * count).alias("day_squares"),
            (covar_pop(day, value) * count).alias("products"),
            (var_pop(value) * count).alias("squares"),
        )
    )

    n_fitted = col("fitted")
    cross_products = F.sum("products")
    slope = coalesce(try_divide(cross_products, F.sum("day_squares")), lit(0.0))
    mean_day = numeric.weighted_mean(col("mean_day"), n_fitted)
    residual_dof = (
        F.sum(n_fitted) - F.count("mean") - (F.sum("day_squares") > 0).cast("int")
    )
    residual_sum_squares = greatest(F.sum("squares") - slope * cross_products, lit(0.0))
    # At most seven entries per series.
    centroids = collect_list(when(n_fitted > 0, struct("season", "mean", "mean_day")))
    levels = transform(
        centroids, lambda c: struct(c.season, c["mean"] - slope * c.mean_day)
    )
    model = struct(
        map_from_entries(levels).alias("levels"),
        (numeric.weighted_mean(col("mean"), n_fitted) - slope * mean_day).alias(
            "level"
        ),
        slope.alias("slope"),
        sqrt(residual_sum_squares / greatest(residual_dof, lit(1))).alias("noise"),
        nullif(F.sum(n_fitted), lit(0)).alias("fitted"),
        mean_day.alias("mean_day"),
        F.sum("day_squares").alias("day_squares"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    )
    return season_stats.groupBy("_series").agg(
        F.sum("points").alias("points"),
        F.sum("labelled").alias("labelled"),
        model.alias("model"),
    )
