"""Keyed tables with idempotent, order-independent upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by

from batchward.operators.anomalies import POINT_KEY
from batchward.operators.incidents import INCIDENT_KEY
from batchward.sinks.keyed_table import KeyedTable, make_keep_latest_merge


def open_incident_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the incident table, which keeps the entire row with the highest ``write_id`` per key."""
    return KeyedTable(spark, path, make_keep_latest_merge(INCIDENT_KEY, ["write_id"]))


def metric_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the metric table, which keeps the latest version of each point alongside the first."""
    return KeyedTable(spark, path, _merge_versions)


def prepare_metric_load(points: DataFrame) -> DataFrame:
    """Format each point for the metric store as both the first and latest version of its key."""
    return points.select(
        *POINT_KEY,
        "point_id",
        "metric_value",
        col("point_id").alias("first_point_id"),
        col("metric_value").alias("first_value"),
    )


def _merge_versions(points: DataFrame) -> DataFrame:
    return points.groupBy(*POINT_KEY).agg(
        F.max("point_id").alias("point_id"),
        max_by("metric_value", "point_id").alias("metric_value"),
        F.min("first_point_id").alias("first_point_id"),
        min_by("first_value", "first_point_id").alias("first_value"),
    )
