"""Metrics and data profiling queries for delivered batches."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from batchward.functions.temporal import timestamp_literal
from batchward.operators import (
    distributions,
    duplicates,
    integrity,
    metrics,
    profiling,
    statistics,
)
from batchward.operators.anomalies import detect_batch_anomalies
from batchward.operators.schema_drift import detect_schema_changes
from batchward.plans.outputs import Outputs
from batchward.sinks.keyed_table import KeyedTable, make_keep_latest_merge
from batchward.sources.tables import (
    DELIVERY_FILES,
    LANDED_ORDERS,
    ORDER_BATCHES,
    FOREIGN_KEYS,
    TEXT_COLUMN_TYPES,
    read_orders_and_batches,
)


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch row and customer counts, and completeness, mean and stddev of totals."""
    orders, batches = read_orders_and_batches(spark, data_dir)
    return metrics.measure(
        orders, batches.select("batch_id"), metrics.order_analyzers()
    )


def batch_metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch metrics and flag anomalies against the feed's previous seven batches."""
    orders, batches = read_orders_and_batches(spark, data_dir)
    analyzers = metrics.order_analyzers()
    metrics_df = metrics.measure(orders, batches, analyzers)
    return detect_batch_anomalies(metrics_df, [analyzer.name for analyzer in analyzers])


def _materialize_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    name: str,
    wanted: list[metrics.Metric],
) -> DataFrame:
    orders, batches = read_orders_and_batches(spark, data_dir)
    path = Outputs.for_input(spark, data_dir, output).path(name)
    table = KeyedTable(spark, path, make_keep_latest_merge(["batch_id"]))
    table.upsert(
        metrics.measure(
            orders, batches.select("batch_id", "feed", "arrived_at"), wanted
        )
    )
    return table.read()


def feed_metrics_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up each feed's metrics by week and month using only stored per-batch aggregates."""
    total_metrics = metrics.mergeable_metrics("order_total")
    per_batch = _materialize_metrics(
        spark, data_dir, output, "total_moments", total_metrics
    )
    return metrics.roll_up(per_batch).select(
        "feed",
        "period_kind",
        "period_start",
        "batches",
        "row_count",
        metrics.merged_completeness().alias("total_completeness"),
        *[
            col(name).alias(f"total_{name}")
            for name in ("mean", "stddev", "min", "max")
        ],
    )


def distinct_customers_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct customers per batch and over a feed's last seven from stored sketches."""
    sketch_metrics = [metrics.distinct_sketch("customer_id")]
    sketches = _materialize_metrics(
        spark, data_dir, output, "customer_sketches", sketch_metrics
    )
    return metrics.estimate_distinct(sketches).withColumnsRenamed(
        {"in_batch": "batch_customers", "in_span": "span_customers"}
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact completeness, distinctness and uniqueness per batch and source column."""
    orders = LANDED_ORDERS.read(spark, data_dir)
    return profiling.profile_columns(orders, orders.drop("row_id", "batch_id").columns)


def type_mismatch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable fees and dates per batch and report the most frequent invalid value."""
    return profiling.count_type_mismatches(
        LANDED_ORDERS.read(spark, data_dir), TEXT_COLUMN_TYPES
    )


def frequent_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in at least 1% of a feed's rows, such as placeholder IDs and default accounts."""
    columns = ["order_id", "customer_id", "item_count", "payment_method"]
    return profiling.find_frequent_values(
        *read_orders_and_batches(spark, data_dir), columns
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and order day, the rows that came over a day late or were dated in the future."""
    lateness = profiling.measure_delivery_lateness(
        *read_orders_and_batches(spark, data_dir), "order_date"
    )
    return lateness.withColumnRenamed("day", "order_day")


def delivery_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added, dropped and retyped columns between a feed's consecutive deliveries."""
    return detect_schema_changes(
        DELIVERY_FILES.read(spark, data_dir), ORDER_BATCHES.read(spark, data_dir)
    )


def duplicate_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order IDs within each batch and report whether their rows conflict."""
    orders = LANDED_ORDERS.read(spark, data_dir)
    compared_columns = orders.drop("row_id", "batch_id", "order_id").columns
    return duplicates.find_duplicate_keys(orders, "order_id", compared_columns)


def cross_batch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders delivered in multiple batches, which per-batch rules cannot detect."""
    orders, batches = read_orders_and_batches(spark, data_dir)
    return duplicates.find_redelivered_keys(
        orders, batches, "order_id", "order_total"
    ).withColumnsRenamed(
        {
            "first_value": "first_total",
            "last_value": "last_total",
            "value_changed": "total_changed",
        }
    )


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per table that reference an unknown batch, feed or run and so go unvalidated."""
    reports = [
        integrity.count_dangling_references(
            child.read(spark, data_dir), parent.read(spark, data_dir), key
        ).select(
            lit(child.name).alias("table_name"), lit(key).alias("column_name"), "*"
        )
        for child, key, parent in FOREIGN_KEYS
    ]
    return reduce(DataFrame.union, reports)


def total_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR fences and outlier counts of order totals per batch."""
    return distributions.compute_quartile_report(
        LANDED_ORDERS.read(spark, data_dir), "order_total"
    )


def total_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p5, p25, p50, p75 and p95 of order totals per batch, within a rank error of 0.01."""
    percentiles = {str(percentile): percentile for percentile in (5, 25, 50, 75, 95)}
    orders = LANDED_ORDERS.read(spark, data_dir)
    return (
        statistics.compute_percentiles(orders, col("order_total"), percentiles)
        .unpivot(["batch_id", "value_count"], list(percentiles), "percent", "estimate")
        .select("batch_id", col("percent").cast("int"), "value_count", "estimate")
    )


def total_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect distribution drift in totals between consecutive batches, e.g. a switch to cents."""
    return distributions.compute_drift(
        *read_orders_and_batches(spark, data_dir), "order_total"
    )


def adaptive_value_ranges(
    spark: SparkSession, data_dir: str, learn_before: str = "2025-06-16"
) -> DataFrame:
    """Learn each feed's baseline range of totals from earlier batches and validate later ones."""
    orders, batches = read_orders_and_batches(spark, data_dir)
    is_baseline = col("arrived_at") < timestamp_literal(learn_before)
    ranges = distributions.compute_baseline_ranges(
        orders, batches.where(is_baseline), "order_total"
    )
    return distributions.check_ranges(
        orders, batches.where(~is_baseline), ranges, "order_total"
    )
