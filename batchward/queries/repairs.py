"""Repair queries for landed orders.

Each repair writes the repaired rows, with all their columns, under ``remediated`` in the output
directory. It overwrites only the processed batches and builds its result from the written rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, size

from batchward.functions.numeric import finite_or_null, mean, stddev
from batchward.operators import metrics, repair_chains, repair_loops, repair_requests
from batchward.operators.joins import filter_by_batches, with_batch_stats
from batchward.operators.metrics import Metric
from batchward.operators.repairs import (
    Deduplicate,
    FillNulls,
    FilterOutliers,
    RemoveNegatives,
    Repair,
    TypeCast,
)
from batchward.operators.rules import MAX_ORDER_TOTAL
from batchward.plans.outputs import Outputs
from batchward.plans.remediation import (
    RemediationResult,
    cast_batches,
    remediate,
    validate_requests,
)
from batchward.sinks.batch_table import BatchTable
from batchward.sources.tables import (
    FIX_REQUESTS,
    LANDED_ORDERS,
    PERMITTED_CASTS,
    TEXT_COLUMN_TYPES,
    read_orders_and_batches,
)
from batchward.workspace import checkpoint_eagerly

_IDS = ("row_id", "batch_id")
_AMOUNTS = ("order_total", "item_count")
_SURVIVOR = (*_IDS, "order_id", "customer_id", "order_total", "order_date", "copies")


def _carry_out(
    repair: Repair, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    outputs = Outputs.for_input(spark, data_dir, output)
    orders = LANDED_ORDERS.read(spark, data_dir)
    new_types = repair.types if isinstance(repair, TypeCast) else None
    return outputs.store_repaired(
        repair.apply(orders, annotate=True), orders, orders, new_types
    )


def _count_changed_values(columns: tuple[str, ...]) -> Column:
    return sum(col(f"{name}_changed").cast("int") for name in columns)


def fill_nulls_mean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fill missing totals and item counts with the batch's mean, in the column's own type."""
    return _carry_out(FillNulls(_AMOUNTS, "mean"), spark, data_dir, output).select(
        *_IDS,
        *_AMOUNTS,
        col("order_total_changed").alias("total_filled"),
        col("item_count_changed").alias("count_filled"),
    )


def fill_nulls_median(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fill missing totals with the batch's approximate median, which outliers do not distort."""
    written = _carry_out(FillNulls(["order_total"], "median"), spark, data_dir, output)
    return written.select(
        *_IDS, "order_total", col("order_total_changed").alias("filled")
    )


def fill_nulls_mode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fill missing payment methods, item counts and totals with the batch mode."""
    columns = ("payment_method", "item_count", "order_total")
    written = _carry_out(FillNulls(columns, "mode"), spark, data_dir, output)
    return written.select(
        *_IDS, *columns, _count_changed_values(columns).alias("filled_values")
    )


def fill_nulls_constant(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fill missing totals with 0, item counts with 1 and payment methods with 'unknown'."""
    fill_values = {"order_total": 0, "item_count": 1, "payment_method": "unknown"}
    columns = tuple(fill_values)
    written = _carry_out(
        FillNulls(columns, "constant", fill_values), spark, data_dir, output
    )
    return written.select(
        *_IDS, *columns, _count_changed_values(columns).alias("filled_values")
    )


def remove_negatives_remove(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop the rows whose total is negative or null."""
    written = _carry_out(
        RemoveNegatives(["order_total"], "remove"), spark, data_dir, output
    )
    return written.select(*_IDS, "order_id", "order_total")


def remove_negatives_absolute(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace negative totals and item counts with their absolute values."""
    written = _carry_out(RemoveNegatives(_AMOUNTS, "absolute"), spark, data_dir, output)
    return written.select(
        *_IDS, *_AMOUNTS, (_count_changed_values(_AMOUNTS) > 0).alias("changed")
    )


def remove_negatives_zero(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace negative totals and item counts with zero."""
    written = _carry_out(RemoveNegatives(_AMOUNTS, "zero"), spark, data_dir, output)
    return written.select(
        *_IDS, *_AMOUNTS, (_count_changed_values(_AMOUNTS) > 0).alias("changed")
    )


def deduplicate_first(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate each batch by order ID, keeping the first row."""
    return _carry_out(Deduplicate(["order_id"]), spark, data_dir, output).select(
        *_SURVIVOR
    )


def deduplicate_last(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate each batch by order ID and customer ID, keeping the last row."""
    repair = Deduplicate(["order_id", "customer_id"], keep="last")
    return _carry_out(repair, spark, data_dir, output).select(*_SURVIVOR)


def filter_outliers_iqr(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop totals more than 1.5 interquartile ranges outside the batch's approximate quartiles."""
    written = _carry_out(FilterOutliers("order_total", "iqr"), spark, data_dir, output)
    return written.select(*_IDS, "order_total", "q1", "q3")


def filter_outliers_zscore(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop totals more than three standard deviations from the batch mean."""
    written = _carry_out(
        FilterOutliers("order_total", "zscore"), spark, data_dir, output
    )
    return written.select(*_IDS, "order_total", "batch_mean", "batch_stddev")


def type_cast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast shipping fees and ship dates from strings, flagging values that fail to cast.

    Failure counts per batch and column are upserted into ``cast_failures``.
    """
    outputs = Outputs.for_input(spark, data_dir, output)
    repair = TypeCast(TEXT_COLUMN_TYPES)
    written = _carry_out(repair, spark, data_dir, outputs.root)
    outputs.cast_failures.upsert(repair.failure_counts(written))
    return written.select(
        *_IDS,
        *TEXT_COLUMN_TYPES,
        col("shipping_fee_failed").alias("fee_failed"),
        col("ship_date_failed").alias("date_failed"),
    )


def fix_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every repair request and apply its defaults, without modifying any orders."""
    requests = FIX_REQUESTS.read(spark, data_dir)
    return validate_requests(
        requests, *read_orders_and_batches(spark, data_dir)
    ).select("request_id", "batch_id", "status", "variant", "threshold", "target_path")


def _validate_latest_requests(
    data_dir: str, orders: DataFrame, batches: DataFrame
) -> DataFrame:
    latest = repair_requests.get_latest_requests(
        FIX_REQUESTS.read(orders.sparkSession, data_dir)
    )
    return repair_requests.validate(latest.join(batches, "batch_id"), orders.schema)


def _run_remediation(
    spark: SparkSession, data_dir: str, output: str | None
) -> RemediationResult:
    outputs = Outputs.for_input(spark, data_dir, output)
    orders, batches = read_orders_and_batches(spark, data_dir)
    return remediate(
        orders, _validate_latest_requests(data_dir, orders, batches), outputs
    )


def remediation_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply each batch's latest repair request and report the resulting counts."""
    return _run_remediation(spark, data_dir, output).results.drop("details", "error")


def remediated_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply each batch's latest repair request and return the repaired rows."""
    written = _run_remediation(spark, data_dir, output).rows
    return written.select(*_IDS, "order_id", "request_id", "repair", *_AMOUNTS)


def type_cast_remediation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply each batch's latest type cast request and count the cast failures."""
    outputs = Outputs.for_input(spark, data_dir, output)
    orders, batches = read_orders_and_batches(spark, data_dir)
    is_cast = col("fix.fix_type") == repair_requests.TYPE_CAST
    latest = repair_requests.get_latest_requests(
        FIX_REQUESTS.read(spark, data_dir).where(is_cast)
    )
    validated = repair_requests.validate(
        latest.join(batches, "batch_id"), orders.schema, PERMITTED_CASTS
    )
    return cast_batches(orders, validated, outputs)


def remediation_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's quality check failures before and after its requested repair."""
    orders, batches = read_orders_and_batches(spark, data_dir)
    validated = _validate_latest_requests(data_dir, orders, batches)
    accepted = checkpoint_eagerly(validated.where(col("status") == repair_requests.OK))
    repaired = repair_requests.apply_requests(orders, accepted, exact=True, reused=True)
    return repair_requests.validate_repairs(
        filter_by_batches(orders, accepted), repaired, accepted
    ).select(
        "batch_id",
        "request_id",
        "rows_before",
        "rows_after",
        "failed_before",
        "failed_after",
        "verdict",
    )


def repair_chain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean every batch in four steps: deduplicate, fix negatives, fill nulls, drop outliers."""
    outputs = Outputs.for_input(spark, data_dir, output)
    orders = LANDED_ORDERS.read(spark, data_dir)
    cleaned = repair_chains.apply_chain(
        orders, repair_chains.STANDARD_CHAIN, "order_total"
    )
    written = outputs.store_repaired(cleaned, handled=orders, source=orders)
    return written.select(*_IDS, "order_id", "order_total", "changed_by")


def repair_change_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an audit log of the rows the repair chain drops or updates, to allow rollback."""
    table = BatchTable(
        spark, Outputs.for_input(spark, data_dir, output).path("repair_audit")
    )
    orders = LANDED_ORDERS.read(spark, data_dir).select(
        *_IDS, "order_id", "order_total"
    )
    entries = repair_chains.audit_chain(
        orders, repair_chains.STANDARD_CHAIN, "order_total"
    )
    renamed = entries.withColumnsRenamed(
        {"old_value": "old_total", "new_value": "new_total"}
    )
    return table.replace(checkpoint_eagerly(renamed), handled=orders)


def repair_impact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview affected row counts and the resulting sum of totals per batch for six repairs."""
    orders = LANDED_ORDERS.read(spark, data_dir)
    return repair_chains.preview_repairs(
        orders, repair_chains.CANDIDATE_REPAIRS, "order_total"
    )


def repair_until_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Iteratively repair each batch's first violation until it is clean or no repair helps."""
    outputs = Outputs.for_input(spark, data_dir, output)
    orders = LANDED_ORDERS.read(spark, data_dir)
    repaired, report = repair_loops.repair_until_clean(
        orders, key="order_id", column="order_total", ceiling=MAX_ORDER_TOTAL
    )
    batch_summary = report.select(
        "batch_id",
        "status",
        size("repairs").alias("rounds"),
        array_join("repairs", ",").alias("repairs"),
    )
    total = Metric("total_after", F.sum(finite_or_null(col("order_total"))), if_empty=0)
    written = outputs.store_repaired(repaired, handled=report, source=orders)
    return metrics.measure(
        written, batch_summary, [metrics.row_count("rows_after"), total]
    )


def filter_outliers_until_stable(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repeat the z-score filter until it drops no rows, to catch outliers masked by larger ones."""
    outputs = Outputs.for_input(spark, data_dir, output)
    orders = LANDED_ORDERS.read(spark, data_dir)
    filtered, report = repair_loops.filter_until_stable(orders, "order_total")
    # Center on the mean to preserve precision when the stddev is tiny relative to the totals.
    half_offset = col("order_total") / 2 - col("_center") / 2
    final_metrics = [
        metrics.row_count("rows_after"),
        metrics.mean("final_mean", "order_total"),
        Metric("final_stddev", 2 * stddev(half_offset)),
        Metric("final_min", F.min("order_total")),
        Metric("final_max", F.max("order_total")),
    ]
    batch_summary = report.withColumnRenamed("passes", "rounds")
    written = outputs.store_repaired(filtered, handled=orders, source=orders)
    batch_means = written.groupBy("batch_id").agg(
        mean(col("order_total")).alias("_center")
    )
    return metrics.measure(
        with_batch_stats(written, batch_means), batch_summary, final_metrics
    )
