"""Streaming jobs for orders. No watermarks are set, so late or misdated rows are still included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    try_divide,
    when,
)

from batchward.functions.temporal import truncate_to_hour
from batchward.operators import metrics
from batchward.operators.rules import (
    MAX_ORDER_TOTAL,
    MIN_SHARE_IN_RANGE,
    first_violated_rule,
)
from batchward.plans.outputs import Outputs
from batchward.plans.quality import QualityJob
from batchward.sinks.batch_table import build_partition_glob
from batchward.sinks.keyed_table import KeyedTable
from batchward.sinks.record_log import AppendOnlyLog
from batchward.sources import files
from batchward.streaming.runner import StreamJob, append_once, make_upsert_writer
from batchward.streaming.sightings import (
    get_first_seen_records,
    is_new_key,
    with_new_key_markers,
)

CURATED = "curated"
QUARANTINE = "quarantine"


def quality_gate(arrivals: DataFrame, orders_path: str, outputs: Outputs) -> StreamJob:
    """Validate each batch on its arrival event, then publish or quarantine the entire batch.

    Order files land while the job runs, so they are listed again for every micro-batch. If they
    are partitioned by ``batch_id``, only the partitions of the arriving batches are listed.
    """
    job = QualityJob(outputs, hold_failed=True)

    def validate_arrivals(micro_batch_df: DataFrame, _epoch_id: int) -> None:
        spark = micro_batch_df.sparkSession
        pattern = build_partition_glob(orders_path, micro_batch_df)
        if partition_paths := pattern and files.matches(spark, pattern):
            orders_df = spark.read.option("basePath", orders_path).parquet(
                *partition_paths
            )
        else:
            orders_df = spark.read.parquet(orders_path)
        job.check_new(orders_df, micro_batch_df.dropDuplicates(["batch_id"]))

    def read_result() -> DataFrame:
        destination = when(col("failed_rules") == 0, CURATED).otherwise(QUARANTINE)
        count_cols = ["row_count", "failed_rules", "anomalies_detected"]
        return job.results().select(
            "batch_id", *count_cols, destination.alias("destination")
        )

    return StreamJob(
        "quality_gate",
        outputs,
        arrivals.writeStream.foreachBatch(validate_arrivals),
        read_result,
    )


def batch_metrics(orders: DataFrame, outputs: Outputs) -> StreamJob:
    """Incrementally update each batch's metrics as its rows arrive.

    Each micro-batch is aggregated separately, counting only the customers that are new to their
    batch, and then merged into the stored metrics.
    """
    keys = ["batch_id", "customer_id"]
    marked_df = with_new_key_markers(
        orders.select(*keys, "order_total", "order_date"), keys
    )

    def compute_metrics(micro_batch_df: DataFrame) -> DataFrame:
        agg_exprs = {
            m.name: m.aggregate for m in metrics.mergeable_metrics("order_total")
        } | {
            "row_count": count_if(~is_new_key()),
            "distinct_customers": count(when(is_new_key(), col("customer_id"))),
            "newest_order": F.max("order_date"),
        }
        return micro_batch_df.groupBy("batch_id").agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )

    def merge_partial_metrics(partials_df: DataFrame) -> DataFrame:
        distinct_customers = F.sum("distinct_customers").alias("distinct_customers")
        newest_order = F.max("newest_order").alias("newest_order")
        return metrics.merge_metrics(
            partials_df, ["batch_id"], distinct_customers, newest_order
        )

    table = KeyedTable(
        outputs.spark, outputs.path("batch_metrics"), merge_partial_metrics
    )

    def read_result() -> DataFrame:
        return table.read().select(
            "batch_id",
            "row_count",
            metrics.merged_completeness().alias("total_completeness"),
            col("mean").alias("total_mean"),
            col("stddev").alias("total_stddev"),
            "distinct_customers",
            "newest_order",
        )

    writer = marked_df.writeStream.outputMode("update").foreachBatch(
        make_upsert_writer(table, compute_metrics)
    )
    return StreamJob("batch_metrics", outputs, writer, read_result)


def hourly_quality(orders: DataFrame, batches_path: str, outputs: Outputs) -> StreamJob:
    """Count rule violations per feed and hour of ``order_date``; late rows update their window.

    The batches table is reloaded for every micro-batch. Counts for a batch that is not in it yet
    are stored by ``batch_id`` and attributed to the feed once the batch appears.
    """
    order_total = col("order_total")
    count_exprs = {
        "row_count": count("*"),
        "null_ids": count_if(col("order_id").isNull()),
        "null_totals": count_if(order_total.isNull()),
        "out_of_range": count_if(~order_total.between(0, MAX_ORDER_TOTAL)),
    }

    def sum_counts(partials_df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in count_exprs]
        return partials_df.groupBy("feed", "batch_id", "window_start").agg(*sum_exprs)

    def resolve_feeds(hourly_df: DataFrame) -> DataFrame:
        feeds_df = hourly_df.sparkSession.read.parquet(batches_path).select(
            "batch_id", "feed"
        )
        joined_df = hourly_df.join(
            feeds_df.dropDuplicates(["batch_id"]), "batch_id", "left"
        )
        return joined_df.withColumn("batch_id", when(isnull("feed"), col("batch_id")))

    def compute_hourly_counts(micro_batch_df: DataFrame) -> DataFrame:
        grouped = micro_batch_df.groupBy(
            "batch_id", truncate_to_hour(col("order_date")).alias("window_start")
        )
        return resolve_feeds(
            grouped.agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        )

    table = KeyedTable(outputs.spark, outputs.path("hourly_quality"), sum_counts)

    def read_result() -> DataFrame:
        stored_df = table.read()
        has_feed = isnotnull("feed")
        backfilled_df = resolve_feeds(stored_df.where(~has_feed).drop("feed"))
        hourly_df = sum_counts(
            stored_df.unionByName(backfilled_df).where(has_feed)
        ).drop("batch_id")
        non_null_count = col("row_count") - col("null_totals")
        is_anomaly = (
            try_divide(non_null_count - col("out_of_range"), non_null_count)
            <= MIN_SHARE_IN_RANGE
        )
        return hourly_df.withColumn("is_anomaly", is_anomaly.eqNullSafe(True))

    dated_df = orders.where(col("order_date").isNotNull())
    writer = dated_df.writeStream.foreachBatch(
        make_upsert_writer(table, compute_hourly_counts)
    )
    return StreamJob("hourly_quality", outputs, writer, read_result)


def deduplicate(orders: DataFrame, outputs: Outputs) -> StreamJob:
    """Keep the entire first row per ``order_id`` and drop duplicates, however late they arrive."""
    log = AppendOnlyLog(outputs.spark, outputs.path("first_orders"), "order_id")

    def write_micro_batch(micro_batch_df: DataFrame, epoch_id: int) -> None:
        append_once(
            get_first_seen_records(micro_batch_df, ["order_id"], "row_id"),
            log,
            epoch_id,
        )

    marked_df = with_new_key_markers(
        orders.where(col("order_id").isNotNull()), ["order_id"]
    )
    writer = marked_df.writeStream.outputMode("update").foreachBatch(write_micro_batch)
    return StreamJob("deduplicate", outputs, writer, lambda: log.read(orders.schema))


def row_quarantine(orders: DataFrame, outputs: Outputs) -> StreamJob:
    """Route each row to ``destination=curated`` or, with its reason, ``destination=quarantine``.

    Both partitions share one file sink, so the input is read once and they commit atomically.
    """
    path = outputs.path("sorted_orders")
    destination = when(col("reason").isNull(), CURATED).otherwise(QUARANTINE)
    validated_df = orders.withColumn("reason", first_violated_rule())
    routed_df = validated_df.withColumn("destination", destination)
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("destination")
        .option("path", path)
    )

    def read_result() -> DataFrame:
        return outputs.spark.read.schema(routed_df.schema).parquet(path)

    return StreamJob("row_quarantine", outputs, writer, read_result)
