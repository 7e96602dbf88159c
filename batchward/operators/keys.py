"""Skew-safe deduplication by key. The rows of a hot key are never shuffled to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    max_by,
    percentile_approx,
    pmod,
    struct,
    when,
    xxhash64,
)

from batchward import settings
from batchward.functions.types import get_quoted_columns
from batchward.operators.joins import (
    can_broadcast,
    join_batches,
    materialize_lookup_table,
    filter_by_batches,
)
from batchward.workspace import checkpoint_eagerly, checkpoint_with_total, stored


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, never mixing values from different rows."""
    value_columns = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(max_by(struct(*value_columns), struct(*order_by)).alias("_latest"))
        .select(*keys, "_latest.*")
        .select(df.columns)
    )


def mark_duplicates(
    df: DataFrame,
    keys: Sequence[Column],
    keep_last: Column | bool = False,
    exempt: Column | None = None,
    reused: bool = False,
) -> DataFrame:
    """Mark duplicates within each batch, comparing ``keys`` with null-safe equality.

    Adds ``copies``, the number of rows with the key, and ``kept_row_id``, their minimum ``row_id``
    (maximum with ``keep_last``). Rows matching ``exempt`` are never treated as duplicates.

    Only keys are shuffled to find duplicates. If the duplicate keys fit, they are broadcast to
    avoid shuffling full rows; otherwise the batches with duplicates are shuffled. Set ``reused``
    when several jobs read the result, so those batches are materialized and shuffled only once.
    """
    key_fields = [key.alias(f"part_{i}") for i, key in enumerate(keys)]
    if exempt is not None:
        key_fields.append(when(exempt, col("row_id")).alias("exempt_row_id"))
    keyed_df = df.withColumn("_key", struct("batch_id", *key_fields))

    duplicate_keys_df = checkpoint_eagerly(
        keyed_df.groupBy("_key")
        .agg(*[agg.alias(name) for name, agg in _duplicate_aggregates().items()])
        .where(col("copies") > 1)
    )
    if can_broadcast(duplicate_keys_df):
        counted_df = keyed_df.join(broadcast(duplicate_keys_df), "_key", "left")
    else:
        counted_df = _count_duplicates_salted(keyed_df, duplicate_keys_df, reused)
    kept_row_id = when(lit(keep_last), col("_last")).otherwise(col("_first"))
    return counted_df.select(
        *get_quoted_columns(df),
        coalesce("copies", lit(1)).alias("copies"),
        coalesce(kept_row_id, "row_id").alias("kept_row_id"),
    )


def _duplicate_aggregates() -> dict[str, Column]:
    return {"copies": count("*"), "_first": F.min("row_id"), "_last": F.max("row_id")}


def _count_duplicates_salted(
    keyed_df: DataFrame, duplicate_keys_df: DataFrame, reused: bool
) -> DataFrame:
    """Count duplicates with a window, after salting each batch into buckets of bounded size.

    Hot keys take their aggregates from ``duplicate_keys_df`` instead, so their rows can go to any
    bucket, and a batch with no other duplicates is not shuffled. Each bucket holds a single batch,
    so the result can be written partitioned by batch without another shuffle.
    """
    sizes_df, total_rows = checkpoint_with_total(
        keyed_df.groupBy("batch_id").count(), F.sum("count")
    )
    rows_per_bucket = settings.rows_per_salt_bucket(keyed_df.sparkSession, total_rows)
    is_hot_key = col("copies") > rows_per_bucket
    batches_to_shuffle_df = (
        duplicate_keys_df.where(~is_hot_key).select("_key.batch_id").distinct()
    )
    num_buckets = ceil(col("count") / rows_per_bucket).alias("_lanes")
    bucket_counts_df = checkpoint_eagerly(
        sizes_df.join(batches_to_shuffle_df, "batch_id").select("batch_id", num_buckets)
    )

    df = keyed_df.join(
        materialize_lookup_table(duplicate_keys_df.where(is_hot_key)), "_key", "left"
    )
    key_window = Window.partitionBy("batch_id", "_lane", "_key", "_apart")
    shuffled_df = (
        join_batches(df, bucket_counts_df)
        .withColumn("_apart", when(is_hot_key, col("row_id")))
        .withColumn("_lane", pmod(xxhash64("_key", "_apart"), col("_lanes")))
        .repartition("batch_id", "_lane")
        .withColumns(
            {
                name: coalesce(name, agg.over(key_window))
                for name, agg in _duplicate_aggregates().items()
            }
        )
        .select(get_quoted_columns(df))
    )
    unshuffled_df = filter_by_batches(
        df, sizes_df.join(bucket_counts_df, "batch_id", "left_anti")
    )
    return unshuffled_df.unionByName(
        stored(shuffled_df, "copies") if reused else shuffled_df
    )


def is_retained_row() -> Column:
    """Return a predicate for the row retained per key. Use after ``mark_duplicates``."""
    return col("row_id") == col("kept_row_id")


def split_by_range(df: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into ``num_splits`` similarly sized, ascending ranges of a non-null column.

    Every row is in exactly one split. The range filters are pushed down to the scan.
    """
    if num_splits == 1:
        return [df]
    probabilities = [i / num_splits for i in range(1, num_splits)]
    data_type = df.schema[column].dataType
    quantiles = percentile_approx(column, probabilities, 100).cast("array<string>")
    bounds = [
        lit(bound).cast(data_type) for bound in df.agg(quantiles).first()[0] or []
    ]
    splits = []
    for bound in bounds:
        splits.append(df.where(col(column) <= bound))
        df = df.where(col(column) > bound)
    return [*splits, df]
