"""Join helpers with size-checked broadcasts and salting for skewed keys.

The planner cannot know how small an aggregate will be, so it would shuffle the large side of a
join with per-batch statistics. That shuffle is prone to skew, as one batch may hold most rows.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from batchward import settings
from batchward.functions.types import get_quoted_columns
from batchward.workspace import checkpoint_eagerly, checkpoint_with_total

_SLOT_BYTES = 8
# Range join grids with cell widths of 2^2, 2^6, ...; the coarsest covers all bigints in four cells.
_GRID_BITS = range(2, 64, 4)
_CELLS_PER_RANGE = 4


def _estimate_size_in_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StructType):
        sizes = [
            _estimate_size_in_bytes(value[field.name], field.dataType)
            for field in data_type
        ]
        return reduce(operator.add, sizes, _SLOT_BYTES)
    if isinstance(data_type, ArrayType | MapType):
        return _estimate_size_in_bytes(to_json(value), StringType())
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(octet_length(value), lit(0)) + _SLOT_BYTES
    return _SLOT_BYTES


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df``, including strings, fits the broadcast limit.

    ``df`` should be cheap to read. The scan stops once the row count alone exceeds what could fit.
    """
    limit = settings.max_broadcast_bytes(df.sparkSession)
    row_size = lit(
        _estimate_size_in_bytes(struct(*get_quoted_columns(df)), df.schema)
    ).alias("size")
    sizes_df = df.select(row_size).coalesce(1).limit(limit // _SLOT_BYTES + 1)
    return (sizes_df.agg(F.sum("size")).first()[0] or 0) <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it fits the limit. ``df`` should be cheap to read."""
    return broadcast(df) if can_broadcast(df) else df


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to avoid recomputing it, and add a broadcast hint if it fits the limit."""
    return broadcast_if_small(checkpoint_eagerly(df))


def join_on_batch_id(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner", also_on: Sequence[str] = ()
) -> DataFrame:
    """Join ``df`` with ``lookup_df``, which should be cheap to read and have few rows per batch.

    If the lookup table is too large to broadcast, batches larger than one salt bucket are salted
    and their lookup rows are replicated for each salt value.
    """
    join_keys = ["batch_id", *also_on]
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)

    sizes_df, total_rows = checkpoint_with_total(
        df.groupBy("batch_id").count(), F.sum("count")
    )
    required_buckets = ceil(
        col("count") / settings.rows_per_salt_bucket(df.sparkSession, total_rows)
    )
    # Safe to broadcast: a bucket is a fixed fraction of all rows, so few batches per task exceed it.
    skewed_df = broadcast(
        sizes_df.where(required_buckets > 1).select(
            "batch_id", required_buckets.alias("_ways")
        )
    )
    num_buckets = coalesce("_ways", lit(1))
    row_hash = xxhash64(
        *["row_id"] if "row_id" in df.columns else get_quoted_columns(df)
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(skewed_df, "batch_id", "left")
            .withColumn("_way", salt)
            .drop("_ways")
        )

    salted_lookup_df = add_salt(lookup_df, explode(sequence(lit(0), num_buckets - 1)))
    return (
        add_salt(df, pmod(row_hash, num_buckets))
        .join(salted_lookup_df, [*join_keys, "_way"], how)
        .drop("_way")
    )


def with_batch_stats(
    df: DataFrame, stats_df: DataFrame, how: str = "left", also_on: Sequence[str] = ()
) -> DataFrame:
    """Checkpoint ``stats_df`` to avoid recomputing it, and join its columns to ``df`` by batch."""
    stat_columns = [
        name for name in stats_df.columns if name not in ("batch_id", *also_on)
    ]
    return join_on_batch_id(df, checkpoint_eagerly(stats_df), how, also_on).select(
        *get_quoted_columns(df), *stat_columns
    )


def join_ranges(
    df: DataFrame, ranges_df: DataFrame, column: str, low: str, high: str
) -> DataFrame:
    """Join each row to the ranges in its batch that contain its integer ``column`` value.

    Bounds ``low`` and ``high`` are inclusive, and a range is empty if either is null. Each range
    is binned into the finest grid where it spans only a few cells. A row joins on one cell per
    grid, so it is compared only with nearby ranges, regardless of their number or width.
    """

    def cell_index(name: str, bits: Column) -> Column:
        return call_function("shiftright", col(name).cast("bigint"), bits)

    def grid_if_range_fits(bits: Column) -> Column:
        return when(
            cell_index(high, bits) - cell_index(low, bits) < _CELLS_PER_RANGE, bits
        )

    grid = col("_grid")
    binned_ranges_df = checkpoint_eagerly(
        ranges_df.where(col(low) <= col(high))
        .withColumn(
            "_grid", coalesce(*(grid_if_range_fits(lit(bits)) for bits in _GRID_BITS))
        )
        .withColumn(
            "_cell", explode(sequence(cell_index(low, grid), cell_index(high, grid)))
        )
    )
    used_grids = sorted(
        bits for (bits,) in binned_ranges_df.select(grid).distinct().collect()
    )
    binned_df = df.withColumn("_grid", explode(lit(used_grids).cast("array<int>")))
    binned_df = binned_df.withColumn("_cell", cell_index(column, grid))
    candidates_df = join_on_batch_id(
        binned_df, binned_ranges_df, also_on=["_grid", "_cell"]
    )
    return candidates_df.where(col(column).between(col(low), col(high))).drop(
        "_grid", "_cell"
    )


def collect_ids_if_small(df: DataFrame, column: str) -> str | None:
    """Return the distinct integers in ``column``, comma-separated, or None if over the row limit."""
    max_ids = settings.max_filter_ids(df.sparkSession)
    # With one partition, ``take`` runs a single task that stops early, not ever larger jobs.
    id_rows = df.select(column).dropna().coalesce(1).take(max_ids + 1)
    ids = [f"{value:d}" for (value,) in id_rows]
    return ",".join(dict.fromkeys(ids)) if len(ids) <= max_ids else None


def filter_by_ids(df: DataFrame, filter_df: DataFrame, column: str) -> DataFrame:
    """Return the rows of ``df`` whose integer ``column`` value appears in ``filter_df``.

    A short ID list is pushed down as an IN filter to prune partitions and row groups. A long list
    uses a semi join, and only its min/max range is pushed down.
    """
    ids_csv = collect_ids_if_small(filter_df, column)
    if ids_csv is not None:
        return df.where(f"{column} IN ({ids_csv})" if ids_csv else "false")
    ids_df = filter_df.select(column)
    min_id, max_id = ids_df.agg(F.min(column), F.max(column)).first()
    in_range_df = df.where(col(column).between(min_id, max_id))
    return in_range_df.join(broadcast_if_small(ids_df), column, "left_semi").select(
        get_quoted_columns(df)
    )


def filter_by_batches(df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose batch is in ``batches_df``."""
    return filter_by_ids(df, batches_df, "batch_id")


def join_batches(df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Filter ``df`` to ``batches_df``, which should be cheap to read, and add the batch columns."""
    return join_on_batch_id(filter_by_batches(df, batches_df), batches_df)


def with_group_stats(
    df: DataFrame, stats_df: DataFrame, key: str, count_column: str, spread_by: str
) -> DataFrame:
    """Left-join ``df`` with ``stats_df``, which has one row per ``key``, handling skewed keys.

    ``stats_df`` is checkpointed and broadcast if it fits; otherwise ``salted_join`` is used.
    """
    stats_df = checkpoint_eagerly(stats_df)
    if can_broadcast(stats_df):
        return df.join(broadcast(stats_df), key, "left")
    return salted_join(df, stats_df, key, count_column, spread_by)


def salted_join(
    df: DataFrame, stats_df: DataFrame, key: str, count_column: str, spread_by: str
) -> DataFrame:
    """Left-join ``df`` with ``stats_df`` using a shuffle join that salts skewed keys.

    ``stats_df`` should be cheap to read and have one row per ``key``, with the key's row count in
    ``count_column``. Large groups are salted by a hash of ``spread_by``, and only their statistics
    are replicated for each salt value.
    """
    spark = df.sparkSession
    num_buckets = least(
        ceil(col(count_column) / settings.hot_group_rows(spark)),
        lit(settings.shuffle_partitions(spark)),
    )
    hot_keys_df = materialize_lookup_table(
        stats_df.where(num_buckets > 1).select(key, num_buckets.alias("_lanes"))
    )
    salted_df = df.join(hot_keys_df, key, "left").withColumn(
        "_lane", pmod(xxhash64(spread_by), coalesce("_lanes", lit(1)))
    )
    salted_stats_df = stats_df.withColumn(
        "_lane", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(salted_stats_df, [key, "_lane"], "left").drop(
        "_lane", "_lanes"
    )
