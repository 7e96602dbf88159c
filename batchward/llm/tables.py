"""DataFrame utilities that tolerate executor failures and key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from batchward import settings
from batchward.operators.joins import can_broadcast, with_group_stats
from batchward.workspace import stored


def with_row_ids(df: DataFrame, label: str) -> DataFrame:
    """Add a unique ``row`` id that distinguishes duplicate rows, and materialise the result."""
    return stored(df.withColumn("row", monotonically_increasing_id()), label)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str = "row",
    computed: bool = False,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which must have at most one row per non-null ``join_key``.

    The lookup table is materialised unless ``computed`` is set, and broadcast if it is small
    enough. Otherwise, key frequencies are counted and hot keys are salted by the ``spread_by``
    column. ``df`` may be scanned more than once, so it should be cheap to read.
    """
    lookup_df = lookup_df if computed else stored(lookup_df, "facts")
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_key, "left")
    key_stats = (
        df.groupBy(join_key)
        .agg(count("*").alias("_rows"))
        .join(lookup_df, join_key, "left")
    )
    return with_group_stats(df, key_stats, join_key, "_rows", spread_by).drop("_rows")


def with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` within each group as ``output_col``.

    ``group_cols`` must be non-null, and ``df`` should be cheap to read. Rows are range-partitioned
    so that a large group spans many tasks. Each partition computes local prefix sums and adds the
    group's total from the preceding partitions.
    """

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    num_partitions = settings.shuffle_partitions(df.sparkSession)
    partitioned_df = df.repartitionByRange(num_partitions, *group_cols, *order_cols)
    partitioned_df = stored(
        partitioned_df.withColumn("_range", spark_partition_id()), "ranges"
    )
    partition_cols = [*group_cols, "_range"]
    totals = partitioned_df.groupBy(*partition_cols).agg(F.sum(amount).alias("_total"))
    offsets = totals.select(
        *partition_cols,
        sum_preceding(col("_total"), group_cols, ["_range"]).alias("_carried")
    )
    # Safe to broadcast: only a partition's first group can start in an earlier partition, so there
    # are fewer than ``num_partitions`` non-null offsets.
    offsets = broadcast(offsets.where(col("_carried").isNotNull()))
    prefix_sum = zeroifnull("_carried") + zeroifnull(
        sum_preceding(amount, partition_cols, order_cols)
    )
    return partitioned_df.join(offsets, partition_cols, "left").select(
        *df.columns, prefix_sum.alias(output_col)
    )
