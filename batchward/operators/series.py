"""Skew-tolerant window functions over ordered series that may be too long for one task.

A standard window processes a whole series in one task. Here a long series is range-partitioned
into slices, the window runs on each slice, and a table with one row per slice carries over the
contribution of the other slices. Results match those of a standard window, which is used on its
own when no series is long. ``order_cols`` must uniquely order the rows within a series.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    inline,
    last,
    lit,
    max_by,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from batchward import settings
from batchward.operators.joins import materialize_lookup_table
from batchward.workspace import checkpoint_eagerly

SLICE = "_slice"


@dataclass(frozen=True)
class SlicedSeries:
    """Rows tagged with a ``SLICE`` ID that increases with the sort order within each series."""

    series: Sequence[str]
    order: Sequence[str]
    short_rows: DataFrame
    long_rows: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        """The rows of all series."""
        if self.long_rows is None:
            return self.short_rows
        return self.short_rows.unionByName(self.long_rows)

    def within_slice(self) -> WindowSpec:
        """Return a window over the rows of one slice."""
        return Window.partitionBy(*self.series, SLICE).orderBy(*self.order)

    def across_slices(self) -> WindowSpec:
        """Return a window over a table with one row per slice."""
        return Window.partitionBy(*self.series).orderBy(SLICE)

    def with_slice_facts(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left join the per-slice values in ``lookup_df`` onto ``df``."""
        return _join_null_safe(
            df, materialize_lookup_table(lookup_df), [*self.series, SLICE], "left"
        )


def _join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_key = struct(*keys)
    keyed_lookup = lookup_df.withColumn("_series", join_key).drop(*keys)
    return (
        df.withColumn("_series", join_key)
        .join(keyed_lookup, "_series", how)
        .drop("_series")
    )


def slice_series(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> SlicedSeries:
    """Count the rows per series and range-partition any series exceeding one task's share.

    The number of such series is bounded by the number of tasks, regardless of input size.
    """
    spark = df.sparkSession
    df = checkpoint_eagerly(df)
    lengths = df.groupBy(*key_cols).agg(count("*").alias("_length"))
    total_rows, max_length = lengths.agg(F.sum("_length"), F.max("_length")).first()
    rows_per_task = settings.rows_per_task(spark, total_rows or 0)
    if not total_rows or max_length <= rows_per_task:
        return SlicedSeries(key_cols, order_cols, df.withColumn(SLICE, lit(0)), None)

    long_series = materialize_lookup_table(
        lengths.where(col("_length") > rows_per_task)
    )
    # Range boundaries are sampled, so checkpoint to keep the slice IDs stable for downstream use.
    long_rows = checkpoint_eagerly(
        _join_null_safe(df, long_series, key_cols, "left_semi")
        .repartitionByRange(settings.shuffle_partitions(spark), *key_cols, *order_cols)
        .withColumn(SLICE, spark_partition_id())
    )
    # Spark can fail to plan a union directly over a checkpoint that the query reads twice.
    long_rows = long_rows.withColumn(SLICE, col(SLICE) + 1)
    short_rows = _join_null_safe(df, long_series, key_cols, "left_anti")
    return SlicedSeries(
        key_cols, order_cols, short_rows.withColumn(SLICE, lit(0)), long_rows
    )


def with_running_totals(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running total ``<col>_so_far`` and the series total ``<col>_overall``."""
    sliced = slice_series(df, key_cols, order_cols)
    running_window = sliced.within_slice().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = sliced.rows.withColumns(
        {f"{name}_so_far": F.sum(name).over(running_window) for name in sum_cols}
        | {f"{name}_overall": F.sum(name).over(full_window) for name in sum_cols}
    )
    if sliced.long_rows is None:
        return totals.drop(SLICE)

    prior_slices = sliced.across_slices().rowsBetween(Window.unboundedPreceding, -1)
    all_slices = prior_slices.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = {
        f"{name}_so_far": F.sum(name).over(prior_slices) for name in sum_cols
    } | {
        f"{name}_overall": F.sum(name).over(all_slices) - col(name) for name in sum_cols
    }
    carryover_df = (
        sliced.long_rows.groupBy(*key_cols, SLICE)
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .withColumn(
            "_carried", struct(*[expr.alias(name) for name, expr in offsets.items()])
        )
        .drop(*sum_cols)
    )
    return (
        sliced.with_slice_facts(totals, carryover_df)
        .withColumns({n: col(n) + coalesce(f"_carried.{n}", lit(0)) for n in offsets})
        .drop(SLICE, "_carried")
    )


def with_forward_fill(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the series' last non-null ``value_col`` at or before each row."""
    sliced = slice_series(df, key_cols, order_cols)
    running_window = sliced.within_slice().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_df = sliced.rows.withColumn(
        output_col, last(value_col, ignorenulls=True).over(running_window)
    )
    if sliced.long_rows is None:
        return filled_df.drop(SLICE)

    prior_slices = sliced.across_slices().rowsBetween(Window.unboundedPreceding, -1)
    carryover_df = (
        sliced.long_rows.groupBy(*key_cols, SLICE)
        .agg(
            max_by(
                value_col, when(col(value_col).isNotNull(), struct(*order_cols))
            ).alias("_carried")
        )
        .withColumn("_carried", last("_carried", ignorenulls=True).over(prior_slices))
    )
    return (
        sliced.with_slice_facts(filled_df, carryover_df)
        .withColumn(output_col, coalesce(output_col, "_carried"))
        .drop(SLICE, "_carried")
    )


def with_rolling_aggregates(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    window_size: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add ``aggregates`` over up to ``window_size`` preceding rows, excluding the current row."""
    sliced = slice_series(df, key_cols, order_cols)
    rolling_window = sliced.within_slice().rowsBetween(-window_size, -1)
    window_exprs = {
        name: aggregate.over(rolling_window) for name, aggregate in aggregates.items()
    }
    if sliced.long_rows is None:
        return sliced.rows.withColumns(window_exprs).drop(SLICE)

    # Pad each slice with the last rows of earlier slices so the window can span slice boundaries.
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    prior_tails = collect_list("last_rows").over(
        sliced.across_slices().rowsBetween(-window_size, -1)
    )
    overlap_df = (
        get_last_n_rows(
            sliced.long_rows, [*key_cols, SLICE], order_cols, value_cols, window_size
        )
        .withColumn("last_rows", flatten(prior_tails))
        .select(*key_cols, SLICE, inline("last_rows"), lit(True).alias("_borrowed"))
    )
    return (
        sliced.rows.unionByName(overlap_df, allowMissingColumns=True)
        .withColumns(window_exprs)
        .where(col("_borrowed").isNull())
        .drop(SLICE, "_borrowed")
    )


def get_last_n_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    n: int,
) -> DataFrame:
    """Return the last ``n`` rows of each series as a ``last_rows`` array, oldest first.

    Spark applies the limit in each task before the shuffle, so no task receives a full long series.
    """
    newest_first = Window.partitionBy(*key_cols).orderBy(
        *[desc(name) for name in order_cols]
    )
    return (
        df.withColumn("_age", row_number().over(newest_first))
        .where(col("_age") <= n)
        .groupBy(*key_cols)
        .agg(
            sort_array(collect_list(struct(*order_cols, *value_cols))).alias(
                "last_rows"
            )
        )
    )
