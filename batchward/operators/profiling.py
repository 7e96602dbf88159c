"""Column profiling: nulls, duplicates, type mismatches, frequent values and late-arriving data."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    make_dt_interval,
    spark_partition_id,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StringType

from batchward import settings
from batchward.functions.temporal import to_day, hours_between
from batchward.functions.text import strict_cast
from batchward.operators.joins import join_on_batch_id
from batchward.workspace import checkpoint_eagerly

# Repartitioning is only worth a shuffle once a partition exceeds its target size by this factor.
_SKETCH_TOLERANCE_FACTOR = 2


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact completeness, distinctness and uniqueness per batch and column.

    All columns share one scan and one large shuffle. Each data type is unpivoted into its own
    value column, so nothing is cast to string and long strings are compared in full.

    A task holds every distinct value it sees, so the rows are counted first. Large inputs are
    profiled eagerly, with parallelism scaled to keep the number of cells per task constant.
    """
    spark = df.sparkSession
    rows_per_task = math.ceil(settings.cells_per_task(spark) / len(columns))
    num_tasks = math.ceil(df.count() / rows_per_task)
    if num_tasks <= 1:
        return _compute_profile(df, columns)
    with settings.ensure_min_parallelism(spark, num_tasks):
        # Partitions may still be too large: a scan cannot split a row group or a precomputed table.
        partition_sizes_df = df.groupBy(spark_partition_id()).count()
        if (
            partition_sizes_df.agg(F.max("count")).first()[0]
            > _SKETCH_TOLERANCE_FACTOR * rows_per_task
        ):
            partition_columns = ["row_id"] if "row_id" in df.columns else columns
            df = df.repartition(num_tasks, "batch_id", *partition_columns)
        return checkpoint_eagerly(_compute_profile(df, columns))


def _compute_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    types = {name: df.schema[name].dataType for name in columns}
    value_columns = {
        t: f"slot_{i}"
        for i, t in enumerate(dict.fromkeys([StringType(), *types.values()]))
    }

    def build_unpivot_struct(index: int, name: str) -> Column:
        values = [
            (col(name) if t == types[name] else lit(None).cast(t)).alias(value_column)
            for t, value_column in value_columns.items()
        ]
        return struct(
            lit(index).alias("place"), col(name).isNull().alias("is_null"), *values
        )

    value_count = col("copies")
    is_null = col("is_null")
    null_count = F.sum(when(is_null, value_count).otherwise(0))
    return (
        df.select(
            "batch_id",
            inline(array(*[build_unpivot_struct(i, c) for i, c in enumerate(columns)])),
        )
        .groupBy("batch_id", "place", "is_null", *value_columns.values())
        .agg(count("*").alias("copies"))
        .groupBy("batch_id", lit(list(columns))[col("place")].alias("column_name"))
        .agg(
            F.sum(value_count).alias("row_count"),
            null_count.alias("null_count"),
            (1 - null_count / F.sum(value_count)).alias("completeness"),
            count_if(~is_null).alias("distinct_count"),
            count_if(~is_null & (value_count == 1)).alias("once_count"),
            F.max(length(value_columns[StringType()])).alias("max_length"),
        )
    )


def count_type_mismatches(
    df: DataFrame, expected_types: Mapping[str, str]
) -> DataFrame:
    """Count values that fail to cast, per batch and string column, and report the most common.

    Valid values collapse into one group before the shuffle; only mismatches keep their raw value.
    """

    def build_unpivot_struct(name: str, to_type: str) -> Column:
        raw_value = col(name)
        return struct(
            lit(name).alias("column_name"),
            raw_value.isNotNull().alias("is_present"),
            when(strict_cast(raw_value, to_type).isNull(), raw_value).alias("misfit"),
        )

    value_count = col("copies")
    is_mismatch = col("misfit").isNotNull()
    non_null_count = F.sum(when(col("is_present"), value_count).otherwise(0))
    mismatch_count = F.sum(when(is_mismatch, value_count).otherwise(0))
    return (
        df.select(
            "batch_id",
            inline(
                array(
                    *[build_unpivot_struct(*entry) for entry in expected_types.items()]
                )
            ),
        )
        .groupBy("batch_id", "column_name", "is_present", "misfit")
        .agg(count("*").alias("copies"))
        .groupBy("batch_id", "column_name")
        .agg(
            non_null_count.alias("non_null"),
            mismatch_count.alias("mismatches"),
            try_divide(mismatch_count, non_null_count).alias("mismatch_share"),
            F.min(when(is_mismatch, struct(-value_count, "misfit")))["misfit"].alias(
                "top_mismatch"
            ),
        )
    )


def find_frequent_values(
    df: DataFrame,
    batches_df: DataFrame,
    columns: Sequence[str],
    min_support: float = 0.01,
) -> DataFrame:
    """Find all values in at least ``min_support`` of a feed's rows, and none below half of that.

    A frequent-items sketch (Misra and Gries, 1982) per task avoids shuffling all distinct values.
    It is sized for an error below a quarter of ``min_support``, and the threshold is midway
    between the two bounds.
    """
    top_k = lit(math.ceil(2 / min_support))
    max_items_tracked = lit(math.ceil(16 / min_support))

    def estimate_top_values(name: str) -> Column:
        sketch = call_function("approx_top_k", col(name), top_k, max_items_tracked)
        top_values = sketch.cast(
            "array<struct<value_text: string, estimated_rows: bigint>>"
        )
        return struct(lit(name).alias("column_name"), top_values.alias("top"))

    is_frequent = col("estimated_rows") >= col("feed_rows") * min_support * 0.75
    return (
        join_on_batch_id(df, batches_df.select("batch_id", "feed"))
        .groupBy("feed")
        .agg(
            count("*").alias("feed_rows"),
            array(*map(estimate_top_values, columns)).alias("tops"),
        )
        .select("feed", "feed_rows", inline("tops"))
        .select("feed", "feed_rows", "column_name", inline("top"))
        .where(col("value_text").isNotNull() & is_frequent)
        .select("feed", "column_name", "value_text", "feed_rows", "estimated_rows")
    )


def measure_delivery_lateness(
    df: DataFrame, batches_df: DataFrame, column: str, max_hours: float = 24
) -> DataFrame:
    """Per feed and ``day`` of ``column``: how many rows came late or were dated in the future."""
    event_time = col(column)
    arrival_time = col("arrived_at")
    allowed_lateness = make_dt_interval(secs=lit(max_hours * 3600))
    per_batch_df = (
        join_on_batch_id(
            df.where(event_time.isNotNull()),
            batches_df[["batch_id", "feed", "arrived_at"]],
        )
        .groupBy("feed", "batch_id", "arrived_at", to_day(event_time).alias("day"))
        .agg(
            count("*").alias("row_count"),
            count_if(arrival_time - event_time > allowed_lateness).alias("late_rows"),
            count_if(event_time > arrival_time).alias("future_rows"),
            F.min(event_time).alias("oldest"),
        )
    )
    return per_batch_df.groupBy("feed", "day").agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("batches"),
        F.sum("late_rows").alias("late_rows"),
        F.sum("future_rows").alias("future_rows"),
        F.max(hours_between(col("oldest"), arrival_time)).alias("max_lag_hours"),
        F.max(arrival_time).alias("last_arrival"),
    )
