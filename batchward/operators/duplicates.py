"""Reports on duplicate keys within a batch and across batches.

Both reports find the duplicates using only the key columns, then process the remaining columns
for just the affected rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from batchward.functions.cells import is_distinct_from
from batchward.functions.text import join_matching_labels
from batchward.operators.joins import join_on_batch_id, with_group_stats
from batchward.operators.keys import mark_duplicates


def find_duplicate_keys(
    rows: DataFrame, key: str, compare_columns: Sequence[str]
) -> DataFrame:
    """Return each non-null ``key`` duplicated in a batch and the columns where its rows differ."""

    def has_conflicts(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return is_partly_null | is_distinct_from(F.min(name), F.max(name))

    versions = (
        mark_duplicates(rows.where(col(key).isNotNull()), [col(key)])
        .where(col("copies") > 1)
        .groupBy("batch_id", key, "copies", *compare_columns)
        .agg(
            F.min("row_id").alias("first_row_id"), F.max("row_id").alias("last_row_id")
        )
    )
    return versions.groupBy("batch_id", key, "copies").agg(
        F.min("first_row_id").alias("first_row_id"),
        F.max("last_row_id").alias("last_row_id"),
        count("*").alias("versions"),
        join_matching_labels(
            {name: has_conflicts(name) for name in compare_columns}
        ).alias("differing_columns"),
    )


def find_redelivered_keys(
    rows: DataFrame, batches: DataFrame, key: str, column: str
) -> DataFrame:
    """Return each ``key`` found in multiple batches, with its first and last ``column`` values."""
    arrivals = batches.select("batch_id", "arrived_at")
    rows_with_arrival = join_on_batch_id(rows.where(col(key).isNotNull()), arrivals)
    redelivered_keys = (
        rows_with_arrival.groupBy(key)
        .agg(
            count("*").alias("copies"),
            (F.min("batch_id") < F.max("batch_id")).alias("resent"),
        )
        .where("resent")
    )
    delivery = struct("arrived_at", "batch_id", "row_id", col(column).alias("value"))
    first, last = F.min("first"), F.max("last")
    return (
        with_group_stats(
            rows_with_arrival, redelivered_keys, key, "copies", spread_by="row_id"
        )
        .where("resent")
        .groupBy(key, "copies", "batch_id")
        .agg(F.min(delivery).alias("first"), F.max(delivery).alias("last"))
        .groupBy(key)
        .agg(
            count("*").alias("batches"),
            F.max("copies").alias("copies"),
            first["batch_id"].alias("first_batch_id"),
            first["value"].alias("first_value"),
            last["batch_id"].alias("last_batch_id"),
            last["value"].alias("last_value"),
            is_distinct_from(first["value"], last["value"]).alias("value_changed"),
        )
    )
