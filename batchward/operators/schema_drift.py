"""Schema drift detection between consecutive batches of a feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_union,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    isnotnull,
    last,
    lower,
    map_from_entries,
    sort_array,
    struct,
    try_element_at,
    when,
)

from batchward.functions.text import first_matching_label
from batchward.operators.series import with_rolling_aggregates


def detect_schema_changes(delivered_files: DataFrame, batches: DataFrame) -> DataFrame:
    """Return one row per column ``added``, ``dropped`` or ``retyped`` since the feed's prior batch.

    A batch's schema is the case-insensitive union of its files' columns. Conflicting types for a
    column are joined with ``|``. Files with null ``file_columns`` are skipped, as are batches with
    no other files. Columns are deduplicated across files before the shuffle.
    """
    entry = explode_outer("file_columns").alias("entry")
    name = when(isnotnull("entry.data_type"), lower("entry.column_name")).alias("name")
    type_names = array_join(sort_array(collect_set("entry.data_type")), "|")
    column_types = collect_list(when(isnotnull("name"), struct("name", "spelling")))
    schemas = (
        delivered_files.where(isnotnull("file_columns"))
        .select("batch_id", entry)
        .groupBy("batch_id", name)
        .agg(type_names.alias("spelling"))
        .groupBy("batch_id")
        .agg(sort_array(column_types).alias("types"))
        .join(batches.select("batch_id", "feed", "arrived_at"), "batch_id")
    )
    lag_aggs = {"previous_batch_id": last("batch_id"), "old_types": last("types")}
    lagged_df = with_rolling_aggregates(
        schemas, ["feed"], ["arrived_at", "batch_id"], 1, lag_aggs
    )

    old_type = col("old_type")
    new_type = col("new_type")
    change_conditions = {"added": old_type.isNull(), "dropped": new_type.isNull()}
    return (
        lagged_df.where(col("old_types") != col("types"))
        .withColumn("column_name", explode(array_union("old_types.name", "types.name")))
        .withColumn(
            "old_type", try_element_at(map_from_entries("old_types"), "column_name")
        )
        .withColumn(
            "new_type", try_element_at(map_from_entries("types"), "column_name")
        )
        .where(~old_type.eqNullSafe(new_type))
        .select(
            *("batch_id", "column_name", "feed", "previous_batch_id"),
            first_matching_label(change_conditions, "retyped").alias("change_kind"),
            *("old_type", "new_type"),
        )
    )
