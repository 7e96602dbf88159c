"""Apply or audit a sequence of repairs, or preview each repair independently."""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from batchward.functions.numeric import finite_or_null
from batchward.operators.repairs import (
    Deduplicate,
    FillNulls,
    FilterOutliers,
    RemoveNegatives,
    Repair,
)
from batchward.workspace import checkpoint_eagerly

# Deduplicate and fix negative values first, so that neither biases the mean used for imputation.
STANDARD_CHAIN = {
    "deduplicate": Deduplicate(["order_id"], keep="last"),
    "absolute": RemoveNegatives(["order_total"], "absolute"),
    "fill": FillNulls(["order_total"], "mean"),
    "outlier": FilterOutliers("order_total", "zscore"),
}

CANDIDATE_REPAIRS = {
    "fill_mean": FillNulls(["order_total"], "mean"),
    "negatives_remove": RemoveNegatives(["order_total"], "remove"),
    "negatives_absolute": RemoveNegatives(["order_total"], "absolute"),
    "negatives_zero": RemoveNegatives(["order_total"], "zero"),
    "outliers_zscore": FilterOutliers("order_total", "zscore"),
    "deduplicate_first": Deduplicate(["order_id"], keep="first"),
}


def apply_chain(df: DataFrame, steps: Mapping[str, Repair], column: str) -> DataFrame:
    """Apply ``steps`` in order; ``changed_by`` names the last one that changed ``column``."""
    df = df.withColumn("changed_by", lit(None).cast("string"))
    for name, repair in steps.items():
        if isinstance(repair, Deduplicate):
            repair = replace(repair, reused=True)
        effect = repair.effect(df)
        changed_by = when(effect.changes(column), name).otherwise(col("changed_by"))
        df = effect.result(df.columns, {"changed_by": changed_by})
    return df


def audit_chain(df: DataFrame, steps: Mapping[str, Repair], column: str) -> DataFrame:
    """Return an audit record for each time a step drops a row or changes its ``column``.

    Dropped duplicates reference the retained row in ``kept_row_id``. Pass only the columns the
    steps need, since the rows are checkpointed after deduplication for later steps to read.
    """
    audit_dfs = []
    for name, repair in steps.items():
        effect = repair.effect(df)
        kept_row_id = lit(None)
        if isinstance(repair, Deduplicate):
            effect = replace(effect, rows=checkpoint_eagerly(effect.rows))
            kept_row_id = col("kept_row_id")
        is_dropped = effect.drops()
        audit_dfs.append(
            effect.rows.where(is_dropped | effect.changes(column)).select(
                "row_id",
                lit(name).alias("step_name"),
                "batch_id",
                when(is_dropped, "dropped").otherwise("updated").alias("change_kind"),
                col(column).alias("old_value"),
                when(~is_dropped, effect.value_after(column)).alias("new_value"),
                kept_row_id.cast("bigint").alias("kept_row_id"),
            )
        )
        df = effect.result(df.columns, {})
    return reduce(DataFrame.unionByName, audit_dfs)


def preview_repairs(
    df: DataFrame, repairs: Mapping[str, Repair], column: str, max_share: float = 0.1
) -> DataFrame:
    """Report how each repair alone would affect each batch's rows and its sum of ``column``.

    This is a dry run: each row is annotated with its outcome under every repair, and a single
    aggregation counts them. ``too_many`` flags repairs affecting over ``max_share`` of a batch.
    """
    aggregates = []
    for i, (name, repair) in enumerate(repairs.items()):
        effect = repair.effect(df)
        outcome_column = f"_fate_{i}"
        outcome = struct(
            effect.drops().alias("dropped"),
            effect.changes(column).alias("changed"),
            when(effect.keep, finite_or_null(effect.value_after(column))).alias(
                "remains"
            ),
        )
        df = effect.rows.select(*df.columns, outcome.alias(outcome_column))
        aggregates.append(
            struct(
                lit(name).alias("repair"),
                count_if(f"{outcome_column}.dropped").alias("rows_removed"),
                count_if(f"{outcome_column}.changed").alias("values_changed"),
                coalesce(F.sum(f"{outcome_column}.remains"), lit(0.0)).alias(
                    "total_after"
                ),
            )
        )
    affected_share = (col("rows_removed") + col("values_changed")) / col("row_count")
    return (
        df.groupBy("batch_id")
        .agg(count("*").alias("row_count"), array(*aggregates).alias("tallies"))
        .select("batch_id", "row_count", inline("tallies"))
        .select(
            "batch_id",
            "repair",
            "rows_removed",
            "values_changed",
            affected_share.alias("affected_share"),
            (affected_share > max_share).alias("too_many"),
            "total_after",
        )
    )
