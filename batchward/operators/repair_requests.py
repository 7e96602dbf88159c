"""Data-driven repairs, with a separate repair request for each batch.

Requests are joined to the rows rather than compiled into expressions, so the number of passes
over the data does not depend on the number of batches or distinct requests.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    forall,
    lit,
    printf,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, StructField, StructType

from batchward.functions import cells, numeric
from batchward.functions.addresses import build_remediated_path
from batchward.functions.text import first_matching_label, map_lookup
from batchward.functions.types import get_quoted_columns, quoted
from batchward.operators import statistics
from batchward.operators.joins import join_batches, with_batch_stats
from batchward.operators.keys import (
    is_retained_row,
    get_latest_per_key,
    mark_duplicates,
)
from batchward.operators.repairs import OUTLIER_THRESHOLDS, VARIANTS
from batchward.operators.rules import ORDER_RULES, Rule, assess, get_blocking_rules
from batchward.sources import files
from batchward.sources.tables import get_measure_columns

OK = "ok"
UNKNOWN_TYPE = "unknown_type"
BROKEN = "broken"
TYPE_CAST = "type_cast"

# The request field that selects the variant for each repair type.
_VARIANT_FIELDS = {
    "fill_nulls": "strategy",
    "remove_negatives": "negative_action",
    "deduplicate": "keep_which",
    "filter_outliers": "outlier_method",
}

# Result message template for each repair type: %1$s is the column and %2$s the variant.
_DETAIL_TEMPLATES = {
    "fill_nulls": "%1$s: gaps closed (%2$s)",
    "remove_negatives": "%1$s: no value is below zero any more (%2$s)",
    "deduplicate": "each key keeps only its %2$s row",
    "filter_outliers": "%1$s: rows beyond the fences dropped (%2$s)",
    TYPE_CAST: "%1$s: now stored as %2$s",
}

# Error message for each rejection status.
_ERROR_MESSAGES = {
    UNKNOWN_TYPE: "The request names no repair that is on offer",
    "bad_column": "The columns named do not suit this repair",
    "bad_option": "An option is unknown or out of range",
    "unknown_batch": "The batch is not listed",
    "same_path": "The repair would overwrite its input",
}


class Demand(NamedTuple):
    """The variants, key columns and casts in accepted requests, used to skip unneeded work."""

    variants: set[str]
    key_columns: set[str]
    casts: set[tuple[str, str]]

    @classmethod
    def of(cls, accepted_df: DataFrame) -> "Demand":
        """Collect what the requests need. Validated names keep the collected result bounded."""
        fix_type = F.col("fix.fix_type")
        keys = when(fix_type == "deduplicate", F.col("fix.key_columns"))
        column = explode(keys.otherwise(array("fix.column_name")))
        requested = accepted_df.select(fix_type, "variant", column).distinct().collect()
        return cls(
            {variant for _, variant, _ in requested},
            {name for kind, _, name in requested if kind == "deduplicate"},
            {(name, variant) for kind, variant, name in requested if kind == TYPE_CAST},
        )


def get_latest_requests(requests: DataFrame) -> DataFrame:
    """Return the latest request per batch. Older ones never apply, even if it is rejected."""
    return get_latest_per_key(requests, ["batch_id"], ["requested_at", "request_id"])


def validate(
    requests: DataFrame,
    schema: StructType,
    allowed_casts: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Validate each request's ``fix`` against the table ``schema`` and its batch's ``input_path``.

    The path is null for an unknown batch. Type casts are supported only if ``allowed_casts``
    lists the target types per column, default first; the variant of a cast is its target type.
    Adds ``status`` and, where that is ``ok``, the ``variant`` and ``threshold`` with defaults
    applied, and the ``target_path``. A repair that would overwrite its own input is rejected.
    """
    fix = F.col("fix")
    fix_type = fix["fix_type"]
    keys = fix["key_columns"]
    measure_fields = [schema[name] for name in get_measure_columns(schema)]

    def resolve_variant(name: str) -> Column:
        requested = coalesce(fix[_VARIANT_FIELDS[name]], lit(VARIANTS[name][0]))
        return when((fix_type == name) & requested.isin(*VARIANTS[name]), requested)

    def resolve_cast_type(column: str) -> Column:
        requested = coalesce(fix["to_type"], lit(allowed_casts[column][0]))
        is_cast_target = (fix_type == TYPE_CAST) & (fix["column_name"] == column)
        return when(is_cast_target & requested.isin(*allowed_casts[column]), requested)

    castable_columns = [name for name in allowed_casts or () if name in schema.names]
    variant_exprs = [
        *map(resolve_variant, VARIANTS),
        *map(resolve_cast_type, castable_columns),
    ]
    variant = F.col("variant")
    threshold = F.col("threshold")
    target_path = F.col("target_path")
    threshold_exprs = [
        when(variant == method, coalesce(fix["threshold"], lit(default)))
        for method, default in OUTLIER_THRESHOLDS.items()
    ]
    keys_exist = (size(keys) > 0) & forall(keys, lambda name: name.isin(schema.names))
    is_measure_column = fix["column_name"].isin(
        [field.name for field in measure_fields]
    )
    checks = {
        UNKNOWN_TYPE: fix_type.isin(*VARIANTS)
        | ((fix_type == TYPE_CAST) & lit(bool(allowed_casts))),
        "bad_column": when(fix_type == "deduplicate", keys_exist)
        .when(fix_type == TYPE_CAST, fix["column_name"].isin(castable_columns))
        .otherwise(is_measure_column),
        "bad_option": when(
            variant == "constant", _is_constant_compatible(fix, measure_fields)
        )
        .when(threshold.isNotNull(), numeric.is_finite(threshold) & (threshold >= 0))
        .otherwise(variant.isNotNull()),
        "unknown_batch": F.col("input_path").isNotNull(),
        "same_path": target_path != F.col("input_path"),
    }
    status = first_matching_label(
        {s: ~check.eqNullSafe(True) for s, check in checks.items()}, OK
    )
    return (
        requests.withColumn("variant", coalesce(*variant_exprs))
        .withColumn("threshold", coalesce(*threshold_exprs))
        .withColumn("target_path", build_remediated_path(F.col("input_path")))
        .withColumn("status", status)
        .select(
            *requests.columns,
            "status",
            *[
                when(F.col("status") == OK, F.col(name)).alias(name)
                for name in ("variant", "threshold", "target_path")
            ],
        )
    )


def _is_constant_compatible(
    fix: Column, measure_fields: Sequence[StructField]
) -> Column:
    value = numeric.finite_or_null(fix["fill_value"])
    # Round away from zero: 2147483647.5 is out of int range, but a cast would truncate it to fit.
    rounded = when(value < 0, floor(value)).otherwise(ceil(value))
    is_compatible = lit(False)
    for field in measure_fields:
        in_range = value.try_cast(field.dataType).isNotNull()
        if isinstance(field.dataType, IntegralType):
            in_range &= rounded.try_cast(field.dataType).isNotNull()
        is_compatible |= (fix["column_name"] == field.name) & in_range
    return is_compatible


def apply_requests(
    df: DataFrame,
    validated_df: DataFrame,
    exact: bool = False,
    demand: Demand | None = None,
    reused: bool = False,
) -> DataFrame:
    """Apply each batch's accepted repair request; batches without one produce no rows.

    ``validated_df`` must have at most one request per batch and be cheap to read.
    Adds ``request_id``, ``repair`` (a name such as ``fill_nulls_mean``) and ``value_changed``.
    Medians and quartiles are approximate unless ``exact`` is set. Set ``reused`` if several jobs
    will read the result. Type casts change the schema and are not applied here.
    """
    accepted_df = validated_df.where(F.col("status") == OK)
    demand = demand or Demand.of(accepted_df)
    fix_fields = [
        "fix.fix_type",
        "fix.column_name",
        "fix.fill_value",
        "fix.key_columns",
    ]
    plan = struct("request_id", *fix_fields, "variant", "threshold")
    plans_df = accepted_df.select("batch_id", plan.alias("_plan"))
    fix_type = F.col("_plan.fix_type")
    value_plans_df = plans_df.where(~fix_type.isin("deduplicate", TYPE_CAST))
    repaired_df = _repair_values(join_batches(df, value_plans_df), demand, exact)
    if demand.key_columns:
        dedup_input_df = join_batches(df, plans_df.where(fix_type == "deduplicate"))
        repaired_df = repaired_df.unionByName(
            _drop_duplicates(dedup_input_df, sorted(demand.key_columns), reused)
        )
    repair_name = concat_ws("_", "_plan.fix_type", "_plan.variant").alias("repair")
    return repaired_df.select(
        *get_quoted_columns(df), "_plan.request_id", repair_name, "value_changed"
    )


def _drop_duplicates(
    df: DataFrame, key_columns: Sequence[str], reused: bool
) -> DataFrame:
    """Deduplicate each batch, comparing only the ``key_columns`` that some request uses."""
    keys = [
        when(array_contains("_plan.key_columns", n), F.col(quoted(n)))
        for n in key_columns
    ]
    marked_df = mark_duplicates(
        df, keys, F.col("_plan.variant") == "last", reused=reused
    )
    deduplicated_df = marked_df.where(is_retained_row())
    return deduplicated_df.select(
        *get_quoted_columns(df), lit(False).alias("value_changed")
    )


def _repair_values(df: DataFrame, demand: Demand, exact: bool) -> DataFrame:
    measure_columns = get_measure_columns(df.schema)
    variant = F.col("_plan.variant")
    target = F.col("_plan.column_name")
    value_exprs = [
        when(target == name, F.col(quoted(name)).cast("double"))
        for name in measure_columns
    ]
    value = coalesce(*value_exprs, lit(None).cast("double"))
    fill_value = when(variant == "constant", F.col("_plan.fill_value")).otherwise(
        F.col("_fill")
    )

    def repair_column(name: str) -> Column:
        col = F.col(quoted(name))
        data_type = df.schema[name].dataType
        return (
            when(target != name, col)
            .when(variant == "absolute", cells.made_absolute(col, data_type))
            .when(variant == "zero", cells.made_zero(col, data_type))
            .when(
                variant.isin(*VARIANTS["fill_nulls"]),
                cells.fill_missing(col, data_type, fill_value),
            )
            .otherwise(col)
        )

    def is_within_bounds(
        bounds_fn: Callable, first_stat: str, second_stat: str
    ) -> Column:
        threshold = F.col("_plan.threshold")
        return numeric.finite_or_null(value).between(
            *bounds_fn(F.col(first_stat), F.col(second_stat), threshold)
        )

    keep_condition = (
        when(variant == "remove", cells.is_not_negative(value))
        .when(variant == "iqr", is_within_bounds(numeric.quartile_fences, "_q1", "_q3"))
        .when(
            variant == "zscore",
            is_within_bounds(numeric.sigma_fences, "_fill", "_stddev"),
        )
        .otherwise(True)
    )
    new_values = {name: repair_column(name) for name in measure_columns}
    change_flags = [
        cells.is_distinct_from(F.col(quoted(name)), new)
        for name, new in new_values.items()
    ]
    any_changed = reduce(operator.or_, change_flags, lit(False))
    stats_df = _compute_required_statistics(
        df, demand, numeric.finite_or_null(value), exact
    )
    return (
        with_batch_stats(df, stats_df)
        .where(keep_condition)
        .withColumns(new_values | {"value_changed": any_changed})
        .select(*get_quoted_columns(df), "value_changed")
    )


def _compute_required_statistics(
    planned_df: DataFrame, demand: Demand, value: Column, exact: bool
) -> DataFrame:
    """Compute only the statistics each batch's plan needs; ``_fill`` is the mean, median or mode."""
    variant = F.col("_plan.variant")
    quartiles = {"_q1": 25, "_fill": 50, "_q3": 75}
    percentile_variants = {"median", "iqr"}

    def aggregate_stats(df: DataFrame) -> DataFrame:
        percentile_input = when(variant.isin(*percentile_variants), value)
        q1, median, q3 = statistics.approx_percentiles(percentile_input, quartiles)
        center = coalesce(median, numeric.mean(value)).alias("_fill")
        return df.groupBy("batch_id").agg(
            q1, center, q3, numeric.stddev(value).alias("_stddev")
        )

    passes = [
        (
            {"mean", "zscore"} | (set() if exact else percentile_variants),
            aggregate_stats,
        ),
        (
            percentile_variants if exact else set(),
            lambda df: statistics.compute_percentiles(df, value, quartiles, exact),
        ),
        (
            {"mode"},
            lambda df: statistics.compute_modes(df, value).withColumnRenamed(
                "mode", "_fill"
            ),
        ),
    ]
    schema = "batch_id bigint, _fill double, _stddev double, _q1 double, _q3 double"
    stats_df = files.create_empty_df(planned_df.sparkSession, schema)
    for variants, compute_stats in passes:
        if requested_variants := variants & demand.variants:
            pass_stats_df = compute_stats(
                planned_df.where(variant.isin(*requested_variants))
            ).drop("value_count")
            stats_df = stats_df.unionByName(pass_stats_df, allowMissingColumns=True)
    return stats_df


def repair_results(validated_df: DataFrame, repaired_df: DataFrame) -> DataFrame:
    """Build a result for each request from its batch's ``row_count`` and the repaired rows."""
    counts_df = repaired_df.groupBy("batch_id").agg(
        count("*").alias("rows_after"),
        count_if("value_changed").alias("values_changed"),
    )
    joined_df = validated_df.join(counts_df, "batch_id", "left")
    return _build_results(
        joined_df.withColumn("error", map_lookup(F.col("status"), _ERROR_MESSAGES))
    )


def build_error_results(requests: DataFrame) -> DataFrame:
    """Build results for validated ``requests`` whose repair raised; each carries its ``error``."""
    counts = dict.fromkeys(["rows_after", "values_changed"], lit(0).cast("bigint"))
    failure_columns = {"status": lit(BROKEN), "target_path": lit(None).cast("string")}
    return _build_results(requests.withColumns(counts | failure_columns))


def _build_results(df: DataFrame) -> DataFrame:
    success = F.col("status") == OK
    fix_type = when(F.col("status") == UNKNOWN_TYPE, "unknown").otherwise(
        F.col("fix.fix_type")
    )
    details = printf(
        map_lookup(fix_type, _DETAIL_TEMPLATES), "fix.column_name", "variant"
    )
    return df.select(
        "batch_id",
        "request_id",
        success.alias("success"),
        "status",
        fix_type.alias("fix_type"),
        F.col("target_path").alias("fixed_data_path"),
        F.col("row_count").alias("rows_before"),
        when(success, zeroifnull("rows_after")).alias("rows_after"),
        when(success, zeroifnull("values_changed")).alias("values_changed"),
        when(success, details).alias("details"),
        "error",
    )


def validate_repairs(
    before_df: DataFrame,
    after_df: DataFrame,
    batches: DataFrame,
    rules: Sequence[Rule] = ORDER_RULES,
) -> DataFrame:
    """Count the rules that each of ``batches`` fails before and after its repair.

    The ``verdict`` is ``clean`` (no failures before or after), ``cured``, ``worse`` or
    ``still_failing``.
    """

    def count_failures(df: DataFrame, suffix: str) -> DataFrame:
        return assess(df, batches, get_blocking_rules(rules)).select(
            "batch_id",
            F.col("row_count").alias(f"rows_{suffix}"),
            F.col("failed_rules").cast("int").alias(f"failed_{suffix}"),
        )

    failed_before = F.col("failed_before")
    failed_after = F.col("failed_after")
    verdicts = {
        "clean": (failed_before == 0) & (failed_after == 0),
        "cured": failed_after == 0,
        "worse": failed_after > failed_before,
    }
    return (
        batches.join(count_failures(before_df, "before"), "batch_id")
        .join(count_failures(after_df, "after"), "batch_id")
        .withColumn("verdict", first_matching_label(verdicts, "still_failing"))
    )
