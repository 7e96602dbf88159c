"""Find the segments of a batch where rule violations are concentrated.

A segment is the set of rows sharing one value of one dimension. Following Bailis et al.,
"MacroBase" (SIGMOD 2017), segments are first counted over the small set of violating rows, and
only the frequent ones are then counted over all rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from batchward.operators.joins import (
    broadcast_if_small,
    materialize_lookup_table,
    filter_by_batches,
)
from batchward.operators.rules import ORDER_RULES, Rule, row_violation_conditions
from batchward.workspace import checkpoint_eagerly


def find_violation_segments(
    df: DataFrame,
    dimensions: Mapping[str, Column],
    rules: Sequence[Rule] = ORDER_RULES,
    min_percent: int = 20,
    min_violations: int = 3,
) -> DataFrame:
    """Return the segments with at least ``min_percent`` of the violations per batch and rule.

    ``risk_ratio`` is the violation rate inside the segment divided by the rate outside it. It is
    null if there are no violations outside the segment.
    """
    segments = [
        struct(lit(name).alias("dimension"), value.cast("string").alias("value_text"))
        for name, value in dimensions.items()
    ]
    segment = explode(array(*segments)).alias("segment")
    violated_rules = array(
        *[when(cond, name) for name, cond in row_violation_conditions(rules).items()]
    )
    invalid_df = df.withColumn("rule_name", explode(violated_rules)).dropna(
        subset=["rule_name"]
    )

    violations = col("violations")
    batch_violations = col("batch_violations")
    totals = invalid_df.groupBy("batch_id", "rule_name").agg(
        count("*").alias("batch_violations")
    )
    candidates = checkpoint_eagerly(
        invalid_df.select("batch_id", "rule_name", segment)
        .groupBy("batch_id", "rule_name", "segment")
        .agg(count("*").alias("violations"))
        .join(materialize_lookup_table(totals), ["batch_id", "rule_name"])
        .where(
            (violations >= min_violations)
            & (violations * 100 >= batch_violations * min_percent)
        )
    )

    affected_df = filter_by_batches(df, candidates.select("batch_id").distinct())
    join_keys = ["batch_id", "segment"]
    segment_sizes = (
        affected_df.select("batch_id", segment)
        .join(broadcast_if_small(candidates.select(join_keys)), join_keys, "left_semi")
        .groupBy(join_keys)
        .agg(count("*").alias("segment_rows"))
    )
    batch_sizes = affected_df.groupBy("batch_id").agg(count("*").alias("batch_rows"))
    count_inside = col("segment_rows")
    count_outside = col("batch_rows") - col("segment_rows")
    rate_outside = try_divide(batch_violations - violations, count_outside)
    return (
        candidates.join(segment_sizes, join_keys)
        .join(batch_sizes, "batch_id")
        .select(
            "batch_id",
            "rule_name",
            "segment.*",
            "segment_rows",
            "violations",
            (violations / batch_violations).alias("violation_share"),
            try_divide(violations / count_inside, rate_outside).alias("risk_ratio"),
        )
    )
