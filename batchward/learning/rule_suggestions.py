"""Suggest data quality rules from a feed's earlier batches and backtest them on later ones.

This is constraint suggestion as in Schelter et al., "Automating Large-Scale Data Quality
Verification" (PVLDB 2018). Support is counted per batch, so one bad batch cannot disqualify a rule.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct
from pyspark.sql.types import StructType

from batchward.operators.feed_rules import evaluate_feed_rules
from batchward.operators.rules import PASSED
from batchward.sources.tables import get_measure_columns
from batchward.workspace import checkpoint_eagerly

_RULE_KEY = ["feed", "kind", "column_name"]


def suggest_rules(
    rows: DataFrame,
    batches: DataFrame,
    configured_rules: DataFrame,
    cutoff: Column,
    min_percent: int = 80,
    min_batches: int = 3,
) -> DataFrame:
    """Return the rules passed by at least ``min_percent`` of a feed's batches before ``cutoff``.

    ``later_failures`` counts the later batches that would have failed each rule. ``is_configured``
    marks rules that the feed already has. Batches with nothing to check are ignored.
    """
    candidates = checkpoint_eagerly(_build_candidate_rules(batches, rows.schema))
    is_earlier = col("arrived_at") < cutoff
    passed = col("outcome") == PASSED
    earlier_batches = col("earlier_batches")
    existing = (
        configured_rules.select(_RULE_KEY)
        .distinct()
        .withColumn("is_configured", lit(True))
    )
    return (
        evaluate_feed_rules(rows, batches, candidates)
        .where(col("checked") > 0)
        .join(batches, "batch_id")
        .join(candidates, ["feed", "rule_id"])
        .groupBy(*_RULE_KEY, "bound")
        .agg(
            count_if(is_earlier).alias("earlier_batches"),
            count_if(is_earlier & passed).alias("earlier_passes"),
            count_if(~is_earlier).alias("later_batches"),
            count_if(~is_earlier & ~passed).alias("later_failures"),
        )
        .where(earlier_batches >= min_batches)
        .where(col("earlier_passes") * 100 >= earlier_batches * min_percent)
        .join(existing, _RULE_KEY, "left")
        .fillna({"is_configured": False})
    )


def _build_candidate_rules(batches: DataFrame, schema: StructType) -> DataFrame:
    """Build per-feed candidate rules: complete columns, unique ids and non-negative measures."""
    data_columns = [name for name in schema.names if name not in ("row_id", "batch_id")]
    rule_specs = [
        *[("complete", name, None) for name in data_columns],
        *[("unique", name, None) for name in data_columns if name.endswith("_id")],
        *[("min", name, 0.0) for name in get_measure_columns(schema)],
    ]
    rules = [
        struct(
            lit(rule_id).cast("bigint").alias("rule_id"),
            lit(kind).alias("kind"),
            lit(column).alias("column_name"),
            lit(bound).cast("double").alias("bound"),
            lit(None).cast("double").alias("threshold"),
        )
        for rule_id, (kind, column, bound) in enumerate(rule_specs)
    ]
    return batches.select("feed").distinct().select("feed", inline(array(*rules)))
