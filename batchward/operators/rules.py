"""Data quality rules and their evaluation across multiple batches at once."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from batchward.functions.numeric import exceeds
from batchward.functions.temporal import hours_between
from batchward.functions.text import join_matching_labels, first_matching_label
from batchward.operators import metrics
from batchward.operators.keys import mark_duplicates
from batchward.operators.metrics import Metric
from batchward.sources.tables import require_columns

PASSED = "Passed"
FAILED = "Failed"
ANOMALY = "Anomaly"

SUMMARY_COUNTS = ("total_rules", "passed_rules", "failed_rules", "anomalies_detected")
SUMMARY_FIELDS = (*SUMMARY_COUNTS, "anomaly_details")
SUMMARY_SCHEMA = (
    "batch_id bigint, total_rules bigint, passed_rules bigint, failed_rules bigint,"
    " anomalies_detected bigint,"
    " anomaly_details array<struct<rule: string, outcome: string, actual_value: string>>"
)


@dataclass(frozen=True)
class Rule(ABC):
    """A check on a single batch-level metric.

    A breach is either ``Failed``, which blocks the batch, or an ``Anomaly``, which only triggers
    a diagnosis.
    """

    name: str
    column: str

    breach: ClassVar[str] = FAILED
    passes_unmeasured: ClassVar[bool] = True

    @abstractmethod
    def metric(self, name: str) -> Metric:
        """Return the metric to compute over the batch's rows."""

    def actual(self, metric_value: Column) -> Column:
        """Derive the reported value from the metric value and the batch's metadata columns."""
        return metric_value.cast("double")

    @abstractmethod
    def accepts(self, actual: Column) -> Column:
        """Return whether the reported value passes the rule."""

    def broken_by_row(self) -> Column | None:
        """Return the row-level violation condition, or None if the rule has none."""
        return None


@dataclass(frozen=True)
class IsComplete(Rule):
    """Check that the column has no nulls."""

    def metric(self, name: str) -> Metric:
        return metrics.completeness(name, self.column)

    def accepts(self, actual: Column) -> Column:
        return actual == 1

    def broken_by_row(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class IsUnique(Rule):
    """Check that non-null values are unique within the batch."""

    def metric(self, name: str) -> Metric:
        return metrics.uniqueness(name, self.column)

    def accepts(self, actual: Column) -> Column:
        return actual == 1


@dataclass(frozen=True)
class AtLeast(Rule):
    """Check that no value is below ``bound``."""

    bound: float

    def metric(self, name: str) -> Metric:
        return Metric(name, F.min(self.column))

    def accepts(self, actual: Column) -> Column:
        return actual >= self.bound

    def broken_by_row(self) -> Column:
        return col(self.column) < self.bound


@dataclass(frozen=True)
class AtMost(Rule):
    """Check that no value is NaN or above ``bound``."""

    bound: float

    def metric(self, name: str) -> Metric:
        return Metric(name, F.max(self.column))

    def accepts(self, actual: Column) -> Column:
        return actual <= self.bound

    def broken_by_row(self) -> Column:
        return exceeds(col(self.column), self.bound)


@dataclass(frozen=True)
class ShareInRange(Rule):
    """Check that the fraction of non-null values in ``[low, high]`` exceeds ``threshold``."""

    low: float
    high: float
    threshold: float

    breach: ClassVar[str] = ANOMALY

    def metric(self, name: str) -> Metric:
        in_range_count = count_if(col(self.column).between(self.low, self.high))
        return Metric(name, try_divide(in_range_count, count(self.column)))

    def accepts(self, actual: Column) -> Column:
        return actual > self.threshold


@dataclass(frozen=True)
class MinRowCountRatio(Rule):
    """Check that the row count exceeds ``threshold`` times the feed's trailing mean row count."""

    column: str = "batch_id"
    threshold: float = 0.9
    lookback: int = 3

    breach: ClassVar[str] = ANOMALY

    def metric(self, name: str) -> Metric:
        return metrics.row_count()

    def actual(self, metric_value: Column) -> Column:
        lookback_window = metrics.feed_arrival_window().rowsBetween(-self.lookback, -1)
        # Divide integers only once so that a ratio of exactly 90% compares equal to 0.9.
        return try_divide(
            metric_value * count("*").over(lookback_window),
            F.sum(metric_value).over(lookback_window),
        )

    def accepts(self, actual: Column) -> Column:
        return actual > self.threshold


@dataclass(frozen=True)
class IsFresh(Rule):
    """Check that the latest value is at most ``max_hours`` older than the batch's arrival time."""

    max_hours: float

    passes_unmeasured: ClassVar[bool] = False

    def metric(self, name: str) -> Metric:
        return Metric(name, F.max(self.column))

    def actual(self, metric_value: Column) -> Column:
        return hours_between(metric_value, col("arrived_at"))

    def accepts(self, actual: Column) -> Column:
        return actual <= self.max_hours


MAX_ORDER_TOTAL = 1_000_000
MIN_SHARE_IN_RANGE = 0.95

# Default rules and thresholds for order batches.
ORDER_RULES = (
    IsComplete("id_complete", "order_id"),
    IsUnique("id_unique", "order_id"),
    AtLeast("total_min", "order_total", 0),
    AtMost("total_max", "order_total", MAX_ORDER_TOTAL),
    ShareInRange("total_share", "order_total", 0, MAX_ORDER_TOTAL, MIN_SHARE_IN_RANGE),
    MinRowCountRatio("row_count", threshold=0.90),
    IsFresh("freshness", "order_date", max_hours=24),
)


def get_blocking_rules(rules: Iterable[Rule]) -> list[Rule]:
    """Return the rules that block a batch when breached."""
    return [rule for rule in rules if rule.breach == FAILED]


def assess(
    df: DataFrame,
    batches: DataFrame,
    rules: Sequence[Rule] = ORDER_RULES,
    analyzers: Iterable[Metric] = (),
    history: DataFrame | None = None,
) -> DataFrame:
    """Evaluate ``rules`` on each of ``batches``; rows of other batches are ignored.

    The result has the columns of ``batches``, ``row_count``, the ``analyzers``, an array of all
    ``outcomes``, and the summary: four counts and the ``anomaly_details`` of the breached rules.
    ``history`` holds earlier results for other batches, to include in the row count baseline.
    """
    require_columns(df, ["batch_id", *(rule.column for rule in rules)])
    output_metrics = {
        metric.name: metric for metric in (metrics.row_count(), *analyzers)
    }
    rule_metrics = [rule.metric(f"_rule_{index}") for index, rule in enumerate(rules)]
    metrics_df = metrics.measure(
        df, batches, ({m.name: m for m in rule_metrics} | output_metrics).values()
    )

    metrics_df = metrics_df.withColumn("_is_new", lit(True))
    if history is not None:
        history_counts_df = history.select(
            "batch_id", "feed", "arrived_at", "row_count"
        )
        metrics_df = metrics_df.unionByName(history_counts_df, allowMissingColumns=True)

    actuals = [
        rule.actual(col(m.name)) for rule, m in zip(rules, rule_metrics, strict=True)
    ]
    outcomes = [
        _evaluate_rule(rule, col("_actuals")[index]) for index, rule in enumerate(rules)
    ]
    return (
        metrics_df.withColumn("_actuals", array(*actuals))
        .where("_is_new")
        .select(*batches.columns, *output_metrics, array(*outcomes).alias("outcomes"))
        .withColumns(_summary(col("outcomes")))
    )


def _evaluate_rule(rule: Rule, actual: Column) -> Column:
    passes = coalesce(rule.accepts(actual), lit(rule.passes_unmeasured))
    return struct(
        lit(rule.name).alias("rule"),
        when(passes, PASSED).otherwise(rule.breach).alias("outcome"),
        actual.alias("actual_value"),
    )


def _summary(outcomes: Column) -> dict[str, Column]:
    def count_outcomes(outcome: str) -> Column:
        return size(F.filter(outcomes, lambda entry: entry.outcome == outcome)).cast(
            "bigint"
        )

    def stringify_actual_value(entry: Column) -> Column:
        return entry.withField("actual_value", entry.actual_value.cast("string"))

    breaches = F.filter(outcomes, lambda entry: entry.outcome != PASSED)
    return {
        "total_rules": size(outcomes).cast("bigint"),
        "passed_rules": count_outcomes(PASSED),
        "failed_rules": count_outcomes(FAILED),
        "anomalies_detected": count_outcomes(ANOMALY),
        "anomaly_details": transform(breaches, stringify_actual_value),
    }


def explode_outcomes(assessed_df: DataFrame) -> DataFrame:
    """Explode ``outcomes`` into one row per batch and rule."""
    return assessed_df.select("batch_id", inline("outcomes")).withColumnRenamed(
        "rule", "rule_name"
    )


def filter_passing_batches(
    df: DataFrame, batches: DataFrame, rules: Sequence[Rule] = ORDER_RULES
) -> DataFrame:
    """Return the ``batches`` that fail no rule. Anomaly rules do not block, so they are skipped."""
    assessed_df = assess(df, batches, get_blocking_rules(rules))
    return assessed_df.where(col("failed_rules") == 0).select(batches.columns)


def row_violation_conditions(rules: Sequence[Rule] = ORDER_RULES) -> dict[str, Column]:
    """Map the name of each row-level rule to its violation condition."""
    conditions = {rule.name: rule.broken_by_row() for rule in rules}
    return {
        name: condition
        for name, condition in conditions.items()
        if condition is not None
    }


def first_violated_rule(rules: Sequence[Rule] = ORDER_RULES) -> Column:
    """Return the name of the first row-level rule that a row violates, or null."""
    return first_matching_label(row_violation_conditions(rules))


def violating_rows(df: DataFrame, rules: Sequence[Rule] = ORDER_RULES) -> DataFrame:
    """Return rows that violate row-level or uniqueness rules, each with its ``broken_rules``."""
    marked_df, conditions = df, {}
    for index, rule in enumerate(rules):
        if isinstance(rule, IsUnique):
            key = col(rule.column)
            flag_column = f"_repeated_{index}"
            marked_df = (
                mark_duplicates(marked_df, [key])
                .withColumn(flag_column, key.isNotNull() & (col("copies") > 1))
                .drop("copies", "kept_row_id")
            )
            conditions[rule.name] = col(flag_column)
        elif (condition := rule.broken_by_row()) is not None:
            conditions[rule.name] = condition
    labeled_df = marked_df.select(
        *df.columns, join_matching_labels(conditions).alias("broken_rules")
    )
    return labeled_df.where(col("broken_rules") != "")
