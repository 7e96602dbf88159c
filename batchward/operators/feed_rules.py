"""Table-driven data quality rules for each feed.

Rules are joined to the data rather than compiled into expressions, so the query plan is the same
for ten rules or ten thousand. Invalid rules are reported instead of raising an exception.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from batchward.functions.numeric import exceeds, is_finite
from batchward.functions.types import quoted
from batchward.operators.anomalies import Baseline, detect_batch_anomalies
from batchward.operators.joins import with_batch_stats
from batchward.operators.metrics import Metric, measure, row_count
from batchward.operators.rules import ANOMALY, FAILED, PASSED
from batchward.sources.tables import QUALITY_RULES, get_measure_columns
from batchward.workspace import checkpoint_eagerly

ERROR = "Error"


@dataclass(frozen=True)
class FeedRules:
    """A quality gate that applies the per-feed rules stored in ``table``.

    If ``baseline`` is set, metrics that deviate from the feed's recent batches are also anomalies.
    """

    table: DataFrame
    baseline: Baseline | None = None

    def assess(
        self,
        rows: DataFrame,
        batches: DataFrame,
        analyzers: Iterable[Metric] = (),
        history: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``row_count``, the ``analyzers`` and a summary of valid rule outcomes to ``batches``.

        ``history`` holds earlier results for other batches to include in the anomaly baseline.
        """
        metrics = {metric.name: metric for metric in (row_count(), *analyzers)}
        batch_metrics = checkpoint_eagerly(measure(rows, batches, metrics.values()))
        findings = self._findings(rows, batches)
        if self.baseline is not None:
            findings = findings.unionByName(
                self._departures(batch_metrics, list(metrics), history)
            )

        is_rule = col("is_rule")
        outcome = col("outcome")
        violation = when(outcome != PASSED, struct("rule", "outcome", "actual_value"))
        summary_metrics = [
            Metric("total_rules", count_if(is_rule), if_empty=0),
            Metric("passed_rules", count_if(outcome == PASSED), if_empty=0),
            Metric("failed_rules", count_if(outcome == FAILED), if_empty=0),
            Metric("anomalies_detected", count_if(outcome == ANOMALY), if_empty=0),
            Metric("anomaly_details", sort_array(collect_list(violation))),
        ]
        summary = measure(findings, batch_metrics, summary_metrics)
        return summary.withColumn(
            "anomaly_details", coalesce("anomaly_details", array())
        )

    def failures(self, rows: DataFrame, batches: DataFrame) -> DataFrame:
        """Count ``failed_rules`` per batch, skipping threshold rules because they cannot fail."""
        outcomes = evaluate_feed_rules(
            rows, batches, self.table.where(isnull("threshold"))
        )
        failed_rules = Metric(
            "failed_rules", count_if(col("outcome") == FAILED), if_empty=0
        )
        return measure(outcomes, batches.select("batch_id"), [failed_rules])

    def fingerprint(self) -> str:
        """Return a short, order-independent hash of the rule set."""
        rule_hash = xxhash64(to_json(struct(*QUALITY_RULES.columns))).cast(
            "decimal(20,0)"
        )
        return f"{int(self.table.agg(F.sum(rule_hash)).first()[0] or 0) % 2**64:016x}"

    def _findings(self, rows: DataFrame, batches: DataFrame) -> DataFrame:
        outcomes = evaluate_feed_rules(rows, batches, self.table).where(
            col("outcome") != ERROR
        )
        return outcomes.join(self.table, "rule_id").select(
            "batch_id",
            concat_ws(":", "kind", "column_name", "rule_id").alias("rule"),
            "outcome",
            concat_ws(" of ", "violations", "checked").alias("actual_value"),
            lit(True).alias("is_rule"),
        )

    def _departures(
        self,
        batch_metrics: DataFrame,
        metric_names: Sequence[str],
        history: DataFrame | None,
    ) -> DataFrame:
        all_metrics = batch_metrics.select(
            "batch_id", "feed", "arrived_at", *metric_names
        )
        if history is not None:
            all_metrics = all_metrics.union(history.select(all_metrics.columns))
        return (
            detect_batch_anomalies(all_metrics, metric_names, self.baseline)
            .where("is_anomaly")
            .select(
                "batch_id",
                concat(lit("metric:"), "metric").alias("rule"),
                lit(ANOMALY).alias("outcome"),
                col("metric_value").cast("string").alias("actual_value"),
                lit(False).alias("is_rule"),
            )
        )


def evaluate_feed_rules(
    rows: DataFrame, batches: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return ``checked``, ``violations`` and ``outcome`` for each batch and each rule of its feed.

    A rule without a threshold fails on any violation. A rule with one reports an anomaly if the
    pass rate is at or below it. A rule that is invalid for the table's schema reports ``Error``.
    """
    rules = rules.withColumn("is_valid", _is_valid_rule(rows.schema))
    checks = batches.select("batch_id", "feed").join(rules, "feed")
    # Safe to collect: at most the table's column names per rule kind. Used for column pruning.
    columns_by_kind = dict(
        rules.where("is_valid")
        .groupBy("kind")
        .agg(collect_set("column_name"))
        .collect()
    )

    zero = lit(0).cast("bigint")
    template = checks.select(
        "batch_id", "rule_id", zero.alias("checked"), zero.alias("violations")
    )
    counts = [template.where("false")]
    for kinds, count_violations in _COUNTERS.items():
        columns = sorted(
            {name for kind in kinds for name in columns_by_kind.get(kind, [])}
        )
        if columns:
            matching_checks = checks.where(col("is_valid") & col("kind").isin(*kinds))
            counts.append(
                count_violations(rows, matching_checks, columns).select(
                    template.columns
                )
            )

    checked, violations = (coalesce(name, zero) for name in ("checked", "violations"))
    pass_rate = try_divide(checked - violations, checked)
    outcome = (
        when(~col("is_valid"), ERROR)
        .when(col("threshold").isNull() & (violations > 0), FAILED)
        .when(pass_rate <= col("threshold"), ANOMALY)
        .otherwise(PASSED)
    )
    return checks.join(
        reduce(DataFrame.union, counts), ["batch_id", "rule_id"], "left"
    ).select(
        "batch_id",
        "rule_id",
        when(col("is_valid"), checked).alias("checked"),
        when(col("is_valid"), violations).alias("violations"),
        outcome.alias("outcome"),
    )


def _is_valid_rule(schema: StructType) -> Column:
    kind, column = col("kind"), col("column_name")
    is_generic_rule = kind.isin("complete", "unique") & column.isin(schema.names)
    is_range_rule = kind.isin("min", "max") & column.isin(get_measure_columns(schema))
    return coalesce(
        is_generic_rule | (is_range_rule & is_finite(col("bound"))), lit(False)
    )


def _when_column_is(column: str, value: Column) -> Column:
    return when(col("column_name") == column, value)


def _join_cells_to_checks(
    rows: DataFrame, columns: Sequence[str], checks: DataFrame
) -> DataFrame:
    """Pack ``columns`` into a ``cells`` struct and join each row to its batch's ``checks``."""
    id_columns = [name for name in ("batch_id", "row_id") if name in rows.columns]
    cells = rows.select(*id_columns, struct(*map(quoted, columns)).alias("cells"))
    return with_batch_stats(cells, checks, "inner")


def _count_nulls(
    rows: DataFrame, checks: DataFrame, columns: Sequence[str]
) -> DataFrame:
    counts = rows.groupBy("batch_id").agg(
        count("*").alias("checked"),
        array(*(count(quoted(name)) for name in columns)).alias("present"),
    )
    non_null_count = coalesce(
        *[_when_column_is(c, col("present")[i]) for i, c in enumerate(columns)]
    )
    return checks.join(counts, "batch_id").withColumn(
        "violations", col("checked") - non_null_count
    )


def _count_duplicates(
    rows: DataFrame, checks: DataFrame, columns: Sequence[str]
) -> DataFrame:
    # Use a separate grouping key per column so values are compared in their original data type.
    value_keys = [_when_column_is(name, col("cells")[name]) for name in columns]
    copies = col("copies")
    counts = (
        _join_cells_to_checks(
            rows, columns, checks.select("batch_id", "column_name").distinct()
        )
        .where(reduce(lambda a, b: a | b, [key.isNotNull() for key in value_keys]))
        .groupBy("batch_id", "column_name", *value_keys)
        .agg(count("*").alias("copies"))
        .groupBy("batch_id", "column_name")
        .agg(
            F.sum(copies).alias("checked"),
            F.sum(when(copies > 1, copies)).alias("violations"),
        )
    )
    return checks.join(counts, ["batch_id", "column_name"])


def _count_out_of_bounds(
    rows: DataFrame, checks: DataFrame, columns: Sequence[str]
) -> DataFrame:
    value = coalesce(
        *[_when_column_is(name, col("cells")[name].cast("double")) for name in columns]
    )
    bound = col("bound")
    is_violation = when(col("kind") == "min", value < bound).otherwise(
        exceeds(value, bound)
    )
    bounds = checks.select("batch_id", "rule_id", "kind", "column_name", "bound")
    return (
        _join_cells_to_checks(rows, columns, bounds)
        .groupBy("batch_id", "rule_id")
        .agg(count(value).alias("checked"), count_if(is_violation).alias("violations"))
    )


_COUNTERS = {
    ("complete",): _count_nulls,
    ("unique",): _count_duplicates,
    ("min", "max"): _count_out_of_bounds,
}
