"""Data quality job: check each batch, write its summary, and publish it if no rule failed."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit

from batchward.operators.feed_rules import FeedRules
from batchward.operators.joins import filter_by_batches
from batchward.operators.metrics import Metric, measure, order_analyzers, row_count
from batchward.operators.quarantine import with_quarantine_metadata
from batchward.operators.rules import (
    FAILED,
    ORDER_RULES,
    SUMMARY_FIELDS,
    Rule,
    assess,
    get_blocking_rules,
)
from batchward.plans.outputs import Outputs
from batchward.workspace import checkpoint_eagerly

_RESULT_SCHEMA = (
    "batch_id bigint, start_no int, row_count bigint, total_rules bigint, passed_rules bigint,"
    " failed_rules bigint, anomalies_detected bigint, curated_rows bigint"
)

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityJob:
    """Runs quality checks on batches and writes the results to ``outputs``.

    A batch's record in ``outputs.checks`` holds its metrics and is written last. It serves as
    both the batch's completion marker and the row-count history for later batches.
    With ``hold_failed``, failing batches are copied to quarantine immediately.
    ``start_no`` is the run number stored with each record; by default it counts non-empty runs.
    """

    outputs: Outputs
    rules: Sequence[Rule] | FeedRules = ORDER_RULES
    analyzers: Callable[[], Iterable[Metric]] = order_analyzers
    hold_failed: bool = False
    start_no: int | None = None

    def check(self, rows: DataFrame, batches: DataFrame) -> None:
        """Check ``batches``, overwriting their output from previous runs."""
        start_no = self.next_start_no()
        assessed = checkpoint_eagerly(self._assess(rows, batches))
        self.outputs.summaries.put(assessed.select("batch_id", *SUMMARY_FIELDS))
        self.publish(rows, assessed)
        published = self.outputs.curated.read("batch_id bigint", assessed)
        records = measure(published, assessed, [row_count("curated_rows")])
        self.outputs.checks.upsert(records.withColumn("start_no", lit(start_no)))

    def check_new(self, rows: DataFrame, batches: DataFrame) -> None:
        """Check the ``batches`` that no previous run completed, reading only their rows."""
        pending = checkpoint_eagerly(self.outputs.checks.missing(batches, "batch_id"))
        if pending.isEmpty():
            _logger.info("no batch is new to %s", self.outputs.root)
        else:
            self.check(filter_by_batches(rows, pending), pending)

    def publish(self, rows: DataFrame, assessed: DataFrame) -> None:
        """Write passing ``assessed`` batches to the curated table and remove failing ones from it.

        Batches with a published released or repaired version are left unchanged.
        """
        unrevised = self.outputs.revisions.missing(assessed, "batch_id")
        is_passing = col("failed_rules") == 0
        self.outputs.curated.write(
            filter_by_batches(rows, unrevised.where(is_passing)), unrevised
        )
        if self.hold_failed:
            failed_rules = F.filter(
                "anomaly_details", lambda detail: detail["outcome"] == FAILED
            )
            failed_batches = unrevised.where(~is_passing).withColumn(
                "reason", array_join(failed_rules["rule"], ",")
            )
            batch_rows = filter_by_batches(rows, failed_batches)
            self.outputs.quarantined.write(
                with_quarantine_metadata(batch_rows, failed_batches),
                unrevised,
                source=batch_rows,
            )

    def failures(self, rows: DataFrame, batches: DataFrame) -> DataFrame:
        """Return the ``failed_rules`` count for each batch without writing any output."""
        if isinstance(self.rules, FeedRules):
            return self.rules.failures(rows, batches)
        return assess(rows, batches, get_blocking_rules(self.rules)).select(
            "batch_id", "failed_rules"
        )

    def next_start_no(self) -> int:
        """Return the run number that the next check will store with its records."""
        return self.start_no or self.outputs.checks.load_count() + 1

    def results(self, batches: DataFrame | None = None) -> DataFrame:
        """Return the stored counts for ``batches``, or for all checked batches by default."""
        records = self.outputs.checks.read(_RESULT_SCHEMA)
        return (
            records
            if batches is None
            else records.join(batches, "batch_id", "left_semi")
        )

    def _assess(self, rows: DataFrame, batches: DataFrame) -> DataFrame:
        def filter_feed_history(records: DataFrame) -> DataFrame:
            other_batches = records.join(batches, "batch_id", "left_anti")
            return other_batches.join(
                batches.select("feed").distinct(), "feed", "left_semi"
            )

        checks = self.outputs.checks
        history = checks.read(only=filter_feed_history) if checks.load_count() else None
        if isinstance(self.rules, FeedRules):
            return self.rules.assess(rows, batches, self.analyzers(), history)
        return assess(rows, batches, self.rules, self.analyzers(), history)
