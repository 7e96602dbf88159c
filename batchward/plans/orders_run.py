"""End-to-end pipeline for delivered batches: check, route, repair, quarantine, alert and log.

Each stage processes all pending batches at once and is idempotent: it skips batches that already
have a completion record, overwrites output from earlier attempts, and writes one completion record
per batch last. The job can therefore be safely restarted after stopping at any point.

If a check or repair raises an exception, the batches that caused it are isolated and marked as
failed, with an alert and no partial output. All other batches complete normally.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    nvl,
    when,
)

from batchward.isolation import isolate_failures, with_errors
from batchward.operators import repair_requests, routing, summaries
from batchward.operators.joins import filter_by_batches
from batchward.operators.rules import SUMMARY_SCHEMA
from batchward.plans.intake import ingest_deliveries
from batchward.plans.model_calls import (
    DEFAULT_POLICY,
    CallPolicy,
    Model,
    collect_replies,
)
from batchward.plans.outputs import Outputs
from batchward.plans.quality import QualityJob
from batchward.plans.quarantine import quarantine_batches
from batchward.plans.remediation import remediate
from batchward.sources.deliveries import rejection_reason
from batchward.sources.parquet_files import UNAVAILABLE
from batchward.sources.tables import FIX_TYPE
from batchward.workspace import checkpoint_eagerly

STAGES = ("check", "route", "repair", "quarantine", "alert", "log")

# Takes batches joined with their summaries and returns replies in the ``batch_diagnoses`` schema.
DiagnoseFn = Callable[[DataFrame], DataFrame]

# Route columns read by downstream stages. ``outcome`` is null for repair routes.
_ROUTE_SCHEMA = (
    f"{SUMMARY_SCHEMA}, feed string, arrived_at timestamp_ntz, input_path string, gate string,"
    " response_id bigint, root_cause string, severity string, confidence_score double,"
    f" final_action string, guardrail_applied string, route string, outcome string, fix {FIX_TYPE},"
    " status string, variant string, threshold double, target_path string, row_count bigint,"
    " input_error string"
)

# Batch columns included in alerts and incidents.
_SUBJECT_COLUMNS = ["batch_id", "feed", "error"]
_PROBING_THREADS = 8

_logger = logging.getLogger(__name__)


def make_stored_reply_diagnoser(replies: DataFrame) -> DiagnoseFn:
    """Create a diagnoser that returns previously collected ``replies``."""
    return lambda _batch_summaries: replies


def model_replies(
    model_factory: Callable[[], Model],
    outputs: Outputs,
    policy: CallPolicy = DEFAULT_POLICY,
) -> DiagnoseFn:
    """Create a diagnoser that calls a language model. Batches with no reply are still routed."""

    def diagnose(batch_summaries: DataFrame) -> DataFrame:
        requests = summaries.build_batch_diagnosis_requests(batch_summaries)
        replies = collect_replies(
            requests, model_factory, outputs.batch_replies, policy
        )
        return replies.where(col("response_id").isNotNull())

    return diagnose


@dataclass(frozen=True)
class OrdersRun:
    """A single pipeline run over ``batches`` and their ``rows``.

    A batch with an ``input_error`` skips the quality checks and is marked as failed, with an alert.
    """

    rows: DataFrame
    batches: DataFrame
    diagnose: DiagnoseFn
    quality: QualityJob

    # Allowed target types, per column, for casts requested by a reply.
    casts: ClassVar[Mapping[str, Sequence[str]] | None] = None

    @classmethod
    def on_deliveries(
        cls, batches: DataFrame, diagnose: DiagnoseFn, quality: QualityJob
    ) -> "OrdersRun":
        """Create a run that ingests the raw rows of each batch from its ``location``.

        Only pending batches are read. Unavailable batches are deferred to the next run.
        """
        outputs = quality.outputs
        rows, report = ingest_deliveries(
            outputs.incidents.missing(batches, "batch_id"), outputs
        )
        statuses = report.select(
            "batch_id", "status", rejection_reason().alias("input_error")
        )
        with_status = batches.join(statuses, "batch_id", "left")
        available = with_status.where(~col("status").eqNullSafe(UNAVAILABLE)).drop(
            "status"
        )
        return cls(rows, available, diagnose, quality)

    @property
    def outputs(self) -> Outputs:
        """The output tables for this run."""
        return self.quality.outputs

    def run(self, stop_after: str = STAGES[-1]) -> None:
        """Run ``STAGES`` up to and including ``stop_after`` for all pending batches."""
        if stop_after not in STAGES:
            raise ValueError(
                f"no stage is called {stop_after!r}; choose from {', '.join(STAGES)}"
            )
        pending = checkpoint_eagerly(
            self.outputs.incidents.missing(self.batches, "batch_id")
        )
        if pending.isEmpty():
            _logger.info("every batch is finished already")
            return
        if "input_error" not in pending.columns:
            pending = pending.withColumn("input_error", lit(None).cast("string"))
        for stage in self._stages(pending):
            _logger.info("stage %s is done", stage)
            if stage == stop_after:
                break

    def report(self) -> DataFrame:
        """Return one row per batch with its recorded counts, route, outcome and alert channel."""
        outputs = self.outputs
        records = (
            outputs.checks.read("batch_id bigint, curated_rows bigint"),
            outputs.quarantine_results.read("batch_id bigint, quarantined_rows bigint"),
            outputs.alerts.read("batch_id bigint, channel string"),
        )
        outcomes = self._outcomes(self._routes(self.batches))
        joined = reduce(
            lambda acc, df: acc.join(df, "batch_id", "left"), records, outcomes
        )
        return joined.fillna(0, ["curated_rows", "quarantined_rows"]).select(
            "batch_id",
            "failed_rules",
            "anomalies_detected",
            "route",
            "outcome",
            col("channel").alias("alert_channel"),
            "curated_rows",
            "quarantined_rows",
        )

    def inventory(self) -> DataFrame:
        """Count the rows actually stored for each batch, for reconciliation after a restart."""
        outputs = self.outputs
        tables = {
            "curated_rows": [outputs.curated],
            "quarantined_rows": [outputs.quarantined],
            "remediated_rows": outputs.repaired_tables(),
            "summaries": [outputs.summaries],
            "incidents": [outputs.incidents],
            "manifests": [outputs.manifests],
            "repair_results": [outputs.repair_results],
            "alerts": [outputs.alerts],
        }
        tagged_dfs = [
            table.read("batch_id bigint").withColumn("kind", lit(kind))
            for kind in tables
            for table in tables[kind]
        ]
        count_exprs = [count_if(col("kind") == kind).alias(kind) for kind in tables]
        row_counts = (
            reduce(DataFrame.union, tagged_dfs).groupBy("batch_id").agg(*count_exprs)
        )
        outcomes = self._outcomes(self._routes(self.batches)).select(
            "batch_id", "route", "outcome"
        )
        return outcomes.join(row_counts, "batch_id", "left").fillna(0, list(tables))

    def _routes(self, batches: DataFrame) -> DataFrame:
        return filter_by_batches(self.outputs.routes.read(_ROUTE_SCHEMA), batches)

    def _outcomes(self, routes: DataFrame) -> DataFrame:
        """Join repair results to ``routes`` to fill in repair outcomes and any ``error``."""
        results = self.outputs.repair_results.read(
            "batch_id bigint, success boolean, error string, failed_after bigint"
        )
        success = col("success")
        repair_outcome = when(success, routing.SUCCESS).when(~success, routing.FAILED)
        return routes.join(results, "batch_id", "left").withColumns(
            {
                "outcome": coalesce(repair_outcome, "outcome"),
                "error": nvl("input_error", "error"),
            }
        )

    def _stages(self, batches: DataFrame) -> Iterator[str]:
        """Run the stages in order, yielding each stage name on completion."""
        checked = self._check(self.outputs.routes.missing(batches))
        yield "check"
        self._route(checked)
        yield "route"
        routes = self._routes(batches)
        self._repair(routes.where(col("route") == routing.REPAIR))
        yield "repair"
        self._quarantine(routes.where(col("route") == routing.QUARANTINE))
        yield "quarantine"
        outcomes = self._outcomes(routes)
        self.outputs.alerts.append(
            routing.alerts(outcomes, _SUBJECT_COLUMNS, "arrived_at")
        )
        yield "alert"
        incidents = routing.build_incident_records(
            outcomes, "batch", "batch_id", "arrived_at", _SUBJECT_COLUMNS
        )
        self.outputs.incidents.upsert(incidents)
        yield "log"

    def _check(self, batches: DataFrame) -> DataFrame:
        """Run quality checks on ``batches`` and set ``input_error`` on those that raise."""

        def filter_readable(subset: DataFrame) -> DataFrame:
            return subset.where(isnull("input_error")).drop("input_error")

        def with_input_errors(
            subset: DataFrame, errors: Mapping[int, str]
        ) -> DataFrame:
            annotated = with_errors(subset, errors)
            return annotated.withColumn(
                "input_error", nvl("input_error", "error")
            ).drop("error")

        def scan(subset: DataFrame) -> None:
            filter_by_batches(self.rows, subset).write.format("noop").mode(
                "append"
            ).save()

        job = replace(self.quality, start_no=self.quality.next_start_no())
        try:
            job.check_new(self.rows, filter_readable(batches))
        except Exception as error:
            _logger.warning("looking for the batches behind a %s", type(error).__name__)
        else:
            return batches
        # Scan first: most errors surface on read, which is much cheaper than a full check.
        batches = with_input_errors(
            batches,
            isolate_failures(filter_readable(batches), scan, threads=_PROBING_THREADS),
        )
        # Check in arrival order so each batch sees the same history as it would in a single pass.
        errors = isolate_failures(
            filter_readable(batches),
            lambda subset: job.check_new(self.rows, subset),
            ["arrived_at"],
        )
        batches = checkpoint_eagerly(with_input_errors(batches, errors))
        failed_batches = self.outputs.checks.missing(
            batches.where(isnotnull("input_error")), "batch_id"
        )
        self.outputs.curated.empty(failed_batches)
        return batches

    def _route(self, batches: DataFrame) -> None:
        """Compute and store routes before acting on them, so late replies cannot change them."""
        readable_batches = batches.where(isnull("input_error"))
        stored_summaries = self.outputs.summaries.read(SUMMARY_SCHEMA, readable_batches)
        row_counts = self.outputs.checks.read("batch_id bigint, row_count bigint")
        batch_summaries = batches.join(stored_summaries, "batch_id", "left").join(
            row_counts, "batch_id", "left"
        )
        replies = self.diagnose(batch_summaries)
        routed = routing.route_batches(
            batch_summaries, replies, self.rows.schema, self.casts
        )
        column_overrides = {
            "root_cause": nvl("root_cause", "input_error"),
            "outcome": when(col("route") != routing.REPAIR, col("outcome")),
        }
        self.outputs.routes.append(routed.withColumns(column_overrides))

    def _repair(self, routed: DataFrame) -> None:
        results = self.outputs.repair_results
        pending = results.missing(routed).withColumnRenamed("response_id", "request_id")
        if pending.isEmpty():
            return
        if errors := isolate_failures(
            pending, lambda subset: results.append(self._carry_out(subset))
        ):
            failed_requests = checkpoint_eagerly(
                with_errors(pending, errors).where(isnotnull("error"))
            )
            self._undo_repairs(failed_requests)
            results.append(repair_requests.build_error_results(failed_requests))

    def _carry_out(self, requests: DataFrame) -> DataFrame:
        """Apply validated repair ``requests`` and return the results to store."""
        return remediate(self.rows, requests, self.outputs).results

    def _undo_repairs(self, failed_requests: DataFrame) -> None:
        self.outputs.discard_repairs(failed_requests)

    def _quarantine(self, routed: DataFrame) -> None:
        pending = self.outputs.quarantine_results.missing(routed)
        if not pending.isEmpty():
            self.outputs.quarantine_results.append(
                quarantine_batches(self.rows, pending, self.outputs)
            )
