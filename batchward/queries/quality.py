"""Queries that validate batches against quality rules and publish, repair or quarantine them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour

from batchward.functions.temporal import timestamp_literal
from batchward.operators import routing, rules, segments
from batchward.operators.anomalies import DEFAULT_BASELINE
from batchward.operators.diagnoses import get_rollback_decisions
from batchward.operators.feed_rules import FeedRules, evaluate_feed_rules
from batchward.operators.joins import filter_by_batches
from batchward.operators.keys import split_by_range
from batchward.operators.summaries import build_summary_documents
from batchward.plans.audit import audit_publication
from batchward.plans.backfill import apply_rule_change
from batchward.plans.current_orders import CurrentOrders
from batchward.plans.healing_run import SelfHealingRun
from batchward.plans.orders_run import OrdersRun, make_stored_reply_diagnoser
from batchward.plans.outputs import Outputs
from batchward.plans.quality import QualityJob
from batchward.plans.quarantine import quarantine_batches, release_batches
from batchward.sources.tables import (
    BATCH_DIAGNOSES,
    LANDED_ORDERS,
    QUALITY_RULES,
    read_orders_and_batches,
)
from batchward.workspace import checkpoint_eagerly

_ORDER_VERSION = ("batch_id", "row_id", "customer_id", "order_total", "order_date")


def orders_quality_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the seven rules on each batch, store metrics and summaries, and publish passing batches.

    Failed rules block publication; anomalies do not.
    """
    orders, batches = read_orders_and_batches(spark, data_dir)
    job = QualityJob(Outputs.for_input(spark, data_dir, output))
    job.check(orders, batches)
    return job.results(batches).select(
        "batch_id", *rules.SUMMARY_COUNTS, "curated_rows"
    )


def orders_quality_update(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    before: str | None = None,
    start_no: int | None = None,
) -> DataFrame:
    """Run the quality job incrementally, validating only batches not yet recorded in ``output``.

    If ``before`` is set, batches that arrived at or after that time are deferred to a later run.
    ``start_no`` is the scheduler's run number and is stored with each batch.
    """
    orders, batches = read_orders_and_batches(spark, data_dir)
    if before is not None:
        batches = batches.where(col("arrived_at") < timestamp_literal(before))
    job = QualityJob(Outputs.for_input(spark, data_dir, output), start_no=start_no)
    job.check_new(orders, batches)
    return job.results(batches).select(
        "batch_id",
        "start_no",
        "row_count",
        "failed_rules",
        "anomalies_detected",
        "curated_rows",
    )


def orders_quality_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_start: str = "2025-06-16",
) -> DataFrame:
    """Run three incremental updates: batches before ``first_start``, the rest, then a no-op rerun.

    The result shows which run processed each batch. Outcomes match those of a single full run.
    """
    output = Outputs.for_input(spark, data_dir, output).root
    orders_quality_update(spark, data_dir, output, before=first_start, start_no=1)
    orders_quality_update(spark, data_dir, output, start_no=2)
    return orders_quality_update(spark, data_dir, output, start_no=3)


def rule_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and measured value of each of the seven rules for every batch."""
    return rules.explode_outcomes(
        rules.assess(*read_orders_and_batches(spark, data_dir))
    )


def configured_rule_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each feed's configured rules on its batches, marking invalid rules as errors."""
    orders, batches = read_orders_and_batches(spark, data_dir)
    return evaluate_feed_rules(orders, batches, QUALITY_RULES.read(spark, data_dir))


def quality_summary_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each batch's JSON summary, then read it back and return it with its violated rules."""
    orders, batches = read_orders_and_batches(spark, data_dir)
    summaries = rules.assess(orders, batches).select("batch_id", *rules.SUMMARY_FIELDS)
    table = Outputs.for_input(spark, data_dir, output).summaries
    table.put(summaries)
    return build_summary_documents(table.read(rules.SUMMARY_SCHEMA, batches))


def curated_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all rows, unmodified, from batches with no failed rules and return them."""
    orders, batches = read_orders_and_batches(spark, data_dir)
    passing_batches = checkpoint_eagerly(rules.filter_passing_batches(orders, batches))
    curated_table = Outputs.for_input(spark, data_dir, output).curated
    return curated_table.replace(filter_by_batches(orders, passing_batches), batches)


def publication_audit(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Verify by checksum that the curated table contains exactly the published rows."""
    orders, batches = read_orders_and_batches(spark, data_dir)
    return audit_publication(orders, batches, Outputs(spark, output))


def rule_change_backfill(
    spark: SparkSession, data_dir: str, output: str, rules_dir: str | None = None
) -> DataFrame:
    """Revalidate all batches against their feed's rules and publish or unpublish them accordingly.

    The new rules are read from ``quality_rules`` in ``rules_dir``, which defaults to ``data_dir``.
    """
    orders, batches = read_orders_and_batches(spark, data_dir)
    new_rules = FeedRules(QUALITY_RULES.read(spark, rules_dir or data_dir))
    return apply_rule_change(
        orders, batches, new_rules, Outputs.for_input(spark, data_dir, output)
    )


def curated_orders_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 2
) -> DataFrame:
    """Incrementally upsert passing batches into a table with the latest version of each order."""
    orders, batches = read_orders_and_batches(spark, data_dir)
    table = CurrentOrders(Outputs.for_input(spark, data_dir, output))
    for batches_to_load in split_by_range(batches, "arrived_at", loads):
        table.load(orders, batches_to_load)
    return table.read().select("order_id", *_ORDER_VERSION)


def curated_orders_rollback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll back batches whose diagnosis recommends it, restoring the order versions they replaced.

    Passing batches missing from the current orders table are loaded first.
    """
    orders, batches = read_orders_and_batches(spark, data_dir)
    table = CurrentOrders(Outputs.for_input(spark, data_dir, output))
    table.load_new(orders, batches)
    table.roll_back(
        orders, get_rollback_decisions(BATCH_DIAGNOSES.read(spark, data_dir))
    )
    return table.effects().select(
        "order_id", "effect", "withdrawn_batch_id", *_ORDER_VERSION
    )


def violating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid rows and the rules each violates, so they can be corrected upstream."""
    return rules.violating_rows(LANDED_ORDERS.read(spark, data_dir)).select(
        "row_id", "batch_id", "order_id", "order_total", "broken_rules"
    )


def violation_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where a batch's violations cluster by customer, payment method, item count and hour."""
    dimensions = {
        name: col(name) for name in ("customer_id", "payment_method", "item_count")
    }
    dimensions["order_hour"] = hour("order_date")
    return segments.find_violation_segments(
        LANDED_ORDERS.read(spark, data_dir), dimensions
    )


def quarantine_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy unusable batches to quarantine, each with a JSON manifest."""
    orders, batches = read_orders_and_batches(spark, data_dir)
    replies = BATCH_DIAGNOSES.read(spark, data_dir)
    assessed_batches = checkpoint_eagerly(rules.assess(orders, batches))
    routed_batches = routing.route_batches(assessed_batches, replies, orders.schema)
    return quarantine_batches(
        orders, routed_batches, Outputs.for_input(spark, data_dir, output)
    )


def quarantine_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid rows of failed batches; publish the rest if the freshness check passes."""
    orders, batches = read_orders_and_batches(spark, data_dir)
    return release_batches(orders, batches, Outputs.for_input(spark, data_dir, output))


def _build_orders_run(
    spark: SparkSession, data_dir: str, output: str | None
) -> OrdersRun:
    orders, batches = read_orders_and_batches(spark, data_dir)
    quality_job = QualityJob(Outputs.for_input(spark, data_dir, output))
    replies = BATCH_DIAGNOSES.read(spark, data_dir)
    return OrdersRun(orders, batches, make_stored_reply_diagnoser(replies), quality_job)


def orders_run_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline on every unfinished batch: publish, repair, quarantine or alert."""
    pipeline = _build_orders_run(spark, data_dir, output)
    pipeline.run()
    return pipeline.report()


def orders_run_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_after: str = "check",
) -> DataFrame:
    """Simulate recovery: stop the pipeline midway, rerun it twice, and count the stored outputs."""
    output = Outputs.for_input(spark, data_dir, output).root
    _build_orders_run(spark, data_dir, output).run(stop_after)
    _build_orders_run(spark, data_dir, output).run()
    pipeline = _build_orders_run(spark, data_dir, output)
    pipeline.run()
    return pipeline.inventory().drop("route", "remediated_rows")


def repair_and_publish_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check per-feed rules and metric anomalies, repair batches, and publish those that pass."""
    orders, batches = read_orders_and_batches(spark, data_dir)
    feed_rules = FeedRules(QUALITY_RULES.read(spark, data_dir), DEFAULT_BASELINE)
    quality_job = QualityJob(Outputs.for_input(spark, data_dir, output), feed_rules)
    replies = BATCH_DIAGNOSES.read(spark, data_dir)
    pipeline = SelfHealingRun(
        orders, batches, make_stored_reply_diagnoser(replies), quality_job
    )
    pipeline.run()
    return pipeline.report()
