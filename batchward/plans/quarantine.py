"""Quarantine jobs: copy batches to quarantine with a manifest, and release their valid rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from batchward.operators import quarantine, routing
from batchward.operators.joins import filter_by_batches
from batchward.operators.metrics import measure, row_count
from batchward.operators.rules import SUMMARY_FIELDS, assess
from batchward.plans.outputs import RELEASED, REPAIRED, REVISION_SCHEMA, Outputs
from batchward.workspace import checkpoint_eagerly


def quarantine_batches(
    rows: DataFrame, routed: DataFrame, outputs: Outputs
) -> DataFrame:
    """Copy batches routed to quarantine, write their manifests, and return one row per batch.

    Copies and manifests are partitioned by batch ID, so batches quarantined in the same second
    cannot overwrite each other and reruns are idempotent. Batches with released rows are left
    unchanged.
    """
    manifests = checkpoint_eagerly(_build_manifests(routed))
    unrevised = outputs.revisions.missing(manifests, "batch_id")
    batch_rows = filter_by_batches(rows, unrevised)
    outputs.quarantined.write(
        quarantine.with_quarantine_metadata(batch_rows, unrevised),
        unrevised,
        source=batch_rows,
    )
    _write_manifests(unrevised, outputs)
    batch_metadata = manifests.select(
        "batch_id",
        "quarantine_timestamp",
        "quarantine_path",
        "manifest_path",
        "reason",
        "severity",
        "failed_rules",
        "anomalies_detected",
    )
    quarantined_rows = outputs.quarantined.read("batch_id bigint", manifests)
    return measure(quarantined_rows, batch_metadata, [row_count("quarantined_rows")])


def release_batches(rows: DataFrame, batches: DataFrame, outputs: Outputs) -> DataFrame:
    """Publish valid rows from failing batches, quarantine the rest, and return one row per batch.

    The release is recorded before rows leave quarantine, so later checks cannot unpublish them
    and they remain in at least one table if the job is interrupted. Repaired batches are skipped.
    """
    repaired_batches = outputs.revisions.read(REVISION_SCHEMA).where(
        col("version") == REPAIRED
    )
    batches = batches.join(repaired_batches, "batch_id", "left_anti")
    failed_batches = checkpoint_eagerly(
        assess(rows, batches).where(col("failed_rules") > 0)
    )
    rows = filter_by_batches(rows, failed_batches)
    released_rows, quarantined_rows, report = quarantine.salvage_valid_rows(
        rows, failed_batches
    )
    existing_manifests = outputs.manifests.read(
        "batch_id bigint, reason string, severity string", failed_batches
    )
    routed = failed_batches.join(
        existing_manifests.withColumnRenamed("reason", "root_cause"), "batch_id", "left"
    )
    manifests = checkpoint_eagerly(
        _build_manifests(routed.withColumn("route", lit(routing.QUARANTINE))).join(
            report.select("batch_id", "released_rows", "held_rows"), "batch_id"
        )
    )

    revisions = report.where("released").select(
        "batch_id", lit(RELEASED).alias("version")
    )
    outputs.curated.write(released_rows, revisions, source=rows)
    outputs.revisions.upsert(revisions)
    outputs.quarantined.write(
        quarantine.with_quarantine_metadata(quarantined_rows, manifests),
        report,
        source=rows,
    )
    _write_manifests(manifests, outputs, "released_rows", "held_rows")
    return report


def _build_manifests(routed: DataFrame) -> DataFrame:
    return quarantine.manifests(routed, "arrived_at", struct(*SUMMARY_FIELDS))


def _write_manifests(
    manifests: DataFrame, outputs: Outputs, *extra_columns: str
) -> None:
    stored_path = outputs.quarantined.folder_of_batch().alias("stored_path")
    outputs.manifests.put(
        manifests.select(
            "batch_id", *quarantine.MANIFEST_FIELDS, stored_path, *extra_columns
        )
    )
