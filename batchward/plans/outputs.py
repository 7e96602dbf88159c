"""Table layout of a job's output directory."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from batchward.operators.incidents import INCIDENT_KEY
from batchward.sinks.batch_table import BatchTable
from batchward.sinks.keyed_table import KeyedTable, make_keep_latest_merge
from batchward.sinks.record_log import AppendOnlyLog
from batchward.sources import files
from batchward.sources.tables import LANDED_ORDERS
from batchward.workspace import new_scratch_path

# Batch versions the curated table can hold in addition to the raw version.
RELEASED = "released"
REPAIRED = "repaired"
REVISION_SCHEMA = "batch_id bigint, version string"


class Outputs:
    """The tables under one output directory. Each is created on first write.

    ``revisions`` tracks batches for which a released or repaired version was explicitly
    published. Later checks do not overwrite the stored rows of those batches.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

        self.curated = BatchTable(spark, self.path("curated"))
        self.remediated = BatchTable(spark, self.path("remediated"))
        self.quarantined = BatchTable(spark, self.path("quarantine"))
        self.summaries = BatchTable(spark, self.path("quality_results"), "json")
        self.manifests = BatchTable(spark, self.path("quarantine_manifests"), "json")

        self.checks = KeyedTable(
            spark, self.path("checked_batches"), make_keep_latest_merge(["batch_id"])
        )
        self.revisions = KeyedTable(
            spark, self.path("revisions"), make_keep_latest_merge(["batch_id"])
        )
        self.receipts = KeyedTable(
            spark, self.path("receipts"), make_keep_latest_merge(["batch_id"])
        )
        self.batch_replies = AppendOnlyLog(
            spark, self.path("batch_replies"), "batch_id"
        )
        self.routes = AppendOnlyLog(spark, self.path("routes"), "batch_id")
        self.repair_results = AppendOnlyLog(
            spark, self.path("repair_results"), "batch_id"
        )
        self.quarantine_results = AppendOnlyLog(
            spark, self.path("quarantine_results"), "batch_id"
        )
        self.rule_changes = AppendOnlyLog(spark, self.path("rule_changes"), "change_id")
        self.alerts = AppendOnlyLog(
            spark, self.path("alerts"), "batch_id", partition_by=("channel",)
        )
        self.incidents = KeyedTable(
            spark, self.path("incidents"), make_keep_latest_merge(INCIDENT_KEY)
        )
        self.incident_log = KeyedTable(
            spark, self.path("incident_log"), make_keep_latest_merge(INCIDENT_KEY)
        )
        self.cast_failures = KeyedTable(
            spark,
            self.path("cast_failures"),
            make_keep_latest_merge(["batch_id", "column_name"]),
        )

    @classmethod
    def for_input(
        cls, spark: SparkSession, data_dir: str, output: str | None
    ) -> "Outputs":
        """Use ``output`` (which must not overlap the raw orders) or a new scratch path if None."""
        if output is None:
            return cls(spark, new_scratch_path(spark, "output"))
        files.require_disjoint_paths(spark, LANDED_ORDERS.path(data_dir), str(output))
        return cls(spark, output)

    def path(self, name: str) -> str:
        """Return the path of table ``name``."""
        return f"{self.root}/{name}"

    def repaired_tables(self) -> list[BatchTable]:
        """Return ``remediated`` and its nested tables for batches with changed column types."""
        retyped_dir = self.path("remediated/_retyped")
        names = files.child_names(self.spark, retyped_dir)
        return [
            self.remediated,
            *(BatchTable(self.spark, f"{retyped_dir}/{name}") for name in names),
        ]

    def store_repaired(
        self,
        rows: DataFrame,
        handled: DataFrame,
        source: DataFrame,
        new_types: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Replace all repaired versions of ``handled`` batches with ``rows`` and read them back.

        Rows cast to ``new_types`` are written to a separate table for those types, such as
        ``remediated/_retyped/ship_date-date``, so all files in a table share one schema.
        """
        table = self.remediated
        if new_types:
            table.claim()
            name = "-".join(re.findall(r"\w+", str(sorted(new_types.items()))))
            table = BatchTable(self.spark, self.path(f"remediated/_retyped/{name}"))
        written = table.replace(rows, handled, source)
        self.discard_repairs(handled, apart_from=table)
        return written

    def discard_repairs(
        self, batches: DataFrame, apart_from: BatchTable | None = None
    ) -> None:
        """Delete the repaired rows of ``batches`` from every table except ``apart_from``."""
        for table in self.repaired_tables():
            if table != apart_from:
                table.empty(batches)
