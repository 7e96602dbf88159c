"""Maintain the latest version of each order, with support for rolling back published batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from batchward.functions.text import first_matching_label
from batchward.functions.types import get_quoted_columns
from batchward.operators.joins import (
    broadcast_if_small,
    join_batches,
    filter_by_batches,
)
from batchward.operators.rules import filter_passing_batches
from batchward.plans.outputs import Outputs
from batchward.sinks.keyed_table import KeyedTable, make_keep_latest_merge
from batchward.sinks.record_log import AppendOnlyLog
from batchward.workspace import checkpoint_eagerly

_VERSION_COLUMNS = ("arrived_at", "batch_id")
_BATCHES_SCHEMA = "batch_id bigint, arrived_at timestamp_ntz"


class CurrentOrders:
    """A table with one row per order, taken in full from the last passing batch to arrive.

    A batch's rows are soft-deleted as soon as it is listed in ``withdrawn_batches`` and physically
    removed when the files are compacted. A rollback therefore writes only the affected orders,
    and reloading the batch does not restore it.
    """

    def __init__(self, outputs: Outputs) -> None:
        spark = outputs.spark
        keep_latest = make_keep_latest_merge(["order_id"], _VERSION_COLUMNS)
        self._orders = KeyedTable(
            spark,
            outputs.path("current_orders"),
            lambda rows: keep_latest(self._visible(rows)),
        )
        self._undone = KeyedTable(
            spark, outputs.path("withdrawn_versions"), keep_latest
        )
        self._loaded = AppendOnlyLog(spark, outputs.path("loaded_batches"), "batch_id")
        self._withdrawn = AppendOnlyLog(
            spark, outputs.path("withdrawn_batches"), "batch_id"
        )
        self.rollbacks = AppendOnlyLog(spark, outputs.path("rollbacks"), "batch_id")

    def load(self, rows: DataFrame, batches: DataFrame) -> None:
        """Upsert the ``rows`` of the ``batches`` that have no failed rules."""
        passing_batches = filter_passing_batches(
            filter_by_batches(rows, batches), batches
        )
        passing_batches = checkpoint_eagerly(
            passing_batches.select("batch_id", "arrived_at")
        )
        self._orders.upsert(join_batches(rows, passing_batches))
        self._loaded.append(passing_batches)

    def load_new(self, rows: DataFrame, batches: DataFrame) -> None:
        """Load only the ``batches`` that have not been loaded yet."""
        self.load(rows, self._loaded.missing(batches))

    def read(self) -> DataFrame:
        """Return the current orders."""
        return self._orders.read(only=self._visible)

    def roll_back(self, rows: DataFrame, decisions: DataFrame) -> None:
        """Roll back the batches in ``decisions`` (one row each) as if they had never been loaded.

        Earlier versions are restored from the raw ``rows``. Decisions are logged in ``rollbacks``
        last, and every preceding step is idempotent.
        """
        loaded_batches = self._loaded.read(_BATCHES_SCHEMA)
        pending_df = checkpoint_eagerly(
            self.rollbacks.missing(decisions.join(loaded_batches, "batch_id"))
        )
        if pending_df.isEmpty():
            return
        self._withdrawn.append(pending_df.select("batch_id"))
        withdrawn_df = checkpoint_eagerly(
            join_batches(
                rows[["order_id", "batch_id"]], pending_df.select(*_VERSION_COLUMNS)
            )
        )
        self._undone.upsert(withdrawn_df)
        remaining_df = join_batches(
            rows, checkpoint_eagerly(self._withdrawn.missing(loaded_batches))
        )
        affected_order_ids = broadcast_if_small(withdrawn_df.select("order_id"))
        self._orders.upsert(
            remaining_df.join(affected_order_ids, "order_id", "left_semi")
        )
        self.rollbacks.append(pending_df)

    def effects(self) -> DataFrame:
        """Return the current state of every order ever loaded, with its rollback ``effect``.

        The effect is ``kept``, ``restored`` or ``removed``; the last two set ``withdrawn_batch_id``.
        """
        version = struct(*_VERSION_COLUMNS)
        withdrawn_df = self._undone.read(f"order_id bigint, {_BATCHES_SCHEMA}")
        withdrawn_df = withdrawn_df.select("order_id", version.alias("_undone"))
        conditions = {
            "removed": isnull("batch_id"),
            "restored": col("_undone") > version,
        }
        effect = first_matching_label(conditions, "kept")
        withdrawn_batch_id = when(effect != "kept", col("_undone.batch_id"))
        return (
            self.read()
            .join(withdrawn_df, "order_id", "full")
            .withColumns({"effect": effect, "withdrawn_batch_id": withdrawn_batch_id})
            .drop("_undone")
        )

    def _visible(self, rows: DataFrame) -> DataFrame:
        withdrawn_batches = broadcast_if_small(self._withdrawn.read("batch_id bigint"))
        return rows.join(withdrawn_batches, "batch_id", "left_anti").select(
            get_quoted_columns(rows)
        )
