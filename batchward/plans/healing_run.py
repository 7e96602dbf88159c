"""Self-healing pipeline that revalidates repaired batches and publishes those that pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from batchward.functions.numeric import finite_or_null
from batchward.functions.text import first_matching_label
from batchward.functions.types import get_quoted_columns
from batchward.operators.joins import filter_by_batches
from batchward.operators.metrics import Metric, measure, row_count
from batchward.plans.orders_run import OrdersRun
from batchward.plans.outputs import REPAIRED
from batchward.plans.remediation import remediate
from batchward.sources.tables import PERMITTED_CASTS
from batchward.workspace import checkpoint_eagerly


class SelfHealingRun(OrdersRun):
    """An ``OrdersRun`` in which a repair succeeds only if the repaired batch has no failed rules.

    The repaired version replaces the raw one in the curated table. Because it is published, repairs
    use exact medians and quartiles. A model reply may also request a type cast; the curated table
    then stores the successfully cast values using the column type shared by all its batches.
    """

    casts = PERMITTED_CASTS

    def report(self) -> DataFrame:
        """Return one row per batch with its counts, route, outcome and curated table metrics."""
        conditions = {
            REPAIRED: col("failed_after") == 0,
            "raw": col("failed_rules") == 0,
        }
        report_df = self._outcomes(self._routes(self.batches)).select(
            *("batch_id", "total_rules", "failed_rules", "anomalies_detected"),
            *("route", "failed_after", "outcome"),
            first_matching_label(conditions, "none").alias("published"),
        )
        curated_df = self.outputs.curated.read(
            "batch_id bigint, order_total double", self.batches
        )
        total = Metric(
            "curated_total", F.sum(finite_or_null(col("order_total"))), if_empty=0
        )
        return measure(curated_df, report_df, [row_count("curated_rows"), total])

    def _carry_out(self, requests: DataFrame) -> DataFrame:
        repaired_df, results = remediate(self.rows, requests, self.outputs, exact=True)
        repaired_df = repaired_df.select(get_quoted_columns(self.rows))
        results = checkpoint_eagerly(results)
        applied_requests = requests.join(
            results.where("success"), "batch_id", "left_semi"
        )
        failures = self.quality.failures(
            repaired_df, applied_requests.select("batch_id", "feed", "arrived_at")
        )
        failures = checkpoint_eagerly(
            failures.withColumnRenamed("failed_rules", "failed_after")
        )

        is_valid = col("failed_after").eqNullSafe(0)
        revisions = failures.where(is_valid).select(
            "batch_id", lit(REPAIRED).alias("version")
        )
        self.outputs.curated.write(filter_by_batches(repaired_df, revisions), revisions)
        self.outputs.revisions.upsert(revisions)
        return results.join(failures, "batch_id", "left").withColumn(
            "success", is_valid
        )

    def _undo_repairs(self, batches: DataFrame) -> None:
        super()._undo_repairs(batches)
        self.quality.publish(self.rows, batches)
