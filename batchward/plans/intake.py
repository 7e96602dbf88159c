"""Ingest order deliveries from their landing directories."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from batchward.plans.outputs import Outputs
from batchward.plans.quality import QualityJob
from batchward.sources.deliveries import (
    OK,
    REQUIRED_ORDER_COLUMNS,
    Deliveries,
    read_deliveries,
)
from batchward.sources.tables import LANDED_ORDERS


def ingest_deliveries(batches: DataFrame, outputs: Outputs) -> Deliveries:
    """Read each batch from its ``location`` and upsert a receipt with any rejection reason."""
    expected_schema = StructType.fromDDL(LANDED_ORDERS.schema)
    deliveries = read_deliveries(batches, expected_schema, REQUIRED_ORDER_COLUMNS)
    if not deliveries.report.isEmpty():
        outputs.receipts.upsert(deliveries.report)
    return deliveries


def publish_deliveries(batches: DataFrame, job: QualityJob) -> DataFrame:
    """Validate the readable deliveries and return their published rows with all columns."""
    rows, report = ingest_deliveries(batches, job.outputs)
    job.check(
        rows, batches.join(report.where(col("status") == OK), "batch_id", "left_semi")
    )
    return job.outputs.curated.read(batches=batches)
