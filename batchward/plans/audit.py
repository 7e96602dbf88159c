"""Read-only reconciliation of an output directory against the raw rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from batchward.functions.types import conform_to_schema
from batchward.operators.integrity import compute_checksums, compare_checksums
from batchward.operators.joins import filter_by_batches
from batchward.plans.outputs import RELEASED, REPAIRED, REVISION_SCHEMA, Outputs

_RAW = "raw"


def audit_publication(
    rows: DataFrame, batches: DataFrame, outputs: Outputs
) -> DataFrame:
    """Return one audit result per batch found in ``batches`` or in the curated table.

    A batch that ``passed`` must be complete and unchanged, a released batch must contain exactly
    its non-quarantined rows, and a repaired batch must match its repair output. All other batches
    must be absent from the curated table.
    """
    checks = outputs.checks.read("batch_id bigint, failed_rules bigint")
    status_df = (
        batches.select("batch_id")
        .join(checks, "batch_id", "left")
        .join(outputs.revisions.read(REVISION_SCHEMA), "batch_id", "left")
        .select("batch_id", (col("failed_rules") == 0).alias("passed"), "version")
    )
    version = coalesce("version", when(col("passed"), _RAW))
    released_df, repaired_df = (
        status_df.where(version == name) for name in (RELEASED, REPAIRED)
    )
    signed_dfs = [
        (filter_by_batches(rows, status_df.where(version.isin(_RAW, RELEASED))), 1),
        (outputs.quarantined.read(rows.schema, released_df), -1),
        *(
            (table.read(rows.schema, repaired_df), 1)
            for table in outputs.repaired_tables()
        ),
    ]
    curated_df = outputs.curated.read(rows.schema)
    checksums = [
        compute_checksums(conform_to_schema(df, curated_df.schema), sign)
        for df, sign in signed_dfs
    ]
    expected_df = reduce(DataFrame.union, checksums)
    return compare_checksums(
        expected_df, compute_checksums(curated_df), status_df.drop("version")
    )
