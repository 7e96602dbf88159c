"""Cross-table checks: referential integrity and checksum reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from batchward.functions.text import first_matching_label
from batchward.functions.types import get_quoted_columns


def count_dangling_references(
    children: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Return one row counting ``children`` whose ``key`` has no parent, with the smallest such key.

    Child rows are aggregated by key before the join, so a skewed key contributes only one row.
    """
    parent_keys = parents.select(key).distinct().withColumn("is_known", lit(True))
    is_dangling = col("is_known").isNull()
    row_count = col("count")
    return (
        children.groupBy(key)
        .count()
        .join(parent_keys, key, "left")
        .agg(
            coalesce(F.sum(row_count), lit(0)).alias("row_count"),
            coalesce(F.sum(when(is_dangling, row_count)), lit(0)).alias(
                "dangling_rows"
            ),
            count_if(is_dangling).alias("dangling_keys"),
            F.min(when(is_dangling, col(key)))
            .cast("string")
            .alias("first_dangling_key"),
        )
    )


def compute_checksums(rows: DataFrame, sign: int = 1) -> DataFrame:
    """Compute each batch's row count (``rows``) and ``checksum``, both multiplied by ``sign``.

    The checksum is a sum of 64-bit row hashes, so it is order-independent, requires no row-level
    shuffle, and lets a subset's checksum be subtracted from the total.
    """
    # xxhash64 skips nulls, so prefix each value with a null indicator.
    hash_inputs = [
        expr for name in get_quoted_columns(rows) for expr in (isnull(name), col(name))
    ]
    checksum = F.sum(xxhash64(*hash_inputs).cast("decimal(20,0)") * sign)
    return rows.groupBy("batch_id").agg(
        (count("*") * sign).alias("rows"), checksum.alias("checksum")
    )


def compare_checksums(
    expected: DataFrame, stored: DataFrame, batches: DataFrame
) -> DataFrame:
    """Reconcile checksums, returning a ``verdict`` for each batch in ``batches`` or ``stored``.

    The verdict is ``intact``, ``rows_missing``, ``rows_added`` or ``altered``, or ``stray`` for a
    stored batch not in ``batches``. Multiple ``expected`` checksums for a batch are summed.
    """
    expected_totals = expected.groupBy("batch_id").agg(
        F.sum("rows").alias("expected_rows"), F.sum("checksum").alias("_due")
    )
    verdicts = {
        "stray": isnull("_listed"),
        "rows_missing": col("stored_rows") < col("expected_rows"),
        "rows_added": col("stored_rows") > col("expected_rows"),
        "altered": zeroifnull("_found") != zeroifnull("_due"),
    }
    return (
        batches.withColumn("_listed", lit(True))
        .join(expected_totals, "batch_id", "left")
        .join(stored.toDF("batch_id", "stored_rows", "_found"), "batch_id", "full")
        .fillna(0, ["expected_rows", "stored_rows"])
        .withColumn("verdict", first_matching_label(verdicts, "intact"))
        .drop("_listed", "_due", "_found")
    )
