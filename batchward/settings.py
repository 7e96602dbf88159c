"""Size limits read from the Spark configuration. They affect query plans but never results."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

MAX_BROADCAST_BYTES = "spark.batchward.maxBroadcastBytes"
MAX_FILTER_IDS = "spark.batchward.maxFilterIds"
HOT_GROUP_ROWS = "spark.batchward.hotGroupRows"
MAX_VALUES_IN_MEMORY = "spark.batchward.maxValuesInMemory"
CELLS_PER_TASK = "spark.batchward.cellsPerTask"

_SALT_BUCKETS_PER_TASK = 4
_TASKS_PER_CORE = 4
_FILE_OPEN_COST_BYTES = 256 * 1024


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size at which the library broadcasts a join side."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 1024 * 1024)))


def max_filter_ids(spark: SparkSession) -> int:
    """Return the maximum number of IDs to inline in a scan filter; larger sets use a join."""
    return int(spark.conf.get(MAX_FILTER_IDS, "1000"))


def hot_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a key counts as skewed and may be split across tasks."""
    return int(spark.conf.get(HOT_GROUP_ROWS, "50000"))


def max_values_in_memory(spark: SparkSession) -> int:
    """Return how many values a Python task may hold in memory; larger inputs use aggregation."""
    return int(spark.conf.get(MAX_VALUES_IN_MEMORY, "1000000"))


def cells_per_task(spark: SparkSession) -> int:
    """Return the target number of cells (rows times columns) per column profiling task."""
    return int(spark.conf.get(CELLS_PER_TASK, "4000000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which also caps the splits of a skewed group."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return the average rows per shuffle partition, with ``hot_group_rows`` as the minimum."""
    return max(hot_group_rows(spark), total_rows // shuffle_partitions(spark))


def rows_per_salt_bucket(spark: SparkSession, total_rows: int) -> int:
    """Return the target row count per salt bucket when splitting a large batch.

    Buckets are assigned to tasks by hash, so a few small ones per task balance better than one.
    """
    return rows_per_task(spark, total_rows // _SALT_BUCKETS_PER_TASK)


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override session options for the duration of a ``with`` block."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit partition discovery to one task per core instead of one per directory."""
    cores = spark.sparkContext.defaultParallelism
    return overridden(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores}
    )


def pack_small_files(
    spark: SparkSession, num_scans: int
) -> AbstractContextManager[None]:
    """Temporarily pack many small files per task, dividing the cores among ``num_scans`` scans."""
    total_tasks = spark.sparkContext.defaultParallelism * _TASKS_PER_CORE
    overrides = {
        "spark.sql.files.openCostInBytes": _FILE_OPEN_COST_BYTES,
        "spark.sql.files.minPartitionNum": math.ceil(total_tasks / num_scans),
    }
    return overridden(spark, overrides)


def ensure_min_parallelism(
    spark: SparkSession, min_tasks: int
) -> AbstractContextManager[None]:
    """Temporarily split file scans and shuffles into at least ``min_tasks`` partitions."""
    cores = spark.sparkContext.defaultParallelism
    overrides = {
        "spark.sql.files.minPartitionNum": max(min_tasks, cores),
        "spark.sql.shuffle.partitions": max(min_tasks, shuffle_partitions(spark)),
        # AQE coalesces partitions by compressed size, a poor predictor of hash table size.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return overridden(spark, overrides)
