"""A table with one partition per batch, where writes overwrite whole partitions."""

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    input_file_name,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from batchward import settings
from batchward.functions.types import (
    get_quoted_columns,
    merge_schemas,
    conform_to_schema,
)
from batchward.operators.joins import (
    filter_by_batches,
    collect_ids_if_small,
    with_batch_stats,
)
from batchward.sources import files
from batchward.sources.parquet_files import (
    ORIGIN,
    read_with_stored_schemas,
    read_footers,
)
from batchward.workspace import checkpoint_eagerly

_MARKER_FILE = "_BATCH_TABLE"
_SCHEMAS_DIR = "_schemas"
_CONCURRENT_WRITES = 16
_FILES_PER_TASK = 4
# Up to these sizes, file creation overhead dominates the write time.
_SMALL_WRITE_ROWS = 500_000
_SMALL_WRITE_BYTES = 4 * 1024 * 1024
_MAX_OPEN_FILES = 16


class _WriteLayout(NamedTuple):
    """Rows ready to write, and how many files a task may open before it falls back to sorting."""

    rows: DataFrame
    open_files: int = 0


@dataclass(frozen=True)
class BatchTable:
    """Plain Parquet or JSON partitioned by ``batch_id``, which any engine can read.

    Each column has the same type in all files. Later batches may add columns that are missing
    from earlier files; ``_schemas`` records the table's schema evolution.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def write(
        self, rows: DataFrame, handled: DataFrame, source: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions of the ``handled`` batches with ``rows``.

        A handled batch with no ``rows`` is truncated. Other batches are unchanged, unless a column
        type must be widened to fit the new values, in which case batches with it are rewritten.
        If ``rows`` is expensive to compute, pass its upstream ``source`` to inspect that layout
        instead. Neither is inspected if ``row_count`` in ``handled`` shows the write is small.
        """
        is_new = self.claim()
        conformed_df = conform_to_schema(rows, self._make_room_for(rows.schema))
        layout = _plan_write_layout(
            conformed_df, rows if source is None else source, handled
        )
        previous_files = None if is_new else self._files_of(handled)
        self._write(layout)
        if previous_files is not None:
            # Dynamic partition overwrite skips batches with no rows, leaving their stale files.
            self._write_nothing(self._files_of(handled).intersect(previous_files))

    def replace(
        self, rows: DataFrame, handled: DataFrame, source: DataFrame | None = None
    ) -> DataFrame:
        """Call ``write``, then read back and return the ``handled`` batches."""
        if not self._is_marked():
            self.write(rows, handled, source)
            return self.read(rows.schema)
        handled = checkpoint_eagerly(handled.select("batch_id").distinct())
        self.write(rows, handled, source)
        return self.read(rows.schema, handled)

    def empty(self, batches: DataFrame) -> None:
        """Truncate the partitions of ``batches``."""
        if (
            self._is_marked()
            and (existing_files := self._files_of(batches)) is not None
        ):
            self._write_nothing(existing_files)

    def put(self, documents: DataFrame) -> None:
        """Write ``documents``, one row per batch, overwriting each batch's previous document."""
        self.claim()
        self._write(_repartition_across_cores(documents))

    def read(
        self, schema: StructType | str | None = None, batches: DataFrame | None = None
    ) -> DataFrame:
        """Read ``batches``, or all batches by default. The result is empty before the first write.

        Return the columns in ``schema``, or all columns by default, using their stored types.
        """
        stored = self.schema() or StructType.fromDDL("batch_id bigint")
        requested = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema or stored
        )
        resolved = StructType(
            [stored[c.name] if c.name in stored.names else c for c in requested]
        )
        partition_glob = (
            None if batches is None else build_partition_glob(self.path, batches)
        )
        df = self._load(partition_glob or self.path, resolved)
        return (
            df if partition_glob or batches is None else filter_by_batches(df, batches)
        )

    def schema(self) -> StructType | None:
        """Return the merged schema of all writes, or None before the first ``write``."""
        for name in sorted(
            files.child_names(self.spark, f"{self.path}/{_SCHEMAS_DIR}"), reverse=True
        ):
            # Skip empty files left by an interrupted writer.
            if content := files.read_bytes(
                self.spark, f"{self.path}/{_SCHEMAS_DIR}/{name}"
            ):
                return StructType.fromJson(json.loads(content))
        return None

    def folder_of_batch(self) -> Column:
        """Return an expression for the partition path of each ``batch_id``."""
        return concat(lit(f"{self.path}/batch_id="), col("batch_id").cast("string"))

    def require_usable(self) -> None:
        """Raise ValueError if the directory is non-empty and is not a batch table."""
        if not self._is_marked() and files.count_glob_matches(
            self.spark, f"{self.path}/*"
        ):
            raise ValueError(
                f"{self.path} holds other files; refusing to write batches there"
            )

    def claim(self) -> bool:
        """Validate the directory and mark it as a batch table. Return True if newly marked."""
        self.require_usable()
        return files.touch(self.spark, f"{self.path}/{_MARKER_FILE}")

    def _is_marked(self) -> bool:
        return files.exists(self.spark, f"{self.path}/{_MARKER_FILE}")

    def _load(self, path_glob: str, schema: StructType | str) -> DataFrame:
        return files.read_if_exists(
            self.spark, path_glob, self.file_format, schema, basePath=self.path
        )

    def _make_room_for(self, incoming_schema: StructType) -> StructType:
        """Evolve the table schema to accommodate ``incoming_schema`` and return the result."""
        current = self.schema() or StructType()
        merged = merge_schemas([current, incoming_schema])
        if merged != current:
            if (
                self.file_format == "parquet"
                and merged.fields[: len(current)] != current.fields
            ):
                self._convert(merged)
            schemas_dir = f"{self.path}/{_SCHEMAS_DIR}"
            version = len(files.child_names(self.spark, schemas_dir))
            files.write_bytes(
                self.spark, f"{schemas_dir}/{version:06d}", merged.json().encode()
            )
        return merged

    def _convert(self, target_schema: StructType) -> None:
        """Rewrite batches whose Parquet footer column types differ from ``target_schema``."""
        stored_batches = self.read("batch_id bigint").distinct()
        footers = read_footers(
            stored_batches.withColumn("location", self.folder_of_batch())
        )
        types = {
            column.name.lower(): column.dataType.simpleString()
            for column in target_schema
        }
        outdated_schemas = [
            schema
            for (schema,) in footers.select("schema").distinct().collect()
            if any(
                column.dataType.simpleString() != types.get(column.name.lower())
                for column in StructType.fromJson(json.loads(schema))
            )
        ]
        for df in read_with_stored_schemas(
            footers.where(col("schema").isin(outdated_schemas))
        ):
            rows = conform_to_schema(
                df.withColumn("batch_id", col(ORIGIN)["batch_id"]), target_schema
            )
            self._write(_WriteLayout(rows, _MAX_OPEN_FILES))

    def _files_of(self, batches: DataFrame) -> DataFrame | None:
        """Return ``batch_id`` and ``file`` for each non-empty file in ``batches``, or None."""
        path_glob = build_partition_glob(self.path, batches) or self.path
        if not files.count_glob_matches(self.spark, path_glob):
            return None
        stored_df = self._load(path_glob, "batch_id bigint")
        files_df = stored_df.select(
            "batch_id", input_file_name().alias("file")
        ).distinct()
        matched_df = checkpoint_eagerly(files_df.join(batches, "batch_id", "left_semi"))
        return None if matched_df.isEmpty() else matched_df

    def _write(self, layout: _WriteLayout) -> None:
        writer = layout.rows.write.options(
            partitionOverwriteMode="dynamic", ignoreNullFields=False
        )
        options = {
            "spark.sql.maxConcurrentOutputFileWriters": layout.open_files,
            # The default type, INT96, does not mark timestamps as UTC.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        }
        with settings.overridden(layout.rows.sparkSession, options):
            writer.save(
                self.path, self.file_format, "overwrite", partitionBy="batch_id"
            )

    def _write_nothing(self, batches: DataFrame) -> None:
        """Truncate ``batches`` concurrently via empty partitioned writes (no data files result)."""
        empty_df = files.create_empty_df(self.spark, "part int, cell int")

        def truncate_partition(batch_id: int) -> None:
            writer = empty_df.write.partitionBy("part").option(
                "partitionOverwriteMode", "static"
            )
            writer.save(
                f"{self.path}/batch_id={batch_id:d}", self.file_format, "overwrite"
            )

        ids = (
            batch_id
            for (batch_id,) in batches.select("batch_id").distinct().toLocalIterator()
        )
        with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
            list(pool.map(truncate_partition, ids))


def build_partition_glob(table_path: str, batches: DataFrame) -> str | None:
    """Return a glob for ``batches`` to avoid listing all partitions; None if there are too many."""
    ids_csv = collect_ids_if_small(batches, "batch_id")
    if ids_csv is None:
        return None
    return files.build_glob(
        table_path, [f"batch_id={batch_id}" for batch_id in ids_csv.split(",")]
    )


def _repartition_across_cores(rows: DataFrame) -> _WriteLayout:
    return _WriteLayout(
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, "batch_id")
    )


def _is_small_write(batches: DataFrame) -> bool:
    """Check that all ``batches`` have a ``row_count`` and total at most ``_SMALL_WRITE_ROWS``."""
    if "row_count" not in batches.columns:
        return False
    counts = coalesce("row_count", lit(_SMALL_WRITE_ROWS + 1))
    return (batches.coalesce(1).agg(F.sum(counts)).first()[0] or 0) <= _SMALL_WRITE_ROWS


def _plan_write_layout(
    rows: DataFrame, source: DataFrame, batches: DataFrame
) -> _WriteLayout:
    """Choose the layout for a partitioned write, shuffling a large input only when necessary.

    A task writes one file for each batch it holds. Input is usually clustered by batch already;
    scanning the ``batch_id`` column of ``source`` checks whether that is the case.
    """
    if files.estimate_size_in_bytes(source) <= _SMALL_WRITE_BYTES or _is_small_write(
        batches
    ):
        return _repartition_across_cores(rows)
    stats = (
        source.groupBy(spark_partition_id().alias("task"), "batch_id")
        .count()
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("rows"),
            count("*").alias("files"),
            approx_count_distinct("task", 0.1).alias("tasks"),
            approx_count_distinct("batch_id", 0.1).alias("batches"),
        )
        .first()
    )
    if stats.rows <= _SMALL_WRITE_ROWS:
        return _repartition_across_cores(rows)
    if stats.files <= _FILES_PER_TASK * max(stats.tasks, stats.batches):
        return _WriteLayout(rows, _MAX_OPEN_FILES)
    return _WriteLayout(_repartition_by_batch(rows, source, stats.rows))


def _repartition_by_batch(
    rows: DataFrame, source: DataFrame, total_rows: int
) -> DataFrame:
    """Repartition by batch, salting large batches across several buckets."""
    num_buckets = ceil(
        count("*") / settings.rows_per_salt_bucket(rows.sparkSession, total_rows)
    )
    bucket_counts = source.groupBy("batch_id").agg(num_buckets.alias("_lanes"))
    return (
        with_batch_stats(rows, bucket_counts)
        .withColumn("_lane", pmod(xxhash64(*get_quoted_columns(rows)), col("_lanes")))
        .hint("rebalance", "batch_id", "_lane")
        .select(get_quoted_columns(rows))
    )
