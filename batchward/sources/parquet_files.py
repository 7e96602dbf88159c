"""Read directories of Parquet files that may have different schemas or be corrupt."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    from_json,
    lit,
    lower,
    ltrim,
    struct,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import NullType, StructField, StructType

from batchward import settings
from batchward.functions.types import quoted
from batchward.operators.joins import materialize_lookup_table
from batchward.sources import files
from batchward.sources.stores import ArrowStore, SparkStore
from batchward.workspace import checkpoint_eagerly, stored

MISSING_PATH = "missing_path"
UNREADABLE = "unreadable"
UNAVAILABLE = "unavailable"

# Struct column holding a row's source file metadata and its ``row_index`` within that file.
ORIGIN = "_origin"

_FOOTER_SCHEMA = (
    "batch_id bigint, location string, file string, schema string, fault string"
)
_FOOTER_ARROW_SCHEMA = pa.schema(
    {"batch_id": pa.int64()}
    | dict.fromkeys(("location", "file", "schema", "fault"), pa.string())
)
_ACCESS_ERRORS = (OSError, pa.ArrowException, Py4JJavaError, PySparkException)
_RETRY_THREADS = 16
_TYPICAL_FOOTER_BYTES = 64 * 1024
# Above this file count and at or below this average size, file open overhead dominates the scan.
_FILE_COUNT_THRESHOLD = 1000
_SMALL_FILE_BYTES = 1024 * 1024
_COPY_OPTIONS = {
    # Cap the file size so that later scans split evenly into moderately sized tasks.
    "spark.sql.files.maxRecordsPerFile": 100_000,
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# The types that Spark uses when reading unsigned integers.
_UNSIGNED_TO_SIGNED_TYPES = {
    pa.uint8(): pa.int16(),
    pa.uint16(): pa.int32(),
    pa.uint32(): pa.int64(),
    pa.uint64(): pa.decimal128(20, 0),
}


def read_footers(manifest: DataFrame) -> DataFrame:
    """List every ``file`` under each batch's ``location``, with its JSON ``schema`` or a ``fault``.

    A batch with no files gets one row with the fault ``missing_path``. A file is ``unreadable`` if
    it is not valid Parquet, and ``unavailable`` if it could not be fetched. Footers are read on
    the executors. Missing or unavailable batches are retried on the driver with Spark's file system.
    """
    spark = manifest.sparkSession
    arrow_store = ArrowStore()
    num_partitions = spark.sparkContext.defaultParallelism
    footers = checkpoint_eagerly(
        manifest.select("batch_id", "location")
        .repartition(num_partitions, "batch_id")
        .mapInArrow(
            _make_flat_map_task(lambda batch: _list_file_entries(arrow_store, batch)),
            _FOOTER_SCHEMA,
        )
        .repartition(num_partitions, "batch_id", "file")
        .mapInArrow(
            _make_flat_map_task(lambda entry: [_inspect_footer(arrow_store, entry)]),
            _FOOTER_SCHEMA,
        )
    )
    retryable_footers = footers.where(col("fault").isin(MISSING_PATH, UNAVAILABLE))
    retry_batches = (
        retryable_footers.select("batch_id", "location")
        .distinct()
        .toArrow()
        .to_pylist()
    )
    if not retry_batches:
        return footers
    spark_store = SparkStore(spark)
    with ThreadPoolExecutor(_RETRY_THREADS) as pool:
        entries = chain.from_iterable(
            pool.map(
                lambda batch: _list_file_entries(spark_store, batch), retry_batches
            )
        )
        retry_results = list(
            pool.map(lambda entry: _inspect_footer(spark_store, entry), entries)
        )
    retry_results = spark.createDataFrame(
        pa.Table.from_pylist(retry_results, _FOOTER_ARROW_SCHEMA)
    )
    return checkpoint_eagerly(
        footers.join(retryable_footers, "batch_id", "left_anti").unionByName(
            retry_results
        )
    )


def read_with_stored_schemas(footers: DataFrame) -> list[DataFrame]:
    """Read the valid files in ``footers`` with their stored types, adding an ``ORIGIN`` column.

    Files with compatible schemas are read together into one DataFrame.
    """
    scans = _build_scans(footers)
    file_lookup = _build_file_lookup(
        footers, [uri for scan in scans for uri in scan.inputFiles()]
    )
    return [
        _with_origin(scan.select("*", *_row_position_columns(scan)), file_lookup)
        for scan in scans
    ]


def read_with_typed_columns(
    footers: DataFrame, reused: bool = False
) -> DataFrame | None:
    """Read the valid files into one DataFrame with ``ORIGIN``, or return None if there are none.

    Values are not cast: each source column gets one typed column per type it is stored in.
    If the result will be ``reused``, files with conflicting types, or many small files, are read
    once, eagerly, into a compacted copy in the shared directory.
    """
    spark = footers.sparkSession
    scans = _build_scans(footers)
    if not scans:
        return None
    column_types = {
        typed_column_name(field): field.dataType
        for scan in scans
        for field in scan.schema
    }
    null_columns = {
        name: lit(None).cast(data_type).alias(name)
        for name, data_type in column_types.items()
    }

    def align_columns(scan: DataFrame) -> DataFrame:
        scan_columns = {
            typed_column_name(f): col(quoted(f.name)).alias(typed_column_name(f))
            for f in scan.schema
        }
        return scan.select(
            *(null_columns | scan_columns).values(), *_row_position_columns(scan)
        )

    file_uris = [uri for scan in scans for uri in scan.inputFiles()]
    df = _with_origin(
        reduce(DataFrame.union, map(align_columns, scans)),
        _build_file_lookup(footers, file_uris),
    )
    if not reused or _is_cheap_to_scan(scans, len(file_uris)):
        return df
    with settings.pack_small_files(spark, len(scans)), settings.overridden(
        spark, _COPY_OPTIONS
    ):
        return stored(df, "compacted")


def typed_column_name(field: StructField) -> str:
    """Return the column name that ``read_with_typed_columns`` uses for a field's name and type."""
    signature = f"{field.name.lower()} {field.dataType.simpleString()}"
    return f"slot_{hashlib.sha256(signature.encode()).hexdigest()[:16]}"


def get_stored_schemas(footers: DataFrame) -> list[StructType]:
    """Return the schemas used to read the valid files in ``footers``."""
    distinct_schemas = [
        (schema, []) for (schema,) in footers.select("schema").distinct().collect()
    ]
    return [schema for schema, _ in _group_by_compatible_schema(distinct_schemas)]


def has_column(name: str) -> Column:
    """Check whether a footer's ``schema`` has a column whose lowercased name is ``name``."""
    fields = from_json("schema", "fields array<struct<name: string>>")["fields"]
    return exists(fields, lambda field: lower(field["name"]) == name)


def _strip_uri_scheme(name: str) -> Column:
    """Strip the URI scheme from a path column, since Spark includes it and listed paths may not."""
    return ltrim(substring_index(name, ":/", -1), lit("/")).alias(name)


def _build_scans(footers: DataFrame) -> list[DataFrame]:
    """Build one scan per group of schema-compatible files. No file is scanned twice."""
    spark = footers.sparkSession
    grouped_by_file = footers.groupBy("schema", _strip_uri_scheme("file").alias("same"))
    paths_by_schema = (
        grouped_by_file.agg(F.min("file").alias("file"))
        .groupBy("schema")
        .agg(collect_list("file"))
    )
    with settings.limit_listing_parallelism(spark):
        return [
            spark.read.schema(schema).parquet(*map(files.without_globs, paths))
            for schema, paths in _group_by_compatible_schema(paths_by_schema.collect())
        ]


def _group_by_compatible_schema(
    paths_by_schema: Iterable[tuple[str, list[str]]],
) -> list[tuple[StructType, list[str]]]:
    """Merge JSON schemas whose shared columns match, returning (schema, paths) pairs to read."""
    groups = []
    for schema_json, paths in sorted(paths_by_schema):
        schema = StructType.fromJson(json.loads(schema_json))
        fields = {
            f.name.lower(): f for f in schema if not isinstance(f.dataType, NullType)
        }
        for group_fields, group_paths in groups:
            if all(
                group_fields.get(name, field) == field for name, field in fields.items()
            ):
                break
        else:
            groups.append((group_fields := {}, group_paths := []))
        group_fields.update(fields)
        group_paths.extend(sorted(paths))
    return [
        (StructType(list(group_fields.values())), group_paths)
        for group_fields, group_paths in groups
    ]


def _is_cheap_to_scan(scans: Sequence[DataFrame], file_count: int) -> bool:
    return len(scans) == 1 and (
        file_count <= _FILE_COUNT_THRESHOLD
        or files.estimate_size_in_bytes(scans[0]) > file_count * _SMALL_FILE_BYTES
    )


def _build_file_lookup(footers: DataFrame, file_uris: list[str]) -> DataFrame:
    """Build a URI-to-metadata lookup, so URIs are decoded and matched per file, not per row."""
    spark = footers.sparkSession
    uri_mapping = {"_address": file_uris, "file": list(map(unquote, file_uris))}
    uri_mapping = pa.table(
        uri_mapping, schema=pa.schema(dict.fromkeys(uri_mapping, pa.string()))
    )
    uri_mapping = spark.createDataFrame(uri_mapping).select(
        *map(_strip_uri_scheme, uri_mapping.column_names)
    )
    file_metadata = struct(
        *footers.drop("location", "file", "schema", "fault").columns
    ).alias(ORIGIN)
    file_lookup = footers.select(_strip_uri_scheme("file"), file_metadata).join(
        uri_mapping, "file"
    )
    return materialize_lookup_table(file_lookup.drop("file"))


def _row_position_columns(scan: DataFrame) -> list[Column]:
    metadata = scan.metadataColumn("_metadata")
    return [
        metadata["file_path"].alias("_address"),
        metadata["row_index"].alias("_index"),
    ]


def _with_origin(df: DataFrame, file_lookup: DataFrame) -> DataFrame:
    joined_df = df.withColumn("_address", _strip_uri_scheme("_address")).join(
        file_lookup, "_address"
    )
    origin = col(ORIGIN).withField("row_index", col("_index"))
    return joined_df.withColumn(ORIGIN, origin).drop("_address", "_index")


def _make_flat_map_task(expand_row: Callable[[dict], list[dict]]) -> Callable:
    def flat_map(record_batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            rows = list(chain.from_iterable(map(expand_row, record_batch.to_pylist())))
            yield pa.RecordBatch.from_pylist(rows, _FOOTER_ARROW_SCHEMA)

    return flat_map


def _list_file_entries(store: ArrowStore | SparkStore, batch: dict) -> list[dict]:
    try:
        paths = store.data_files(batch["location"]) if batch["location"] else []
    except _ACCESS_ERRORS:
        return [batch | {"fault": UNAVAILABLE}]
    return [batch | {"file": path} for path in paths] or [
        batch | {"fault": MISSING_PATH}
    ]


def _inspect_footer(store: ArrowStore | SparkStore, entry: dict) -> dict:
    if entry.get("fault"):
        return entry
    try:
        tail = store.tail(entry["file"], _TYPICAL_FOOTER_BYTES)
        # A Parquet file ends with the footer, a 4-byte footer length and a 4-byte magic number.
        length = int.from_bytes(tail[-8:-4], "little") + 8
        if length > len(tail) and tail.endswith(b"PAR1"):
            tail = store.tail(entry["file"], length)
    except _ACCESS_ERRORS:
        return entry | {"fault": UNAVAILABLE}
    try:
        arrow_schema = pq.read_metadata(pa.BufferReader(tail)).schema.to_arrow_schema()
        spark_types = [
            from_arrow_type(_UNSIGNED_TO_SIGNED_TYPES.get(t, t), True)
            for t in arrow_schema.types
        ]
    except (OSError, ValueError, pa.ArrowException, PySparkException):
        return entry | {"fault": UNREADABLE}
    if len({name.lower() for name in arrow_schema.names}) < len(arrow_schema):
        return entry | {"fault": UNREADABLE}
    return entry | {
        "schema": StructType(
            list(map(StructField, arrow_schema.names, spark_types))
        ).json()
    }
