"""Read many raw Parquet deliveries in one job, tolerating missing or corrupt files.

Each file is read with its own schema, including files in subdirectories. Column names are matched
case-insensitively and lowercased. Undeclared columns are kept, in a type that fits all their values.
"""

import logging
import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    nullif,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DataType, IntegralType, LongType, StructField, StructType

from batchward.functions.text import join_matching_labels, first_matching_label
from batchward.functions.types import merge_schemas, cast_or_null
from batchward.isolation import isolate_failures, with_errors
from batchward.operators.joins import filter_by_batches
from batchward.sources import files
from batchward.sources.parquet_files import (
    MISSING_PATH,
    ORIGIN,
    UNAVAILABLE,
    UNREADABLE,
    has_column,
    read_footers,
    read_with_typed_columns,
    typed_column_name,
    get_stored_schemas,
)
from batchward.workspace import checkpoint_eagerly

OK = "ok"
BAD_SCHEMA = "bad_schema"

# The columns that the standard rules and analyzers read.
REQUIRED_ORDER_COLUMNS = ("order_id", "customer_id", "order_total", "order_date")

_ROW_IDS_PER_FILE = 1 << 36
_CONTENT_CHECK_SCHEMA = (
    "batch_id bigint, rows_read bigint, misfits array<string>, decoded bigint"
)

_logger = logging.getLogger(__name__)


class Deliveries(NamedTuple):
    """The ``rows`` of valid deliveries, tagged with ``batch_id``, and a ``report`` on all deliveries."""

    rows: DataFrame
    report: DataFrame


class _DeliveredColumns(NamedTuple):
    """The merged ``schema``, and each column's source types keyed by typed column name."""

    schema: StructType
    slots: Mapping[str, Mapping[str, DataType]]

    def conversions(self, target_field: StructField) -> list[tuple[Column, Column]]:
        """Return a (raw, cast) column pair for each source type of ``target_field``."""
        return [
            (col(name), cast_or_null(col(name), source_type, target_field.dataType))
            for name, source_type in self.slots.get(
                target_field.name.lower(), {}
            ).items()
        ]


def read_deliveries(
    manifest: DataFrame, declared_schema: StructType, required_columns: Sequence[str]
) -> Deliveries:
    """Read the ``location`` (a directory or single file) of each ``batch_id`` in ``manifest``.

    Every file is decoded once up front so that corruption cannot fail a later job. Files with
    conflicting types, or many small files, are not reopened: their rows come from a compacted
    copy. The report contains ``rows_read`` and a ``status``:

    - ``missing_path`` if there is no data file, ``unreadable`` if one is corrupt or not Parquet;
    - ``unavailable`` if a file could not be fetched, which may be transient;
    - ``bad_schema`` if a file lacks a required column (``missing_columns``) or has a value in
      one that cannot be cast to its declared type (``mistyped_columns``);
    - ``ok`` otherwise.

    Other declared columns are widened as needed. A source ``batch_id`` column is renamed to
    ``delivered_batch_id``. A missing ``row_id`` is generated from file name order and row index.
    """
    manifest = manifest.select("batch_id", "location")
    footers = read_footers(manifest)
    check_results = checkpoint_eagerly(_validate_footers(footers, required_columns))
    valid_batches = check_results.where(
        coalesce("fault", "missing_columns").isNull()
    ).select("batch_id")
    declared_schema = StructType(
        [field for field in declared_schema if field.name != "batch_id"]
    )

    content_checks = [
        files.create_empty_df(manifest.sparkSession, _CONTENT_CHECK_SCHEMA)
    ]

    def read_batches(
        batches: DataFrame, reused: bool
    ) -> tuple[DataFrame | None, _DeliveredColumns]:
        batch_footers = filter_by_batches(footers, batches)
        return _read_raw_rows(batch_footers, reused), _resolve_delivered_columns(
            batch_footers, declared_schema
        )

    def read_and_validate(
        batches: DataFrame, reused: bool = False
    ) -> tuple[DataFrame | None, _DeliveredColumns]:
        raw_df, columns = read_batches(batches, reused)
        if raw_df is not None:
            content_checks.append(
                checkpoint_eagerly(_check_contents(raw_df, columns, declared_schema))
            )
        return raw_df, columns

    try:
        read_result, errors = read_and_validate(valid_batches, reused=True), {}
    except Exception as error:
        # Skip compaction while isolating failures so a write error is not reported as corruption.
        _logger.warning("looking for damaged deliveries after %s", type(error).__name__)
        read_result, errors = None, isolate_failures(valid_batches, read_and_validate)
    check_results = check_results.join(
        reduce(DataFrame.union, content_checks), "batch_id", "left"
    )
    report = checkpoint_eagerly(
        _build_report(
            manifest.join(check_results, "batch_id"), footers, errors, required_columns
        )
    )
    accepted_batches = report.where(col("status") == OK)
    raw_df, columns = read_result or read_batches(accepted_batches, reused=True)
    if read_result and not report.where(isnotnull("mistyped_columns")).isEmpty():
        raw_df = filter_by_batches(raw_df, accepted_batches)
        columns = _resolve_delivered_columns(
            filter_by_batches(footers, accepted_batches), declared_schema
        )
    return Deliveries(
        _conform_to_schema(raw_df, columns, declared_schema, accepted_batches),
        report.drop("misfits"),
    )


def build_scan_report(deliveries: Deliveries, date_column: str) -> DataFrame:
    """Return the report with each delivery's maximum ``date_column`` added as ``newest``."""
    latest_dates = deliveries.rows.groupBy("batch_id").agg(
        F.max(date_column).alias("newest")
    )
    return deliveries.report.join(latest_dates, "batch_id", "left")


def rejection_reason() -> Column:
    """Return the rejection reason for a report row, or null if the delivery was accepted."""
    detail = coalesce("missing_columns", "mistyped_columns", "error")
    return when(col("status") != OK, concat_ws(": ", "status", detail))


def _validate_footers(footers: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    missing_flags = {name: bool_or(~has_column(name)) for name in required_columns}
    fault_flags = {
        f: bool_or(col("fault") == f) for f in (MISSING_PATH, UNREADABLE, UNAVAILABLE)
    }
    return footers.groupBy("batch_id").agg(
        first_matching_label(fault_flags).alias("fault"),
        nullif(join_matching_labels(missing_flags), lit("")).alias("missing_columns"),
    )


def _read_raw_rows(footers: DataFrame, reused: bool) -> DataFrame | None:
    """Read valid files without casting, adding ``batch_id`` and a fallback row ID (``number``)."""
    batch_window = Window.partitionBy("batch_id")
    has_row_ids = bool_and(has_column("row_id")).over(batch_window)
    file_index = row_number().over(batch_window.orderBy("file")) - 1
    first_row_id = when(~has_row_ids, file_index * _ROW_IDS_PER_FILE)
    raw_df = read_with_typed_columns(
        footers.withColumn("first_row_id", first_row_id), reused
    )
    if raw_df is None:
        return None
    origin = col(ORIGIN)
    id_columns = {
        "batch_id": origin["batch_id"],
        "number": origin["first_row_id"] + origin["row_index"],
    }
    return raw_df.withColumns(id_columns).drop(ORIGIN)


def _resolve_delivered_columns(
    footers: DataFrame, declared_schema: StructType
) -> _DeliveredColumns:
    """Merge ``declared_schema`` with the schemas of valid files, lowercasing their column names."""
    schemas, source_types = [declared_schema], {}
    for file_schema in get_stored_schemas(footers):
        fields = {field.name.lower(): field for field in file_schema}
        batch_id_alias = "delivered_batch_id"
        while batch_id_alias in fields:
            batch_id_alias = f"delivered_{batch_id_alias}"
        fields = {
            batch_id_alias if name == "batch_id" else name: field
            for name, field in fields.items()
        }
        schemas.append(
            StructType([StructField(name, f.dataType) for name, f in fields.items()])
        )
        for name, field in fields.items():
            source_types.setdefault(name, {})[typed_column_name(field)] = field.dataType
    return _DeliveredColumns(merge_schemas(schemas), source_types)


def _widen_schema(
    declared_schema: StructType, delivered_schema: StructType
) -> StructType:
    """Widen declared integer columns to ``bigint`` where any file stores them in a wider type."""

    def needs_widening(field: StructField) -> bool:
        data_type = field.dataType
        return (
            isinstance(data_type, IntegralType)
            and delivered_schema[field.name].dataType != data_type
        )

    return StructType(
        [
            StructField(f.name, LongType()) if needs_widening(f) else f
            for f in declared_schema
        ]
    )


def _check_contents(
    raw_df: DataFrame, columns: _DeliveredColumns, declared_schema: StructType
) -> DataFrame:
    """Decode every column, count rows per batch, and list the columns that fail to cast."""

    def flag_cast_failure(field: StructField) -> Column:
        cast_failures = [
            raw.isNotNull() & converted.isNull()
            for raw, converted in columns.conversions(field)
        ]
        return when(
            bool_or(reduce(operator.or_, cast_failures, lit(False))), field.name
        )

    return raw_df.groupBy("batch_id").agg(
        count("*").alias("rows_read"),
        array_compact(
            array(
                *map(flag_cast_failure, _widen_schema(declared_schema, columns.schema))
            )
        ).alias("misfits"),
        F.max(xxhash64(*map(isnull, raw_df.columns))).alias("decoded"),
    )


def _build_report(
    check_results: DataFrame,
    footers: DataFrame,
    errors: Mapping[int, str],
    required_columns: Sequence[str],
) -> DataFrame:
    check_results = with_errors(check_results, errors)
    failed_batches = check_results.where(isnotnull("error"))
    fetch_errors = (
        isolate_failures(
            failed_batches, lambda b: _fetch_file_bytes(filter_by_batches(footers, b))
        )
        if errors
        else {}
    )
    mistyped_columns = join_matching_labels(
        {name: array_contains("misfits", name) for name in required_columns}
    )
    status_conditions = {
        UNAVAILABLE: isnotnull("fetch_error"),
        UNREADABLE: isnotnull("error"),
        BAD_SCHEMA: coalesce("missing_columns", "mistyped_columns").isNotNull(),
    }
    status = coalesce("fault", first_matching_label(status_conditions, OK))
    return (
        with_errors(check_results, fetch_errors, "fetch_error")
        .withColumn("mistyped_columns", nullif(mistyped_columns, lit("")))
        .select(
            "batch_id",
            "location",
            status.alias("status"),
            "missing_columns",
            "mistyped_columns",
            "error",
            zeroifnull(when(status == OK, col("rows_read"))).alias("rows_read"),
            "misfits",
        )
    )


def _fetch_file_bytes(footers: DataFrame) -> None:
    """Read the files without decoding them, to distinguish fetch failures from corruption."""
    paths = [files.without_globs(file) for (file,) in footers.select("file").collect()]
    try:
        footers.sparkSession.read.text(paths).count()
    except Exception as error:
        if "ChecksumException" not in str(error):
            raise


def _conform_to_schema(
    raw_df: DataFrame | None,
    columns: _DeliveredColumns,
    declared_schema: StructType,
    accepted_batches: DataFrame,
) -> DataFrame:
    # The collect is bounded by the number of declared columns.
    mistyped_columns = {
        name
        for (name,) in accepted_batches.select(explode("misfits")).distinct().collect()
    }
    castable_fields = {
        f.name: f
        for f in _widen_schema(declared_schema, columns.schema)
        if f.name not in mistyped_columns
    }
    output_fields = [castable_fields.get(f.name, f) for f in columns.schema]
    if raw_df is None:
        schema = StructType([StructField("batch_id", LongType()), *output_fields])
        return files.create_empty_df(accepted_batches.sparkSession, schema)

    def coalesce_typed_columns(field: StructField) -> Column:
        generated_id = col("number") if field.name == "row_id" else lit(None)
        # Each row comes from one file, so at most one of a field's typed columns is non-null.
        cast_values = [converted for _, converted in columns.conversions(field)]
        return coalesce(generated_id.cast(field.dataType), *cast_values).alias(
            field.name
        )

    return raw_df.select("batch_id", *map(coalesce_typed_columns, output_fields))
