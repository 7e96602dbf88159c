"""Remediation job: apply repair requests and report the results."""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import NumericType

from batchward.functions.types import conform_to_schema
from batchward.isolation import isolate_failures, with_errors
from batchward.operators import repair_requests
from batchward.operators.joins import join_on_batch_id, filter_by_batches
from batchward.operators.metrics import Metric, measure, row_count
from batchward.operators.repairs import TypeCast
from batchward.plans.outputs import Outputs
from batchward.sources import files
from batchward.workspace import checkpoint_eagerly

_CAST_REPORT_SCHEMA = (
    "batch_id bigint, stored_type string, rows_after bigint, values_cast bigint, cast_sum double,"
    " values_failed bigint"
)


class RemediationResult(NamedTuple):
    """The repaired ``rows`` as stored, and one row of ``results`` per request."""

    rows: DataFrame
    results: DataFrame


class _CastResult(NamedTuple):
    column: str
    requests: DataFrame
    written: DataFrame


def validate_requests(
    requests: DataFrame, rows: DataFrame, batches: DataFrame
) -> DataFrame:
    """Validate ``requests`` against the schema of ``rows`` and the paths in ``batches``."""
    with_paths = requests.join(
        batches.select("batch_id", "input_path"), "batch_id", "left"
    )
    return repair_requests.validate(with_paths, rows.schema)


def remediate(
    rows: DataFrame, validated: DataFrame, outputs: Outputs, exact: bool = False
) -> RemediationResult:
    """Apply one ``validated`` request per batch; rejected requests only produce a result row.

    Requests whose write fails also only produce a result row, with status ``broken``.
    Only the requested batches are read. Medians and quartiles are approximate unless ``exact`` is
    set. Cast columns are stored with their new type but returned with their type in ``rows``.
    """
    validated = checkpoint_eagerly(validated)
    accepted = validated.where(col("status") == repair_requests.OK)
    required_repairs = repair_requests.Demand.of(accepted)
    non_cast_requests = accepted.where(col("fix.fix_type") != repair_requests.TYPE_CAST)
    source = filter_by_batches(rows, non_cast_requests)
    repaired = repair_requests.apply_requests(
        source, non_cast_requests, exact, required_repairs
    )

    def write_batches(subset: DataFrame) -> None:
        batch_rows = (
            repaired
            if subset is non_cast_requests
            else filter_by_batches(repaired, subset)
        )
        outputs.remediated.write(batch_rows, subset, source)

    outputs.remediated.require_usable()
    errors = isolate_failures(non_cast_requests, write_batches)
    if errors:
        outputs.remediated.empty(non_cast_requests.where(col("batch_id").isin(*errors)))
    outputs.discard_repairs(non_cast_requests, apart_from=outputs.remediated)
    written = outputs.remediated.read(repaired.schema, non_cast_requests)
    for cast_result in _write_casts(rows, accepted, required_repairs, outputs):
        written = written.union(conform_to_schema(cast_result.written, written.schema))
    if "row_count" not in validated.columns:
        validated = measure(
            filter_by_batches(rows, validated), validated, [row_count()]
        )
    results = repair_requests.repair_results(validated, written)
    if errors:
        has_error = col("batch_id").isin(*errors)
        error_results = repair_requests.build_error_results(
            with_errors(validated.where(has_error), errors)
        )
        results = results.where(~has_error).union(error_results)
    return RemediationResult(written, results)


def cast_batches(rows: DataFrame, validated: DataFrame, outputs: Outputs) -> DataFrame:
    """Apply one ``validated`` cast per batch and return metrics computed from the written rows."""

    def build_report(cast_result: _CastResult) -> DataFrame:
        data_type = cast_result.written.schema[cast_result.column].dataType
        numeric_value = (
            col(cast_result.column) if isinstance(data_type, NumericType) else lit(None)
        )
        metrics = [
            row_count("rows_after"),
            Metric("values_cast", count(cast_result.column), if_empty=0),
            Metric("cast_sum", F.sum(numeric_value).cast("double")),
            Metric("values_failed", count_if("value_changed"), if_empty=0),
        ]
        stored_types = cast_result.requests.select(
            "batch_id", lit(data_type.simpleString()).alias("stored_type")
        )
        return measure(cast_result.written, stored_types, metrics)

    validated = checkpoint_eagerly(validated)
    accepted = validated.where(col("status") == repair_requests.OK)
    reports = map(
        build_report,
        _write_casts(rows, accepted, repair_requests.Demand.of(accepted), outputs),
    )
    reports = reduce(
        DataFrame.unionByName,
        reports,
        files.create_empty_df(outputs.spark, _CAST_REPORT_SCHEMA),
    )
    return validated.join(reports, "batch_id", "left").select(
        "batch_id",
        "request_id",
        "status",
        *reports.columns[1:],
        col("target_path").alias("fixed_data_path"),
    )


def _write_casts(
    rows: DataFrame,
    accepted: DataFrame,
    required_repairs: repair_requests.Demand,
    outputs: Outputs,
) -> Iterator[_CastResult]:
    """Write once per (column, target type) pair; ``value_changed`` flags failed casts."""
    for column, target_type in sorted(required_repairs.casts):
        cast_requests = accepted.where(
            (col("fix.column_name") == column) & (col("variant") == target_type)
        )
        source = filter_by_batches(rows, cast_requests)
        request_metadata = cast_requests.select(
            "batch_id", "request_id", col("fix.fix_type").alias("repair")
        )
        cast_rows = TypeCast({column: target_type}).apply(
            join_on_batch_id(source, request_metadata), annotate=True
        )
        cast_rows = cast_rows.withColumnRenamed(f"{column}_failed", "value_changed")
        yield _CastResult(
            column,
            cast_requests,
            outputs.store_repaired(
                cast_rows, cast_requests, source, {column: target_type}
            ),
        )
