"""Helpers shared by the tests: DuckDB views, row comparison, and small tables."""

import math
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from batchward import settings
from batchward.sources.tables import ORDER_BATCHES, Table

NAN = math.nan
INF = math.inf
NOON = datetime(2025, 6, 10, 12)

# Thresholds low enough that a few rows trigger the query plans meant for very large inputs.
LARGE_INPUT_LIMITS = {
    settings.MAX_BROADCAST_BYTES: 0,
    settings.MAX_FILTER_IDS: 0,
    settings.HOT_GROUP_ROWS: 5,
    settings.MAX_VALUES_IN_MEMORY: 5,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def hours_after_noon(hours: float) -> datetime:
    """Return ``NOON`` plus the given number of hours."""
    return NOON + timedelta(hours=hours)


def make_arrow_table(table: Table, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``; fields missing from ``records`` are null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(table.schema))
    )


def make_table_df(
    spark: SparkSession, table: Table, records: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame from ``records`` with the schema of ``table``."""
    return spark.createDataFrame(
        make_arrow_table(table, records), StructType.fromDDL(table.schema)
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``rows``, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_orders(batch_id: int, **columns: list) -> list[dict]:
    """Build a batch of orders with valid defaults, overridden by the values in ``columns``."""
    return [
        {
            "row_id": batch_id * 1000 + i,
            "batch_id": batch_id,
            "order_id": i,
            "customer_id": i,
            "order_total": 10.0,
            "order_date": NOON,
            **dict(zip(columns, values, strict=True)),
        }
        for i, values in enumerate(zip(*columns.values(), strict=True))
    ]


def batch(batch_id: int, **columns) -> dict:
    """Build the record of a batch that arrived ``batch_id`` hours after ``NOON``."""
    defaults = (
        batch_id,
        "web",
        hours_after_noon(batch_id),
        "s3://lake.example/raw/orders",
        "s3://lake.example",
    )
    return dict(zip(ORDER_BATCHES.columns, defaults, strict=True)) | columns


def stored(table: Table, data_dir: str) -> list[dict]:
    """Read the rows of ``table`` without Spark."""
    return pq.read_table(table.path(data_dir)).to_pylist()


def group_rows(rows: Iterable[dict], *keys: str) -> dict:
    """Group ``rows`` by the value of one key, or by a tuple of values for multiple keys."""
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return groups


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def column(result, name: str, order_by: str = "row_id") -> list:
    """Collect a column sorted by ``order_by``; NaN becomes a string so that lists compare equal."""
    values = [
        row[name] for row in sorted(collect_records(result), key=itemgetter(order_by))
    ]
    return [
        "NaN" if isinstance(value, float) and math.isnan(value) else value
        for value in values
    ]


def list_files(directory: Path) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}


def write_table(data_dir: Path, table: Table, records: Iterable[dict]) -> None:
    """Write ``records`` as the Parquet file for ``table`` in ``data_dir``."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, records), table.path(str(data_dir)))


def write_landing_file(
    landing_dir: Path, table: Table, records: Iterable[dict]
) -> None:
    """Write ``records`` to a new file in the streaming source directory of ``table``."""
    table_dir = Path(table.path(str(landing_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, records),
        table_dir / f"{len(list_files(table_dir))}.parquet",
    )


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_records(result) -> list[dict]:
    """Collect the rows of a Spark, Arrow or DuckDB result as dicts."""
    if isinstance(result, list):
        return result
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return result.to_pylist()
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]


def assert_same_rows(actual, expected) -> None:
    """Assert that both results have the same rows, ignoring order and floating-point error."""
    actual, expected = (
        sorted(collect_records(rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected, strict=False):
        rows_match = row.keys() == expected_row.keys() and all(
            _values_match(row[k], expected_row[k]) for k in expected_row
        )
        assert rows_match, f"\n     got {row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_values = [
        repr(value) for value in values if not isinstance(value, float | None)
    ]
    return exact_values, [
        f"{value:.6e}" for value in values if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected and type(actual) is type(expected)
