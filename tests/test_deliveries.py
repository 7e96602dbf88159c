"""Tests for reading delivered files with mismatched schemas, missing or unusual paths, or corrupt data."""

from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DataType, StructType

from batchward import settings
from batchward.functions.types import cast_or_null, get_wider_type
from batchward.plans.intake import publish_deliveries
from batchward.plans.orders_run import OrdersRun, make_stored_reply_diagnoser
from batchward.plans.outputs import Outputs
from batchward.plans.quality import QualityJob
from batchward.sources.deliveries import (
    REQUIRED_ORDER_COLUMNS,
    read_deliveries,
    build_scan_report,
)
from batchward.sources.tables import BATCH_DIAGNOSES, LANDED_ORDERS, ORDER_BATCHES
from tests.awkward_tables import make_response
from tests.support import (
    NOON,
    batch,
    column,
    make_table_df,
    group_rows,
    make_orders,
    collect_records,
    make_df,
)

VALID_ORDERS = pa.Table.from_pylist(make_orders(5, order_id=[1, 2, 3])).drop_columns(
    "batch_id"
)
MINIMAL_ORDERS = VALID_ORDERS.select(REQUIRED_ORDER_COLUMNS)


def with_columns(table: pa.Table, columns: dict) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns, strict=True)) | columns)


def make_corrupt_parquet(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink)
    return b"PAR1" + b"\xff" * 100 + sink.getvalue().to_pybytes()[104:]


def write_delivery_files(root: Path, contents: dict) -> None:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        if isinstance(content, bytes):
            (root / name).write_bytes(content)
        else:
            pq.write_table(content, root / name)


def make_batches_with_locations(spark, locations: dict[int, object]):
    location_rows = [
        (batch_id, str(location)) for batch_id, location in locations.items()
    ]
    batches_df = make_table_df(spark, ORDER_BATCHES, map(batch, locations))
    return batches_df.join(
        make_df(spark, "batch_id bigint, location string", location_rows), "batch_id"
    )


ALTERNATE_TYPE_COLUMNS = {
    "order_id": pa.array([1, 2, 3], pa.int32()),
    "order_total": pa.array([Decimal("1.50")] * 3),
    "order_date": pa.array([NOON.replace(tzinfo=UTC)] * 3),
    "item_count": pa.array([2**40, None, 1]),
    "Currency": ["EUR"] * 3,
}
STRING_TYPED_COLUMNS = {
    "order_id": ["4", "5.0", None],
    "order_total": ["2.5", "-1e3", None],
    "order_date": [
        "2025-06-10 12:00:00",
        "2025-06-10T14:00:00+02:00",
        "2025-06-10T12:00:00Z",
    ],
    "item_count": [1.0, 2.0, 3.0],
}

# The byte values are synthetic test data that simulate corrupt files.
FILES = {
    "plain/a.parquet": VALID_ORDERS,
    "plain/_SUCCESS": b"",
    "dépôt 100% [a+b]/a.parquet": VALID_ORDERS,
    "unnumbered/b.parquet": MINIMAL_ORDERS[2:],
    "unnumbered/a.parquet": MINIMAL_ORDERS[:2],
    "mixed/a.parquet": with_columns(MINIMAL_ORDERS, ALTERNATE_TYPE_COLUMNS),
    "mixed/day=1/late/b.parquet": with_columns(
        MINIMAL_ORDERS, STRING_TYPED_COLUMNS
    ).rename_columns({"order_id": "ORDER_ID"}),
    "single.parquet": VALID_ORDERS,
    "one file lacks/a.parquet": VALID_ORDERS,
    "one file lacks/b.parquet": VALID_ORDERS.drop_columns(["order_date", "order_id"]),
    "mistyped/a.parquet": with_columns(
        MINIMAL_ORDERS, {"order_id": [1, 2, 2.5], "order_total": ["1", "ten", ""]}
    ),
    "damaged/a.parquet": VALID_ORDERS,
    "damaged/b.parquet": b"PAR1 cut off",
    "no bytes/a.parquet": b"",
    "sound footer.parquet": make_corrupt_parquet(VALID_ORDERS),
    "only markers/_SUCCESS": b"",
}

# Location -> (status, missing columns, mistyped columns, rows read).
EXPECTED = {
    "plain/": ("ok", None, None, 3),
    "dépôt 100% [a+b]": ("ok", None, None, 3),
    "unnumbered": ("ok", None, None, 3),
    "mixed": ("ok", None, None, 6),
    "single.parquet": ("ok", None, None, 3),
    "one file lacks": ("bad_schema", "order_id,order_date", None, 0),
    "mistyped": ("bad_schema", None, "order_id,order_total", 0),
    "damaged": ("unreadable", None, None, 0),
    "no bytes": ("unreadable", None, None, 0),
    "sound footer.parquet": ("unreadable", None, None, 0),
    "only markers": ("missing_path", None, None, 0),
    "absent": ("missing_path", None, None, 0),
    "./plain": ("ok", None, None, 3),
    "plain/a.parquet": ("ok", None, None, 3),
}


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("deliveries")
    write_delivery_files(root, FILES)
    batches_df = make_batches_with_locations(
        spark, dict(enumerate(f"{root}/{name}" for name in EXPECTED))
    )
    return read_deliveries(
        batches_df, StructType.fromDDL(LANDED_ORDERS.schema), REQUIRED_ORDER_COLUMNS
    )


def test_invalid_delivery_is_reported_without_blocking_others(deliveries):
    report_df = build_scan_report(deliveries, "order_date").orderBy("batch_id")
    actual = report_df.select(
        "status", "missing_columns", "mistyped_columns", "rows_read"
    ).collect()
    assert dict(zip(EXPECTED, map(tuple, actual), strict=True)) == EXPECTED


def test_row_ids_are_preserved_or_generated_in_file_order(deliveries):
    rows_by_batch = group_rows(collect_records(deliveries.rows), "batch_id")
    assert column(rows_by_batch[0], "row_id") == [5000, 5001, 5002]
    assert column(rows_by_batch[2], "order_id") == [1, 2, 3]
    assert len(set(column(rows_by_batch[2], "row_id"))) == 3


def test_values_are_preserved_across_source_types(spark, deliveries):
    with settings.overridden(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        mixed_rows = collect_records(deliveries.rows.where("batch_id = 3"))
    assert column(mixed_rows, "order_id") == [1, 2, 3, 4, 5, None]
    assert column(mixed_rows, "order_total") == [1.5, 1.5, 1.5, 2.5, -1000.0, None]
    assert column(mixed_rows, "order_date") == [NOON] * 6
    assert column(mixed_rows, "item_count") == [2**40, None, 1, 1, 2, 3]
    assert column(mixed_rows, "currency") == ["EUR"] * 3 + [None] * 3
    assert "day" not in mixed_rows[0]


@pytest.mark.parametrize(
    "types",
    [
        "smallint bigint bigint",
        "int float double",
        "bigint double string",
        "bigint decimal(10,2) decimal(21,2)",
        "decimal(38,0) decimal(10,2) string",
        "date timestamp timestamp_ntz",
        "boolean int string",
    ],
)
def test_wider_type_can_represent_both_input_types(spark, types):
    left_type, right_type, expected = map(DataType.fromDDL, types.split())
    assert (
        get_wider_type(left_type, right_type)
        == get_wider_type(right_type, left_type)
        == expected
    )


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "string",
            {
                "007": 7,
                "-0": 0,
                " +5 ": 5,
                "5.0": 5,
                "1e3": 1000,
                "2.5": None,
                "": None,
            },
        ),
        ("string", {str(2**63 - 1): 2**63 - 1, str(2**63): None, "9" * 18: 10**18 - 1}),
        ("decimal(20,0)", {Decimal(-(2**63)): -(2**63), Decimal(2**63): None}),
        ("decimal(10,2)", {Decimal("3.00"): 3, Decimal("3.50"): None}),
    ],
)
def test_integer_cast_accepts_only_whole_numbers_in_range(spark, source, expected):
    df = make_df(spark, f"value {source}", [(value,) for value in expected])
    cast_col = cast_or_null(
        df["value"], DataType.fromDDL(source), DataType.fromDDL("bigint")
    )
    assert dict(df.select("value", cast_col).collect()) == expected


def test_batch_on_unavailable_storage_is_retried_on_next_run(spark, tmp_path):
    write_delivery_files(tmp_path, {"raw/a.parquet": VALID_ORDERS})
    empty_diagnoser = make_stored_reply_diagnoser(
        make_table_df(spark, BATCH_DIAGNOSES, [])
    )
    job = QualityJob(Outputs(spark, tmp_path / "output"))
    batches_df = make_batches_with_locations(
        spark, {1: tmp_path / "raw", 2: "viewfs://late-mount/raw"}
    )

    def run_and_get_outcomes() -> list[str]:
        pipeline = OrdersRun.on_deliveries(batches_df, empty_diagnoser, job)
        pipeline.run()
        return column(pipeline.report(), "outcome", "batch_id")

    assert run_and_get_outcomes() == ["SUCCESS"]
    assert column(job.outputs.receipts.read(), "status", "batch_id") == [
        "ok",
        "unavailable",
    ]
    # This mount is only visible through Spark's Hadoop file system.
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(
        "fs.viewfs.mounttable.late-mount.link./raw", (tmp_path / "raw").as_uri()
    )
    assert run_and_get_outcomes() == ["SUCCESS", "SUCCESS"]


def test_extra_columns_propagate_to_output_tables(spark, tmp_path):
    orders = with_columns(
        VALID_ORDERS, {"exporter.version": [4, 4, 4], "order_total": [None, 2.0, 3.0]}
    )
    write_delivery_files(
        tmp_path,
        {
            "1": orders,
            "2": orders[:2],
            "3": with_columns(orders, {"order_id": [7, 7, 7]}),
        },
    )
    response = {"response_id": 1, "batch_id": 2, "received_at": NOON}
    response["diagnosis"] = make_response(type="fill_nulls", column="order_total")
    OrdersRun.on_deliveries(
        make_batches_with_locations(spark, {n: tmp_path / str(n) for n in (1, 2, 3)}),
        make_stored_reply_diagnoser(make_table_df(spark, BATCH_DIAGNOSES, [response])),
        QualityJob(Outputs(spark, tmp_path / "output")),
    ).run()
    for table, row_count in {"curated": 5, "remediated": 2, "quarantine": 3}.items():
        assert (
            column(pq.read_table(tmp_path / "output" / table), "exporter.version")
            == [4] * row_count
        )


def test_later_delivery_can_widen_curated_column_types(spark, tmp_path):
    first_columns = {
        "store": pa.array([7] * 3, pa.int16()),
        "since": [date(2025, 1, 1)] * 3,
    }
    second_columns = {
        "store": ["north"] * 3,
        "since": [NOON] * 3,
        "gift": [True] * 3,
        "row_id": [1, 2, 3],
    }
    write_delivery_files(
        tmp_path,
        {
            "1": with_columns(VALID_ORDERS, first_columns),
            "2": with_columns(VALID_ORDERS, second_columns),
        },
    )
    job = QualityJob(Outputs(spark, tmp_path / "output"))
    for batch_id in (1, 2):
        publish_deliveries(
            make_batches_with_locations(spark, {batch_id: tmp_path / str(batch_id)}),
            job,
        )
    curated_rows = collect_records(
        spark.read.parquet(job.outputs.curated.path, mergeSchema=True)
    )
    assert column(curated_rows, "store") == ["north"] * 3 + ["7"] * 3
    assert column(curated_rows, "since") == [NOON] * 3 + [datetime(2025, 1, 1)] * 3
    assert column(curated_rows, "gift") == [True] * 3 + [None] * 3


def read_orders(spark, locations: dict[int, object]):
    schema = StructType.fromDDL(LANDED_ORDERS.schema)
    return read_deliveries(
        make_batches_with_locations(spark, locations), schema, REQUIRED_ORDER_COLUMNS
    )


def test_files_with_mismatched_types_are_not_reread(spark, tmp_path, either_plan):
    codes = [pa.array([7] * 3, pa.int16()), [1.5] * 3, ["north"] * 3, [[1, None]] * 3]
    write_delivery_files(
        tmp_path,
        {
            f"1/{n}": with_columns(MINIMAL_ORDERS, {"code": code})
            for n, code in enumerate(codes)
        },
    )
    orders_df = read_orders(spark, {1: tmp_path / "1"}).rows
    assert not [file for file in orders_df.inputFiles() if str(tmp_path) in file]
    assert (
        column(orders_df, "code")
        == ["7"] * 3 + ["1.5"] * 3 + ["north"] * 3 + ["[1,null]"] * 3
    )


def test_small_files_are_compacted_only_above_file_count_threshold(spark, tmp_path):
    write_delivery_files(
        tmp_path,
        {f"many/{n}": MINIMAL_ORDERS for n in range(1001)}
        | {"few/a": MINIMAL_ORDERS, "few/b": MINIMAL_ORDERS},
    )
    many_files_df, few_files_df = (
        read_orders(spark, {1: tmp_path / name}).rows for name in ("many", "few")
    )
    assert many_files_df.count() == 3003 and len(many_files_df.inputFiles()) < 1001
    assert sorted(Path(file).name for file in few_files_df.inputFiles()) == ["a", "b"]


def test_rejected_delivery_does_not_affect_rows_or_schema(spark, tmp_path):
    rejected_columns = {
        "order_id": ["1", "two", "3"],
        "code": ["x"] * 3,
        "gift": [True] * 3,
    }
    write_delivery_files(
        tmp_path,
        {
            "1": with_columns(VALID_ORDERS, {"code": [7, 8, 9]}),
            "2": with_columns(VALID_ORDERS, rejected_columns),
        },
    )
    orders_df = read_orders(spark, {n: tmp_path / str(n) for n in (1, 2)}).rows
    assert column(orders_df, "code") == [7, 8, 9] and "gift" not in orders_df.columns


def test_staging_write_error_propagates_instead_of_rejecting_delivery(
    spark, tmp_path, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("no space left")

    write_delivery_files(
        tmp_path,
        {"a": MINIMAL_ORDERS, "b": with_columns(MINIMAL_ORDERS, STRING_TYPED_COLUMNS)},
    )
    monkeypatch.setattr("batchward.sources.parquet_files.stored", raise_disk_full)
    with pytest.raises(OSError, match="no space left"):
        read_orders(spark, {1: tmp_path})
