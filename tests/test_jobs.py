"""Tests for the persisted output of batch jobs after crashes and reruns."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from batchward.plans.orders_run import OrdersRun, make_stored_reply_diagnoser
from batchward.plans.outputs import Outputs
from batchward.plans.quality import QualityJob
from batchward.queries import (
    history,
    history_sql,
    quality,
    quality_sql,
    repairs,
    runs,
    runs_sql,
)
from batchward.sinks.batch_table import BatchTable
from batchward.sinks.keyed_table import KeyedTable
from batchward.sinks.record_log import AppendOnlyLog
from batchward.sources.tables import (
    BATCH_DIAGNOSES,
    LANDED_ORDERS,
    ORDER_BATCHES,
    MissingColumnsError,
)
from tests.awkward_tables import make_response
from tests.support import (
    NOON,
    make_arrow_table,
    assert_same_rows,
    batch,
    column,
    connect_duckdb,
    list_files,
    make_table_df,
    make_orders,
    collect_records,
    write_table,
)


class SimulatedCrash(BaseException):
    """Simulated process crash. Extends BaseException to bypass the job's error handling."""


@pytest.fixture(scope="module")
def battered_output(spark, awkward_dir, tmp_path_factory) -> Path:
    """Return the output directory of a pipeline that crashed right after its first write to each table."""
    output_dir = tmp_path_factory.mktemp("battered")
    crashed_paths = set()

    def inject_crash(original_write):
        def write_then_crash(table, *args, **kwargs):
            result = original_write(table, *args, **kwargs)
            if table.path in crashed_paths:
                return result
            crashed_paths.add(table.path)
            raise SimulatedCrash

        return write_then_crash

    write_methods = {
        "write": BatchTable,
        "put": BatchTable,
        "append": AppendOnlyLog,
        "upsert": KeyedTable,
    }
    with pytest.MonkeyPatch.context() as patch:
        for name, sink_class in write_methods.items():
            patch.setattr(sink_class, name, inject_crash(getattr(sink_class, name)))
        while str(output_dir / "incidents") not in crashed_paths:
            with pytest.raises(SimulatedCrash):
                quality.orders_run_end_to_end(spark, awkward_dir, str(output_dir))
    assert len(crashed_paths) == 11
    return output_dir


def test_crash_recovery_writes_exactly_once_and_further_restarts_are_noops(
    spark, awkward_dir, battered_output
):
    files_before = list_files(battered_output)
    inventory_df = quality.orders_run_restart(spark, awkward_dir, str(battered_output))
    assert_same_rows(
        inventory_df, connect_duckdb(awkward_dir).sql(quality_sql.ORDERS_RUN_RESTART)
    )
    assert list_files(battered_output) == files_before


def test_failures_are_isolated_per_batch(spark, tmp_path, monkeypatch):
    # Batch 1 fails on read, batch 2 on publish, and batch 3 on writing its repaired rows.
    # Batch 6 would be flagged as an anomaly if the row-count history included batches 1 and 2.
    batch_sizes = {0: 10, 1: 90, 2: 90, 3: 2, 4: 2, 6: 3}
    orders = [
        row
        for n, size in batch_sizes.items()
        for row in make_orders(n, order_total=[None] * size)
    ]
    orders = make_table_df(
        spark, LANDED_ORDERS, orders + make_orders(5, order_total=[-1.0])
    ).checkpoint()
    read_error_expr = when(col("batch_id") == 1, raise_error("unreadable"))
    orders = orders.withColumn(
        "order_total", read_error_expr.otherwise(col("order_total"))
    )
    base_response = {
        "received_at": NOON,
        "diagnosis": make_response(type="fill_nulls", column="order_total"),
    }
    responses = [base_response | {"response_id": n, "batch_id": n} for n in (3, 4)]
    outputs = Outputs(spark, tmp_path)
    original_write = BatchTable.write

    def write_then_fail(table, content, handled, source=None):
        original_write(table, content, handled, source)
        failing_batch_id = {outputs.curated.path: 2, outputs.remediated.path: 3}.get(
            table.path
        )
        if failing_batch_id in column(handled, "batch_id", "batch_id"):
            raise OSError("disk trouble")

    monkeypatch.setattr(BatchTable, "write", write_then_fail)
    batches_df = make_table_df(spark, ORDER_BATCHES, map(batch, range(7)))
    diagnoser = make_stored_reply_diagnoser(
        make_table_df(spark, BATCH_DIAGNOSES, responses)
    )
    pipeline = OrdersRun(orders, batches_df, diagnoser, QualityJob(outputs))
    pipeline.run(stop_after="repair")
    monkeypatch.undo()
    pipeline.run()

    expected = {
        "route": [
            "publish",
            "alert",
            "alert",
            "repair",
            "repair",
            "quarantine",
            "publish",
        ],
        "outcome": ["SUCCESS", *["FAILED"] * 3, "SUCCESS", "QUARANTINED", "SUCCESS"],
        "curated_rows": [10, 0, 0, 2, 2, 0, 3],
        "remediated_rows": [0, 0, 0, 0, 2, 0, 0],
        "quarantined_rows": [0, 0, 0, 0, 0, 1, 0],
        "alerts": [0, 1, 1, 1, 0, 1, 0],
        "incidents": [1] * 7,
    }
    inventory = collect_records(pipeline.inventory())
    assert {name: column(inventory, name, "batch_id") for name in expected} == expected
    alerts = pq.read_table(tmp_path / "alerts")
    assert column(alerts, "alert_kind", "batch_id")[:3] == ["job_failure"] * 2 + [
        "repair_failure"
    ]
    assert column(alerts, "error", "batch_id")[1:] == ["OSError: disk trouble"] * 2 + [
        None
    ]


def test_quarantine_writes_labelled_rows_and_json_manifest(battered_output):
    def read_json(table: str) -> dict:
        (file,) = (battered_output / table / "batch_id=7").glob("*.json")
        return json.loads(file.read_text())

    summary = read_json("quality_results")
    reason = "Negative values in non-negative field"
    assert read_json("quarantine_manifests") == {
        "original_path": "s3://lake.example/raw/a/orders.parquet",
        "quarantine_path": "s3://lake.example/quarantine/20250614_020000/orders.parquet",
        "quarantine_timestamp": "20250614_020000",
        "reason": reason,
        "severity": "medium",
        "quality_results": summary,
        "stored_path": str(battered_output / "quarantine" / "batch_id=7"),
    }
    quarantined_rows = pq.read_table(
        battered_output / "quarantine" / "batch_id=7"
    ).to_pylist()
    labels = [
        (row["quarantine_reason"], row["failed_rules"]) for row in quarantined_rows
    ]
    assert labels == [(reason, summary["failed_rules"])] * 30


def test_rerun_unpublishes_only_the_newly_failing_batch(spark, tmp_path):
    deliveries = {"first": {1: [1, 2], 2: [3]}, "resent": {2: [3, 3]}}
    for name, ids_by_batch in deliveries.items():
        rows = [
            row
            for batch_id in ids_by_batch
            for row in make_orders(batch_id, order_id=ids_by_batch[batch_id])
        ]
        write_table(tmp_path / name, LANDED_ORDERS, rows)
        write_table(tmp_path / name, ORDER_BATCHES, map(batch, ids_by_batch))
        quality.orders_quality_job(
            spark, str(tmp_path / name), str(tmp_path / "output")
        )

    outputs = Outputs(spark, tmp_path / "output")
    assert column(outputs.curated.read(LANDED_ORDERS.schema), "order_id") == [1, 2]
    assert column(outputs.checks.read(), "curated_rows", "batch_id") == [2, 0]
    assert column(outputs.checks.read(), "total_mean", "batch_id") == [10.0, 10.0]


def test_publication_audit_detects_tampering(spark, tmp_path):
    rows = [
        row
        for batch_id in range(4)
        for row in make_orders(batch_id, customer_id=[None, 7])
    ]
    write_table(tmp_path, LANDED_ORDERS, rows)
    write_table(tmp_path, ORDER_BATCHES, map(batch, range(4)))
    outputs = Outputs(spark, tmp_path / "output")
    quality.orders_quality_job(spark, str(tmp_path), outputs.root)

    swapped_row = rows[2] | {"order_id": None, "customer_id": rows[2]["order_id"]}
    orphan_row = rows[0] | {"batch_id": 99}
    tampered_df = make_table_df(
        spark, LANDED_ORDERS, [swapped_row, *rows[3:5], *rows[6:], rows[7], orphan_row]
    )
    outputs.curated.replace(tampered_df, handled=tampered_df)
    audit_df = quality.publication_audit(spark, str(tmp_path), outputs.root)
    verdicts = column(audit_df, "verdict", "batch_id")
    assert verdicts == ["intact", "altered", "rows_missing", "rows_added", "stray"]


def test_quarantine_release_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        report_df = quality.quarantine_release(spark, awkward_dir, str(tmp_path))
    released_count, held_count = report_df.agg(
        F.sum("released_rows"), F.sum("held_rows")
    ).first()
    curated, quarantined = (
        pq.read_table(tmp_path / name) for name in ("curated", "quarantine")
    )
    assert (curated.num_rows, quarantined.num_rows) == (released_count, held_count)
    assert set(curated["row_id"].to_pylist()).isdisjoint(
        quarantined["row_id"].to_pylist()
    )
    assert quarantined["quarantine_reason"].null_count == 0


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(runs.alert_rows, runs_sql.ALERT_ROWS, id="alerts"),
        pytest.param(
            history.incident_log_append, history_sql.INCIDENT_LOG_APPEND, id="incidents"
        ),
    ],
)
def test_rerun_does_not_duplicate_log_records(spark, awkward_dir, tmp_path, job, sql):
    job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        job(spark, awkward_dir, str(tmp_path)), connect_duckdb(awkward_dir).sql(sql)
    )


@pytest.mark.parametrize(
    "output", ["", "landed_orders.parquet", "landed_orders.parquet/x/../y"]
)
def test_output_path_overlapping_input_is_rejected(spark, awkward_dir, output):
    files_before = list_files(awkward_dir)
    with pytest.raises(ValueError, match="overlaps"):
        repairs.remove_negatives_zero(spark, awkward_dir, f"{awkward_dir}/{output}")
    assert list_files(awkward_dir) == files_before


def test_missing_required_column_fails_before_any_write(spark, tmp_path):
    orders = make_arrow_table(LANDED_ORDERS, make_orders(1, order_id=[1])).drop_columns(
        "customer_id"
    )
    pq.write_table(orders, LANDED_ORDERS.path(tmp_path))
    with pytest.raises(MissingColumnsError, match="customer_id"):
        quality.orders_quality_job(spark, str(tmp_path), str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()
