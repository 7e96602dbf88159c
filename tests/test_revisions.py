"""Test jobs that modify published data: quarantine releases, repairs, rollbacks and rule backfills."""

import json

import pyarrow.parquet as pq
import pytest

from batchward.plans.current_orders import CurrentOrders
from batchward.plans.outputs import Outputs
from batchward.queries import quality, repairs
from batchward.sinks.batch_table import BatchTable
from batchward.sinks.keyed_table import KeyedTable
from batchward.sources.tables import (
    BATCH_DIAGNOSES,
    FIX_REQUESTS,
    LANDED_ORDERS,
    ORDER_BATCHES,
    QUALITY_RULES,
)
from tests.awkward_tables import make_response
from tests.support import (
    NOON,
    batch,
    column,
    list_files,
    make_table_df,
    make_orders,
    collect_records,
    make_df,
    write_table,
)


def rule(
    rule_id: int, rule_type: str, column_name: str, bound: float | None = None
) -> dict:
    fields = (rule_id, "web", rule_type, column_name, bound, None)
    return dict(zip(QUALITY_RULES.columns, fields, strict=True))


def interrupt_at_upsert(job) -> None:
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "upsert", raise_interrupt)
        job()


def test_released_rows_persist_across_reruns_and_audit_is_read_only(spark, tmp_path):
    write_table(
        tmp_path, LANDED_ORDERS, make_orders(1, order_total=[1.0, 2.0, -3.0, 4.0])
    )
    write_table(tmp_path, ORDER_BATCHES, [batch(1)])
    write_table(tmp_path, BATCH_DIAGNOSES, [])
    output_dir = tmp_path / "output"
    job_args = spark, str(tmp_path), str(output_dir)
    quality.quarantine_job(*job_args)
    quarantine_schema = pq.read_table(output_dir / "quarantine").schema
    for job in (
        quality.quarantine_release,
        quality.orders_quality_job,
        quality.quarantine_job,
    ):
        job(*job_args)

    files_before = list_files(output_dir)
    (audit,) = collect_records(quality.publication_audit(*job_args))
    assert (audit["expected_rows"], audit["verdict"], list_files(output_dir)) == (
        3,
        "intact",
        files_before,
    )
    assert column(pq.read_table(output_dir / "curated"), "order_total") == [
        1.0,
        2.0,
        4.0,
    ]
    quarantined = pq.read_table(output_dir / "quarantine")
    assert (column(quarantined, "order_total"), quarantined.schema.names) == (
        [-3.0],
        quarantine_schema.names,
    )
    (manifest,) = (output_dir / "quarantine_manifests").rglob("*.json")
    assert json.loads(manifest.read_text())["released_rows"] == 3


def test_publishes_repaired_batch_and_alerts_on_unit_change(spark, tmp_path):
    baseline = [10.0, 20.0, 30.0]
    totals = [
        baseline,
        baseline,
        baseline,
        [1000.0, 2000.0, 3000.0],
        *[[10.0, None, 30.0]] * 3,
    ]
    rows = [
        row
        for n, batch_totals in enumerate(totals)
        for row in make_orders(n, order_total=batch_totals)
    ]
    max_rules = [rule(n, "max", "order_total", 1e6) for n in range(9)]
    # Mock responses: one fixes the null, one does not, and the last one's repair fails on write.
    suggested_fixes = dict.fromkeys(
        [4, 6], {"type": "fill_nulls", "column": "order_total"}
    )
    suggested_fixes[5] = {"type": "type_cast", "column": "ship_date"}
    responses = [
        {
            "response_id": n,
            "batch_id": n,
            "received_at": NOON,
            "diagnosis": make_response(**fix),
        }
        for n, fix in suggested_fixes.items()
    ]
    write_table(tmp_path, LANDED_ORDERS, rows)
    write_table(tmp_path, ORDER_BATCHES, map(batch, range(7)))
    write_table(
        tmp_path, QUALITY_RULES, [*max_rules, rule(9, "complete", "order_total")]
    )
    write_table(tmp_path, BATCH_DIAGNOSES, responses)
    job_args = spark, str(tmp_path), str(tmp_path / "output")

    def failing_write(
        table, content, handled, source=None, original_write=BatchTable.write
    ):
        if table.path.endswith("remediated") and 6 in column(
            handled, "batch_id", "batch_id"
        ):
            raise OSError("disk trouble")
        original_write(table, content, handled, source)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "write", failing_write)
        report = collect_records(quality.repair_and_publish_run(*job_args))
    assert column(report, "outcome", "batch_id")[3:] == [
        "ALERTED",
        "SUCCESS",
        "FAILED",
        "FAILED",
    ]
    assert column(report, "published", "batch_id")[3:] == [
        "raw",
        "repaired",
        "none",
        "none",
    ]
    assert column(report, "curated_total", "batch_id")[3:] == [6000.0, 60.0, 0.0, 0.0]
    (summary,) = (tmp_path / "output" / "quality_results" / "batch_id=3").glob("*.json")
    assert "metric:total_mean" in summary.read_text()

    quality.orders_quality_job(*job_args)
    assert (
        column(pq.read_table(tmp_path / "output/curated/batch_id=4"), "order_total")
        == baseline
    )
    assert set(column(quality.publication_audit(*job_args), "verdict", "batch_id")) == {
        "intact"
    }


def test_rollback_is_equivalent_to_never_loading_the_batch(spark, tmp_path):
    ids = {1: [1, 2], 2: [2, 3], 3: [2, 3, 4], 4: [4]}
    orders_df = make_table_df(
        spark,
        LANDED_ORDERS,
        [row for n in ids for row in make_orders(n, order_id=ids[n])],
    )
    batches_df = make_table_df(spark, ORDER_BATCHES, map(batch, ids))
    table = CurrentOrders(Outputs(spark, tmp_path))

    def roll_back(batch_id: int) -> None:
        table.roll_back(orders_df, make_df(spark, "batch_id bigint", [(batch_id,)]))

    table.load(orders_df, batches_df)
    interrupt_at_upsert(lambda: roll_back(3))
    roll_back(3)
    assert column(table.read(), "batch_id", "order_id") == [1, 2, 2, 4]
    roll_back(2)
    table.load(orders_df, batches_df)
    files_before = list_files(tmp_path)
    roll_back(2)
    assert list_files(tmp_path) == files_before

    effects = collect_records(table.effects())
    assert column(effects, "effect", "order_id") == [
        "kept",
        "restored",
        "removed",
        "kept",
    ]
    assert column(effects, "batch_id", "order_id") == [1, 1, None, 4]
    assert column(effects, "withdrawn_batch_id", "order_id") == [None, 3, 3, None]
    assert column(table.rollbacks.read("batch_id bigint"), "batch_id", "batch_id") == [
        2,
        3,
    ]


def test_backfill_resumes_after_interruption_and_is_idempotent(spark, tmp_path):
    totals = {1: [5.0], 2: [-5.0], 3: [500.0], 4: [-5.0, 500.0]}
    rows = [
        row
        for n, batch_totals in totals.items()
        for row in make_orders(n, order_total=batch_totals)
    ]
    write_table(tmp_path, LANDED_ORDERS, rows)
    write_table(tmp_path, ORDER_BATCHES, map(batch, totals))
    write_table(tmp_path, QUALITY_RULES, [rule(1, "max", "order_total", 100.0)])
    output_dir = tmp_path / "output"
    job_args = spark, str(tmp_path), str(output_dir)
    quality.orders_quality_job(*job_args)
    unaffected_files = list_files(output_dir / "curated" / "batch_id=1")

    interrupt_at_upsert(lambda: quality.rule_change_backfill(*job_args))
    report = collect_records(
        quality.rule_change_backfill(*job_args).orderBy("batch_id")
    )
    assert column(report, "action", "batch_id") == [
        "kept",
        "published",
        "withdrawn",
        "held",
    ]
    assert column(pq.read_table(output_dir / "curated"), "order_total") == [5.0, -5.0]
    assert column(
        pq.read_table(output_dir / "rule_changes"), "batch_id", "batch_id"
    ) == [2, 3]

    files_before = list_files(output_dir)
    assert (
        collect_records(quality.rule_change_backfill(*job_args).orderBy("batch_id"))
        == report
    )
    assert unaffected_files <= list_files(output_dir) == files_before


def test_mixed_repair_types_leave_readable_tables_and_one_version_per_batch(
    spark, tmp_path
):
    rows = [
        row
        for n in (1, 2)
        for row in make_orders(n, shipping_fee=["1.5", "free", "9" * 400])
    ]
    cast_fix = {
        "fix_type": "type_cast",
        "column_name": "shipping_fee",
        "to_type": "double",
    }
    write_table(tmp_path, LANDED_ORDERS, rows)
    write_table(tmp_path, ORDER_BATCHES, map(batch, (1, 2)))
    write_table(
        tmp_path, FIX_REQUESTS, [{"request_id": 1, "batch_id": 2, "fix": cast_fix}]
    )
    job_args = spark, str(tmp_path), str(tmp_path / "output")
    repairs.remove_negatives_zero(*job_args)
    (result,) = collect_records(repairs.type_cast_remediation(*job_args))
    assert (result["stored_type"], result["values_failed"]) == ("double", 2)
    remediated_table, retyped_table = Outputs(spark, job_args[2]).repaired_tables()
    assert column(pq.read_table(remediated_table.path), "batch_id") == [1, 1, 1]
    assert column(spark.read.parquet(retyped_table.path), "shipping_fee") == [
        1.5,
        None,
        None,
    ]
