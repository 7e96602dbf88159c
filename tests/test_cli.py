"""End-to-end tests for the ``run``, ``follow`` and ``delivery`` commands."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from batchward import cli
from batchward.sources.deliveries import REQUIRED_ORDER_COLUMNS
from batchward.sources.tables import LANDED_ORDERS
from tests.awkward_tables import make_response
from tests.support import (
    NOON,
    make_arrow_table,
    column,
    write_landing_file,
    make_orders,
    write_table,
)

pytestmark = pytest.mark.usefixtures("spark")


def connect():
    """Return a stub model that recommends a remediation for a low row count."""
    response = make_response(type="fill_nulls", column="order_total")

    def stub_model(request: dict) -> str:
        (detail,) = json.loads(request["prompt"].partition(": ")[2])["anomaly_details"]
        return response if detail["rule"] == "row_count" else ""

    return stub_model


def connect_echo():
    """Return a stub model that echoes the prompt."""
    return lambda request: request["prompt"]


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["run", "--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name in cli.get_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_run_passes_options_and_writes_result(awkward_dir, tmp_path):
    output_dir = tmp_path / "output"
    result_dir = tmp_path / "result"
    command = f"run metric_store_upsert --data {awkward_dir} --output {output_dir} --result {result_dir}"
    assert cli.main([*command.split(), "--loads", "3"]) == 0
    assert len(list((output_dir / "metric_store").iterdir())) == 3
    assert any(pq.read_table(result_dir)["corrected"].to_pylist())


def test_run_passes_call_policy(awkward_dir, tmp_path):
    command = f"run diagnosis_model_replies --data {awkward_dir} --output {tmp_path}"
    options = f"--connect {__name__}:connect_echo --tasks 1 --chunk-size 1000"
    assert cli.main(f"{command} {options}".split()) == 0
    assert len(list((tmp_path / "model_replies").iterdir())) == 1


def test_scheduled_run_without_pending_batches_writes_nothing(awkward_dir, tmp_path):
    command = f"run orders_quality_update --data {awkward_dir} --output {tmp_path}"
    assert (
        cli.main([*command.split(), "--before", "2025-01-01", "--start-no", "4"]) == 0
    )
    assert list(tmp_path.iterdir()) == []


def test_follow_resumes_after_backfill(tmp_path):
    output_dir = tmp_path / "output"
    backfill_args = (
        f"run stream_row_quarantine --data {tmp_path} --output {output_dir}".split()
    )
    write_table(tmp_path, LANDED_ORDERS, make_orders(1, order_total=[1.0, -1.0]))
    assert cli.main(backfill_args) == 0
    with pytest.raises(ValueError, match="backfilled before"):
        cli.main(backfill_args)

    write_landing_file(
        output_dir / "landing", LANDED_ORDERS, make_orders(2, order_total=[None, 2e6])
    )
    follow_args = f"follow row_quarantine --landing {output_dir}/landing --output {output_dir}".split()
    assert cli.main(follow_args) == 0
    routed_orders = pq.read_table(output_dir / "sorted_orders")
    assert column(routed_orders, "destination") == 2 * ["curated", "quarantine"]


def test_delivery_publishes_remediates_or_alerts(tmp_path):
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "output"
    raw_dir.mkdir()
    for batch_id, totals in enumerate([[5.0] * 10, [1.0, None, 3.0]]):
        orders = make_arrow_table(
            LANDED_ORDERS, make_orders(batch_id, order_total=totals)
        )
        pq.write_table(
            orders.select(REQUIRED_ORDER_COLUMNS), raw_dir / f"{batch_id}.parquet"
        )

    def run_delivery(batch_id: int, *extra_args: str) -> int:
        command = f"delivery --input {raw_dir}/{batch_id}.parquet --batch-id {batch_id}"
        options = [
            "--output",
            str(output_dir),
            "--arrived-at",
            f"{NOON}+00:00",
            *extra_args,
        ]
        return cli.main(command.split() + options)

    assert run_delivery(2) == 1
    assert run_delivery(0) == 0
    assert run_delivery(1, "--connect", f"{__name__}:connect") == 0
    assert column(pq.read_table(output_dir / "remediated"), "order_total") == [
        1.0,
        2.0,
        3.0,
    ]
    (alert,) = pq.read_table(output_dir / "alerts").to_pylist()
    assert alert["batch_id"] == 2
    assert (alert["alert_kind"], alert["reason"]) == ("job_failure", "missing_path")
