"""Check that streaming jobs match batch results after a crash and, where supported, on out-of-order input."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from batchward.plans.outputs import Outputs
from batchward.queries import streams_sql
from batchward.sinks.keyed_table import KeyedTable
from batchward.sinks.record_log import AppendOnlyLog
from batchward.sources.tables import (
    LANDED_ORDERS,
    ORDER_BATCHES,
    PAST_RUNS,
    RUN_DIAGNOSES,
)
from batchward.streaming.catalog import STREAMS
from tests.awkward_tables import summary
from tests.support import (
    NOON,
    assert_same_rows,
    batch,
    column,
    connect_duckdb,
    make_table_df,
    write_landing_file,
    make_orders,
    collect_records,
    stored,
)

ORDER_SENSITIVE_STREAMS = {"quality_gate", "deduplicate", "metric_anomalies"}

# The sink method after which each job crashes: output is written, but the checkpoint is not committed.
CRASH_POINTS = [
    ("quality_gate", KeyedTable, "upsert"),
    ("batch_metrics", KeyedTable, "upsert"),
    ("hourly_quality", KeyedTable, "upsert"),
    ("deduplicate", AppendOnlyLog, "append"),
    ("diagnosis_decisions", KeyedTable, "upsert"),
    ("diagnosis_timeouts", KeyedTable, "upsert"),
    ("metric_anomalies", AppendOnlyLog, "append"),
    ("incident_episodes", KeyedTable, "upsert"),
]


@pytest.mark.parametrize(
    ("name", "owner", "write"), CRASH_POINTS, ids=[name for name, *_ in CRASH_POINTS]
)
def test_stream_matches_batch_result_after_crash(
    spark, awkward_dir, tmp_path, name, owner, write
):
    stream = STREAMS[name]
    landing_dir = tmp_path / "landing"
    reverse_order = name not in ORDER_SENSITIVE_STREAMS

    def land_and_process_chunk(chunk_index: int):
        for table in stream.followed:
            rows = stored(table, awkward_dir)
            rows.sort(key=lambda row: row[table.arrival_order], reverse=reverse_order)
            write_landing_file(
                landing_dir,
                table,
                rows[len(rows) * chunk_index // 3 : len(rows) * (chunk_index + 1) // 3],
            )
        job = stream.job(
            awkward_dir, str(landing_dir), Outputs(spark, tmp_path / "output")
        )
        job.drain()
        return job

    def write_then_crash(*args, original_write=getattr(owner, write)):
        original_write(*args)
        raise RuntimeError("simulated crash")

    land_and_process_chunk(0)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, write, write_then_crash)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            land_and_process_chunk(1)
    result_df = land_and_process_chunk(2).result()

    expected = collect_records(
        connect_duckdb(awkward_dir).sql(getattr(streams_sql, f"STREAM_{name.upper()}"))
    )
    assert_same_rows(result_df.select(*expected[0]), expected)


@pytest.fixture
def opened_paths(monkeypatch) -> list[str]:
    """Record every path passed to Spark's Parquet reader during the test."""
    recorded_paths = []
    original_read = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda self, *paths: recorded_paths.extend(paths)
        or original_read(self, *paths),
    )
    return recorded_paths


def make_stream_job(spark, base_dir, name: str):
    return STREAMS[name].job(
        str(base_dir), str(base_dir), Outputs(spark, base_dir / "output")
    )


def test_rows_are_routed_exactly_once_after_micro_batch_failure(spark, tmp_path):
    for batch_id in (1, 2):
        write_landing_file(
            tmp_path, LANDED_ORDERS, make_orders(batch_id, order_total=[1.0, -1.0])
        )
    second_file = tmp_path / "landed_orders.parquet" / "1.parquet"
    original_bytes = second_file.read_bytes()
    second_file.write_bytes(bytes(len(original_bytes)))
    with pytest.raises(StreamingQueryException):
        make_stream_job(spark, tmp_path, "row_quarantine").drain()
    second_file.write_bytes(original_bytes)
    job = make_stream_job(spark, tmp_path, "row_quarantine")
    job.drain()
    assert column(job.result(), "destination") == ["curated", "quarantine"] * 2


def test_counts_batches_registered_after_stream_start(spark, tmp_path):
    write_landing_file(tmp_path, ORDER_BATCHES, [batch(1)])
    write_landing_file(
        tmp_path,
        LANDED_ORDERS,
        make_orders(1, order_id=[1, 2]) + make_orders(3, order_id=[None] * 4),
    )
    job = make_stream_job(spark, tmp_path, "hourly_quality")
    query = job.start("100 milliseconds")
    query.processAllAvailable()
    write_landing_file(tmp_path, ORDER_BATCHES, [batch(2)])
    new_orders_df = make_table_df(
        spark, LANDED_ORDERS, make_orders(2, order_id=[1, 2, 3])
    )
    new_orders_df.coalesce(1).write.parquet(LANDED_ORDERS.path(tmp_path), mode="append")
    query.processAllAvailable()
    query.stop()
    assert column(job.result(), "row_count", "feed") == [5]
    write_landing_file(tmp_path, ORDER_BATCHES, [batch(3)])
    assert column(job.result(), "row_count", "feed") == [9]


def test_quality_gate_reads_only_registered_batch_partitions(
    spark, tmp_path, opened_paths
):
    orders_df = make_table_df(
        spark,
        LANDED_ORDERS,
        [row for n in range(5) for row in make_orders(n, order_id=[1])],
    )
    orders_df.write.partitionBy("batch_id").parquet(LANDED_ORDERS.path(tmp_path))
    for batch_id in (2, 3):
        write_landing_file(tmp_path, ORDER_BATCHES, [batch(batch_id)])
        job = make_stream_job(spark, tmp_path, "quality_gate")
        job.drain()
    partitions_read = [
        path.rpartition("/")[2] for path in opened_paths if "landed_orders" in path
    ]
    assert partitions_read == ["batch_id=2", "batch_id=3"]
    assert column(job.outputs.curated.read(), "batch_id") == [2, 3]


def test_paths_read_per_run_do_not_grow_with_stream_history(
    spark, tmp_path, opened_paths
):
    write_landing_file(tmp_path, RUN_DIAGNOSES, [])
    path_counts = []
    for run_id in range(9):
        run = {"run_id": run_id, "started_at": NOON, "summary_json": summary(failed=1)}
        write_landing_file(tmp_path, PAST_RUNS, [run])
        make_stream_job(spark, tmp_path, "diagnosis_timeouts").drain()
        path_counts.append(len(opened_paths) - sum(path_counts))
    assert path_counts[8] == path_counts[2]
    assert make_stream_job(spark, tmp_path, "diagnosis_timeouts").result().count() == 9
