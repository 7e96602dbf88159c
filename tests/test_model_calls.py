"""Tests for calling a model from Spark tasks, using a fake model with synthetic responses."""

import uuid
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from batchward.plans import model_calls
from batchward.plans.model_calls import CallPolicy, collect_replies
from batchward.sinks.record_log import AppendOnlyLog
from tests.support import column, collect_records, make_df

POLICY = CallPolicy(tasks=2, attempts=2, backoff_seconds=0, chunk_size=2)
RUN_IDS = [1, 2, 3, 4, 2**53 + 1]


def make_logging_model(calls_dir: Path, failures: dict[int, int]):
    """Return a factory for a fake model that records each call as a file.

    The first ``failures[run_id]`` calls for a run raise ``TimeoutError``.
    """

    def model(request: dict) -> str:
        run_id = request["run_id"]
        (calls_dir / f"{run_id}.{uuid.uuid4().hex}").touch()
        if len(list(calls_dir.glob(f"{run_id}.*"))) <= failures.get(run_id, 0):
            raise TimeoutError("no answer")
        return request["prompt"].upper()

    return lambda: model


def test_only_failed_requests_are_retried(spark, tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()
    requests_df = make_df(
        spark, "run_id bigint, prompt string", zip(RUN_IDS, "abcde", strict=True)
    )
    log = AppendOnlyLog(spark, str(tmp_path / "replies"), "run_id")
    model_factory = make_logging_model(calls_dir, failures={2: 1, 3: 2})

    initial_rows = collect_records(
        collect_replies(requests_df, model_factory, log, POLICY)
    )
    assert column(initial_rows, "diagnosis", "run_id") == ["A", "B", None, "D", "E"]
    assert column(initial_rows, "error", "run_id") == [
        None,
        None,
        "TimeoutError: no answer",
        None,
        None,
    ]

    for _ in range(2):
        rerun_rows = collect_records(
            collect_replies(requests_df, model_factory, log, POLICY)
        )
        assert column(rerun_rows, "diagnosis", "run_id") == list("ABCDE")
    call_counts = Counter(int(call_file.stem) for call_file in calls_dir.iterdir())
    assert call_counts == dict(zip(RUN_IDS, [1, 2, 3, 1, 1], strict=True))


def test_restart_reprocesses_only_the_interrupted_chunk(spark, tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()
    requests_df = spark.range(200).selectExpr("id AS run_id", "'a' AS prompt")
    log = AppendOnlyLog(spark, str(tmp_path / "replies"), "run_id")
    policy = CallPolicy(tasks=1)
    model = make_logging_model(calls_dir, failures={})()

    def crashing_model(request: dict) -> str:
        if request["run_id"] == 183:
            raise SystemExit("killed")
        return model(request)

    with pytest.raises(Exception, match="killed"):
        collect_replies(requests_df, lambda: crashing_model, log, policy)
    responses_df = collect_replies(requests_df, lambda: model, log, policy)
    assert column(responses_df, "diagnosis", "run_id") == ["A"] * 200
    call_counts = Counter(int(call_file.stem) for call_file in calls_dir.iterdir())
    assert {run_id for run_id in call_counts if call_counts[run_id] > 1} <= set(
        range(176, 192)
    )


def test_task_retry_skips_requests_with_persisted_responses(tmp_path):
    request_batches = [pa.record_batch({"run_id": RUN_IDS, "prompt": list("abcde")})]
    chunk_store = model_calls._ReplyChunkStore(str(tmp_path / "replies"), "run_id")
    for _ in range(3):
        list(
            model_calls._process_partition(
                request_batches,
                make_logging_model(tmp_path, {3: 2})(),
                chunk_store,
                POLICY,
            )
        )
    call_counts = Counter(int(call_file.stem) for call_file in tmp_path.glob("*.*"))
    assert call_counts == dict(zip(RUN_IDS, [1, 1, 3, 1, 1], strict=True))
