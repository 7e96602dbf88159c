"""Streaming jobs that process the language model's replies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from batchward.operators.diagnoses import (
    DIAGNOSIS_FIELDS,
    as_decisions,
    decide_actions,
    get_latest_diagnoses,
)
from batchward.operators.diagnosis_reports import (
    RUN_TIME_LIMIT_HOURS,
    compute_reply_latency,
)
from batchward.operators.joins import filter_by_ids
from batchward.operators.summaries import filter_runs_to_diagnose
from batchward.plans.outputs import Outputs
from batchward.sinks.keyed_table import KeyedTable, make_keep_latest_merge
from batchward.streaming.runner import StreamJob, make_upsert_writer
from batchward.workspace import checkpoint_eagerly


def decisions(replies: DataFrame, runs_path: str, outputs: Outputs) -> StreamJob:
    """Upsert each run's decision from its latest reply, with guardrails applied.

    Replies may arrive out of order. Only the summaries of runs in the micro-batch are parsed.
    """
    merge = make_keep_latest_merge(["run_id"], ["received_at", "response_id"])
    table = KeyedTable(outputs.spark, outputs.path("decisions"), merge)

    def compute_decisions(micro_batch: DataFrame) -> DataFrame:
        latest_diagnoses = checkpoint_eagerly(
            get_latest_diagnoses(micro_batch, "run_id", DIAGNOSIS_FIELDS)
        )
        runs = filter_by_ids(
            micro_batch.sparkSession.read.parquet(runs_path), latest_diagnoses, "run_id"
        )
        return as_decisions(decide_actions(latest_diagnoses, runs))

    writer = replies.writeStream.foreachBatch(
        make_upsert_writer(table, compute_decisions)
    )
    return StreamJob("decisions", outputs, writer, table.read)


def timeouts(
    runs: DataFrame,
    replies: DataFrame,
    outputs: Outputs,
    limit_hours: int = RUN_TIME_LIMIT_HOURS,
) -> StreamJob:
    """Match failing runs to replies within the limit; a run counts as timed out until it has one.

    Either side may arrive first and arbitrarily late, so a stream-stream join could never evict
    its state or report a timeout. Instead, the IDs and timestamps of both streams go into one
    event table, compacted by run, and each micro-batch reads only the runs it affects.
    """
    events = (
        filter_runs_to_diagnose(runs)
        .select("run_id", "started_at")
        .unionByName(replies.select("run_id", "response_id", "received_at"), True)
    )
    event_table = KeyedTable(
        outputs.spark,
        outputs.path("run_events"),
        merge=lambda df: df.dropDuplicates(events.columns),
        clustered_by=("run_id", "response_id"),
    )
    latency_table = KeyedTable(
        outputs.spark, outputs.path("reply_waits"), make_keep_latest_merge(["run_id"])
    )

    def process_micro_batch(micro_batch: DataFrame, epoch_id: int) -> None:
        new_events = checkpoint_eagerly(micro_batch)
        event_table.upsert(new_events, epoch_id)
        affected_run_ids = checkpoint_eagerly(new_events.select("run_id").distinct())
        run_events = event_table.read(
            only=lambda df: filter_by_ids(df, affected_run_ids, "run_id")
        )
        is_reply = col("response_id").isNotNull()
        latency_table.upsert(
            compute_reply_latency(
                run_events.where(~is_reply), run_events.where(is_reply), limit_hours
            ),
            epoch_id,
        )

    return StreamJob(
        "timeouts",
        outputs,
        events.writeStream.foreachBatch(process_micro_batch),
        latency_table.read,
    )
