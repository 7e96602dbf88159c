"""Streaming jobs that process published metrics and incident writes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, inline, lit

from batchward.functions.numeric import is_finite
from batchward.operators.anomalies import (
    DEFAULT_BASELINE,
    SERIES_KEY,
    Baseline,
    detect_rolling_anomalies,
)
from batchward.operators.incidents import as_episodes, unite_episodes
from batchward.operators.series import get_last_n_rows
from batchward.plans.outputs import Outputs
from batchward.sinks.keyed_table import KeyedTable, make_keep_latest_merge
from batchward.sinks.record_log import AppendOnlyLog
from batchward.streaming.runner import StreamJob, append_once, make_upsert_writer
from batchward.streaming.sightings import get_first_seen_records, with_new_key_markers
from batchward.workspace import checkpoint_eagerly

_ANOMALY_RESULT_SCHEMA = (
    "point_id bigint, dataset_id bigint, metric string, metric_value double,"
    " history_mean double, history_stddev double, is_anomaly boolean"
)


def metric_anomalies(
    points: DataFrame, outputs: Outputs, baseline: Baseline = DEFAULT_BASELINE
) -> StreamJob:
    """Detect anomalies against a rolling baseline, for points arriving in ``point_id`` order.

    Each series' recent values are stored in a table and prepended to its new points. Per-key state
    would send a hot series to a single task; this way it is split across tasks as in the batch job.
    """
    result_log = AppendOnlyLog(
        outputs.spark, outputs.path("metric_verdicts"), "point_id"
    )
    history_table = KeyedTable(
        outputs.spark, outputs.path("metric_tails"), make_keep_latest_merge(SERIES_KEY)
    )

    def process_micro_batch(micro_batch: DataFrame, epoch_id: int) -> None:
        if epoch_id < history_table.load_count():
            return
        series_points = micro_batch.withColumn("is_new", lit(True))
        if history_table.load_count():
            affected_series = history_table.read().join(
                micro_batch.select(*SERIES_KEY).distinct(),
                list(SERIES_KEY),
                "left_semi",
            )
            previous_points = affected_series.select(
                *SERIES_KEY, inline("last_rows"), lit(False).alias("is_new")
            )
            series_points = series_points.unionByName(previous_points)
        series_points = checkpoint_eagerly(
            series_points.groupBy(micro_batch.columns).agg(
                bool_and("is_new").alias("is_new")
            )
        )

        scored_points = detect_rolling_anomalies(
            series_points, SERIES_KEY, ["point_id"], baseline
        )
        append_once(scored_points.where("is_new").drop("is_new"), result_log, epoch_id)
        latest_points = get_last_n_rows(
            series_points, SERIES_KEY, ["point_id"], ["metric_value"], baseline.length
        )
        history_table.upsert(latest_points, epoch_id)

    valid_points = points.where(is_finite(col("metric_value")))
    writer = valid_points.select(
        *SERIES_KEY, "point_id", "metric_value"
    ).writeStream.foreachBatch(process_micro_batch)
    return StreamJob(
        "metric_anomalies",
        outputs,
        writer,
        lambda: result_log.read(_ANOMALY_RESULT_SCHEMA),
    )


def incident_episodes(writes: DataFrame, outputs: Outputs) -> StreamJob:
    """Sessionize each dataset's incidents into episodes; a late write may merge two stored ones.

    A session window would have to re-emit all episodes on every trigger or close them by watermark.
    """
    table = KeyedTable(outputs.spark, outputs.path("incident_episodes"), unite_episodes)

    def build_episodes(micro_batch: DataFrame) -> DataFrame:
        return as_episodes(
            get_first_seen_records(micro_batch, ["write_id"], "incident_at")
        )

    projected_writes = writes.select(
        "write_id", "dataset_id", "incident_at", "severity"
    )
    marked_writes = with_new_key_markers(projected_writes, ["write_id"])
    writer = marked_writes.writeStream.outputMode("update").foreachBatch(
        make_upsert_writer(table, build_episodes)
    )
    return StreamJob("incident_episodes", outputs, writer, table.read)
