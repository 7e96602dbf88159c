"""Registry of streaming jobs, which can read live landing directories or replay stored tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from batchward.operators.keys import split_by_range
from batchward.plans.outputs import Outputs
from batchward.sources import files
from batchward.sources.tables import (
    INCIDENT_WRITES,
    LANDED_ORDERS,
    METRIC_HISTORY,
    ORDER_BATCHES,
    PAST_RUNS,
    RUN_DIAGNOSES,
    Table,
)
from batchward.streaming import diagnoses, history, orders
from batchward.streaming.runner import StreamJob, read_landing_stream


@dataclass(frozen=True)
class Stream:
    """A streaming job and its inputs.

    ``build`` takes a streaming DataFrame for each source table in ``followed``, the path of each
    lookup table in ``consulted``, and the outputs.
    """

    build: Callable[..., StreamJob]
    followed: Sequence[Table]
    consulted: Sequence[Table] = ()

    def job(
        self,
        data_dir: str,
        landing_dir: str,
        outputs: Outputs,
        max_bytes: int | None = None,
    ) -> StreamJob:
        """Build the job, streaming from ``landing_dir`` with lookup tables from ``data_dir``."""
        streams = [
            read_landing_stream(
                outputs.spark, table, table.path(landing_dir), max_bytes
            )
            for table in self.followed
        ]
        return self.build(
            *streams, *[table.path(data_dir) for table in self.consulted], outputs
        )


_ORDERS_FOR_METRICS = LANDED_ORDERS.only(
    "batch_id", "customer_id", "order_total", "order_date"
)
_ORDERS_FOR_MONITORING = LANDED_ORDERS.only(
    "batch_id", "order_id", "order_total", "order_date"
)
_RESPONSE_TIMES = RUN_DIAGNOSES.only("response_id", "run_id")

STREAMS = {
    "quality_gate": Stream(orders.quality_gate, [ORDER_BATCHES], [LANDED_ORDERS]),
    "batch_metrics": Stream(orders.batch_metrics, [_ORDERS_FOR_METRICS]),
    "hourly_quality": Stream(
        orders.hourly_quality, [_ORDERS_FOR_MONITORING], [ORDER_BATCHES]
    ),
    "deduplicate": Stream(orders.deduplicate, [LANDED_ORDERS]),
    "row_quarantine": Stream(orders.row_quarantine, [LANDED_ORDERS]),
    "diagnosis_decisions": Stream(diagnoses.decisions, [RUN_DIAGNOSES], [PAST_RUNS]),
    "diagnosis_timeouts": Stream(diagnoses.timeouts, [PAST_RUNS, _RESPONSE_TIMES]),
    "metric_anomalies": Stream(history.metric_anomalies, [METRIC_HISTORY]),
    "incident_episodes": Stream(history.incident_episodes, [INCIDENT_WRITES]),
}


def replay(
    spark: SparkSession,
    data_dir: str,
    stream: Stream,
    output_dir: str | None = None,
    num_chunks: int = 3,
) -> DataFrame:
    """Backfill a new ``output_dir`` from the stored tables, and return the job's result.

    Each table is landed in ``num_chunks`` chunks, in arrival order, and the job restarts from its
    checkpoint after each. It can then continue with live files in ``<output_dir>/landing``.
    """
    outputs = Outputs.for_input(spark, data_dir, output_dir)
    landing_dir = outputs.path("landing")
    if files.exists(spark, landing_dir):
        raise ValueError(
            f"{outputs.root} was backfilled before; a second time would double it"
        )
    chunks_by_table = []
    for table in stream.followed:
        files.touch(spark, f"{table.path(landing_dir)}/_LANDING")
        source_df = table.read(spark, data_dir)
        projected_df = source_df.select(
            [name for name in source_df.columns if name in table.columns]
        )
        chunks = split_by_range(projected_df, table.arrival_order, num_chunks)
        chunks_by_table.append([(chunk, table.path(landing_dir)) for chunk in chunks])

    job = stream.job(data_dir, landing_dir, outputs)
    for pending_writes in zip_longest(*chunks_by_table):
        for chunk, table_dir in filter(None, pending_writes):
            chunk.write.parquet(table_dir, mode="append")
        job.drain()
    return job.result()
