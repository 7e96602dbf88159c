"""Helpers to read landing directories, start streams and write micro-batches exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from batchward import settings
from batchward.plans.outputs import Outputs
from batchward.sinks.keyed_table import KeyedTable
from batchward.sinks.record_log import AppendOnlyLog
from batchward.sources.tables import Table

# These jobs have no watermark, so state is unbounded. RocksDB keeps it on disk, off the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing_stream(
    spark: SparkSession, table: Table, landing_dir: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``table`` from ``landing_dir``, oldest first.

    ``max_bytes`` limits the input size of a micro-batch; remaining files go into later ones.
    """
    reader = spark.readStream.schema(table.schema)
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(str(landing_dir))


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job and a function that reads its output.

    The checkpoint is stored next to its tables, so restarting with the same outputs resumes it.
    """

    name: str
    outputs: Outputs
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or with ``availableNow`` if omitted."""
        spark = self.outputs.spark
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        state_conf = {
            key: spark.conf.get(key, value)
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        checkpoint = self.outputs.path(f"_checkpoints/{self.name}")
        with settings.overridden(spark, state_conf):
            return (
                self.writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint)
                .start()
            )

    def drain(self) -> None:
        """Process all available files, then stop."""
        self.start().awaitTermination()


def make_upsert_writer(
    table: KeyedTable, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that upserts each micro-batch exactly once."""

    def upsert_micro_batch(micro_batch_df: DataFrame, epoch_id: int) -> None:
        if epoch_id >= table.load_count():
            table.upsert(transform(micro_batch_df), epoch_id)
        else:
            # Already written before a restart, but the state store must still process the replay.
            micro_batch_df.write.format("noop").mode("append").save()

    return upsert_micro_batch


def append_once(df: DataFrame, log: AppendOnlyLog, epoch_id: int) -> None:
    """Append a micro-batch to its own epoch partition, so a replay checks only that partition."""
    AppendOnlyLog(df.sparkSession, f"{log.path}/epoch={epoch_id}", log.key).append(df)
