"""An idempotent append-only table that stores each key once across job reruns."""

import secrets
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from batchward.sources import files


@dataclass(frozen=True)
class AppendOnlyLog:
    """A log of immutable records, such as alerts. Concurrent writers are not supported.

    Spark exposes only complete files, so an interrupted write may leave records missing but never
    corrupt, and the next ``append`` adds exactly the missing ones.
    """

    spark: SparkSession
    path: str
    key: str
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    def append(self, records: DataFrame) -> None:
        """Append the ``records`` whose keys are not stored yet. Expects one record per key."""
        (
            self.missing(records)
            .write.format(self.file_format)
            .options(
                ignoreNullFields=False,
                timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            )
            # With the default attempt ID, Hadoop would also commit files left by a killed writer.
            .option("mapreduce.job.application.attempt.id", secrets.randbits(31))
            .partitionBy(*self.partition_by)
            .save(self.path, mode="append")
        )

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the log."""
        if not files.exists(self.spark, self.path):
            return df
        stored_keys = self.read(StructType([df.schema[self.key]]))
        return df.join(stored_keys, self.key, "left_anti").select(df.columns)

    def read(self, schema: StructType | str) -> DataFrame:
        """Return the stored records, or an empty DataFrame before the first write."""
        return files.read_if_exists(self.spark, self.path, self.file_format, schema)
