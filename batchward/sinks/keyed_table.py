"""Upserts on plain Parquet.

Each load writes a new version to its own directory, which is committed once Spark writes its
``_SUCCESS`` marker. Files are immutable, so an interrupted load leaves the table unchanged.

Versions are compacted like carries in a binary counter: version 6 merges in 5, and version 8
merges in 4, 6 and 7. After n loads, a row has been rewritten about log n times and a reader opens
about log n directories, which it locates by version number without listing the others.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from batchward.operators.keys import get_latest_per_key
from batchward.sources import files

# Ordering column available to merge functions; higher values mean more recent writes.
RECENCY = "_recency"

_COMPLETE_FOLDER = re.compile(r"(.*/version-(\d+)/load-(\d+)-[0-9a-f]+)/_SUCCESS")
_VERSION_BITS = 32


class _LoadFolder(NamedTuple):
    version: int
    last_load: int
    path: str


@dataclass(frozen=True)
class KeyedTable:
    """A table maintained by upserts. Concurrent writers are not supported.

    ``merge`` reduces rows to one per key, preserving the columns. It must give the same result
    whether it is applied to all rows at once or to its own partial results. Files are sorted by
    the ``clustered_by`` columns, so filters on those columns can skip most files.
    """

    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame]
    clustered_by: tuple[str, ...] = ()

    def upsert(self, df: DataFrame, number: int | None = None) -> None:
        """Upsert ``df``. Streams pass their epoch ID as ``number`` so that replays are skipped."""
        folders = self._current_folders()
        latest = folders[-1] if folders else _LoadFolder(0, -1, "")
        version = latest.version + 1
        number = latest.last_load + 1 if number is None else number
        if number <= latest.last_load:
            return
        paths_to_compact = [
            f.path for f in folders if f.version > version & (version - 1)
        ]
        # A micro-batch has its own session, whose configuration must apply to the merge.
        merged_df = self._merged(
            [*map(df.sparkSession.read.parquet, paths_to_compact), df]
        )
        if sort_cols := self.clustered_by:
            merged_df = merged_df.repartitionByRange(*sort_cols).sortWithinPartitions(
                *sort_cols
            )
        writer = merged_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(
            f"{self.path}/version-{version}/load-{number}-{uuid.uuid4().hex[:8]}"
        )

    def read(
        self,
        schema: str | None = None,
        only: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the current row for each key.

        If ``schema`` is given, only its columns are returned and a table with no loads is empty.
        ``only`` filters the stored rows before they are merged.
        """
        dfs = [
            only(self.spark.read.parquet(folder.path))
            for folder in self._current_folders()
        ]
        if not dfs:
            if schema is None:
                raise FileNotFoundError(f"nothing has been loaded into {self.path}")
            return files.create_empty_df(self.spark, schema)
        merged_df = dfs[0] if len(dfs) == 1 else self._merged(dfs)
        return (
            merged_df
            if schema is None
            else merged_df.select(StructType.fromDDL(schema).names)
        )

    def missing(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of ``df`` whose ``key`` is not in the table, without running a merge."""
        paths = [folder.path for folder in self._current_folders()]
        if not paths:
            return df
        stored_keys = self.spark.read.schema(StructType([df.schema[key]])).parquet(
            *paths
        )
        return df.join(stored_keys, key, "left_anti").select(df.columns)

    def load_count(self) -> int:
        """Return the number of committed loads."""
        folders = self._current_folders()
        return folders[-1].last_load + 1 if folders else 0

    def superseded_folders(self) -> list[str]:
        """Return directories that new readers no longer open, for a retention policy to expire."""
        active = {folder.version for folder in self._current_folders()}
        stale = {
            f"version-{n}" for n in range(max(active, default=0)) if n not in active
        }
        return [
            f"{self.path}/{n}"
            for n in files.child_names(self.spark, self.path)
            if n in stale
        ]

    def _merged(self, dfs: Sequence[DataFrame]) -> DataFrame:
        with_recency = [
            df.withColumn(RECENCY, lit(index)) for index, df in enumerate(dfs)
        ]
        union_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), with_recency
        )
        return self.merge(union_df).drop(RECENCY)

    def _current_folders(self) -> list[_LoadFolder]:
        """Return the active committed directories, one per set bit of the latest version."""
        active, base_version, num_bits = [], 0, _VERSION_BITS
        while num_bits:
            globs = [
                f"version-{base_version + 2**bit}/load-*/_SUCCESS"
                for bit in range(num_bits)
            ]
            success_markers = files.matches(
                self.spark, files.build_glob(self.path, globs)
            )
            matches = filter(None, map(_COMPLETE_FOLDER.fullmatch, success_markers))
            latest = max(
                (_LoadFolder(int(m[2]), int(m[3]), m[1]) for m in matches), default=None
            )
            if latest is None:
                break
            active.append(latest)
            base_version, num_bits = (
                latest.version,
                (latest.version - base_version).bit_length() - 1,
            )
        if not active and files.count_glob_matches(self.spark, f"{self.path}/loads-*"):
            raise ValueError(
                f"{self.path} has the layout of batchward 0.1; use a new folder"
            )
        return active


def make_keep_latest_merge(
    keys: Sequence[str], order_by: Sequence[str] = ()
) -> Callable[[DataFrame], DataFrame]:
    """Build a merge that keeps the latest row per key by ``order_by``, then by write order."""
    return lambda df: get_latest_per_key(df, keys, [*order_by, RECENCY])
