"""Path and file utilities backed by the Hadoop file system that Spark uses for each path."""

import re
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from batchward import settings
from batchward.functions.types import quoted


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, pattern: str):
    filesystem, hadoop_path = get_filesystem_and_path(spark, pattern)
    return filesystem.globStatus(hadoop_path) or ()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names directly under ``folder``, or return an empty list if it does not exist."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob ``pattern``."""
    return len(_glob(spark, pattern))


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob ``pattern``."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def build_glob(folder: str, relative_paths: Iterable[str]) -> str:
    """Build a glob for paths in ``folder``. The slash goes inside the braces to avoid a listing."""
    return folder + "{" + ",".join(f"/{path}" for path in relative_paths) + "}"


def without_globs(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).where("false")


def read_if_exists(
    spark: SparkSession,
    pattern: str,
    file_format: str,
    schema: StructType | str,
    **options: str,
) -> DataFrame:
    """Read a path or glob with ``schema``, or return an empty DataFrame if nothing matches."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    paths = matches(spark, pattern)
    if not paths:
        return create_empty_df(spark, schema)
    with settings.limit_listing_parallelism(spark):
        df = spark.read.load(paths, file_format, schema, **options)
    return df.select(*map(quoted, schema.names))


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate without a job. Filtered scans report the full file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def touch(spark: SparkSession, path: str) -> bool:
    """Create an empty file and its parent directories. Return False if it already exists."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.createNewFile(hadoop_path)


def read_bytes(spark: SparkSession, path: str, start: int = 0) -> bytes:
    """Read a file from byte offset ``start`` to the end."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        stream.seek(start)
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI with a scheme, so equivalent paths compare equal."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if ``target`` equals, is inside or contains ``source``."""
    source_prefix, target_prefix = (
        qualify_path(spark, path).rstrip("/") + "/" for path in (source, target)
    )
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"output {target} overlaps input {source}")
