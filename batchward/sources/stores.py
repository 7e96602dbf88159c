"""Direct file access through Arrow on executors, or Spark's Hadoop file system on the driver."""

import posixpath
import re
from dataclasses import dataclass
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

from batchward.sources import files


def resolve_arrow_location(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for an absolute ``location``, and the path within it."""
    location = re.sub(r"^s3[an]:", "s3:", _normalize_uri(location))
    uri = f"file://{location}" if location.startswith("/") else location
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def _normalize_uri(uri: str) -> str:
    scheme, separator, path = re.sub(r"^file:/+", "/", uri).rpartition("://")
    return scheme + separator + posixpath.normpath(path)


def _visible(root: str, relative_paths: list[str]) -> list[str]:
    """Return full paths, skipping markers and temporary files (names starting with ``.`` or ``_``).

    Partition directories such as ``_key=value`` are kept.
    """
    return [
        root + path
        for path in relative_paths
        if not re.search(r"/(\.|_(?![^/]*=))", path)
    ]


class ArrowStore:
    """File access that works on executors but ignores credentials and mounts configured in Spark."""

    def data_files(self, location: str) -> list[str]:
        """Recursively list the data files at ``location``, which may be a file or a directory."""
        filesystem, path = resolve_arrow_location(location)
        if filesystem.get_file_info(path).is_file:
            return [_normalize_uri(location)]
        entries = filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True, recursive=True)
        )
        relative_paths = [
            entry.path.removeprefix(path) for entry in entries if entry.is_file
        ]
        return _visible(_normalize_uri(location), relative_paths)

    def tail(self, file: str, length: int) -> bytes:
        """Read the last ``length`` bytes of a file, or the whole file if it is shorter."""
        filesystem, path = resolve_arrow_location(file)
        with filesystem.open_input_file(path) as stream:
            stream.seek(max(stream.size() - length, 0))
            return stream.read()


@dataclass(frozen=True)
class SparkStore:
    """Driver-only file access that uses the same file system configuration as Spark's readers."""

    spark: SparkSession

    def data_files(self, location: str) -> list[str]:
        """Recursively list the data files at ``location``, which may be a file or a directory."""
        filesystem, path = files.get_filesystem_and_path(self.spark, location)
        if not filesystem.exists(path):
            return []
        root = filesystem.makeQualified(path).toString()
        entries = filesystem.listFiles(path, True)
        relative_paths = []
        while entries.hasNext():
            relative_paths.append(
                entries.next().getPath().toString().removeprefix(root)
            )
        return _visible(root, relative_paths)

    def tail(self, file: str, length: int) -> bytes:
        """Read the last ``length`` bytes of a file, or the whole file if it is shorter."""
        filesystem, path = files.get_filesystem_and_path(self.spark, file)
        start = max(filesystem.getFileStatus(path).getLen() - length, 0)
        return files.read_bytes(self.spark, file, start)
