"""Vectorized text utilities for operators that run NumPy and Arrow inside Spark tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Intermediate arrays use tens of bytes per byte of text, so keep batches small.
_SLICE_BYTES = 1024 * 1024
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": _SLICE_BYTES,
    "spark.sql.parquet.columnarReaderBatchSize": 512,
}

# SplitMix64 constants: the increment and the two multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def configure_small_batches(spark: SparkSession) -> None:
    """Set small Parquet reader and Arrow batch sizes, unless the session already sets them.

    Spark's defaults suit narrow rows; a text batch takes tens of megabytes and is copied several
    times. The settings do not affect results. They are not restored, because plans are evaluated
    lazily, after the operators return.
    """
    for key, size in _SMALL_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield non-empty row slices of ``batches``, each with about 1 MiB of non-null ``text``."""
    # Share NumPy's allocator so Arrow can reuse memory NumPy frees and both can release it.
    pa.set_memory_pool(pa.system_memory_pool())
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = run_starts(lengths_to_offsets(sizes)[:-1] // _SLICE_BYTES)
        for start, end in pairwise([*starts, len(sizes)]):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS, since a Python worker stays alive after its task."""
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run ``lengths`` to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum ``values`` over consecutive runs of the given ``lengths``. Empty runs sum to 0."""
    dtype = np.int64 if values.dtype.kind in "bi" else values.dtype
    sums = np.zeros((len(lengths), *values.shape[1:]), dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=dtype
    )
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 ``values`` with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null ``strings`` and the byte length of each."""
    strings = strings.cast(pa.large_binary())
    _, offsets, content = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split contiguous ``content`` into a binary array at ``offsets`` (in elements, not bytes)."""
    buffers = [None, pa.py_buffer(offsets * content.itemsize), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across machines."""
    content, lengths = utf8_bytes(strings)
    position_byte_pairs = (concat_ranges(1, lengths) * 256 + content).view(np.uint64)
    return mix64(run_sums(mix64(position_byte_pairs * GOLDEN_GAMMA), lengths))


@dataclass(frozen=True)
class Parts:
    """The words or lines of a batch of texts, in order, stored as ``ids`` into a ``vocabulary``.

    Dictionary encoding lets context-independent features be computed once per distinct word.
    ``counts`` holds the number of parts in each text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array) -> "Parts":
        """Dictionary-encode an array with one list of strings per text."""
        encoded = lists.flatten().dictionary_encode()
        counts = pc.list_value_length(lists).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), counts
        )

    @classmethod
    def words(cls, texts: pa.Array) -> "Parts":
        """Split ``texts`` into words on ASCII whitespace, dropping empty strings."""
        parts = cls.of(pc.ascii_split_whitespace(texts))
        return parts.where(
            parts.each(pc.greater(pc.binary_length(parts.vocabulary), 0))
        )

    def each(self, vocab_values: pa.Array) -> np.ndarray:
        """Expand one value per vocabulary entry into one value per part."""
        return vocab_values.to_numpy(zero_copy_only=False)[self.ids]

    def where(self, mask: np.ndarray) -> "Parts":
        """Return the parts for which ``mask`` is true."""
        return Parts(self.vocabulary, self.ids[mask], run_sums(mask, self.counts))

    def owners(self) -> np.ndarray:
        """Return the index of the text each part belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)
