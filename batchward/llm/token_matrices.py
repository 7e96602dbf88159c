"""Binary training data: token ids packed into fixed-length sequences by best-fit decreasing.

Each task tokenizes its own documents and packs them one window at a time, without a shuffle. A
document is encoded as its token ids followed by an EOS token. It is split only if it exceeds the
sequence length, and its pieces can be reassembled from ``segments``, so no tokens are lost.

Null or empty text yields only the EOS token. Rows with a null or duplicate ``doc_id`` are all
packed. Pieces of equal length are placed in input order. Only ``doc_id`` and ``text`` are read, and
empty input produces no sequences.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_prepend,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
)

from batchward.llm.best_fit import best_fit_decreasing
from batchward.llm.documents import doc_id, text_or_empty
from batchward.llm.tokenizing import Pieces, TextEncoder
from batchward.llm.vectors import (
    to_binary_array,
    lengths_to_offsets,
    configure_small_batches,
    iter_text_slices,
    utf8_bytes,
)

_SEQUENCE_SCHEMA = (
    "n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>,"
    " segments array<struct<doc_id: bigint, piece: int, start: bigint>>"
)
_POSITION_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MatrixPacker:
    """Packs ``end_id``-terminated documents into rows of ``capacity`` ids, padded with ``pad_id``.

    Each task buffers about ``window_tokens`` tokens at a time. Token ids are stored as uint16 if
    they all fit and as uint32 otherwise; position ids are uint16. Both are little-endian.
    """

    capacity: int
    end_id: int
    pad_id: int
    window_tokens: int = 4_000_000

    def __post_init__(self) -> None:
        _validate_capacity(self.capacity)

    def pack(self, docs: DataFrame, encoder: TextEncoder) -> DataFrame:
        """Return one row per sequence, with its ``sequence_id`` and unpadded length ``n_tokens``.

        ``input_ids`` and ``position_ids`` each hold one matrix row; positions restart at 0 in every
        segment. ``cu_seqlens`` holds the cumulative segment lengths, starting at 0. ``segments``
        records each segment's ``doc_id``, ``piece`` and ``start`` offset within the document.
        """
        configure_small_batches(docs.sparkSession)
        get_encoder = encoder.for_tasks(docs.sparkSession)
        sequences = docs.select(doc_id(), text_or_empty()).mapInArrow(
            lambda batches: map(self._sequences, self._windows(batches, get_encoder())),
            _SEQUENCE_SCHEMA,
        )
        return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")

    def write(
        self, docs: DataFrame, encoder: TextEncoder, output_dir: str
    ) -> DataFrame:
        """Write the sequences as Parquet to ``output_dir`` (must not exist) and read them back.

        Any output file, or any slice of its rows, can be passed to ``as_matrices``.
        """
        sequences = self.pack(docs, encoder)
        # Small row groups bound the writer's memory and let a data loader seek.
        options = {"compression": "zstd", "parquet.block.size": 16 * 1024 * 1024}
        sequences.write.options(**options).parquet(output_dir)
        return docs.sparkSession.read.schema(sequences.schema).parquet(output_dir)

    def _windows(
        self, batches: Iterable[pa.RecordBatch], encoder: TextEncoder
    ) -> Iterator[pa.Table]:
        """Tokenize documents and yield their pieces in tables of about ``window_tokens`` tokens."""
        id_dtype = (
            "<u2"
            if max(encoder.id_limit - 1, self.end_id, self.pad_id) < 2**16
            else "<u4"
        )
        buffer, buffered_tokens = [], 0
        for batch in iter_text_slices(batches):
            pieces = Pieces.cut(
                *encoder.encode(batch["text"]), self.end_id, self.capacity
            )
            segment_fields = [
                batch["doc_id"].take(pieces.owner),
                pieces.number,
                pieces.start,
            ]
            segments = pa.StructArray.from_arrays(
                segment_fields, ["doc_id", "piece", "start"]
            )
            ids = to_binary_array(
                pieces.ids.astype(id_dtype), lengths_to_offsets(pieces.length)
            )
            buffer.append(
                pa.table({"segment": segments, "length": pieces.length, "ids": ids})
            )
            buffered_tokens += len(pieces.ids)
            if buffered_tokens >= self.window_tokens:
                yield pa.concat_tables(buffer)
                buffer, buffered_tokens = [], 0
        if buffer:
            yield pa.concat_tables(buffer)

    def _sequences(self, pieces: pa.Table) -> pa.RecordBatch:
        bins = best_fit_decreasing(pieces["length"].to_numpy(), self.capacity)
        pieces = (
            pieces.take(np.argsort(bins, kind="stable"))
            .combine_chunks()
            .to_batches()[0]
        )
        lengths = pieces["length"].to_numpy()
        piece_counts = np.bincount(bins)
        piece_offsets = lengths_to_offsets(piece_counts)
        token_offsets = lengths_to_offsets(lengths)
        segment_ends = token_offsets[1:] - np.repeat(
            token_offsets[piece_offsets[:-1]], piece_counts
        )
        n_tokens = np.diff(token_offsets[piece_offsets])
        token_mask = np.arange(self.capacity) < n_tokens[:, None]

        def to_padded_rows(values: np.ndarray, pad_value: int) -> pa.Array:
            matrix = np.full(token_mask.shape, pad_value, values.dtype)
            matrix[token_mask] = values
            row_offsets = np.arange(len(matrix) + 1) * self.capacity
            return to_binary_array(matrix, row_offsets).cast(pa.binary())

        position_range = np.arange(self.capacity, dtype=_POSITION_TYPE)
        cu_seqlens = np.insert(segment_ends, piece_offsets[:-1], 0).astype(np.int32)
        return pa.record_batch(
            {
                "n_tokens": n_tokens.astype(np.int32),
                "input_ids": to_padded_rows(
                    _unpack_ids(pieces["ids"], token_offsets[-1]), self.pad_id
                ),
                "position_ids": to_padded_rows(
                    np.concatenate([position_range[:n] for n in lengths]), 0
                ),
                "cu_seqlens": pa.ListArray.from_arrays(
                    lengths_to_offsets(piece_counts + 1), cu_seqlens
                ),
                "segments": pa.ListArray.from_arrays(piece_offsets, pieces["segment"]),
            }
        )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Assemble ``pieces`` from ``pack_sequences`` into the row format of ``MatrixPacker.pack``.

    Token ids are uint32. Only pieces that share a sequence are shuffled, and each sequence has at
    most ``capacity`` pieces.
    """

    def concat_and_pad(parts: Column, pad_value: np.ndarray) -> Column:
        concatenated = aggregate(parts, lit(b""), lambda acc, part: concat(acc, part))
        return rpad(concatenated, capacity * pad_value.nbytes, lit(pad_value.tobytes()))

    _validate_capacity(capacity)
    segment = struct("doc_id", "piece", "start").alias("segment")
    end = (col("offset") + col("length")).cast("int").alias("end")
    part = struct(end, col("length").cast("int").alias("length"), "ids", segment)
    is_full = col("length") == capacity
    full_pieces_df = pieces.where(is_full).select(
        "sequence_id", array(part).alias("parts")
    )
    grouped_pieces_df = (
        pieces.where(~is_full)
        .groupBy("sequence_id")
        .agg(sort_array(collect_list(part)))
    )

    position_range = lit(np.arange(capacity, dtype=_POSITION_TYPE).tobytes())
    positions = transform(
        "parts.length",
        lambda length: substring(position_range, 1, length * _POSITION_TYPE.itemsize),
    )
    return full_pieces_df.union(grouped_pieces_df).select(
        "sequence_id",
        array_max("parts.end").alias("n_tokens"),
        concat_and_pad(col("parts.ids"), np.array(pad_id, "<u4")).alias("input_ids"),
        concat_and_pad(positions, np.array(0, _POSITION_TYPE)).alias("position_ids"),
        array_prepend("parts.end", 0).alias("cu_seqlens"),
        col("parts.segment").alias("segments"),
    )


def as_matrices(sequences: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert one or more stored sequences to a training batch of ids, positions and cu_seqlens.

    The first two are matrices with one row per sequence. The last holds the segment boundaries in
    the flattened matrix, as variable-length attention requires; a row's padding is its own segment.
    """
    n_rows = len(sequences)
    positions = utf8_bytes(sequences["position_ids"].combine_chunks())[0].view(
        _POSITION_TYPE
    )
    ids = _unpack_ids(sequences["input_ids"].combine_chunks(), len(positions))
    row_cu_seqlens = sequences["cu_seqlens"].combine_chunks()
    row_starts = row_cu_seqlens.value_parent_indices().to_numpy() * (len(ids) // n_rows)
    cu_seqlens = np.union1d(
        row_cu_seqlens.flatten().to_numpy() + row_starts, [len(ids)]
    )
    return ids.reshape(n_rows, -1), positions.reshape(n_rows, -1), cu_seqlens


def _validate_capacity(capacity: int) -> None:
    if not 0 < capacity <= np.iinfo(_POSITION_TYPE).max + 1:
        raise ValueError("capacity must be from 1 to 65536")


def _unpack_ids(packed: pa.Array, n_tokens: int) -> np.ndarray:
    """Unpack ``n_tokens`` ids from a binary array, inferring their width from its total size."""
    content = utf8_bytes(packed)[0]
    return content.view(f"<u{len(content) // n_tokens}")
