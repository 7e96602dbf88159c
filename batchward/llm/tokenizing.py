"""Tokenize texts and split the token ids into pieces that fit a training sequence."""

import json
import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from batchward.llm.vectors import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    utf8_bytes,
)

DEFAULT_FILE = "byte_bpe_50k.json"

_CACHE = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})
_CACHED_WORDS = 600_000
_CACHED_BYTES = 32 * 1024 * 1024
_WORDS_PER_CALL = 256


def _build_byte_table(**char_classes: str) -> bytes:
    """Build a translation table mapping each byte to a bitmask of the ``char_classes`` it is in."""
    return bytes(
        sum(
            1 << bit
            for bit, chars in enumerate(char_classes.values())
            if chr(byte) in chars
        )
        for byte in range(256)
    )


# Byte-level BPE never merges a visible character with the whitespace after it, nor a letter with
# the punctuation after it.
_ENDS_WORD = _build_byte_table(
    visible=string.printable.strip(), letter=string.ascii_letters
)
_STARTS_WORD = _build_byte_table(whitespace=string.whitespace, punctuation=".,;:!?")


def _find_safe_split_points(content: bytes) -> np.ndarray:
    """Return a mask of offsets 0 to ``len(content)``, true where a split preserves tokenization."""
    end_flags = np.frombuffer(content.translate(_ENDS_WORD), np.uint8)
    start_flags = np.frombuffer(content.translate(_STARTS_WORD), np.uint8)
    split_mask = np.zeros(len(content) + 1, bool)
    split_mask[1:-1] = end_flags[:-1] & start_flags[1:]
    return split_mask


def _encodes_word_by_word(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or not token["content"].isascii()
            or _find_safe_split_points(token["content"].encode()).any()
            for token in definition["added_tokens"]
        )
    )


class TextEncoder:
    """Produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    For byte-level BPE, texts are split at boundaries no token can span, and each distinct word is
    tokenized only once while it stays in a bounded cache. Other tokenizers receive the full texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_word_by_word(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cache = _CACHE.empty_table()

    @classmethod
    def from_file(cls, path: str | None = None) -> "TextEncoder":
        """Load a ``tokenizers`` file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError(
                    f"name a tokenizer file, or put {DEFAULT_FILE} in $TOKENIZER_DIR"
                )
            path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        return cls(Path(path).read_text(encoding="utf-8"))

    def for_tasks(self, spark: SparkSession) -> Callable[[], "TextEncoder"]:
        """Return a function that tasks call to get their Python worker's copy of this encoder.

        The definition is broadcast, so executors need no tokenizer file, and each worker reuses its
        cache across the job's tasks.
        """
        broadcast = spark.sparkContext.broadcast({"definition": self._definition})

        def get_worker_encoder() -> TextEncoder:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
            return broadcast.value["encoder"]

        return get_worker_encoder

    @property
    def id_limit(self) -> int:
        """The maximum token id plus one."""
        return len(self._token_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 ids of non-null ``texts`` and the token count per text."""
        if not self._by_word:
            return self._ids(texts.to_pylist())
        content, text_sizes = utf8_bytes(texts)
        split_points = _find_safe_split_points(content.tobytes())
        split_points[lengths_to_offsets(text_sizes)] = True
        split_points = np.flatnonzero(split_points)
        words = to_binary_array(content, split_points).dictionary_encode()
        packed_ids, packed_sizes = utf8_bytes(
            self._recalled(words.dictionary).take(words.indices)
        )
        words_per_text = np.diff(
            np.searchsorted(split_points, lengths_to_offsets(text_sizes))
        )
        return packed_ids.view("<u4"), run_sums(packed_sizes, words_per_text) // 4

    def _recalled(self, distinct_words: pa.Array) -> pa.Array:
        """Return the packed token ids of ``distinct_words``, encoding only the cache misses."""
        if len(self._cache) > _CACHED_WORDS or self._cache.nbytes > _CACHED_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            self._cache = self._cache.slice(0, len(self._cache) // 2)
        hit_indices = pc.index_in(self._cache["word"], distinct_words)
        cached_ids = self._cache["ids"].filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_entries = self._encoded(distinct_words.take(miss_indices))
        self._cache = pa.concat_tables([self._cache, new_entries])
        packed_ids = pa.concat_arrays([*cached_ids.chunks, *new_entries["ids"].chunks])
        return packed_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encoded(self, words: pa.Array) -> pa.Table:
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        batches = [
            strings[i : i + _WORDS_PER_CALL]
            for i in range(0, len(strings), _WORDS_PER_CALL)
        ]
        ids, _ = self._ids(batches, is_pretokenized=True)
        # Each byte belongs to exactly one token, so byte offsets locate where each word's ids end.
        byte_offsets = lengths_to_offsets(utf8_bytes(words)[1])
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        return pa.table([words, to_binary_array(ids, token_offsets)], schema=_CACHE)

    def _ids(self, inputs: list, **options: bool) -> tuple[np.ndarray, np.ndarray]:
        # Encode one input per call so the tokenizer uses only the task's own core.
        encode = self._tokenizer.encode_batch_fast
        id_lists = [
            encode([item], add_special_tokens=False, **options)[0].ids
            for item in inputs
        ]
        token_counts = np.fromiter(map(len, id_lists), np.int64)
        return np.fromiter(chain.from_iterable(id_lists), "<u4"), token_counts


@dataclass(frozen=True)
class Pieces:
    """The token ``ids`` of a batch of EOS-terminated texts, split into pieces.

    For each piece, ``owner`` is the index of its text, ``number`` is its index within that text,
    ``start`` is its token offset within that text, and ``length`` is its token count.
    """

    ids: np.ndarray
    owner: np.ndarray
    number: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def cut(
        cls, ids: np.ndarray, token_counts: np.ndarray, end_id: int, capacity: int
    ) -> "Pieces":
        """Append EOS and split each text into ``capacity``-id pieces; the first may be shorter."""
        ids = np.insert(ids, np.cumsum(token_counts), end_id)
        piece_counts = token_counts // capacity + 1
        text_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        ends = (token_counts % capacity + 1)[text_indices] + piece_indices * capacity
        starts = np.maximum(ends - capacity, 0)
        return cls(
            ids, text_indices, piece_indices.astype(np.int32), starts, ends - starts
        )
