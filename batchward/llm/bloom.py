"""Blocked Bloom filters, built by aggregation and probed by a broadcast join.

A key sets one bit in each third of one 64-bit word, so a probe is a single lookup. A filter that
would exceed the broadcast limit is folded onto fewer words. This raises the false positive rate
but never causes false negatives.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from batchward import settings
from batchward.workspace import stored

_PROBES = 3
_CELLS_PER_PROBE = 21
_KEYS_PER_WORD = 3
_BYTES_PER_WORD = 16


def _cells(key: Column) -> list[Column]:
    return [
        (pmod(xxhash64(key, lit(probe)), _CELLS_PER_PROBE) + probe * _CELLS_PER_PROBE)
        for probe in range(_PROBES)
    ]


def _bit(cell: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), cell.cast("int"))


def _bit_mask(key: Column) -> Column:
    return reduce(operator.add, map(_bit, _cells(key)))


def _word_index(key: Column, width: int) -> Column:
    return pmod(xxhash64(key), lit(width))


@dataclass(frozen=True)
class BloomFilter:
    """A filter of ``width`` words, folded to ``folded_width`` and stored as non-zero ``words``."""

    words: DataFrame
    width: int
    folded_width: int

    @classmethod
    def of_members(cls, df: DataFrame, key: Column) -> "BloomFilter":
        """Build a filter of every ``key`` in ``df``, which should be cheap to rescan."""
        width = df.count() // _KEYS_PER_WORD + 1
        masks = df.select(
            _word_index(key, width).alias("word"), _bit_mask(key).alias("bits")
        )
        return cls._folded(masks, width)

    @classmethod
    def of_repeats(cls, df: DataFrame, key: Column) -> "BloomFilter":
        """Build a filter of every duplicate ``key`` in ``df``, which should be cheap to rescan.

        It keeps the cells that were hit at least twice. Only cell indices and their counts are
        shuffled, after map-side aggregation.
        """
        width = df.count() // _KEYS_PER_WORD + 1
        cells = array(*(_word_index(key, width) * 64 + cell for cell in _cells(key)))
        cell_counts = df.select(explode(cells).alias("cell")).groupBy("cell").count()
        masks = (
            cell_counts.where(col("count") > 1)
            .groupBy(shiftright("cell", 6).alias("word"))
            .agg(bit_or(_bit(col("cell") % 64)).alias("bits"))
        )
        return cls._folded(masks.where(bit_count("bits") >= _PROBES), width)

    @classmethod
    def _folded(cls, masks: DataFrame, width: int) -> "BloomFilter":
        max_words = max(
            1, settings.max_broadcast_bytes(masks.sparkSession) // _BYTES_PER_WORD
        )
        words = masks.groupBy((col("word") % max_words).alias("word"))
        return cls(
            stored(words.agg(bit_or("bits").alias("bits")), "bloom"), width, max_words
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite misses on ``key``, without a shuffle."""
        words = broadcast(self.words)
        mask = _bit_mask(key)
        same_word = words["word"] == _word_index(key, self.width) % self.folded_width
        is_match = same_word & (words["bits"].bitwiseAND(mask) == mask)
        return df.join(words, is_match, "left_semi"), df.join(
            words, is_match, "left_anti"
        )
