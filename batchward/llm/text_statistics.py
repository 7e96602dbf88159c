"""Exact per-document text quality statistics, computed without a shuffle."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from batchward.llm.documents import doc_id, text_or_empty
from batchward.llm.vectors import (
    Parts,
    configure_small_batches,
    run_sums,
    iter_text_slices,
)

# The most common stop words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by are this at from"
    " der die und den von zu das mit sich des auf für ist im dem nicht ein eine als"
    " de la le et les en un du une que est pour qui dans par sur au avec pas"
    " el y los se del las por con no una su para es al lo"
).split()

COUNTS = {
    "n_words": "runs of characters other than ASCII whitespace",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_lines": "lines that have a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_repeat_words": "words in three-word windows that occur more than once",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the commonest word",
    "n_lettered_words": "words with a letter",
    "n_upper_words": "words whose letters are all capitals",
    "n_noisy_words": "words with a doubled exclamation mark, question mark or symbol",
    "n_stop_words": "function words",
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``COUNTS`` of each row's full text. Null text yields all zeros."""

    def compute_batch_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = Parts.words(batch["text"])
            counts = (
                _compute_word_stats(words)
                | _compute_repetition_stats(words)
                | _compute_line_stats(batch["text"])
            )
            ordered_counts = {name: counts[name].astype(np.int64) for name in COUNTS}
            yield pa.record_batch({"doc_id": batch["doc_id"], **ordered_counts})

    configure_small_batches(docs.sparkSession)
    schema = ", ".join(f"{name} bigint" for name in ("doc_id", *COUNTS))
    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        compute_batch_stats, schema
    )


def _compute_word_stats(words: Parts) -> dict[str, np.ndarray]:
    vocabulary = words.vocabulary
    normalized = pc.utf8_lower(pc.ascii_trim(vocabulary, ".,;:"))
    vocab_stats = {
        "word_chars": pc.utf8_length(vocabulary),
        "n_symbols": pc.count_substring_regex(vocabulary, "[#*$%&|<>]"),
        "n_lettered_words": pc.match_substring_regex(vocabulary, r"\pL"),
        "n_upper_words": pc.utf8_is_upper(vocabulary),
        "n_noisy_words": pc.match_substring_regex(vocabulary, "[!?#*$%&|<>]{2}"),
        "n_stop_words": pc.is_in(normalized, pa.array(STOP_WORDS, vocabulary.type)),
    }
    sums = {
        name: run_sums(words.each(values), words.counts)
        for name, values in vocab_stats.items()
    }
    return sums | {"n_words": words.counts}


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a dense integer code to each distinct ``(first, second)`` pair."""
    pairs = first.astype(np.int64) * (second.max(initial=0) + 1) + second
    return pa.array(pairs).dictionary_encode().indices.to_numpy()


def _factorize_per_text(parts: Parts) -> tuple[np.ndarray, np.ndarray]:
    """Factorize (text, part) pairs. Return each part's code and each code's text index."""
    text_indices = parts.owners()
    codes = _factorize_pairs(text_indices, parts.ids)
    code_to_text = np.empty(codes.max(initial=-1) + 1, np.int64)
    code_to_text[codes] = text_indices
    return codes, code_to_text


def _compute_repetition_stats(words: Parts) -> dict[str, np.ndarray]:
    codes, code_to_text = _factorize_per_text(words)
    top_word_counts = np.zeros(len(words.counts), np.int64)
    occurrences = np.bincount(codes)
    np.maximum.at(top_word_counts, code_to_text, occurrences)

    # A trigram can only repeat if all of its words do, which cheaply prunes most candidates.
    is_repeated = occurrences[codes] > 1
    text_indices = code_to_text[codes]
    starts = np.flatnonzero(
        is_repeated[:-2]
        & is_repeated[1:-1]
        & is_repeated[2:]
        & (text_indices[:-2] == text_indices[2:])
    )
    trigrams = _factorize_pairs(
        _factorize_pairs(codes[starts], words.ids[starts + 1]), words.ids[starts + 2]
    )
    repeat_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_covered = np.zeros(len(codes), bool)
    is_covered[repeat_starts] = is_covered[repeat_starts + 1] = is_covered[
        repeat_starts + 2
    ] = True
    return {
        "n_repeat_words": run_sums(is_covered, words.counts),
        "n_distinct_words": np.bincount(code_to_text, minlength=len(top_word_counts)),
        "n_top_word": top_word_counts,
    }


def _compute_line_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = Parts.of(pc.split_pattern(texts, "\n"))
    lines = lines.where(
        lines.each(pc.match_substring_regex(lines.vocabulary, r"[^\x20\x09-\x0D]"))
    )
    distinct_counts = np.bincount(_factorize_per_text(lines)[1], minlength=len(texts))
    return {"n_lines": lines.counts, "n_dup_lines": lines.counts - distinct_counts}
