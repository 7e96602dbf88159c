"""Exact deduplication by two-pass Bloom filtering, using only DataFrame operations.

The first pass hashes every text and builds a filter of possibly duplicated hashes. The second
probes it: only matching rows are shuffled and grouped by their full SHA-256, and all other rows
skip the shuffle.

Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and blank
texts form one group. The longest text is kept, with ties broken by smallest id, nulls last. Fully
identical rows are deduplicated too: exactly one row per group is kept. Texts are hashed without
truncation. Only ``doc_id`` and ``text`` are considered, and empty input gives empty output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, replace, sha2, unhex

from batchward.llm.bloom import BloomFilter
from batchward.llm.copies import identity_key, filter_kept_documents, mark_duplicates
from batchward.llm.documents import WHITESPACE, text_or_empty
from batchward.llm.tables import with_row_ids


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and a binary ``digest`` per row."""
    return _verdicts(docs).select(
        "identity.doc_id", "keep_id", "group_size", "kept", "digest"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per group of duplicate texts, with all its columns unchanged."""
    return filter_kept_documents(docs, _verdicts(docs))


def _verdicts(docs: DataFrame) -> DataFrame:
    text = text_or_empty()
    hashes = docs.select(
        identity_key(), _digest(text).alias("digest"), length(text).alias("length")
    )
    hashes = with_row_ids(hashes, "fingerprints")
    digest = col("digest")
    candidates, unique_rows = BloomFilter.of_repeats(hashes, digest).split(
        hashes, digest
    )
    marked_candidates = mark_duplicates(
        candidates, "digest", (-col("length")).alias("shortness")
    )
    marked_unique = unique_rows.withColumns(
        {"keep_id": col("identity.doc_id"), "group_size": lit(1), "kept": lit(True)}
    )
    return marked_candidates.unionByName(marked_unique)


def _digest(text: Column) -> Column:
    # Literal replacements operate on bytes, and together cost less than one regular expression.
    for char in WHITESPACE:
        text = replace(text, lit(char))
    return unhex(sha2(text, 256))
