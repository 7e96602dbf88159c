"""Weighted source mixing with exact word budgets, using only DataFrame operations.

Every document gets a pseudorandom hash key. Each source is range-sorted by that key and its word
counts are accumulated with distributed prefix sums. The source is repeated in full for as many
epochs as its budget covers, and the last epoch is truncated at the word where the budget ends.

Null is treated as a separate source. Null, empty and blank texts have no words and are excluded
from the mix. Duplicate rows are counted separately. Rows with equal or null ids share a key and are
selected shortest first. Texts of any length are counted in full, and at most one document per
source is truncated. Other columns pass through, and empty input produces empty output.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    format_string,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_substr,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from batchward.llm.documents import doc_id, text_or_empty, with_text, word_count
from batchward.llm.tables import with_row_ids, join_lookup, with_prefix_sums
from batchward.workspace import stored


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mixture of ``volume`` times the corpus word count.

    ``weights`` maps sources to weights; unlisted sources get zero. A sequence of weights is
    assigned round-robin to the sources in code point order, null last. No source is used more than
    ``max_epochs`` times; any shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.max_epochs < 1:
            raise ValueError(
                "weights and volume must not be negative, nor max_epochs below 1"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` for each row.

        All counts are in words. ``target`` is the budget of the row's source; the ``taken`` values
        of that source sum to it, rounded to the nearest word.
        """
        allocated_words = col("epochs") * col("size") + _size_within_budget(
            col("last_epoch")
        )
        return self._ordered(docs).select(
            "doc_id", "size", "source_size", "target", allocated_words.alias("taken")
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row of ``docs`` once per epoch that includes it.

        Each row's key is compared with its source's cutoff, which avoids joining the texts with
        the plan. If an ``n_chars`` column exists, it is recomputed for truncated texts.
        """
        keyed_df = docs.where(text_or_empty().rlike(r"\S")).select(
            struct("*").alias("document"), _source_key(col("source")), self._key()
        )
        with_cutoffs_df = join_lookup(
            keyed_df, _find_cutoffs(self._ordered(docs)), "source", spread_by="key"
        )
        num_copies = col("epochs") + (col("key") < col("cut_key")).cast("long")
        full_docs = with_cutoffs_df.select(
            "document", explode(array_repeat(lit(0), num_copies.cast("int")))
        )
        cutoff_docs = _allocate_cutoff_documents(
            with_cutoffs_df.where(col("key") == col("cut_key"))
        )
        return full_docs.select("document.*").union(cutoff_docs)

    def _key(self) -> Column:
        return xxhash64(lit(self.seed), doc_id()).alias("key")

    def _ordered(self, docs: DataFrame) -> DataFrame:
        """Return each row's word count, word offset in its source (``before``) and source budget."""
        source = _source_key(col("source"))
        size = word_count(text_or_empty()).alias("size")
        sizes_df = with_row_ids(
            docs.select(doc_id(), source, self._key(), size), "sizes"
        )
        sort_cols = ["key", "size", "row"]
        prefix_sums_df = with_prefix_sums(
            sizes_df, ["source"], sort_cols, col("size"), "before"
        )
        return join_lookup(prefix_sums_df, self._budgets(sizes_df), "source")

    def _budgets(self, sizes_df: DataFrame) -> DataFrame:
        """Compute each source's target as full ``epochs`` plus remaining ``last_epoch`` words."""
        sources_df = stored(
            sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")),
            "sources",
        )
        capacity = col("source_size") * self.max_epochs
        sources_df = stored(
            self._weighted(sources_df).withColumn("supply", capacity), "weights"
        )
        target = least(col("weight") * self._words_per_weight(sources_df), "supply")
        budget = F.round(target).cast("long")
        epoch_size = greatest("source_size", lit(1))
        return sources_df.select(
            "source",
            "source_size",
            target.alias("target"),
            call_function("div", budget, epoch_size).alias("epochs"),
            (budget % epoch_size).alias("last_epoch"),
        )

    def _weighted(self, sources_df: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            source_keys = array(*(_source_key(lit(name)) for name in self.weights))
            weight_map = map_from_arrays(
                source_keys, lit([float(w) for w in self.weights.values()])
            )
            return sources_df.withColumn(
                "weight", zeroifnull(try_element_at(weight_map, "source"))
            )
        ranked_df = with_prefix_sums(sources_df, [], ["source"], lit(1), "rank")
        weight_index = (col("rank") % len(self.weights)).cast("int")
        return ranked_df.withColumn(
            "weight", lit([float(w) for w in self.weights])[weight_index]
        )

    def _words_per_weight(self, sources_df: DataFrame) -> float:
        """Increase the words per unit of weight until no additional source is exhausted."""
        words_per_weight, prev_num_exhausted = 0.0, None
        while True:
            is_exhausted = col("supply") <= col("weight") * words_per_weight
            num_exhausted, remaining_budget, remaining_weight = sources_df.agg(
                count_if(is_exhausted),
                F.sum("source_size") * self.volume
                - F.sum(is_exhausted.cast("long") * col("supply")),
                F.sum(when(~is_exhausted, col("weight"))),
            ).first()
            if num_exhausted == prev_num_exhausted or not remaining_weight:
                return words_per_weight
            words_per_weight = max(
                words_per_weight, remaining_budget / remaining_weight
            )
            prev_num_exhausted = num_exhausted


def _source_key(name: Column) -> Column:
    """Build a non-null join key that preserves the sort order of source names, null last."""
    return coalesce(concat(lit("0"), name.cast("string")), lit("1")).alias("source")


def _size_within_budget(budget: Column) -> Column:
    return greatest(least(budget - col("before"), "size"), lit(0))


def _find_cutoffs(ordered_df: DataFrame) -> DataFrame:
    """Find the key where each source's last epoch ends and the word budget left for its rows."""
    key_totals_df = ordered_df.groupBy("source", "epochs", "last_epoch", "key").agg(
        (col("last_epoch") - F.min("before")).alias("words_left"),
        F.sum("size").alias("size"),
    )
    cutoffs_df = key_totals_df.where(
        (col("words_left") >= 0) & (col("words_left") < col("size"))
    )
    return cutoffs_df.select(
        "source", "epochs", col("key").alias("cut_key"), "words_left"
    )


def _allocate_cutoff_documents(cutoff_docs: DataFrame) -> DataFrame:
    """Fill each source's remaining budget from the rows at its cutoff key, truncating as needed."""
    text = col("document.text")
    sizes_df = with_row_ids(cutoff_docs.withColumn("size", word_count(text)), "cut")
    prefix_sums_df = with_prefix_sums(
        sizes_df, ["source"], ["size", "row"], col("size"), "before"
    )
    allocated_words = _size_within_budget(col("words_left"))
    truncated_text = regexp_substr(
        text, format_string(r"^(?:\s*+\S++){%d}+", allocated_words)
    )
    truncated_doc = with_text(
        col("document"), cutoff_docs.schema["document"].dataType, truncated_text
    )
    document = when(allocated_words < col("size"), truncated_doc).otherwise(
        col("document")
    )
    return (
        prefix_sums_df.where(allocated_words > 0)
        .select(document.alias("document"))
        .select("document.*")
    )
