"""Word-level language identification for documents that may mix languages.

A ``WordTagger`` is fitted on a bounded sample of labelled documents. It then labels every word of
each full text within its partition, with no shuffle. A document's language is the one with the
highest mean probability across its words, and that mean is its score.

Null texts and texts without letters are labelled ``und`` with score 0, as is every text if there
was no training data. Rows with a null text or language do not contribute to training. Ties go to
the first language in code point order. Every row produces one result, even with a null or duplicate
id. Predictions depend only on ``text``, and empty input produces empty output.
"""

from collections.abc import Collection, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from batchward.llm.documents import doc_id, text_or_empty
from batchward.llm.tables import join_lookup
from batchward.llm.vectors import (
    lengths_to_offsets,
    configure_small_batches,
    run_starts,
    run_sums,
    iter_text_slices,
)
from batchward.llm.word_tagger import WordTagger, extract_alphabetic_words
from batchward.workspace import stored

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "lang_pred string, score double,"
    " segments array<struct<lang: string, first_word: bigint, n_words: bigint>>"
)


def fit_tagger(
    labelled_docs: DataFrame,
    sample_documents: int = 2000,
    sample_chars: int = 1000,
    steps: int = 60,
    seed: int = 0,
) -> WordTagger:
    """Fit a tagger on at most ``sample_documents`` rows, sampled evenly from each ``lang``.

    Each row contributes one passage of at most ``sample_chars`` characters from a random offset.
    """
    hashed_df = labelled_docs.where(isnotnull("lang")).select(
        col("lang").cast("string"),
        text_or_empty(),
        xxhash64(lit(seed), doc_id()).alias("draw"),
    )
    counts_df = stored(hashed_df.groupBy("lang").count(), "languages")
    # Estimate each row's rank in a random ordering of its language, then sample the lowest ranks.
    expected_rank = (col("draw") / 2.0**64 + 0.5) * col("count")
    is_candidate = expected_rank <= lit(
        2.0 * sample_documents / max(counts_df.count(), 1)
    )
    start = pmod("draw", greatest(length("text") - sample_chars, lit(0)) + 1) + 1
    passage = substring("text", start, sample_chars).alias("text")
    sample = (
        join_lookup(hashed_df, counts_df, "lang", spread_by="draw")
        .where(is_candidate)
        .select(expected_rank.alias("place"), "lang", passage)
        .orderBy("place", "lang", "text")
        .limit(sample_documents)
        .toArrow()
    )
    return WordTagger.fit(
        sample["text"].combine_chunks(), sample["lang"].to_pylist(), steps, seed
    )


def identify_languages(docs: DataFrame, tagger: WordTagger) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``segments`` for each row.

    A segment is a run of consecutive words in one ``lang``. Its ``first_word`` and ``n_words``
    count only words that contain a letter.
    """
    configure_small_batches(docs.sparkSession)
    return docs.select(
        doc_id(), _build_prediction_column(tagger).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    tagger: WordTagger,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``."""
    configure_small_batches(docs.sparkSession)
    allowed_languages = tagger.languages if languages is None else list(languages)
    prediction = _build_prediction_column(tagger)
    return docs.where(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _build_prediction_column(tagger: WordTagger) -> Column:
    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_text_slices(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            yield _predict_batch(tagger, batch["text"])

    return predict(text_or_empty())


def _predict_batch(tagger: WordTagger, texts: pa.Array) -> pa.Array:
    words = extract_alphabetic_words(texts)
    if tagger.languages and len(words.ids):
        marginals = tagger.marginals(words)
    else:
        words, marginals = words.where(np.zeros(len(words.ids), bool)), np.zeros((1, 0))
    lang_codes = pa.array([UNDETERMINED, *tagger.languages])
    scores = np.array([run_sums(row, words.counts) for row in marginals], np.float64)
    scores /= np.maximum(words.counts, 1)
    top_lang_indices = np.where(words.counts > 0, scores.argmax(axis=0) + 1, 0)

    labels = marginals.argmax(axis=0)
    doc_indices = words.owners()
    doc_offsets = lengths_to_offsets(words.counts)
    segment_starts = run_starts(doc_indices * len(lang_codes) + labels)
    segments = _build_struct_array(
        lang=lang_codes.take(labels[segment_starts] + 1),
        first_word=segment_starts - doc_offsets[doc_indices[segment_starts]],
        n_words=np.diff(segment_starts, append=len(labels)),
    )
    return _build_struct_array(
        lang_pred=lang_codes.take(top_lang_indices),
        score=scores.max(axis=0).round(4).clip(0, 1),
        segments=pa.ListArray.from_arrays(
            np.searchsorted(segment_starts, doc_offsets), segments
        ),
    )


def _build_struct_array(**fields: Iterable) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
