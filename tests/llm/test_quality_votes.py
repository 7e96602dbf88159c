"""Test text statistics against reference counts and the label model against ground truth."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from batchward.llm import queries
from batchward.llm.documents import DOCUMENTS
from batchward.llm.quality_votes import BAD, GOOD, LabelModel, score_quality
from batchward.llm.text_statistics import compute_text_statistics
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_from_texts, split_words
from tests.support import column, collect_records, stored


def compute_reference_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
    }


def test_statistics_match_reference_counts(spark, sample_dir):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "a b c", "a b c", "a a a a"]
    texts += column(stored(DOCUMENTS, sample_dir), "text", "doc_id")
    texts += ["".join(rng.choices("ab#é  \n\r", k=40)) for _ in range(300)]
    for row in collect_records(
        compute_text_statistics(make_documents_from_texts(spark, texts))
    ):
        expected = compute_reference_counts(texts[row["doc_id"]])
        assert {name: row[name] for name in expected} == expected, texts[row["doc_id"]]


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.6, 0.97])
    accuracy_on_bad = np.array([0.8, 0.7, 0.9, 0.5, 0.6])
    is_good = rng.random((50_000, 1)) < 0.7
    voted_good = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, 1 - accuracy_on_bad
    )
    votes = np.where(voted_good, GOOD, BAD) * (rng.random((50_000, 5)) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    good_doc_posterior, bad_doc_posterior = model.posterior(
        np.array([[0, GOOD, 0, BAD, 0], [BAD, 0, 0, GOOD, 0]])
    )
    assert good_doc_posterior > 0.5 > bad_doc_posterior


def test_texts_without_words_fail_quality_check(spark):
    scored_df, _ = score_quality(
        make_documents_from_texts(spark, [None, "", " \n", "word"])
    )
    assert column(scored_df, "passed", "doc_id") == [False, False, False, True]


def test_predictions_match_held_out_labels(spark, samples):
    data_dir = samples / "sf0.01"
    labels = pq.read_table(data_dir / "labels.parquet").to_pylist()
    ground_truth = {row["doc_id"]: row["quality"] == 1 for row in labels}
    rows = collect_records(queries.quality_filter(spark, str(data_dir)))
    assert not any(row["kept"] for row in rows if row["base_failed"])
    predictions = [
        row for row in rows if row["doc_id"] in ground_truth and not row["base_failed"]
    ]
    assert sum(not row["kept"] for row in predictions) > 10
    assert (
        np.mean([row["kept"] == ground_truth[row["doc_id"]] for row in predictions])
        >= 0.99
    )
