"""Tests for the word-level language tagger: inference against brute force and held-out accuracy."""

from itertools import pairwise, product

import numpy as np
import pytest

from batchward.llm import queries
from batchward.llm.chains import forward_backward
from batchward.llm.documents import DOCUMENTS
from batchward.llm.language_id import fit_tagger, identify_languages, filter_by_language
from tests.llm.corpus import make_documents, make_documents_from_texts, generate_text
from tests.support import column, collect_records, stored


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["en"] * 60 + ["de"] * 6 + ["es"] * 6
    rows = [
        (n, generate_text(n, 80, lang), lang, "web") for n, lang in enumerate(languages)
    ]
    return make_documents(
        spark, [*rows, (100, "123", "xx", "web"), (101, "unlabelled", None, "web")]
    )


@pytest.fixture(scope="module")
def tagger(labelled):
    return fit_tagger(labelled, sample_documents=30)


def test_marginals_and_transition_counts_match_brute_force():
    rng = np.random.default_rng(0)
    potentials = rng.random((3, 6)) + 0.1
    transitions = rng.random((3, 3)) + 0.1
    start_mask = np.array([True, False, False, True, True, False])
    marginals = np.zeros((3, 6))
    counts = np.zeros((3, 3))
    for labels in product(range(3), repeat=6):
        pairs = [
            pair
            for pair, is_start in zip(pairwise(labels), start_mask[1:], strict=True)
            if not is_start
        ]
        weight = potentials[labels, range(6)].prod() * np.prod(
            [transitions[p] for p in pairs]
        )
        marginals[labels, range(6)] += weight
        np.add.at(counts, tuple(zip(*pairs, strict=True)), weight)
    total = marginals[:, 0].sum()
    actual = forward_backward(potentials, start_mask, transitions)
    assert np.allclose(actual[0], marginals / total) and np.allclose(
        actual[1], counts / total
    )


def test_evidence_propagates_across_long_sequence():
    potentials = np.ones((2, 1500))
    start_mask = np.arange(1500) == 0
    potentials[:, 700] = 1, 1e-9
    marginals, _ = forward_backward(
        potentials, start_mask, np.array([[0.999, 0.001], [0.001, 0.999]])
    )
    assert np.allclose(
        marginals[0], 0.5 + 0.5 * 0.998 ** abs(np.arange(1500) - 700), atol=1e-4
    )


def test_segments_code_switched_text_at_language_boundaries(spark, tagger):
    text = f"{generate_text('a', 30, 'de')} 2024 {generate_text('b', 10, 'es')}! {generate_text('c', 10, 'en')}"
    (prediction,) = collect_records(
        identify_languages(make_documents_from_texts(spark, [text]), tagger)
    )
    assert [tuple(segment.values()) for segment in prediction["segments"]] == [
        ("de", 0, 30),
        ("es", 30, 10),
        ("en", 40, 10),
    ]
    assert (prediction["lang_pred"], prediction["score"]) == (
        "de",
        pytest.approx(0.6, abs=0.03),
    )


def test_learned_transitions_assign_surrounding_language_to_unknown_word(spark, tagger):
    texts = [
        f"{generate_text(1, 5, lang)} ωω {generate_text(2, 5, lang)}"
        for lang in tagger.languages
    ]
    segments_per_doc = column(
        identify_languages(make_documents_from_texts(spark, texts), tagger),
        "segments",
        "doc_id",
    )
    assert [
        [segment["lang"] for segment in segments] for segments in segments_per_doc
    ] == [["de"], ["en"], ["es"]]


def test_rejects_texts_without_letters_or_dominant_language(spark, tagger):
    mixed_text = f"{generate_text(1, 20, 'de')} {generate_text(1, 20, 'es')}"
    docs = make_documents_from_texts(
        spark,
        [
            None,
            "",
            "12 + 3 😀",
            mixed_text,
            generate_text(1, 20, "es"),
            generate_text(1, 20, "de"),
        ],
    )
    predictions = collect_records(identify_languages(docs, tagger))
    assert column(predictions, "lang_pred", "doc_id")[:3] == ["und"] * 3
    assert column(predictions, "score", "doc_id")[:3] == [0.0] * 3
    assert column(filter_by_language(docs, tagger), "doc_id", "doc_id") == [4, 5]
    assert column(
        filter_by_language(docs, tagger, languages={"de"}), "doc_id", "doc_id"
    ) == [5]


def test_predicts_undetermined_without_training_labels(spark):
    docs = make_documents(spark, [(1, "words", None, "web")])
    assert identify_languages(docs, fit_tagger(docs)).first().lang_pred == "und"


def test_model_does_not_depend_on_partitioning(labelled, tagger):
    refitted_tagger = fit_tagger(labelled.repartition(3), sample_documents=30)
    assert np.array_equal(refitted_tagger.weights, tagger.weights)


def test_held_out_accuracy(spark, samples):
    data_dir = str(samples / "sf0.01")
    true_labels = {row["doc_id"]: row["lang"] for row in stored(DOCUMENTS, data_dir)}
    held_out = collect_records(queries.language_id(spark, data_dir).where("held_out"))
    assert len(held_out) > 200
    assert (
        np.mean([row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out])
        >= 0.99
    )
