"""A linear-chain conditional random field (CRF) for word-level language identification.

A word's features are its byte n-grams, prefixes, suffixes and lexicon membership
(Lafferty et al., 2001; King and Abney, "Labeling the Languages of Words in Mixed-Language
Documents", 2013). Training texts are monolingual, so transitions are learned from synthetic
code-switched chains, built by splicing together runs of their words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from batchward.llm.chains import forward_backward
from batchward.llm.vectors import Parts, lengths_to_offsets, concat_ranges, utf8_bytes

_HASH_BITS = 17
_MAX_NGRAM_LENGTH = 4
_LEXICON_WORDS = 300
_MEAN_RUN_WORDS = 24
_RUNS_PER_CHAIN = 4
_RUNS_PER_STEP = 256
# A word has dozens of features but only one transition, so transitions need a higher learning rate.
_FEATURE_LEARNING_RATE = 0.08
_TRANSITION_LEARNING_RATE = 0.7
# Clip scores so that no single word can rule out a language. This also prevents underflow.
_MIN_SCORE = -20.0


def extract_alphabetic_words(texts: pa.Array) -> Parts:
    """Return the words containing a letter, lowercased and with only letters and marks kept."""
    words = Parts.words(texts)
    words = words.where(words.each(pc.match_substring_regex(words.vocabulary, r"\pL")))
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+", ""
    )
    encoded = normalized.dictionary_encode()
    return Parts(encoded.dictionary, words.each(encoded.indices), words.counts)


@dataclass(frozen=True)
class WordTagger:
    """A fitted CRF over ``languages``, with one lexicon and one row of ``weights`` per language."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: list[str], n_steps: int, seed: int
    ) -> "WordTagger":
        """Maximise the conditional likelihood of synthetic chains with ``n_steps`` of AdaGrad."""
        words = extract_alphabetic_words(texts)
        has_words = words.counts > 0
        languages, label_ids = np.unique(
            np.array(labels, object)[has_words], return_inverse=True
        )
        label_ids = np.repeat(label_ids, words.counts[has_words])
        ids_by_language = [
            words.ids[label_ids == label] for label in range(len(languages))
        ]
        tagger = cls(
            languages.tolist(),
            [words.vocabulary.take(_most_frequent_ids(ids)) for ids in ids_by_language],
            np.zeros((len(languages), 2**_HASH_BITS + len(languages)), np.float32),
            np.zeros((len(languages), len(languages)), np.float32),
        )
        rng = np.random.default_rng(seed)
        param_groups = [
            (tagger.weights, np.ones_like(tagger.weights), _FEATURE_LEARNING_RATE),
            (
                tagger.transitions,
                np.ones_like(tagger.transitions),
                _TRANSITION_LEARNING_RATE,
            ),
        ]
        for _ in range(n_steps if ids_by_language else 0):
            gradients = tagger._gradients(
                words.vocabulary, *_sample_mixed_language_chains(ids_by_language, rng)
            )
            for (params, sum_squares, learning_rate), gradient in zip(
                param_groups, gradients, strict=True
            ):
                sum_squares += gradient**2
                params += learning_rate * gradient / np.sqrt(sum_squares)
        return tagger

    def marginals(self, words: Parts) -> np.ndarray:
        """Return the probability of each language (rows) per word (columns), given its text."""
        is_start = np.zeros(len(words.ids), bool)
        is_start[lengths_to_offsets(words.counts)[:-1][words.counts > 0]] = True
        return self._infer(self._features(words.vocabulary), words.ids, is_start)[0]

    def _features(self, vocabulary: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Extract sparse features as (word ids, feature ids) pairs, with one column per word id.

        Words are padded with spaces, so an n-gram containing a space is a prefix or a suffix.
        """
        space, empty = (pa.scalar(text, vocabulary.type) for text in (" ", ""))
        padded = pc.binary_join_element_wise(space, vocabulary, space, empty)
        content, lengths = utf8_bytes(padded)
        byte_positions = concat_ranges(0, lengths)
        ngrams = np.empty((_MAX_NGRAM_LENGTH, len(content)), np.uint32)
        ngrams[0] = content
        for lookback in range(1, _MAX_NGRAM_LENGTH):
            extended = np.roll(ngrams[lookback - 1], 1) << 8 | content
            ngrams[lookback] = np.where(byte_positions >= lookback, extended, 0)
        hashed = ngrams * np.uint32(0x9E3779B1) >> (32 - _HASH_BITS)

        features = [
            (np.repeat(np.arange(len(lengths)), lengths), hashed.astype(np.intp))
        ]
        for feature_id, lexicon in enumerate(self.lexicons, 2**_HASH_BITS):
            matched_ids = np.flatnonzero(
                pc.is_in(vocabulary, lexicon).to_numpy(zero_copy_only=False)
            )
            features.append((matched_ids, np.full((1, len(matched_ids)), feature_id)))
        return features

    def _infer(self, features: list, ids: np.ndarray, is_start: np.ndarray) -> tuple:
        vocab_size = features[0][0][-1] + 1
        scores = np.zeros((len(self.languages), vocab_size), np.float32)
        for label_scores, weights in zip(scores, self.weights, strict=True):
            for word_ids, feature_ids in features:
                label_scores += np.bincount(
                    word_ids, weights.take(feature_ids).sum(axis=0), vocab_size
                )
        potentials = np.exp(np.maximum(scores - scores.max(axis=0), _MIN_SCORE))
        return forward_backward(
            potentials.take(ids, axis=1), is_start, np.exp(self.transitions)
        )

    def _gradients(
        self,
        vocabulary: pa.Array,
        ids: np.ndarray,
        label_ids: np.ndarray,
        is_start: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature and transition gradients: observed minus expected counts."""
        unique_ids, ids = np.unique(ids, return_inverse=True)
        features = self._features(vocabulary.take(unique_ids))
        marginals, expected = self._infer(features, ids, is_start)
        weight_gradients = np.zeros_like(self.weights)
        for label, gradient in enumerate(weight_gradients):
            residuals = np.bincount(
                ids, (label_ids == label) - marginals[label]
            ).astype(np.float32)
            for word_ids, feature_ids in features:
                np.add.at(
                    gradient,
                    feature_ids.ravel(),
                    np.tile(residuals[word_ids], len(feature_ids)),
                )
        observed = np.zeros_like(expected)
        np.add.at(observed, (label_ids[:-1], label_ids[1:]), ~is_start[1:])
        return weight_gradients, observed - expected


def _most_frequent_ids(ids: np.ndarray) -> np.ndarray:
    counts = np.bincount(ids)
    top_ids = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
    return top_ids[counts[top_ids] > 1]


def _sample_mixed_language_chains(
    ids_by_language: list[np.ndarray], rng: np.random.Generator
) -> tuple:
    """Sample chains of word runs in random languages. Return ids, labels and a chain start mask."""
    labels = rng.integers(len(ids_by_language), size=_RUNS_PER_STEP)
    lengths = rng.geometric(1 / _MEAN_RUN_WORDS, _RUNS_PER_STEP)
    runs = [
        ids_by_language[label].take(
            rng.integers(len(ids_by_language[label])) + np.arange(length), mode="wrap"
        )
        for label, length in zip(labels, lengths, strict=True)
    ]
    is_start = np.zeros(lengths.sum(), bool)
    is_start[lengths_to_offsets(lengths)[:-1:_RUNS_PER_CHAIN]] = True
    return np.concatenate(runs), np.repeat(labels, lengths), is_start
