"""Test near-duplicate clustering against brute force, plus signatures and connected components."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from batchward.llm import queries
from batchward.llm.bags import Bags
from batchward.llm.components import connected_components
from batchward.llm.documents import DOCUMENTS
from batchward.llm.near_dedup import NearDeduplicator
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_from_texts,
    generate_text,
    split_words,
)
from tests.support import column, collect_records, make_df, stored


def bag_of(text: str | None) -> Counter:
    words = [word.lower() for word in split_words(text)]
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def jaccard_similarity(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def cluster_by_brute_force(texts: list) -> list[int]:
    bags, labels = list(map(bag_of, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and jaccard_similarity(bags[a], bags[b]) >= 0.8:
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    words = text.split()
    for i in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def make_adversarial_corpus() -> list:
    """Build chained near-duplicates, variants around the threshold, boilerplate and repetitive texts."""
    story = generate_text("story", 400).split()
    page = generate_text("page", 120)
    footer = generate_text("footer", 100)
    return [
        *(" ".join(story[start : start + 100]) for start in range(0, 300, 10)),
        *(apply_random_edits(page, 1 + seed % 4, seed) for seed in range(70)),
        *(f"{generate_text(seed, 8 + seed)} {footer}" for seed in range(50)),
        *("ha " * count for count in (3, 4, 44, 54, 68, 200)),
        *[page.upper(), footer, footer, *EDGE_CASE_TEXTS],
    ]


@pytest.mark.parametrize(
    ("block_shingles", "plans"),
    [(250_000, "spark"), (1500, "spark"), (2500, "large_input_plans")],
)
def test_clusters_match_brute_force(spark, request, block_shingles, plans):
    request.getfixturevalue(plans)
    texts = make_adversarial_corpus()
    expected = cluster_by_brute_force(texts)
    rows = collect_records(
        NearDeduplicator(block_shingles=block_shingles).classes(
            make_documents_from_texts(spark, texts)
        )
    )
    assert column(rows, "class_id", "doc_id") == expected
    assert column(rows, "class_size", "doc_id") == list(map(expected.count, expected))
    assert {row["doc_id"] for row in rows if row["kept"]} == set(expected)


def test_query_finds_near_duplicates_in_sample(spark, sample_dir):
    expected = cluster_by_brute_force(
        column(stored(DOCUMENTS, sample_dir), "text", "doc_id")
    )
    assert len(set(expected)) < len(expected)
    assert (
        column(queries.near_dedup(spark, sample_dir), "class_id", "doc_id") == expected
    )


@pytest.mark.parametrize(
    "weights",
    [([1], [3]), ([5], [7]), ([1000], [1250]), ([1, 2, 9, 40], [6, 2, 1, 33])],
)
def test_signature_collision_rate_approximates_weighted_jaccard(weights):
    left, right = map(np.array, weights)
    shingles = np.tile(np.arange(len(left), dtype=np.uint64), 2)
    bags = Bags(shingles, np.concatenate([left, right]), np.array([len(left)] * 2))
    collision_rate = np.equal(*bags.signatures(4096)).mean()
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert collision_rate == pytest.approx(expected, abs=0.025)


def test_signatures_are_independent_of_batching():
    texts = [
        "one",
        generate_text(1, 30) * 3,
        "",
        generate_text(2, 60_000),
        generate_text(3, 200),
    ]
    batched = Bags.of(pa.array(texts), 5).signatures(160)
    unbatched = [Bags.of(pa.array([text]), 5).signatures(160)[0] for text in texts]
    assert np.array_equal(batched, unbatched)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(100, 130)),
    ]
    edges_df = make_df(
        spark, "node bigint, root bigint", [(max(edge), min(edge)) for edge in edges]
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 130), 999], 100
    )
    assert dict(connected_components(edges_df).collect()) == expected
