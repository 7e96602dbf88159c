"""Test token ids against the reference tokenizer and both packers with exact round trips."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from batchward.llm import tokenizing
from batchward.llm.best_fit import best_fit_decreasing
from batchward.llm.grouping_genetics import Island
from batchward.llm.sequence_packing import EvolutionConfig, ids_checksum, pack_sequences
from batchward.llm.token_matrices import MatrixPacker, as_matrices, assemble_sequences
from batchward.llm.tokenizing import DEFAULT_FILE, TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_from_texts, generate_text
from tests.support import column, group_rows, collect_records

END, PAD, CAPACITY = 2, 0, 64
BOUNDARY_LENGTH_TEXTS = [" a" * count for count in (62, 63, 64, 127, 128)]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *BOUNDARY_LENGTH_TEXTS,
    *(generate_text(n, 1 + n % 37) for n in range(200)),
]


def get_tokenizer_path(filename: str = DEFAULT_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder.from_file()


@pytest.fixture(scope="module")
def expected_ids() -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        for text in TEXTS
    ]


@pytest.mark.parametrize("name", [DEFAULT_FILE, "word_bpe_49k.json"])
def test_ids_match_reference_tokenizer_when_cache_overflows(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 300)
    path = get_tokenizer_path(name)
    rng = random.Random(0)
    encoder = TextEncoder.from_file(path)
    tokenizer = Tokenizer.from_file(path)
    fragments = [*"ab s'.,!1é中😀\n\t  \x1c", "  ", "'ll", "the", "<|endoftext|>"]
    for _ in range(30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(50)
        ]
        ids, counts = encoder.encode(pa.array(texts))
        actual = [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_decreasing_matches_linear_search(capacity):
    lengths = np.random.default_rng(capacity).integers(1, capacity + 1, 400)
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    assert sorted(
        np.bincount(best_fit_decreasing(lengths, capacity), lengths)
    ) == sorted(bin_loads)


@pytest.mark.parametrize("pad_id", [PAD, 70_000])
def test_matrix_packing_round_trips_documents(
    spark, tmp_path, encoder, expected_ids, pad_id
):
    output_dir = tmp_path / "tokens"
    MatrixPacker(CAPACITY, END, pad_id).write(
        make_documents_from_texts(spark, TEXTS), encoder, str(output_dir)
    )
    assert_documents_intact(pq.read_table(output_dir), expected_ids, pad_id)


def test_genetic_packing_round_trips_documents(spark, encoder, expected_ids):
    pieces_df = pack_sequences(
        make_documents_from_texts(spark, TEXTS), encoder, CAPACITY, END
    )
    sequences_df = assemble_sequences(pieces_df, CAPACITY, 70_000)
    assert_documents_intact(sequences_df.toArrow(), expected_ids, 70_000)


def assert_documents_intact(
    sequences: pa.Table, expected_ids: list[list[int]], pad_id: int
) -> None:
    ids, positions, boundaries = as_matrices(sequences)
    assert (
        ids.shape == positions.shape == (len(set(sequences["sequence_id"])), CAPACITY)
    )

    pieces = defaultdict(dict)
    for row_idx, sequence in enumerate(sequences.to_pylist()):
        assert (ids[row_idx, sequence["n_tokens"] :] == pad_id).all()
        assert {row_idx * CAPACITY + end for end in sequence["cu_seqlens"]} <= set(
            boundaries.tolist()
        )
        spans = pairwise(sequence["cu_seqlens"])
        for segment, (start, end) in zip(sequence["segments"], spans, strict=True):
            assert positions[row_idx, start:end].tolist() == list(range(end - start))
            pieces[segment["doc_id"]][segment["start"]] = ids[
                row_idx, start:end
            ].tolist()
    for doc_id, expected in enumerate(expected_ids):
        assert [
            i for _, piece in sorted(pieces[doc_id].items()) for i in piece
        ] == expected
        assert len(pieces[doc_id]) == -(-len(expected) // CAPACITY)


def test_pieces_are_contiguous_within_documents_and_sequences(
    spark, encoder, expected_ids
):
    config = EvolutionConfig(pool_pieces=120)
    pieces = collect_records(
        pack_sequences(
            make_documents_from_texts(spark, TEXTS), encoder, CAPACITY, END, config
        )
    )
    by_document = group_rows(pieces, "doc_id")
    for doc_id, ids in enumerate(expected_ids):
        lengths = column(by_document[doc_id], "length", "piece")
        assert sum(lengths) == len(ids) and set(lengths[1:]) <= {CAPACITY}
        assert (
            column(by_document[doc_id], "start", "piece")
            == [0, *accumulate(lengths)][:-1]
        )
        for piece in by_document[doc_id]:
            expected = np.array(ids[piece["start"] :][: piece["length"]], "<u4")
            assert piece["ids"] == expected.tobytes()
    sequences = group_rows(pieces, "sequence_id")
    for sequence in sequences.values():
        *offsets, end = 0, *accumulate(column(sequence, "length", "offset"))
        assert column(sequence, "offset", "offset") == offsets and end <= CAPACITY
    assert len(sequences) <= 1.02 * sum(map(len, expected_ids)) / CAPACITY


def test_manifest_contains_checksum_of_every_piece(spark, encoder, expected_ids):
    manifest_df = pack_sequences(
        make_documents_from_texts(spark, TEXTS),
        encoder,
        1024,
        END,
        content=ids_checksum(),
    )
    assert (
        manifest_df.columns[:7]
        == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in expected_ids]
    assert column(manifest_df, "ids_crc32", "doc_id") == checksums


def test_genetic_packing_beats_best_fit_on_triplet_instance(spark, encoder):
    rng = random.Random(0)
    pairs = [(rng.randint(38, 49), rng.randint(25, 26)) for _ in range(40)]
    lengths = np.array([length for a, b in pairs for length in (a, b, 100 - a - b)])
    docs = make_documents_from_texts(
        spark, [" a" * (length - 1) for length in lengths.tolist()]
    )
    num_sequences = (
        pack_sequences(docs, encoder, 100, END).select("sequence_id").distinct().count()
    )
    assert num_sequences <= 41 < best_fit_decreasing(lengths, 100).max()


def test_crossover_injects_donor_bins_and_reinserts_displaced_items():
    island = Island(np.array([6, 4, 5, 5, 3]), 10, np.random.default_rng(0))
    child = island.crossed(
        host=np.array([0, 1, 1, 2, 0]), donor=np.array([0, 0, 1, 2, 3])
    )
    assert child[0] == child[1] and child[2] == child[3]
    assert sorted(np.bincount(child, island.lengths)) == [3, 10, 10]
