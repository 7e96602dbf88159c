"""Test every query and stage on nulls, duplicates, huge texts, column conflicts and empty input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from batchward.llm import queries
from batchward.llm.documents import DOCUMENTS
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import collect_records

ROW_PRESERVING_QUERIES = [
    queries.language_id,
    queries.personal_data,
    queries.redacted_documents,
    queries.exact_dedup,
    queries.near_dedup,
    queries.source_mix,
    queries.license_scan,
    queries.balanced_shards,
    queries.quality_filter,
]
PACKING_QUERIES = [queries.token_matrices, queries.training_sequences]
QUERIES = [*ROW_PRESERVING_QUERIES, *PACKING_QUERIES, queries.sequence_packing]
STAGES = [stage for _, stage in corpus_pipeline.STAGES]
CONFLICTING_COLUMN_NAMES = (
    "row key word bits size document identity kept score found count digest words node"
).split()

LONG_ID = -(2**63)
ROWS = [
    *[(doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    *[(20, generate_text(1, 60), "en", "web")] * 3,
    (20, generate_text(2, 60), None, None),
    (None, generate_text(3, 60, "de"), "de", "books"),
    (None, generate_text(4, 60, "de"), "de", None),
    (None, None, None, None),
    (LONG_ID, generate_text(5, 60_000), "en", ""),
    (2**63 - 1, "y" * 300_000, None, "web"),
    (30, "7 " * 30_000 + "a@b" + ".c" * 30_000 + " cc by" * 10_000, None, "web"),
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run every query and stage on each table concurrently and yield the futures."""
    docs = make_documents(spark, ROWS).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )
    data_dirs = {name: str(tmp_path_factory.mktemp(name)) for name in ("odd", "empty")}
    docs.write.parquet(DOCUMENTS.path(data_dirs["odd"]))
    docs.where("false").write.parquet(DOCUMENTS.path(data_dirs["empty"]))

    def run(function, data_dir: str) -> list[dict]:
        input_dfs = [DOCUMENTS.read(spark, data_dir)] if function in STAGES else []
        return collect_records(function(spark, *input_dfs, data_dir))

    with ThreadPoolExecutor(6) as pool:
        yield {
            (function, table): pool.submit(run, function, data_dir)
            for function in (*QUERIES, *STAGES)
            for table, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("function", [*QUERIES, *STAGES])
def test_empty_input_returns_no_rows(results, function):
    assert results[function, "empty"].result() == []


@pytest.mark.parametrize("query", ROW_PRESERVING_QUERIES)
def test_returns_one_row_per_input_row(results, query):
    rows = results[query, "odd"].result()
    assert Counter(row["doc_id"] for row in rows) == Counter(row[0] for row in ROWS)


@pytest.mark.parametrize(
    ("query", "doc_id", "expected"),
    [
        (queries.language_id, 0, {"lang_pred": "und", "score": 0}),
        (queries.language_id, LONG_ID, {"lang_pred": "en"}),
        (queries.personal_data, 0, {"n_email": 0, "spans": ""}),
        (queries.personal_data, 30, {"n_card": 0, "spans": "email:60000:120003"}),
        (queries.redacted_documents, 0, {"text": None, "key": "key"}),
        (queries.redacted_documents, 30, {"n_chars": 120_007, "document": "document"}),
        (queries.exact_dedup, 0, {"keep_id": 2, "group_size": 4}),
        (queries.near_dedup, 2, {"class_id": 0, "class_size": 4}),
        (queries.source_mix, 0, {"size": 0, "taken": 0}),
        (queries.source_mix, LONG_ID, {"size": 60_000, "source_size": 60_000}),
        (
            queries.license_scan,
            0,
            {"n_words": 0, "first_word": None, "labels": "", "score": 0},
        ),
        (
            queries.license_scan,
            30,
            {"n_base": 10_000, "first_word": 60_002, "last_word": 80_000},
        ),
        (queries.balanced_shards, 0, {"size": 1, "text_crc32": 0}),
        (queries.quality_filter, 0, {"n_words": 0, "kept": False}),
        (queries.quality_filter, 30, {"n_words": 50_001, "n_repeat_words": 50_000}),
    ],
)
def test_handles_null_and_very_long_texts(results, query, doc_id, expected):
    (row,) = (row for row in results[query, "odd"].result() if row["doc_id"] == doc_id)
    assert {name: row[name] for name in expected} == expected


@pytest.mark.parametrize("packer", PACKING_QUERIES)
def test_every_row_is_packed(results, packer):
    pieces = results[queries.sequence_packing, "odd"].result()
    sequences = results[packer, "odd"].result()
    segments = [segment for sequence in sequences for segment in sequence["segments"]]
    for chunks in (pieces, segments):
        first_chunk_counts = Counter(
            chunk["doc_id"] for chunk in chunks if chunk["piece"] == 0
        )
        assert first_chunk_counts == Counter(row[0] for row in ROWS)
    assert sum(piece["length"] for piece in pieces) == sum(
        row["n_tokens"] for row in sequences
    )


@pytest.mark.parametrize("stage", STAGES[:-1])
def test_stages_preserve_extra_columns(results, stage):
    rows = results[stage, "odd"].result()
    assert list(rows[0]) == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMN_NAMES,
    ]
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.exact_dedup, corpus_pipeline.near_dedup]
)
def test_deduplicates_by_text_regardless_of_doc_id(results, stage):
    id_counts = Counter(row["doc_id"] for row in results[stage, "odd"].result())
    assert (
        id_counts[20],
        id_counts[None],
        id_counts[0] + id_counts[1] + id_counts[2],
    ) == (2, 2, 1)
