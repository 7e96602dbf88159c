"""Test the corpus pipeline end to end and check constraints on its query plans."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from batchward.llm import queries
from batchward.llm.__main__ import main
from batchward.llm.documents import DOCUMENTS
from tests.llm.corpus import make_documents, generate_text
from tests.support import group_rows, collect_records


def test_pipeline_applies_every_stage(spark, tmp_path):
    languages = ["en", "de"] * 6
    clean_rows = [
        (n, generate_text(n, 100, lang), lang, "ab"[n // 6])
        for n, lang in enumerate(languages)
    ]
    first_text = clean_rows[0][1]
    rejected_rows = [
        (20, "1 2 3", "en", "a"),
        (21, f"{generate_text(21, 50)} {generate_text(21, 50, 'de')}", None, "a"),
        (22, first_text.replace(" ", "", 60), "en", "a"),
        (23, f"{first_text} afterthought", "en", "a"),
    ]
    make_documents(spark, clean_rows + rejected_rows).write.parquet(
        DOCUMENTS.path(tmp_path)
    )
    pieces = collect_records(corpus_pipeline.run(spark, str(tmp_path)))

    # Of the 1800-word budget, source "a" is capped at 1200 and "b" supplies the remaining 600.
    epochs = {
        doc_id: len(group_rows(doc_pieces, "row"))
        for doc_id, doc_pieces in group_rows(pieces, "doc_id").items()
    }
    assert epochs == {n: 2 if n < 6 else 1 for n in range(12)}
    assert len(group_rows(pieces, "sequence_id")) < len(pieces)


@pytest.mark.parametrize(
    "query",
    [
        queries.personal_data,
        queries.exact_dedup,
        queries.source_mix,
        queries.license_scan,
    ],
)
def test_native_operators_do_not_start_python_workers(
    spark, sample_dir, monkeypatch, query
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
    assert collect_records(query(spark, sample_dir))


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("name", ["license_scan", "token_matrices"])
def test_cli_writes_result(sample_dir, tmp_path, name):
    main([name, "--data", sample_dir, "--result", str(tmp_path / "result")])
    assert pq.read_table(tmp_path / "result").num_rows > 100
