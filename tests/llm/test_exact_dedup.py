"""Tests for exact deduplication against the reference SQL, and for its Bloom filters."""

import pytest
from pyspark.sql.functions import col

from batchward import settings
from batchward.llm import queries, queries_sql
from batchward.llm.bloom import BloomFilter
from batchward.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import make_documents, make_documents_from_texts
from tests.support import assert_same_rows, column, connect_duckdb, collect_records


def test_query_matches_reference_sql(spark, sample_dir):
    expected = connect_duckdb(sample_dir).sql(queries_sql.EXACT_DEDUP)
    assert_same_rows(queries.exact_dedup(spark, sample_dir), expected)


@pytest.mark.usefixtures("either_plan")
def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark):
    docs = make_documents_from_texts(
        spark, ["ab", "a b", "a\tb", "a b", "AB", None, "", "\n", "😀", " 😀"]
    )
    marked = collect_records(mark_exact_duplicates(docs))
    assert column(marked, "keep_id", "doc_id") == [1, 1, 1, 3, 4, 7, 7, 7, 9, 9]
    assert column(marked, "group_size", "doc_id") == [3, 3, 3, 1, 1, 3, 3, 3, 2, 2]
    assert column(drop_exact_duplicates(docs), "doc_id", "doc_id") == [1, 3, 4, 7, 9]


def test_deduplicates_identical_rows_and_ranks_null_id_last(spark):
    docs = make_documents(
        spark, [(5, "a", "en", "web")] * 3 + [(None, "a", "en", "web")]
    )
    marked = collect_records(mark_exact_duplicates(docs))
    assert [row["doc_id"] for row in marked if row["kept"]] == [5]
    assert {row["keep_id"] for row in marked} == {5}
    assert column(drop_exact_duplicates(docs), "doc_id", "doc_id") == [5]


@pytest.mark.parametrize(
    ("limit", "most_suspects"), [(2**26, 1400), (4096, 2000), (0, 20_500)]
)
def test_bloom_filter_finds_all_duplicates_with_bounded_false_positives(
    spark, limit, most_suspects
):
    keys_df = spark.range(20_000).union(spark.range(500))
    with settings.overridden(spark, {settings.MAX_BROADCAST_BYTES: limit}):
        bloom_filter = BloomFilter.of_repeats(keys_df, col("id"))
    candidates_df, unique_df = bloom_filter.split(keys_df, col("id"))
    assert bloom_filter.words.count() <= max(1, limit // 16)
    assert unique_df.where("id < 500").count() == 0
    assert 20_500 - unique_df.count() == candidates_df.count() <= most_suspects
    assert (
        "Exchange hashpartitioning"
        not in unique_df._jdf.queryExecution().executedPlan().toString()
    )
