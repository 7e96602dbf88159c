"""Test source budgets against hand-computed values and the mixed corpus against its plan."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from batchward.llm.mixing import Mixture
from batchward.llm.queries import MIXTURE
from batchward.llm.tables import with_prefix_sums
from tests.llm.corpus import make_documents, generate_text, split_words
from tests.support import column, group_rows, collect_records


def make_corpus(doc_sizes: dict[str | None, list[int]]) -> list[tuple]:
    pairs = [(source, size) for source in doc_sizes for size in doc_sizes[source]]
    return [
        (n, generate_text(n, size), "en", source)
        for n, (source, size) in enumerate(pairs)
    ]


def test_prefix_sums_accumulate_across_range_partitions(spark):
    df = spark.range(2000).select("id", (col("id") % 10 == 0).alias("rare"))
    prefix_sums_df = with_prefix_sums(df, ["rare"], ["id"], col("id"), "before")
    for group in group_rows(collect_records(prefix_sums_df), "rare").values():
        assert (
            column(group, "before", "id")
            == [0, *accumulate(column(group, "id", "id"))][:-1]
        )


@pytest.mark.usefixtures("either_plan")
def test_redistributes_budget_of_exhausted_sources(spark):
    # Weights are 5, 2, 1, 5, 2 and the budget is 1500 words. "B" is capped at 100 and "é" is empty.
    # The null source hits its cap of 480 only after redistribution, leaving 920 to split 2:1.
    rows = make_corpus(
        {"B": [20, 30], "a": [7] * 50, "z": [9] * 40, "é": [0], None: [240]}
    )
    plan = collect_records(MIXTURE.plan(make_documents(spark, rows)))
    by_source = group_rows(
        [row | {"source": rows[row["doc_id"]][3]} for row in plan], "source"
    )
    targets = {"B": 100, "a": 920 * 2 / 3, "z": 920 / 3, "é": 0, None: 480}
    for source, plan_rows in by_source.items():
        assert [row["target"] for row in plan_rows] == pytest.approx(
            [targets[source]] * len(plan_rows)
        )
        assert sum(row["taken"] for row in plan_rows) == round(targets[source])
        assert all(row["taken"] <= 2 * row["size"] for row in plan_rows)
        assert sum(row["taken"] % max(row["size"], 1) > 0 for row in plan_rows) <= 1


def test_word_counts_match_plan_regardless_of_partitioning(spark):
    rows = make_corpus({"web": [11, 0, 5, 8, 13] * 4, "books": [30, 31], "spam": [50]})
    rows += [(77, generate_text(77, 10), "en", "twins")] * 6
    docs = make_documents(spark, rows)
    mixture = Mixture({"web": 3, "books": 4, "twins": 1}, volume=0.9, max_epochs=3)
    planned_counts = Counter()
    actual_counts = Counter()
    for row in collect_records(mixture.plan(docs)):
        planned_counts[row["doc_id"]] += row["taken"]
    original_texts = {row[0]: row[1] for row in rows}
    for row in collect_records(mixture.apply(docs.repartition(3))):
        actual_counts[row["doc_id"]] += len(split_words(row["text"]))
        assert (
            original_texts[row["doc_id"]].startswith(row["text"])
            and row["source"] != "spam"
        )
        assert row["n_chars"] == len(row["text"])
    assert actual_counts == planned_counts and actual_counts.total() == 288


@pytest.mark.parametrize("weights", [(), (1, -1)])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        Mixture(weights)
