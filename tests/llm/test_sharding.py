"""Test shard balance (bytes, tokens and rows), duplicate co-location and slot numbering."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from batchward.llm.sharding import assign_shards, place_by_dot_product, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_from_texts
from tests.support import column, group_rows, collect_records


def make_skewed_texts() -> list[str]:
    """Build texts with weakly correlated byte and token counts, including duplicate groups."""
    rng = random.Random(0)
    words = ["a ", "bé" * 9 + " "]
    texts = [f"{n} " + rng.choice(words) * rng.randint(1, 40) for n in range(3000)]
    return texts + texts[:20] * 5


def compute_shard_skew(shards: dict, weight_fn) -> float:
    totals = [sum(map(weight_fn, rows)) for rows in shards.values()]
    return max(totals) / min(totals) - 1


def test_places_group_in_shard_with_best_aligned_capacity():
    remaining_capacity = np.array([[5.0, 1.0, 1.0], [4.0, 4.0, 1.0], [0.5, 9.0, 9.0]])
    demands = np.array([[1.0, 2.0, 0.0], [2.0, 0.0, 0.0]])
    assert place_by_dot_product(demands, remaining_capacity).tolist() == [1, 0]


@pytest.mark.usefixtures("either_plan")
def test_shards_are_balanced_with_contiguous_slots(spark):
    texts = make_skewed_texts() + EDGE_CASE_TEXTS
    assignments = collect_records(
        assign_shards(make_documents_from_texts(spark, texts), 4, lane_groups=1000)
    )
    shards = group_rows(assignments, "shard")
    assert sorted(shards) == [0, 1, 2, 3]
    assert compute_shard_skew(shards, lambda row: row["size"]) < 0.002
    assert compute_shard_skew(shards, lambda row: row["tokens"]) < 0.02
    assert compute_shard_skew(shards, lambda row: 1) < 0.03
    assert all(
        column(rows, "slot", "slot") == list(range(len(rows)))
        for rows in shards.values()
    )
    shard_by_text = {}
    for row in assignments:
        content = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 1,
            zlib.crc32(content),
        )
        assert shard_by_text.setdefault(content, row["shard"]) == row["shard"]


def test_bytes_stay_balanced_with_large_duplicate_group(spark):
    assignments = collect_records(
        assign_shards(
            make_documents_from_texts(spark, make_skewed_texts() + ["same"] * 1500), 8
        )
    )
    assert (
        compute_shard_skew(group_rows(assignments, "shard"), lambda row: row["size"])
        < 0.005
    )


def test_written_shards_match_assignment_regardless_of_partitioning(spark, tmp_path):
    docs = make_documents_from_texts(spark, make_skewed_texts())
    write_shards(docs.repartition(3), str(tmp_path / "shards"), 3)
    output_table = pq.read_table(tmp_path / "shards")
    assert output_table.column_names == [*docs.columns, "shard"]
    assert column(output_table, "shard", "doc_id") == column(
        assign_shards(docs, 3), "shard", "doc_id"
    )
