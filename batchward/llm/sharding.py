"""Shard documents with vector bin packing to balance bytes, tokens and rows simultaneously.

Identical texts form a group and are assigned to the same shard. Groups are placed largest first,
each on the shard whose residual capacity has the highest dot product with its demand (Panigrahy et
al., "Heuristics for Vector Bin Packing", 2011). Bytes are the hard constraint: shards without
enough byte capacity for a group are skipped. The few heavy groups are placed first, on the driver.
The rest are hash-partitioned into lanes, and each lane fills its share of every shard's residual
capacity.

A row's size is its UTF-8 byte length plus one, and its token count is its word count. Null and
empty texts form one group. Duplicate rows and rows with null ids each get their own slot. Groups
are never split, so an oversized group, such as a very long text, overfills its shard while the
other shards stay balanced. Ties are broken by text hash. Empty input produces empty output.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    greatest,
    lit,
    md5,
    octet_length,
    pmod,
    struct,
    unhex,
    xxhash64,
)

from batchward.llm.documents import doc_id, text_or_empty, word_count
from batchward.llm.tables import with_row_ids, with_prefix_sums
from batchward.operators.joins import salted_join
from batchward.workspace import stored

_DIMENSIONS = ("bytes", "tokens", "rows")
_PLACEMENT_SCHEMA = "digest binary, copies bigint, shard int"
# Groups above this fraction of a shard are heavy, so there are at most 3 * 32 of them per shard.
_HEAVY_FRACTION = 1 / 32
# Number of groups per shard, at the end of the placement order, used to balance bytes.
_BALANCING_GROUPS = 4
# A lane needs at least this many groups per shard to fill the shards evenly.
_MIN_GROUPS_PER_SHARD = 32


def assign_shards(
    docs: DataFrame, num_shards: int, lane_groups: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``tokens``, ``text_crc32``, ``shard`` and ``slot`` per row.

    ``slot`` is the row's zero-based position within its shard, in pseudorandom order. Each task
    places about ``lane_groups`` groups at a time. Only ``doc_id`` and ``text`` are read.
    """
    doc_stats = with_row_ids(_measure_documents(docs), "measures")
    placements = _place_groups(doc_stats, num_shards, lane_groups)
    sharded_docs = salted_join(
        doc_stats, placements, "digest", "copies", spread_by="row"
    )
    indexed_docs = with_prefix_sums(
        sharded_docs, ["shard"], ["digest", "doc_id", "row"], lit(1), "slot"
    )
    return indexed_docs.select(
        "doc_id", "size", "tokens", "text_crc32", "shard", "slot"
    )


def write_shards(
    docs: DataFrame, output_dir: str, num_shards: int, lane_groups: int = 4096
) -> None:
    """Write ``docs`` as Parquet partitioned by ``shard``. ``output_dir`` must not already exist.

    All columns are preserved, except that an existing ``shard`` column is replaced.
    """
    placements = _place_groups(_measure_documents(docs), num_shards, lane_groups)
    keyed_docs = docs.drop("shard").select(
        struct("*").alias("document"), doc_id(), _digest()
    )
    sharded_docs = salted_join(
        keyed_docs, placements, "digest", "copies", spread_by="doc_id"
    )
    sharded_docs.select("document.*", "shard").write.partitionBy("shard").parquet(
        output_dir
    )


def place_by_dot_product(
    demands: np.ndarray, residual_capacity: np.ndarray
) -> np.ndarray:
    """Return a shard for each row of ``demands``, updating ``residual_capacity`` in place."""
    assignments = np.empty(len(demands), np.int32)
    for group_idx in _get_placement_order(
        demands, _BALANCING_GROUPS * len(residual_capacity)
    ):
        demand = demands[group_idx]
        fits = residual_capacity[:, 0] >= demand[0]
        scores = (
            np.where(fits, residual_capacity @ demand, -np.inf)
            if fits.any()
            else residual_capacity[:, 0]
        )
        assignments[group_idx] = shard = scores.argmax()
        residual_capacity[shard] -= demand
    return assignments


def _get_placement_order(demands: np.ndarray, tail_size: int) -> np.ndarray:
    """Order groups by descending log2 size bucket, then re-sort the last ``tail_size`` by bytes.

    With an exact sort, consecutive demand vectors would point in the same direction and could not
    correct imbalances in the other dimensions.
    """
    sizes = demands.max(axis=1)
    order = np.argsort(
        -np.floor(np.log2(sizes / sizes.min(initial=np.inf))), kind="stable"
    )
    tail = order[-tail_size:]
    order[-tail_size:] = tail[np.argsort(-demands[tail, 0], kind="stable")]
    return order


def _digest() -> Column:
    return unhex(md5(text_or_empty())).alias("digest")


def _measure_documents(docs: DataFrame) -> DataFrame:
    text = text_or_empty()
    return docs.select(
        doc_id(),
        _digest(),
        (octet_length(text).cast("long") + 1).alias("size"),
        word_count(text).alias("tokens"),
        crc32(text).alias("text_crc32"),
    )


def _place_groups(doc_stats: DataFrame, num_shards: int, lane_groups: int) -> DataFrame:
    """Return the assigned ``shard`` and row count (``copies``) for each ``digest``."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    groups = doc_stats.groupBy("digest").agg(
        F.sum("size").alias("bytes"),
        F.sum("tokens").alias("tokens"),
        count("*").alias("rows"),
    )
    groups = stored(groups, "groups")
    num_groups, *totals = groups.agg(count("*"), *map(F.sum, _DIMENSIONS)).first()
    # Normalise demands so that an empty shard has capacity 1 in every dimension.
    groups = groups.withColumn("copies", col("rows")).withColumns(
        {
            d: col(d) * num_shards / (total or 1)
            for d, total in zip(_DIMENSIONS, totals, strict=True)
        }
    )
    is_heavy = greatest(*_DIMENSIONS) > _HEAVY_FRACTION

    residual_capacity = np.ones((num_shards, len(_DIMENSIONS)))
    heavy_groups = groups.where(is_heavy).toArrow().sort_by("digest")
    heavy_groups = _build_placement_table(
        heavy_groups,
        place_by_dot_product(_build_demand_matrix(heavy_groups), residual_capacity),
    )
    clipped_capacity = residual_capacity.clip(min=1e-12)
    capacity_shares = clipped_capacity / clipped_capacity.sum(axis=0)

    def place_lane(key: tuple, lane: pa.Table) -> pa.Table:
        # Rotate the shard order per lane so that tie-breaking does not favour any one shard.
        shard_order = np.roll(np.arange(num_shards, dtype=np.int32), key[0].as_py())
        lane = lane.sort_by("digest")
        demands = _build_demand_matrix(lane)
        assignments = place_by_dot_product(
            demands, capacity_shares[shard_order] * demands.sum(axis=0)
        )
        return _build_placement_table(lane, shard_order[assignments])

    num_lanes = num_groups // max(lane_groups, _MIN_GROUPS_PER_SHARD * num_shards) + 1
    lane_id = pmod(xxhash64("digest"), lit(num_lanes))
    lanes = groups.where(~is_heavy).withColumn("lane", lane_id).groupBy("lane")
    heavy_placements = doc_stats.sparkSession.createDataFrame(heavy_groups)
    return stored(
        lanes.applyInArrow(place_lane, _PLACEMENT_SCHEMA).union(heavy_placements),
        "placement",
    )


def _build_demand_matrix(groups: pa.Table) -> np.ndarray:
    return np.column_stack([groups[name].to_numpy() for name in _DIMENSIONS])


def _build_placement_table(groups: pa.Table, shard_ids: np.ndarray) -> pa.Table:
    return pa.table(
        {"digest": groups["digest"], "copies": groups["copies"], "shard": shard_ids}
    )
