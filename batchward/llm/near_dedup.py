"""Near-duplicate detection using BagMinHash, LSH banding and exact multiset overlap.

Two texts share an edge if the weighted Jaccard similarity of their word shingles meets a threshold.
Each connected component of the resulting graph is a duplicate cluster, or class.

1. Signatures are computed within each partition. Identical shingle bags collapse into one *node*.
2. Signatures are split into bands, and nodes that share several bands are candidates. A node can
   therefore skip its largest buckets, which are the ones caused by boilerplate.
3. Each bucket's most central node is its *pivot*, and buckets with the same pivot form a *cell*.
   Every candidate pair shares a cell, and a cluster of near-duplicates usually forms just one.
4. Each cell is split into blocks of bounded size, each including the pivot. A task verifies a
   block's texts exactly and returns one edge per text rather than all pairs. Nodes outside the
   pivot's cluster are then verified against the cell's other blocks, so no bucket is capped.
5. Connected components of the edges give the clusters.

Null, empty and blank texts form one cluster. Texts are never truncated. The smallest id in each
cluster is kept, with null ids sorted last, and repeated rows are treated as ordinary duplicates.
Only ``doc_id`` and ``text`` are used, and empty input produces empty output.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from batchward import settings
from batchward.llm.bags import SIGNATURE_TYPE, Bags
from batchward.llm.components import connected_components
from batchward.llm.copies import (
    identity_key,
    filter_kept_documents,
    split_by_ids,
    mark_duplicates,
)
from batchward.llm.documents import doc_id, text_or_empty
from batchward.llm.tables import with_row_ids, join_lookup
from batchward.llm.vectors import (
    to_binary_array,
    configure_small_batches,
    release_memory,
    run_starts,
    iter_text_slices,
)
from batchward.workspace import stored

_SIGNATURE_SCHEMA = "bag binary, weight bigint, signature binary"
_VERIFIED_SCHEMA = (
    "pivot bigint, tile bigint, node bigint, root bigint, with_pivot boolean"
)
# Fixed overhead added to each text's shingle count, to bound the number of texts per block.
_ROW_WEIGHT = 64


@dataclass(frozen=True)
class NearDeduplicator:
    """Clusters texts whose ``shingle_words``-word shingles have at least ``threshold`` similarity.

    Candidates share at least ``min_bands`` of ``bands`` bands, each of ``band_rows`` values. With
    the defaults, the false negative rate is about 1 in 57,000 at similarity 0.8 and 1 in 46 million
    at 0.85; a lower threshold needs more or shorter bands. Each block holds about
    ``block_shingles`` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 4
    min_bands: int = 5
    block_shingles: int = 250_000

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` (the kept id), ``class_size`` and ``kept``."""
        return self._verdicts(docs).select(
            "identity.doc_id",
            col("keep_id").alias("class_id"),
            col("group_size").alias("class_size"),
            "kept",
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping one row per cluster with all its columns unchanged."""
        return filter_kept_documents(docs, self._verdicts(docs))

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        texts_df = docs.select(doc_id(), text_or_empty())
        signatures_df = with_row_ids(self._signed(texts_df), "signatures")
        bags_df = signatures_df.groupBy("bag").agg(
            F.min("row").alias("node"), count("*").alias("copies")
        )
        doc_nodes_df = join_lookup(
            signatures_df, bags_df.where(col("copies") > 1), "bag"
        )
        doc_nodes_df = doc_nodes_df.withColumn("node", nvl("node", "row"))
        nodes_df = doc_nodes_df.where(col("node") == col("row"))

        roots_df = connected_components(
            self._links(self._cells(nodes_df), nodes_df, texts_df)
        )
        clustered_df = join_lookup(
            doc_nodes_df.select("identity", "row", "node"),
            roots_df,
            "node",
            computed=True,
        )
        return mark_duplicates(
            clustered_df.withColumn("root", nvl("root", "node")), "root"
        )

    def _signed(self, texts_df: DataFrame) -> DataFrame:
        num_hashes = self.bands * self.band_rows
        shingle_words = self.shingle_words

        def compute_signatures(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_slices(batches):
                bags = Bags.of(batch["text"], shingle_words)
                signatures = to_binary_array(
                    bags.signatures(num_hashes), np.arange(len(batch) + 1) * num_hashes
                )
                yield pa.record_batch(
                    {
                        "identity": batch["identity"],
                        "bag": bags.digests(),
                        "weight": bags.totals() + _ROW_WEIGHT,
                        "signature": signatures.cast(pa.binary()),
                    }
                )

        configure_small_batches(texts_df.sparkSession)
        keyed_df = texts_df.select(identity_key(), "text")
        schema = StructType(
            [keyed_df.schema["identity"], *StructType.fromDDL(_SIGNATURE_SCHEMA)]
        )
        return keyed_df.mapInArrow(compute_signatures, schema)

    def _cells(self, nodes_df: DataFrame) -> DataFrame:
        """Return ``pivot`` and ``node`` rows such that every candidate pair shares a pivot."""
        band_bytes = self.band_rows * SIGNATURE_TYPE.itemsize
        band_hashes = [
            xxhash64(
                lit(band), substring("signature", band * band_bytes + 1, band_bytes)
            )
            for band in range(self.bands)
        ]
        buckets_df = nodes_df.select(
            "node", "weight", explode(array(*band_hashes)).alias("bucket")
        )
        bucket_sizes_df = buckets_df.groupBy("bucket").count().where(col("count") > 1)
        collisions_df = join_lookup(
            buckets_df, bucket_sizes_df, "bucket", "node"
        ).where(isnotnull("count"))
        node_buckets_df = collisions_df.groupBy("node", "weight").agg(
            sort_array(collect_list(struct("count", "bucket")))["bucket"].alias(
                "buckets"
            ),
            F.sum("count").alias("centrality"),
        )
        # Prefix filtering: all nodes sort buckets the same way, so the first of ``min_bands``
        # shared buckets always falls within this prefix.
        prefix_length = greatest(size("buckets") - self.min_bands + 1, lit(0))
        bucket = explode(F.slice("buckets", 1, prefix_length)).alias("bucket")
        buckets_df = stored(
            node_buckets_df.select("node", "weight", "centrality", bucket), "buckets"
        )

        most_central_node = F.max(struct("centrality", "node"))["node"].alias("pivot")
        pivots_df = buckets_df.groupBy("bucket").agg(
            most_central_node, count("*").alias("count")
        )
        pivots_df = pivots_df.where(col("count") > 1).select("bucket", "pivot")
        cells_df = join_lookup(buckets_df, pivots_df, "bucket", "node").where(
            isnotnull("pivot")
        )
        return stored(cells_df.select("pivot", "node", "weight").distinct(), "cells")

    def _links(
        self, cells_df: DataFrame, nodes_df: DataFrame, texts_df: DataFrame
    ) -> DataFrame:
        """Return verified edges from ``node`` to a smaller ``root``, connecting all similar members."""
        candidate_ids_df = stored(
            nodes_df.join(cells_df, "node", "left_semi").select("identity", "node"),
            "wanted",
        )
        candidate_docs = split_by_ids(texts_df, candidate_ids_df)[0].join(
            candidate_ids_df, "identity"
        )
        texts_df = stored(candidate_docs.select("node", "document.text"), "texts")

        members_df = self._with_block(cells_df, "block")
        all_blocks = sequence(lit(0), col("blocks") - 1)
        is_pivot = col("node") == col("pivot")
        tile = explode(when(is_pivot, all_blocks).otherwise(array("block")))
        tiles_df = members_df.withColumns(
            {"root": col("node"), "probe": lit(True), "tile": tile}
        )
        verified_df = self._verified(tiles_df, texts_df)

        non_pivot_df = verified_df.drop("tile").where(~is_pivot)
        multi_block_df = members_df.where(col("blocks") > 1).join(
            non_pivot_df, ["pivot", "node"]
        )
        unmatched_df = stored(multi_block_df.where(~col("with_pivot")), "loose")
        if not unmatched_df.isEmpty():
            verified_df = verified_df.union(
                self._verified(
                    self._across_blocks(unmatched_df, multi_block_df), texts_df
                )
            )
        return verified_df.where(col("node") != col("root"))

    def _with_block(self, members_df: DataFrame, index_col: str) -> DataFrame:
        """Hash-partition each cell, adding the index as ``index_col`` and count as ``{index_col}s``."""
        counts_df = self._part_counts(members_df, f"{index_col}s")
        with_counts_df = join_lookup(members_df, counts_df, "pivot", spread_by="node")
        return with_counts_df.withColumn(
            index_col, pmod(xxhash64("node"), col(f"{index_col}s"))
        )

    def _part_counts(self, members_df: DataFrame, count_col: str) -> DataFrame:
        num_parts = least(ceil(F.sum("weight") / self.block_shingles), count("*"))
        return members_df.groupBy("pivot").agg(num_parts.alias(count_col))

    def _across_blocks(
        self, unmatched_df: DataFrame, multi_block_df: DataFrame
    ) -> DataFrame:
        """Build tiles pairing each group of a cell's unmatched members with each of its blocks."""

        def explode_tiles(
            members_df: DataFrame, explode_col: str, probe: bool
        ) -> DataFrame:
            exploded_index = explode(sequence(lit(0), col(f"{explode_col}s") - 1))
            return members_df.withColumn(explode_col, exploded_index).select(
                "pivot",
                (col("group") * col("blocks") + col("block")).alias("tile"),
                "node",
                "weight",
                "root",
                lit(probe).alias("probe"),
            )

        targets_df = join_lookup(
            multi_block_df,
            self._part_counts(unmatched_df, "groups"),
            "pivot",
            spread_by="node",
        )
        targets_df = explode_tiles(
            targets_df.where(isnotnull("groups")), "group", probe=False
        )
        return targets_df.union(
            explode_tiles(self._with_block(unmatched_df, "group"), "block", probe=True)
        )

    def _verified(self, tiles_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        """Assign each tile member the smallest ``root`` it is connected to by exact comparison.

        Most tiles are tiny, so they are sent to Python in batches of about one block.
        """
        num_batches = (
            tiles_df.agg(F.sum("weight")).first()[0] or 0
        ) // self.block_shingles + 1
        batched_df = tiles_df.select(
            "node", "pivot", "tile", "root", "probe", _assign_bucket(num_batches)
        )
        num_partitions = settings.shuffle_partitions(tiles_df.sparkSession)
        batches = (
            batched_df.join(texts_df, "node")
            .repartition(num_partitions, "lot")
            .groupBy("lot")
        )
        shingle_words = self.shingle_words
        threshold = self.threshold

        def verify_batch(batch: pa.Table) -> pa.Table:
            verified = _verify_candidates(batch, shingle_words, threshold)
            release_memory()
            return verified

        return stored(batches.applyInArrow(verify_batch, _VERIFIED_SCHEMA), "verified")


def _verify_candidates(
    batch: pa.Table, shingle_words: int, threshold: float
) -> pa.Table:
    """Cluster similar texts in each tile, starting with the pivot since it resolves most matches."""
    is_non_pivot = batch["node"].to_numpy() != batch["pivot"].to_numpy()
    sort_keys = [batch[name].to_numpy() for name in ("tile", "pivot")]
    sort_indices = np.lexsort([is_non_pivot, *sort_keys])
    batch = batch.take(sort_indices).combine_chunks()
    tile_starts = np.union1d(*(run_starts(key[sort_indices]) for key in sort_keys))
    bags = Bags.of(batch["text"].chunk(0), shingle_words).split(tile_starts)
    initial_roots, probe_masks = (
        np.split(batch[name].to_numpy(), tile_starts[1:]) for name in ("root", "probe")
    )

    roots = []
    for tile_bags, tile_roots, probe_mask in zip(
        bags, initial_roots, probe_masks, strict=True
    ):
        cluster_roots, labels = np.unique(tile_roots, return_inverse=True)
        labels = tile_bags.merge_similar(labels, np.flatnonzero(probe_mask), threshold)
        np.minimum.at(cluster_roots, labels, tile_roots)
        roots.append(cluster_roots[labels])
    in_pivot_cluster = np.concatenate(
        [tile_roots == tile_roots[0] for tile_roots in roots]
    )
    verified = batch.select(["pivot", "tile", "node"])
    verified = verified.append_column("root", pa.array(np.concatenate(roots)))
    return verified.append_column("with_pivot", pa.array(in_pivot_cluster))


def _assign_bucket(num_batches: int) -> Column:
    """Assign tiles to verification batches, spreading each cell's tiles round-robin."""
    return pmod(shiftright(xxhash64("pivot"), 1) + col("tile"), lit(num_batches)).alias(
        "lot"
    )
