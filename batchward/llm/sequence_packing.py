"""Bin-pack documents into training sequences with an island-model grouping genetic algorithm.

Each document is encoded as its token ids followed by an end-of-document id. A document is split
only if it exceeds the sequence length, into a shorter first piece followed by full-length pieces.
Each full-length piece forms its own sequence. Short pieces are hash-partitioned into pools of
bounded size, and each pool is evolved on several islands. An island is a Spark group, and
migration is a shuffle that sends its elite to the next island. Only lengths and packings migrate.
Texts are read once, and full-length pieces are never shuffled.

A null or empty text is encoded as just the end id. Rows with null or duplicate ids are packed
individually and distinguished by ``row``. Randomness is seeded, so a retried task produces the
same packing, including tie-breaks. Only ``doc_id`` and ``text`` are read. Empty input produces
empty output.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    crc32,
    explode,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from batchward import settings
from batchward.llm.documents import doc_id, text_or_empty
from batchward.llm.grouping_genetics import Island
from batchward.llm.tokenizing import Pieces, TextEncoder
from batchward.llm.vectors import (
    to_binary_array,
    lengths_to_offsets,
    configure_small_batches,
    iter_text_slices,
)
from batchward.workspace import stored

_PIECE_SCHEMA = (
    "doc_id bigint, row bigint, piece int, start bigint, length bigint, ids binary"
)
_POPULATION_SCHEMA = "pool bigint, island int, origin int, lengths array<int>, packings array<array<int>>, bins int"


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget for the genetic algorithm. Cost is linear in the number of documents.

    Each pool of about ``pool_pieces`` pieces is evolved on ``islands`` islands, each holding
    ``population`` packings. In each of the ``epochs``, an island produces ``births`` offspring and
    then migrates its top ``elite`` packings to the next island.
    """

    pool_pieces: int = 16384
    islands: int = 3
    population: int = 6
    epochs: int = 3
    births: int = 30
    elite: int = 1
    seed: int = 0


def pack_sequences(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int,
    end_id: int,
    config: EvolutionConfig = EvolutionConfig(),
    content: Column | str = "ids",
) -> DataFrame:
    """Return one row per piece, with its assigned ``sequence_id`` and ``offset``.

    Each piece has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, ``row`` and ``ids``, encoded as little-endian unsigned 32-bit integers. Pass an
    expression over the ids, such as a checksum, as ``content`` to output it instead; the ids are
    then never materialised. Use ``token_matrices.assemble_sequences`` to build training rows from
    the pieces.
    """
    pieces = _split_into_pieces(docs, encoder, capacity, end_id)
    piece_cols = ["doc_id", "piece", "start", "length", content]
    output_cols = [*pieces.select(piece_cols).columns, "sequence_id", "offset", "row"]
    piece_id = monotonically_increasing_id().alias("piece_id")
    pieces = stored(pieces.select(*piece_cols, "row", piece_id), "pieces")

    short_pieces = pieces.where(col("length") < capacity)
    placements = stored(_place_pieces(short_pieces, capacity, config), "places")
    # Force a sort-merge join: placements grow with the corpus and compress so well that Spark
    # would underestimate their size.
    packed_pieces = short_pieces.join(placements.hint("merge"), "piece_id")
    full_pieces = pieces.where(col("length") == capacity)
    full_sequences = full_pieces.withColumns(
        {"sequence_id": col("piece_id"), "offset": lit(0)}
    )
    return packed_pieces.unionByName(full_sequences).select(output_cols)


def ids_checksum() -> Column:
    """Return ``ids_crc32``, the unsigned CRC-32 of a piece's ids, for use as ``content``."""
    return crc32("ids").alias("ids_crc32")


def _place_pieces(
    short_pieces: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each ``piece_id`` using only piece lengths."""
    pool_id = pmod(
        xxhash64("piece_id"), lit(short_pieces.count() // config.pool_pieces + 1)
    )
    sorted_members = sort_array(collect_list(struct("length", "piece_id"))).alias(
        "member"
    )
    pool_members = short_pieces.groupBy(pool_id.alias("pool")).agg(sorted_members)
    pools = pool_members.select("pool", col("member.length").alias("lengths"))
    packings = _find_best_packings(pools, capacity, config)
    bin_assignments = pool_members.join(packings, "pool").select(
        "pool", inline(arrays_zip("member", "packing"))
    )

    # Use the first piece's id as the sequence id, which avoids coordination between pools.
    sequence_window = Window.partitionBy("pool", "packing").orderBy("member.piece_id")
    return bin_assignments.select(
        "member.piece_id",
        F.min("member.piece_id").over(sequence_window).alias("sequence_id"),
        (F.sum("member.length").over(sequence_window) - col("member.length")).alias(
            "offset"
        ),
    )


def _find_best_packings(
    pools: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Evolve packings of each pool's ``lengths``; return its ``packing`` with the fewest bins."""
    populations = pools.select(
        "pool",
        explode(sequence(lit(0), lit(config.islands - 1))).alias("island"),
        lit(0).alias("origin"),
        col("lengths").cast("array<int>"),
        array().cast("array<array<int>>").alias("packings"),
    )
    # Rows are small but expensive to process, so fix the partition count to avoid AQE coalescing.
    num_partitions = settings.shuffle_partitions(pools.sparkSession)
    for epoch in range(config.epochs):
        islands = populations.repartition(num_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        populations = islands.applyInArrow(
            _make_epoch_fn(epoch, capacity, config), _POPULATION_SCHEMA
        )
    best_packing = min_by(col("packings")[0], struct("bins", "origin"))
    return populations.groupBy("pool").agg(best_packing.alias("packing"))


def _make_epoch_fn(epoch: int, capacity: int, config: EvolutionConfig) -> Callable:
    def evolve_and_migrate(key: tuple, island_rows: pa.Table) -> pa.Table:
        pool_id, island_id = (part.as_py() for part in key)
        lengths = island_rows["lengths"][0].values.to_numpy()
        rng = np.random.default_rng([config.seed, pool_id, island_id, epoch])
        island = Island(lengths, capacity, rng)
        incoming_packings = (
            island_rows.sort_by("origin")["packings"].combine_chunks().flatten()
        )
        packings = [packing.values.to_numpy() for packing in incoming_packings]
        packings = packings or island.founders(config.population)
        packings = island.evolved(packings, config.population, config.births)
        outgoing_packings = [packings, packings[: config.elite]]
        return pa.table(
            {
                "pool": [pool_id] * 2,
                "island": np.int32([island_id, (island_id + 1) % config.islands]),
                "origin": np.int32([island_id] * 2),
                "lengths": pa.array([lengths] * 2, pa.list_(pa.int32())),
                "packings": pa.array(outgoing_packings, pa.list_(pa.list_(pa.int32()))),
                "bins": np.int32([island.cost(packings[0])[0]] * 2),
            }
        )

    return evolve_and_migrate


def _split_into_pieces(
    docs: DataFrame, encoder: TextEncoder, capacity: int, end_id: int
) -> DataFrame:
    configure_small_batches(docs.sparkSession)
    get_encoder = encoder.for_tasks(docs.sparkSession)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            pieces = Pieces.cut(*get_encoder().encode(batch["text"]), end_id, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pieces.owner),
                    "row": batch["row"].take(pieces.owner),
                    "piece": pieces.number,
                    "start": pieces.start,
                    "length": pieces.length,
                    "ids": to_binary_array(
                        pieces.ids, lengths_to_offsets(pieces.length)
                    ).cast(pa.binary()),
                }
            )

    row_id = monotonically_increasing_id().alias("row")
    return docs.select(doc_id(), row_id, text_or_empty()).mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )
