"""Helpers shared by both deduplication methods: select one row per group and drop the rest.

Ids may be null or duplicated, so decisions are joined back to rows on ``identity_key``: the id plus
a hash of the text. Rows with the same key are interchangeable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from batchward.llm.bloom import BloomFilter
from batchward.llm.documents import doc_id, text_or_empty
from batchward.llm.tables import join_lookup
from batchward.workspace import stored


def identity_key() -> Column:
    """Build a non-null document join key that sorts by id, with null ids last."""
    fields = (
        isnull("doc_id").alias("unnamed"),
        doc_id(),
        xxhash64(text_or_empty()).alias("hash"),
    )
    return struct(*fields).alias("identity")


def mark_duplicates(df: DataFrame, group_col: str, *order_by: Column) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``. Requires ``row`` and ``identity`` columns.

    Exactly one row per ``group_col`` value is kept: the first by ``order_by`` and then by id.
    """
    canonical = df.groupBy(group_col).agg(
        F.min(struct(*order_by, "identity", "row")).alias("leader"),
        count("*").alias("group_size"),
    )
    joined = join_lookup(df, canonical.where(col("group_size") > 1), group_col)
    is_unique = isnull("leader")
    decision_columns = {
        "keep_id": when(is_unique, col("identity")).otherwise(col("leader.identity"))[
            "doc_id"
        ],
        "group_size": coalesce("group_size", lit(1)),
        "kept": is_unique | (col("leader.row") == col("row")),
    }
    return joined.withColumns(decision_columns).drop("leader")


def split_by_ids(
    docs: DataFrame, target_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into candidates whose id may be in ``target_keys``, and unmatched rows.

    The candidates have one row per ``identity``, with all columns in the ``document`` struct.
    Only candidates are shuffled; unmatched rows are returned unchanged.
    """
    id_filter = BloomFilter.of_members(target_keys, col("identity.doc_id"))
    candidates, unmatched = id_filter.split(docs, doc_id())
    keyed = candidates.select(identity_key(), struct("*").alias("document"))
    tiebreaker = col("document").dropFields("text").cast("string")
    deduped = keyed.groupBy("identity").agg(
        min_by("document", tiebreaker).alias("document")
    )
    return deduped, unmatched


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as ``kept`` in ``decisions``, with all their columns."""
    duplicates = decisions.where(col("group_size") > 1).groupBy("identity")
    flags = duplicates.agg(
        bool_or("kept").alias("stays"), bool_and("kept").alias("untouched")
    )
    flags = stored(flags.where(~col("untouched")), "fates")
    candidates, unmatched = split_by_ids(docs, flags)
    retained = candidates.join(flags.where(~col("stays")), "identity", "left_anti")
    return unmatched.union(retained.select("document.*"))
