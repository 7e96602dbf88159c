"""Detect the first occurrence of each key in a stream.

Streaming ``dropDuplicates`` shuffles every row by key, so a placeholder key causes skew, and it
keeps an arbitrary row. The state here is instead an aggregate, partially computed before the
shuffle: the first and last micro-batch containing the key. A key is new while the two are equal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, current_timestamp, lit, min_by, struct

_NEW_KEY = "_new_key"


def with_new_key_markers(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the input rows plus one marker row per new key. Requires update output mode."""
    # In a stream, current_timestamp() is the micro-batch time, read from the checkpoint on replay.
    first_seen = F.min("_micro_batch")
    last_seen = F.max("_micro_batch")
    markers_df = (
        stream_df.withColumn("_micro_batch", current_timestamp())
        .groupBy(*keys)
        .agg((first_seen == last_seen).alias(_NEW_KEY))
        .where(_NEW_KEY)
    )
    records_df = stream_df.withColumn(_NEW_KEY, lit(False))
    return records_df.unionByName(markers_df, allowMissingColumns=True)


def is_new_key() -> Column:
    """Return the ``with_new_key_markers`` flag: true for marker rows, false for input rows."""
    return col(_NEW_KEY)


def get_first_seen_records(
    micro_batch_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the row with the smallest ``order_col`` for each new key.

    The micro-batch must come from ``with_new_key_markers``, and ``order_col`` must be non-null in
    every input row.
    """
    value_cols = [
        name for name in micro_batch_df.columns if name not in (*keys, _NEW_KEY)
    ]
    return (
        micro_batch_df.groupBy(*keys)
        .agg(
            min_by(struct(*value_cols), order_col).alias("first"),
            bool_or(_NEW_KEY).alias("is_new"),
        )
        .where("is_new")
        .select(*keys, "first.*")
    )
