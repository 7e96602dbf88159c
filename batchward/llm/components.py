"""Connected components by hooking and pointer jumping, materializing every iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, least, nvl, when

from batchward.llm.tables import join_lookup
from batchward.workspace import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's minimum node, given edges to a smaller ``root``.

    Each iteration redirects a node's lowest edge to its grandparent and moves its other edges to
    their endpoints' parents (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components", 2019). The edge count never grows, and long paths halve on every iteration. The
    minimum node of a component appears only as a ``root`` and has no row of its own.
    """
    edges = stored(edges.select("node", "root"), "links")
    while True:
        parents = stored(
            edges.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )
        root_parents = parents.select(
            col("node").alias("root"), col("parent").alias("above")
        )
        joined = join_lookup(edges, parents, "node", spread_by="root", computed=True)
        joined = join_lookup(
            joined, root_parents, "root", spread_by="node", computed=True
        )
        is_lowest = col("root") == col("parent")
        if joined.where(~is_lowest | isnotnull("above")).count() == 0:
            return parents.withColumnRenamed("parent", "root")
        ends = when(is_lowest, col("node")).otherwise(col("parent")), nvl(
            "above", "root"
        )
        next_edges = joined.select(
            greatest(*ends).alias("node"), least(*ends).alias("root")
        )
        edges = stored(next_edges.where(col("node") != col("root")).distinct(), "links")
