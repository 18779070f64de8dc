"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from credit_engine.llm.tables import save


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    With ``larger`` the neighbours above the node move, otherwise those below
    it and the node itself.  Both keep the components as they are.
    """
    if larger:
        around = edges.union(edges.select("b", "a")).toDF("node", "other")
        moved = F.col("other") > F.col("node")
    else:
        around = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        around = around.union(around.select("node", "node"))
        moved = F.lit(True)
    least = around.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    linked = around.where(moved).join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    return linked.where("a != b").distinct()


def components(edges: DataFrame, folder: str, name: str) -> DataFrame:
    """``node, component`` for all nodes that occur in ``edges`` (columns ``a``, ``b``).

    The component is its smallest node.  Rounds of large and small stars turn
    every component into one star; their number grows with the logarithm of
    the longest chain.  Self-links are ignored; an empty table has no nodes.
    """
    edges = save(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), folder, f"{name}-0")
    state, step = None, 0
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum(F.xxhash64("b", "a") % 998_244_353)).first()
        if now == state or not now[0]:
            break
        state, step = now, step + 1
        edges = save(_stars(_stars(edges, larger=True), larger=False), folder, f"{name}-{step}")
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
