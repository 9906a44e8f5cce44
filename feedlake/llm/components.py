"""Connected components of a graph of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.common import Scratch


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node with the smallest node among them.

    The large star moves the neighbours above a node, the small star the
    node itself and those below it.  Both keep what is connected connected.
    """
    ways = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if large:
        ways = ways.union(edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = ways.groupBy("node").agg(F.min("other").alias("least"))
    joined = ways.join(least, "node")
    if large:
        moved = joined.where("other > node").select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
    else:
        moved = joined.select(F.col("other").alias("high"), F.col("least").alias("low")).union(
            least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return moved.where("high > low").distinct()


def connected_components(links: DataFrame, scratch: Scratch, left: str = "left", right: str = "right") -> DataFrame:
    """``node, component`` for every node that has a link; ``component`` is the smallest node it reaches.

    ``links`` holds whole numbers; direction, repeated links and links of a
    node with itself don't matter.  Each round is a saved table, so lineage
    stays short.  Rounds end when a round changes nothing.
    """
    edges = links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).where("high > low").distinct()
    seen, turn = None, 0
    while True:
        edges = scratch.save(edges, f"edges{turn}")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if turn:
            scratch.drop(f"edges{turn - 1}")
        if state == seen or not state[0]:
            break
        seen, turn = state, turn + 1
        edges = _star(_star(edges, large=True), large=False)
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))
