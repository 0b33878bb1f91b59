"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Each round every node joins the first node, in an order drawn anew, within
    two links of it, and the links between merged nodes remain.  Stars vanish
    in a round and paths shrink by a constant share, so few rounds are needed.
    """
    edges = stored(links.where("a != b").distinct(), "links")
    moves = []
    while not edges.isEmpty():
        def order(c, salt=len(moves)):
            return F.struct(F.xxhash64(F.col(c), F.lit(salt)).alias("h"), F.col(c).alias("node"))

        both = edges.union(edges.select("b", "a"))
        near = both.groupBy("a").agg(F.least(F.min(order("b")), F.min(order("a"))).alias("first"))
        reach = both.join(near.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("first").alias("via"))
        moves.append(stored(reach.select(F.col("a").alias("node"), F.col("via.node").alias("to")), "merged-nodes"))
        a, b = (moves[-1].select(F.col("node").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab")
        merged = edges.join(a, "a").join(b, "b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        edges = stored(merged.where("a != b").distinct(), "links")
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    out = moves[0]
    for move in moves[1:]:
        step = move.select(F.col("node").alias("to"), F.col("to").alias("next"))
        out = out.join(step, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
    smallest = out.groupBy("to").agg(F.min("node").alias("component"))
    return stored(out.join(smallest, "to").select("node", "component"), "components")
