"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``edges(a, b)``; component: its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest neighbour, then its smaller neighbours too.  The
    number of rounds grows with the logarithm of the longest path.  Each round
    shuffles pairs only, no node's neighbours ever meet in one task's memory,
    and its result is a reliable checkpoint.  Nulls and self-links are ignored.
    """
    checkpoint_root(edges.sparkSession)
    now = (edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
           .distinct().checkpoint())
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = now.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(now.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(least, "u").where("v > u and v <> m")
                 .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        now = (large.join(least, "hi")
               .select(F.explode(F.array(F.struct(F.col("hi"), F.col("m").alias("lo")),
                                         F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
               .select("e.hi", "e.lo").where("hi <> lo").distinct().checkpoint())
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        now.select("lo", "lo").distinct())
