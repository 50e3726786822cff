"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import saved


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``edges`` has the columns ``a`` and ``b``.  Returns one row (``node``,
    ``root``) for every node with an edge to another node, except the roots
    themselves.  Self links and repeated links change nothing.

    Alternates two star contractions until nothing moves: every node hands its
    larger neighbours to its smallest one, then its smaller neighbours.  The
    number of steps grows with the logarithm of the node count, each step
    reduces rows before it shuffles them, and no node's neighbours are ever
    gathered in one place.  The joins are merge joins, since both sides grow
    with the graph and a broadcast would have to fit into the driver's memory.
    """
    links = saved(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .where("u != v").distinct())
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = (both.where("v > u").join(least.hint("merge"), "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        pairs = F.explode(F.array(F.struct(F.col("u").alias("u"), F.col("m").alias("v")),
                                  F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
        links = saved(links.join(least.hint("merge"), "u").select(pairs.alias("p")).select("p.u", "p.v").where("u != v").distinct())
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
