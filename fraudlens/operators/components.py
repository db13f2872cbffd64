"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.operators.skew import join_lookup
from fraudlens.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` for each node with a link; the component is its smallest node.

    Each round hangs the larger neighbours of every node on its smallest neighbour, then
    the smaller ones (alternating stars). Trees become flat after a number of rounds
    that grows with the logarithm of the longest path. Neighbours are never gathered
    into lists, and those of a hub stay spread over all tasks, so a node may have any number
    of them. Every round is written to the checkpoint folder. Links with a NULL end and
    links of a node to itself add nothing.
    """
    x, y = F.col(a), F.col(b)
    flat = materialize(links.where(x != y).select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v")).distinct())
    state = None
    for _ in range(max_rounds):
        both = flat.unionByName(flat.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = join_lookup(both, low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = materialize(larger.distinct())
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        hung = join_lookup(larger, low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        flat = materialize(hung.unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        now = flat.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    else:
        raise RuntimeError(f"components are not settled after {max_rounds} rounds")
    roots = flat.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return flat.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
