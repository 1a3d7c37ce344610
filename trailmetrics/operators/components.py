"""Connected components of a link table, by joins and minimums only.

Each pass runs two star operations, which hang the neighbours of a node on the smallest of
them: first the larger neighbours, then the smaller ones. A chain of links shrinks by a
constant factor per pass. No task gathers the neighbours of a node, so a node with a large
part of all links costs a partial minimum and a join that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trailmetrics.session import shared_dir


def _hang_larger(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours linked to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.least(F.col("high"), F.min("low")).alias("_min"))
    return both.join(smallest, "high").filter(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("_min").alias("low"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours linked to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("_min"))
    neighbours = links.join(smallest, "high").filter(F.col("low") > F.col("_min")).select(F.col("low").alias("high"), F.col("_min").alias("low"))
    return neighbours.unionByName(smallest.select("high", F.col("_min").alias("low")))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` (column ``node``, distinct) with ``component``, the smallest node they reach.

    ``links`` has two columns of nodes, in any order and with repeats; links with a NULL end or
    two equal ends count for nothing. Every pass is checkpointed; a count and a hash of its links
    tell when nothing changes any more.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    current = links.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    before = None
    while True:
        seen = Observation()
        passed = _hang_smaller(_hang_larger(current).distinct()).distinct()
        current = passed.observe(
            seen, F.count(F.lit(1)).alias("links"), F.expr("bit_xor(xxhash64(high, low))").alias("hash")
        ).checkpoint()
        if seen.get == before:
            break
        before = seen.get
    found = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
