"""PageRank by repeated propagation over an edge table, until the ranks stop changing.

Nodes are numbered once, so the passes handle numbers only, whatever the length of the names.
Each pass is one join of the weighted edges with the current ranks and one aggregate by
target; with a node count under the broadcast bound the rank vector and the incoming sums
are broadcast, so a pass shuffles only the per-target sums. The edge table is
hash-partitioned by source once, checkpointed and cached. The rank table of each pass is
checkpointed to the shared folder, which keeps a pass's plan the same size however many
passes ran (a pass reads the previous ranks twice, so an uncut plan doubles every pass) and
bounds what a lost executor recomputes to one pass. The pass's total change and dangling
mass are observed while the checkpoint is written: two numbers per pass reach the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trailmetrics.session import shared_dir

# Ranks are broadcast up to this many nodes; a node is a number, a flag and a rank, under 40 bytes.
BROADCAST_NODES = 2_000_000


def pagerank(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 1000,
) -> DataFrame:
    """Ranks of ``nodes`` (column ``node``) under ``edges`` (``src``, ``dst``, ``count``).

    Edge weights are counts over the source's total. Rank of nodes without out-edges is
    spread evenly over all nodes. Stops when the total absolute change is below ``tol``.
    Returns ``node, rank``; the ranks sum to 1.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    # the checkpoint fixes the numbers
    names = nodes.select(F.monotonically_increasing_id().alias("id"), "node").checkpoint()
    edges = (
        edges.join(names.select(F.col("node").alias("src"), F.col("id").alias("from")), "src")
        .join(names.select(F.col("node").alias("dst"), F.col("id").alias("to")), "dst")
        .select(F.col("from").alias("src"), F.col("to").alias("dst"), "count")
        .checkpoint()
    )
    nodes = names.select(F.col("id").alias("node"))
    totals = edges.groupBy("src").agg(F.sum("count").alias("_out"))
    weighted = (
        edges.join(totals, "src")
        .select("src", "dst", (F.col("count") / F.col("_out")).alias("w"))
        .repartition("src")
        .checkpoint()
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    with_out = nodes.join(totals.select(F.col("src").alias("node"), F.lit(True).alias("_has_out")), "node", "left")
    n = nodes.count()
    if n == 0:
        return names.select("node", F.lit(None).cast("double").alias("rank"))
    ranks = with_out.select(
        "node",
        F.col("_has_out").isNull().alias("dangling"),
        F.lit(1.0 / n).alias("rank"),
    ).repartition("node").checkpoint()
    dangling_mass = ranks.agg(F.sum(F.when(F.col("dangling"), F.col("rank")))).first()[0] or 0.0
    base = (1.0 - damping) / n
    # with a node count under the broadcast bound, the rank vector and the incoming sums are
    # broadcast, so a pass shuffles only the per-target sums; above it, both joins shuffle
    small = n <= BROADCAST_NODES

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    for _ in range(max_iter):
        contrib = (
            weighted.join(side(ranks.select(F.col("node").alias("src"), "rank")), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("w") * F.col("rank")).alias("_in"))
        )
        new = ranks.join(side(contrib.withColumnRenamed("dst", "node")), "node", "left").select(
            "node",
            "dangling",
            (F.lit(base) + F.lit(damping) * (F.coalesce(F.col("_in"), F.lit(0.0)) + F.lit(dangling_mass / n))).alias("rank"),
            F.col("rank").alias("_old"),
        )
        # the pass's total change and dangling mass are gathered while the checkpoint is
        # written, so each pass is a single Spark job
        stats = Observation()
        new = new.observe(
            stats,
            F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("change"),
            F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dangling"),
        ).checkpoint()
        change, dangling_mass = stats.get["change"], stats.get["dangling"] or 0.0
        ranks = new.drop("_old")
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {change} after {max_iter} passes")
    return names.join(ranks.select(F.col("node").alias("id"), "rank"), "id").select("node", "rank")
