"""Top-k per group and global ranking.

``row_number() <= k`` is planned by Spark with a group limit on both sides of the shuffle,
so each map task forwards at most k rows per group: a hot group costs no more than a
small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """At most ``k`` rows per group, ranked 1..k by ``order`` (which must break all ties)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def rank_all(df: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Global 1-based position in ``order``, without moving the table into one task.

    The table is range-partitioned and sorted once, then checkpointed so the partition
    assignment is fixed. ``monotonically_increasing_id`` holds the partition id in its upper
    bits and the row's index inside the partition in the lower 33 bits; a partition's offset
    is the count of rows in the partitions before it, taken from a table of one row per
    partition. ``order`` should break all ties between rows that differ.
    """
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    pid = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid") - F.shiftleft(pid, 33)
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), pid == F.col("_pid"))
        .withColumn(rank, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_mid", "_pid", "_offset")
    )
