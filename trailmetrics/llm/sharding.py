"""Sharding by minimax contiguous partition of ordered groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmetrics.llm.common import stored
from trailmetrics.sources.tables import read_table

#: Ranges of text hashes that are never cut; bounds the sizes that the driver partitions.
ATOMS = 1 << 16
#: Parts a shard is numbered in, so that no task numbers a whole shard.
CHUNKS = 1024


def minimax_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each ordered group such that the largest shard is as small as possible.

    Binary-searches the smallest capacity with which filling shards greedily needs no more
    than ``shards`` of them. Cuts within that capacity go where shards come out most even.
    """
    ends = np.cumsum(sizes, dtype=np.int64)

    def cuts(capacity):
        found, done = [], 0
        while len(found) <= shards and (not found or found[-1] < len(ends)):
            at = int(np.searchsorted(ends, done + capacity, side="right"))
            found.append(at)
            done = int(ends[at - 1])
        return found

    if not len(sizes):
        return np.zeros(0, dtype=np.int64)
    low, high = int(max(sizes.max(), -(-int(ends[-1]) // shards))), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if len(cuts(middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    starts, done, places = np.concatenate([[0], ends]), 0, []
    # the earliest place for each cut, found by filling shards from the other end
    earliest, left = [], int(ends[-1])
    for _ in range(shards - 1):
        at = int(np.searchsorted(starts, left - low))
        earliest.append(at)
        left = int(starts[at])
    for n, least in enumerate(reversed(earliest), 1):
        most = int(np.searchsorted(ends, done + low, side="right"))
        even = int(np.abs(starts - ends[-1] * n / shards).argmin())
        places.append(min(max(even, least), most))
        done = int(starts[places[-1]])
    return np.searchsorted(np.array(places), np.arange(len(sizes)), side="right")


def assign_shards(docs: DataFrame, shards: int, overhead: int = 16, into: str = "sharding") -> DataFrame:
    """``docs`` (doc_id, text, any others) with struct column ``into``: size, shard, slot.

    Size is the text's UTF-8 bytes plus ``overhead``. Equal texts (null equals empty) share a
    shard; groups are ordered by hash. Slots number a shard's rows from 0. Repeated rows keep
    their own slots. An empty table gives an empty result; an input column ``into`` is replaced.
    """
    spark = docs.sparkSession
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != into]).alias("row")
    text = F.coalesce(F.col("row.text"), F.lit(""))
    sized = docs.select(row).select(
        "row",
        (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.pmod(F.xxhash64(text), F.lit(ATOMS)).cast("int").alias("atom"),
        F.pmod(F.xxhash64("row.doc_id"), F.lit(CHUNKS)).cast("int").alias("chunk"),
    )
    # at most ATOMS rows reach the driver, whatever the size of the table
    atoms = sized.groupBy("atom").agg(F.sum("size").alias("size")).orderBy("atom").toPandas()
    shard_of = np.zeros(ATOMS, dtype=np.int64)
    shard_of[atoms["atom"].to_numpy(dtype=np.int64)] = minimax_cuts(atoms["size"].to_numpy(dtype=np.int64), shards)
    # shards are contiguous, so the first atom of each one describes them all
    firsts = np.searchsorted(np.maximum.accumulate(shard_of), np.arange(shards)).tolist()
    shard = F.size(F.filter(F.lit(firsts), lambda first: first <= F.col("atom"))) - 1
    placed = sized.withColumn("shard", shard.cast("int"))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = placed.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
    offsets = stored(chunks.select("shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")), "shard-offsets")
    order = Window.partitionBy("shard", "chunk").orderBy("row.doc_id", "atom")
    slot = (F.col("offset") + F.row_number().over(order) - 1).alias("slot")
    return placed.join(F.broadcast(offsets), ["shard", "chunk"]).select("row.*", F.struct("size", "shard", slot).alias(into))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32")
    return assign_shards(docs, 40).select(
        "doc_id", "sharding.size", crc, F.lit("bytes").alias("law"), "sharding.shard", "sharding.slot", F.lit(None).cast("int").alias("grown_shard")
    )
