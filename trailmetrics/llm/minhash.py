"""Near-duplicate texts by compressed MinHash registers of their word shingles.

A text's shingle hashes fall into buckets. Each register keeps of its bucket's smallest hash only
the number of leading zeros and the bits that follow (HyperMinHash). Texts that agree in a whole band
of registers meet in one cluster. Within it, the share of equal registers, less those equal by chance,
tells which texts are worth comparing, and the full shingle sets decide.

A cluster may be larger than a task should hold, and most of its texts may be linked through a single
one. Texts that met the most others are therefore compared with the whole cluster first. Any link
between two groups has an end outside the largest group, so only texts outside it are compared next,
until none is left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmetrics.llm.common import blank_words, hash_bits, join_hot, marked, stored, stored_meanwhile
from trailmetrics.llm.simhash import components
from trailmetrics.sources.tables import read_table

#: Registers of a text, bits kept after the leading zeros, and registers of a band. Two texts that share
#: 85% of their shingles meet in none of the 36 bands with a chance of one in a million.
REGISTERS, MANTISSA, BAND = 256, 10, 7
#: Shingles that one task compares at a time.
PART = 1 << 22
#: For each bucket, the order in which it looks for another to borrow from when it is empty.
LENDERS = np.argsort(np.random.default_rng(7).random((REGISTERS, REGISTERS)), axis=1)


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str | None, size: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    words = blank_words(text)
    if not words:
        return np.zeros(0, dtype=np.uint64)
    if len(known) > 1 << 17:
        known.clear()
    codes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + len(mixed)]
    mixed = (mixed ^ mixed >> np.uint64(33)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.unique(mixed ^ mixed >> np.uint64(29))


def registers(hashes: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa of the smallest hash in each bucket; empty buckets borrow another's."""
    bucket = (hashes >> np.uint64(56)).astype(np.int64)
    filled, first = np.unique(bucket, return_index=True)
    rest = hashes[first] << np.uint64(8) | np.uint64(255)
    zeros = (64 - np.frexp(rest.astype(float))[1]).astype(np.uint64)
    found, there = np.zeros(REGISTERS, dtype=np.uint16), np.zeros(REGISTERS, dtype=bool)
    found[filled] = zeros << np.uint64(MANTISSA) | rest << zeros << np.uint64(1) >> np.uint64(64 - MANTISSA)
    there[filled] = True
    empty = np.flatnonzero(~there)
    found[empty] = found[LENDERS[empty, there[LENDERS[empty]].argmax(axis=1)]]
    return found


def equal_by_chance(a, b):
    """Chance that the registers of two unrelated sets of ``a`` and ``b`` shingles are equal."""
    a, b = np.maximum(a / REGISTERS, 1), np.maximum(b / REGISTERS, 1)
    start = 0.5 ** np.arange(1, 50)[:, None]
    both = np.exp(-(a + b) * start) - np.exp(-2 * (a + b) * start)
    return (a * b / (a + b) * both * start).sum(axis=0) / 2**MANTISSA


def may_link(mine: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray, least: float) -> np.ndarray:
    """Where the estimated similarity is less than six standard errors below ``least``."""
    chance = equal_by_chance(size, sizes)
    similarity = ((others == mine).mean(axis=1) - chance) / (1 - chance)
    return similarity >= least - 6 * np.sqrt(least * (1 - least) / np.minimum(np.maximum(size, sizes), REGISTERS))


def verified_links(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect the rows of ``group`` as all links with a row that ``asks`` would."""
    group = group.sort_values(["asks", "degree", "node"], ascending=[False, False, True])
    sets = [np.frombuffer(h, dtype=np.uint64) for h in group["hashes"]]
    sizes, nodes = np.array([len(s) for s in sets]), group["node"].to_numpy()
    sketches = np.frombuffer(b"".join(group["registers"]), dtype=np.uint16).reshape(-1, REGISTERS)
    label, links = np.arange(len(sets)), []
    for q in range(int(group["asks"].sum())):
        apart = np.flatnonzero(label != label[q])
        for m in apart[may_link(sketches[q], sketches[apart], sizes[q], sizes[apart], percent / 100)].tolist():
            if label[m] == label[q]:
                continue
            few, many = sorted((sets[q], sets[m]), key=len)
            both = int((many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few).sum())
            if 100 * both >= percent * (len(few) + len(many) - both):
                label[label == label[m]] = label[q]
                links.append((nodes[m], nodes[q]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def first_in_line(waiting: DataFrame, part: int) -> DataFrame:
    """The nodes of each cluster that met the most others, up to ``part`` shingles in all."""
    for keys in (["cluster", "slice"], ["cluster"]):
        before = Window.partitionBy(*keys).orderBy(F.desc("degree"), "node").rowsBetween(Window.unboundedPreceding, -1)
        share = F.lit(part) / F.col("slices") if "slice" in keys else F.lit(part)
        waiting = waiting.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).where(F.col("before") < share)
    return waiting.select("node")


def sliced(clusters: DataFrame, part: int) -> DataFrame:
    """``clusters`` (cluster, node, n, any others) with the slice of each node and the slices of its cluster.

    A cluster has a slice for every ``part`` shingles.
    """
    loads = stored(clusters.groupBy("cluster").agg(F.ceil(F.sum("n") / part).cast("int").alias("slices")), "cluster-loads")
    return join_hot(clusters, loads, "cluster").withColumn("slice", F.pmod(F.xxhash64("node"), F.col("slices")).cast("int"))


def cluster_links(members: DataFrame, percent: int, part: int = PART) -> DataFrame:
    """(a, b) that connect all ``members`` linked within their cluster.

    Members are (cluster, slice, slices, node, degree, n, registers, hashes). The slices of a cluster
    are dealt to several tasks, and those that ask are sent to each.
    """
    waiting = members.select("cluster", "slice", "slices", "node", "degree", "n")
    asked = links = None
    while True:
        asking = stored(first_in_line(waiting, part), "asking")
        rows = members.join(asking.withColumn("asks", F.lit(True)), "node", "left").withColumn("asks", F.coalesce("asks", F.lit(False)))
        # a cluster none of whose members asks has nothing left to find
        copies = rows.where("asks and slices > 1").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        copies = copies.where("other != slice").withColumn("slice", F.col("other").cast("int")).drop("other")
        found = rows.unionByName(copies).groupBy("cluster", "slice").applyInPandas(lambda g: verified_links(g, percent), "a long, b long")
        found = stored(found, "cluster-links")
        links = found if links is None else links.unionByName(found)
        asked = asking if asked is None else asked.unionByName(asking)
        waiting = stored(members.join(asked, "node", "left_anti").select(*waiting.columns), "waiting")
        if waiting.isEmpty():
            return links
        labels = members.join(components(links), "node", "left").select("cluster", "node", F.coalesce("root", "node").alias("label"))
        sizes = labels.groupBy("cluster", "label").count()
        largest = sizes.groupBy("cluster").agg(F.max(F.struct("count", "label")).alias("top")).select("top.label")
        waiting = stored(waiting.join(labels.join(largest, "label", "left_anti").select("node"), "node", "left_semi"), "waiting")
        if waiting.isEmpty():
            return links


def any_of(hashes: DataFrame):
    """Function of a column of 64-bit hashes: whether each is in column ``key`` of ``hashes``; a few others pass too."""
    held = hashes.sparkSession.sparkContext.broadcast(hash_bits(hashes))

    @F.pandas_udf("boolean")
    def among(keys: pd.Series) -> pd.Series:
        return pd.Series(marked(keys.to_numpy(dtype=np.int64).view(np.uint64), held.value))

    return among


def bands_met(bands: DataFrame) -> DataFrame:
    """``bands`` (node, band) without those that stand alone, except a few.

    Most bands stand alone. A bitmap of the others tells which rows are worth a join, so the rest is
    shuffled only once, to be counted.
    """
    repeated = any_of(bands.groupBy("band").count().where("count > 1").select(F.col("band").alias("key")))
    return bands.where(repeated("band"))


def near_copies(docs: DataFrame, shingle: int = 5, percent: int = 85, part: int = PART) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs`` (doc_id, text, any others).

    Texts are linked if their sets of ``shingle``-word runs share ``percent`` of their union, and
    component_id is the smallest doc_id reachable. A text of fewer words is one run; null and blank
    texts have none and are linked with nothing. Repeated rows are returned as often as they occur, a
    null doc_id is never chosen while another exists, and an empty table gives an empty result.
    """
    known = WordHashes()

    @F.pandas_udf("n long, set binary, registers binary")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            hashes = shingles(text, shingle, known)
            if not len(hashes):
                out.append((0, None, None))
                continue
            out.append((len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), registers(hashes).tobytes()))
        return pd.DataFrame(out, columns=["n", "set", "registers"])

    @F.pandas_udf("array<long>")
    def bands_of(kept: pd.Series) -> pd.Series:
        starts = range(0, REGISTERS - BAND + 1, BAND)
        # a register takes two bytes
        return pd.Series([[xxhash.xxh64_intdigest(k[2 * at : 2 * (at + BAND)], at) - (1 << 63) for at in starts] for k in kept], dtype=object)

    @F.pandas_udf("binary")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(text, shingle, known).tobytes() for text in texts], dtype=object)

    rows = stored(docs.select("doc_id", "text", sketch("text").alias("s"), F.monotonically_increasing_id().alias("node")), "sketches")
    rows = rows.select("doc_id", "text", "node", "s.*")
    # equal sets are compared once
    sets = stored(rows.where("n > 0").groupBy("set").agg(F.min("node").alias("node"), F.min("doc_id").alias("first")), "distinct-sets")
    # a few copies pass the bitmap; they go once only the bands of several nodes are left, so no registers are shuffled
    first_ones = any_of(sets.select(F.xxhash64("node").alias("key")))
    bands = rows.where("n > 0").where(first_ones(F.xxhash64("node"))).select("node", F.explode(bands_of("registers")).alias("band"))
    with stored_meanwhile(bands, "bands") as bands:
        together = stored(bands_met(bands).join(sets.select("node"), "node", "left_semi"), "bands-met")
    shared = stored(together.groupBy("band").agg(F.count("*").alias("size"), F.min("node").alias("head")).where("size > 1"), "shared-bands")
    met = stored(join_hot(together, shared, "band", sizes="size").groupBy("node", "head").agg(F.sum("size").alias("degree")), "met")
    clusters = components(met.select(F.col("node").alias("a"), F.col("head").alias("b"))).withColumnRenamed("root", "cluster")
    degrees = met.groupBy("node").agg(F.sum("degree").alias("degree"))
    clusters = stored(clusters.join(degrees, "node").join(rows.select("node", "n"), "node"), "clusters")
    met_others = any_of(clusters.select(F.xxhash64("node").alias("key")))
    # keeps most texts that stand alone out of the shuffle
    texts = rows.where(met_others(F.xxhash64("node"))).select("node", "registers", "text")
    members = texts.join(stored(sliced(clusters, part), "slices"), "node")
    members = members.select("cluster", "slice", "slices", "node", "degree", "n", "registers", hashes("text").alias("hashes"))
    with stored_meanwhile(members, "members") as members:
        groups = components(cluster_links(members, percent, part))
    rooted = stored(sets.join(groups, "node", "left").select("set", "first", F.coalesce("root", "node").alias("root")), "rooted")
    classes = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("set", "component_id")
    found = join_hot(rows.where("n > 0").select("doc_id", "n", "set"), stored(classes, "classes"), "set").select("doc_id", "n", "component_id")
    blank = rows.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return found.unionByName(blank).withColumnRenamed("n", "n_shingles")


def near_copy_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy group of every document, and whether it is the one to keep."""
    found = near_copies(read_table(spark, root, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
