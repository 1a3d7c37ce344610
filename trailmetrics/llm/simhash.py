"""SimHash near-duplicates, found by hashing balls around the fingerprints.

Two fingerprints at most R bits apart have a value midway between them. Each fingerprint
therefore emits its variants within half of R, and fingerprints that share a variant are
linked. For an odd R the halves differ: fingerprints an odd distance apart differ in the parity
of their bits, so those of odd parity take the longer half and the others the shorter one.
Variants are dealt to tasks by their leading bits; a fingerprint travels once to each range its
variants fall in, and the task there expands them. Ranges with too many variants for one task are
dealt again by more bits.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmetrics.llm.common import blank_words, join_hot, stored
from trailmetrics.sources.tables import read_table

#: Most variants that one task expands at a time. At least 2081, as so many values lie within 2 bits of one.
FULL = 1 << 22


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 without words."""
    words = blank_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[shingle - 1 :].tolist() or [len(joined) + 1]
    first = [0, *ends.tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], 42) for a, b in zip(first, last)], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprints(text, shingle: int = 3):
    """Column of 64-bit fingerprints of a text column."""

    @F.pandas_udf("long")
    def udf(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return udf(text)


def masks(bits: int, radius: int) -> list[int]:
    """All values of ``bits`` bits with at most ``radius`` of them set."""
    return [sum(1 << b for b in chosen) for n in range(radius + 1) for chosen in combinations(range(bits), n)]


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest connected index of each of ``n`` nodes under the links ``a``-``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new


@lru_cache(maxsize=4)
def flips(bits: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """The masks of ``bits`` bits within ``radius``, and how many bits each sets."""
    values = np.array(masks(bits, radius), dtype=np.uint64)
    return values, np.bitwise_count(values).astype(np.int8)


def deal_ranges(prints: DataFrame, max_bits: int, full: int = FULL) -> DataFrame:
    """(fp, low_bits, range, variants): the ranges in which each fingerprint has variants, and how many.

    A range is given by all but the ``low_bits`` last bits, and holds at most ``full`` variants.
    """
    short, long = max_bits // 2, (max_bits + 1) // 2
    low = 64 - min(24, max(6, (prints.count() // 256).bit_length()))
    radius = F.when(F.bit_count("fp") % 2 == 1, long).otherwise(short)

    def finer(rows: DataFrame, left, before, bits: int, low: int) -> DataFrame:
        """``rows`` once per value of the next ``bits`` bits that is at most ``left`` bits away."""
        near = F.filter(F.lit(masks(bits, long)), lambda m: F.bit_count(m.cast("long")) <= left)
        rows = rows.select("fp", left.alias("reach"), before.alias("before"), F.explode(near).alias("mask"))
        next_bits = F.shiftrightunsigned("fp", low).bitwiseAND(F.lit((1 << bits) - 1).cast("long")).bitwiseXOR(F.col("mask").cast("long"))
        left = F.col("reach") - F.bit_count(F.col("mask").cast("long"))
        sizes = F.array(*[F.lit(sum(comb(low, k) for k in range(r + 1))).cast("long") for r in range(long + 1)])
        return rows.select(
            "fp", F.lit(low).alias("low_bits"), F.shiftleft("before", bits).bitwiseOR(next_bits).alias("range"), left.alias("left"), sizes[left].alias("variants")
        )

    dealt, done = finer(prints, radius, F.lit(0).cast("long"), 64 - low, low), []
    while low:
        over = stored(dealt.groupBy("range").agg(F.sum("variants").alias("n")).where(F.col("n") > full).select("range"), "full-ranges")
        if over.isEmpty():
            break
        done.append(dealt.join(F.broadcast(over), "range", "left_anti"))
        bits = min(6, low)
        low -= bits
        dealt = stored(finer(dealt.join(F.broadcast(over), "range", "left_semi"), F.col("left"), F.col("range"), bits, low), "finer-ranges")
    for part in done:
        dealt = dealt.unionByName(part)
    return dealt.select("fp", "low_bits", "range", "variants")


def near_links(prints: DataFrame, max_bits: int, full: int = FULL) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints ``fp`` at most ``max_bits`` bits apart.

    Each range of variants returns a spanning forest, so a large group of near copies yields a
    number of links in line with its size, and the connected groups are those of all pairs.
    """
    short, long = max_bits // 2, (max_bits + 1) // 2

    def link(group: pd.DataFrame) -> pd.DataFrame:
        fp = np.sort(group["fp"].to_numpy()).view(np.uint64)
        low_bits = int(group["low_bits"].iloc[0])
        masked, flipped = flips(low_bits, long)
        used = np.bitwise_count((fp >> np.uint64(low_bits)) ^ group["range"].to_numpy().view(np.uint64)[0])
        left = np.where(np.bitwise_count(fp) % 2 == 1, long, short) - used.astype(np.int64)
        tail = fp & np.uint64((1 << low_bits) - 1)
        variants, owners, steps = [], [], []
        for radius in range(long + 1):
            mine = np.flatnonzero(left == radius)
            near = flipped <= radius
            variants.append((tail[mine, None] ^ masked[near]).ravel())
            owners.append(np.repeat(mine, near.sum()))
            steps.append((used[mine, None] + flipped[near]).ravel())
        variant, owner, step = map(np.concatenate, (variants, owners, steps))
        order = np.lexsort((step, variant))
        variant, owner, step = variant[order], owner[order], step[order]
        new = np.r_[True, variant[1:] != variant[:-1]]
        centre = np.flatnonzero(new)[np.cumsum(new) - 1]
        # a centre within the short half is near enough to all that share its variant; where all
        # are at the long half, those near each other meet at another variant
        a, b = owner[centre], owner
        close = (step[centre] <= short) & (a != b)
        a, b = a[close], b[close]
        verified = np.bitwise_count(fp[a] ^ fp[b]) <= max_bits
        root = forest(a[verified], b[verified], len(fp))
        linked = np.flatnonzero(root != np.arange(len(fp)))
        signed = fp.view(np.int64)
        return pd.DataFrame({"a": signed[linked], "b": signed[root[linked]]})

    dealt = deal_ranges(prints, max_bits, full).drop("variants")
    return dealt.groupBy("low_bits", "range").applyInPandas(link, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node, root being the smallest node connected to it.

    Alternates two star steps: larger neighbours of a node move to its smallest neighbour, then
    smaller ones do. The links of each pass are stored; it ends when they no longer change.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = seen
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        links = stored(small.where("a != b").distinct(), "links")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fp, component_id) per row of ``docs`` (doc_id, text, any others).

    Documents whose fingerprints are at most ``max_bits`` bits apart are linked; component_id
    is the smallest doc_id reachable. Null and blank texts have fingerprint 0. Repeated rows are
    returned as often as they occur, a null doc_id is never chosen while another exists, and an
    empty table gives an empty result.
    """
    prints = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fp")), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = components(near_links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = stored(distinct.join(groups, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root")), "rooted")
    roots = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return join_hot(prints, stored(rooted.join(roots, "root").select("fp", "component_id"), "classes"), "fp")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document: 3-word shingles, at most 3 differing bits."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
