"""Overlap of closed integer intervals as a bucketed equi-join.

Two intervals with a.lo <= b.lo overlap exactly when b.lo lies in [a.lo, a.hi]. So every
interval is exploded into the coarse buckets ``x >> bits`` it covers, every interval's
``lo`` falls in one bucket, and the two are hash-joined on the bucket; the exact test runs
on the candidates. No pair outside a shared bucket is ever formed, so the work is the true
overlaps plus the few candidates at bucket edges, never all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmetrics.operators.rangejoin import bucket_ranges


def overlapping_pairs(ranges: DataFrame, lo: str = "lo", hi: str = "hi", tag: str = "region", bits: int = 16) -> DataFrame:
    """Unordered pairs of distinct (lo, hi, tag) rows whose closed intervals share a point.

    Each pair is listed once with (lo_a, hi_a, tag_a) < (lo_b, hi_b, tag_b); inverted rows
    (lo > hi) are empty intervals and form no pair.
    """
    rows = ranges.select(lo, hi, tag).distinct()
    a = bucket_ranges(rows, lo, hi, bits).select(
        "_bucket", F.col(lo).alias("lo_a"), F.col(hi).alias("hi_a"), F.col(tag).alias(f"{tag}_a")
    )
    b = rows.filter(F.col(lo) <= F.col(hi)).select(
        F.shiftright(F.col(lo), bits).alias("_bucket"),
        F.col(lo).alias("lo_b"),
        F.col(hi).alias("hi_b"),
        F.col(tag).alias(f"{tag}_b"),
    )
    first = F.struct(F.col("lo_a"), F.col("hi_a"), F.col(f"{tag}_a"))
    second = F.struct(F.col("lo_b"), F.col("hi_b"), F.col(f"{tag}_b"))
    return (
        a.join(b, "_bucket")
        .filter(F.col("lo_b").between(F.col("lo_a"), F.col("hi_a")) & (first < second))
        .drop("_bucket")
    )
