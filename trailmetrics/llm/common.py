"""Helpers shared by the corpus operators: word splitting, stored tables and skew-safe joins."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmetrics.session import run_dir

#: Lower-cases A-Z and turns every ASCII byte that is no letter or digit into a blank.
ALNUM = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

#: Bits of a bitmap of hashes.
BITS = 1 << 26


def alnum_words(text: str | None) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and any non-ASCII characters; none for null."""
    return (text or "").encode().translate(ALNUM).split()


def blank_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased; none for null."""
    return (text or "").encode().lower().split()


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Has Spark delete the shuffle files of each query run in a with block once the query ends."""
    option = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(option, "false")
    spark.conf.set(option, "true")
    try:
        yield
    finally:
        spark.conf.set(option, before)


def write_rows(df: DataFrame, name: str) -> str:
    """Path of a new folder under the shared checkpoint folder that holds ``df``."""
    path = run_dir(df.sparkSession, name)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back, which cuts its lineage."""
    return df.sparkSession.read.schema(df.schema).parquet(write_rows(df, name))


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` stored as by ``stored`` for the length of a with block, which must write out what it makes of it."""
    spark, path = df.sparkSession, write_rows(df, name)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def join_hot(rows: DataFrame, values: DataFrame, key: str, share: float = 1e-4, sizes: str | None = None) -> DataFrame:
    """Inner join of ``rows`` with ``values`` (one row per ``key``) that no frequent key can skew.

    At most ``1 / share`` keys can each hold more than ``share`` of the rows, so their values
    have a bounded size and are broadcast; all other keys are joined by a shuffle. Keys must
    not be null. Where column ``sizes`` of ``values`` has the number of rows of each key, they are
    not counted again.
    """
    least = rows.count() * share
    counts = values.withColumnRenamed(sizes, "count") if sizes else rows.groupBy(key).count()
    hot = stored(counts.where(F.col("count") > least).select(key), "hot-keys")
    hot_values = F.broadcast(values.join(F.broadcast(hot), key))
    rest = rows.join(F.broadcast(hot), key, "left_anti")
    return rows.join(hot_values, key).unionByName(rest.join(values, key))


def hash_bits(hashes: DataFrame) -> np.ndarray:
    """Bitmap of fixed size that marks the 64-bit hashes in column ``key``."""
    bit = F.pmod("key", F.lit(BITS)) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros((BITS // 32768, 4096), dtype=np.uint8)
    for row in stored(parts, "hash-bits").toLocalIterator():
        bits[row["part"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits.ravel()


def marked(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each unsigned hash is marked; a few others are too."""
    at = keys & np.uint64(BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
