"""Line deduplication over levelled sorted runs of line hashes."""

from __future__ import annotations

from functools import reduce

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmetrics.llm.common import join_hot, stored
from trailmetrics.sources.tables import read_table

BLANKS = " \t\n\v\f\r"


def line_key(line: str, min_chars: int) -> bytes | None:
    """128-bit hash of a line without outer blanks, A-Z lower-cased; None if it is too short."""
    key = line.strip(BLANKS)
    return xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= min_chars else None


class LineRuns:
    """Sorted runs of (key, docs, last): how many documents hold a line, and the largest doc_id.

    Every batch adds a run at level 0. ``fanout`` runs of one level are merged into one of the
    next, so a key is rewritten once per level and lookups merge few runs.
    """

    def __init__(self, fanout: int = 4):
        self.fanout, self.levels = fanout, [[]]

    def add(self, lines: DataFrame) -> None:
        """Adds a batch of (key, doc), one row per document and distinct line."""
        run = lines.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc").alias("last"))
        level = 0
        self.levels[0].append(stored(run.sortWithinPartitions("key"), "line-run"))
        while len(self.levels[level]) == self.fanout:
            merged = stored(self._merge(self.levels[level]).sortWithinPartitions("key"), "line-run")
            self.levels[level] = []
            level += 1
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(merged)

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("key").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def merged(self) -> DataFrame:
        return self._merge([run for level in self.levels for run in level])


def dedup_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4, into: str = "lines") -> DataFrame:
    """``docs`` (doc_id, text, any others) with struct column ``into``: n_lines, n_dropped, kept.

    Lines whose key has ``min_chars`` code points and stands in ``min_docs`` documents stay only
    in the largest doc_id that holds them. Null text is one empty line. Every row counts as a
    document; rows that repeat the largest doc_id all keep the line, and null is the smallest
    doc_id. An empty table gives an empty result; an input column ``into`` is replaced.
    """

    @F.pandas_udf("array<binary>")
    def keys(texts: pd.Series) -> pd.Series:
        return pd.Series([list({line_key(line, min_chars) for line in (t or "").split("\n")} - {None}) for t in texts], dtype=object)

    lines = stored(docs.select(F.col("doc_id").alias("doc"), F.explode(keys("text")).alias("key")), "lines")
    runs = LineRuns()
    for n in range(batches):
        runs.add(lines.where(F.pmod(F.xxhash64("doc"), F.lit(batches)) == n))
    common = stored(runs.merged().where(F.col("docs") >= min_docs), "common-lines")
    # lines of all documents but the last holder
    extra = join_hot(lines, common, "key")
    dropped = extra.where(~F.col("doc").eqNullSafe(F.col("last"))).groupBy("doc").agg(F.collect_set("key").alias("drop"))

    @F.pandas_udf("n_lines long, n_dropped long, kept string")
    def strip(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        out = []
        for text, drop in zip(texts, drops):
            all_lines = (text or "").split("\n")
            gone = set() if drop is None else {bytes(k) for k in drop}
            kept = [line for line in all_lines if line_key(line, min_chars) not in gone] if gone else all_lines
            out.append((len(all_lines), len(all_lines) - len(kept), "\n".join(kept)))
        return pd.DataFrame(out, columns=["n_lines", "n_dropped", "kept"])

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != into]).alias("row")
    joined = docs.select(row).join(dropped, F.col("row.doc_id").eqNullSafe(F.col("doc")), "left")
    return joined.select("row.*", strip("row.text", "drop").alias(into))


def dedup_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and a digest of what is left of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.col("lines.kept").cast("binary"), 256).alias("kept_sha256"))
