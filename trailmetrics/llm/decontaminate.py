"""Benchmark decontamination with suffix arrays over shards of the training text.

Each shard's suffixes are sorted by their first words, and every benchmark suffix is looked up
by binary search. Suffixes that cannot match, because their first two words never start a
benchmark window, are left out of the array.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmetrics.llm.common import alnum_words, stored
from trailmetrics.sources.tables import read_table

#: Characters of text in one shard.
SHARD_CHARS = 1 << 24


class Windows:
    """The distinct windows of a benchmark: ``size`` consecutive words, or a whole shorter item."""

    def __init__(self, items: list[tuple[object, str | None]], size: int = 10):
        self.size, self.ids = size, {}
        places: dict[tuple, list] = {}
        for item, text in items:
            words = [self.ids.setdefault(w, len(self.ids) + 1) for w in alnum_words(text)]
            for at in range(max(1, len(words) - size + 1) if words else 0):
                places.setdefault(tuple(words[at : at + size]), []).append((None if item is None else str(item), at))
        self.keys, self.places = list(places), list(places.values())
        self.singles = np.unique([k[0] for k in self.keys if len(k) == 1]).astype(np.int64)
        self.pairs = np.unique([(k[0] << 32) | k[1] for k in self.keys if len(k) > 1]).astype(np.int64)
        self.low = np.array([self._pack(k, 0) for k in self.keys], dtype=f"S{4 * size}")
        self.high = np.array([self._pack(k, 0xFFFFFFFF) for k in self.keys], dtype=f"S{4 * size}")

    def _pack(self, key: tuple, fill: int) -> bytes:
        return np.array(key + (fill,) * (self.size - len(key)), dtype=">u4").tobytes()


def search_shard(texts: list[str | None], windows: Windows) -> list[tuple[int, int, list]]:
    """(n_words, n_hit, matches) per text; matches are (item_id, item_start, start, n_words).

    Matches are the longest verbatim ones: windows that continue each other are joined.
    """
    parts, starts = [], [0]
    for text in texts:
        parts.append(np.array([windows.ids.get(w, 0) for w in alnum_words(text)] + [0], dtype=np.int64))
        starts.append(starts[-1] + len(parts[-1]))
    words = np.concatenate([*parts, np.zeros(windows.size, dtype=np.int64)])
    firsts = np.isin((words[:-1] << 32) | words[1:], windows.pairs) | np.isin(words[:-1], windows.singles)
    at = np.flatnonzero(firsts)
    at = at[at < starts[-1]]
    suffixes = np.lib.stride_tricks.sliding_window_view(words.astype(">u4"), windows.size)[at]
    suffixes = np.ascontiguousarray(suffixes).view(f"S{4 * windows.size}").ravel()
    order = np.argsort(suffixes, kind="stable")
    suffixes, at = suffixes[order], at[order]
    begin, end = np.searchsorted(suffixes, windows.low), np.searchsorted(suffixes, windows.high, side="right")
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    runs: dict[tuple, list] = {}
    for n in np.flatnonzero(end > begin):
        found, size = at[begin[n] : end[n]], len(windows.keys[n])
        np.add.at(edges, found, 1)
        np.add.at(edges, found + size, -1)
        for doc, place in zip((np.searchsorted(starts, found, side="right") - 1).tolist(), found.tolist()):
            for item, item_at in windows.places[n]:
                runs.setdefault((doc, item, place - item_at), []).append((place, size))
    matches: list[list] = [[] for _ in texts]
    for (doc, item, shift), found in runs.items():
        first = last = None
        for place, size in sorted(found):
            if last is not None and place <= last:
                matches[doc][-1] = (item, first - shift, first - starts[doc], place + size - first)
            else:
                first = place
                matches[doc].append((item, first - shift, first - starts[doc], size))
            last = place + 1
    hits = np.concatenate([[0], np.cumsum(np.cumsum(edges) > 0)])
    return [(b - a - 1, int(hits[b] - hits[a]), matches[n]) for n, (a, b) in enumerate(zip(starts, starts[1:]))]


def covered(ranges: list[tuple[int, int]]) -> int:
    """How many words the (start, n_words) ranges cover together."""
    total = end = 0
    for start, words in sorted(ranges):
        total += max(0, start + words - max(start, end))
        end = max(end, start + words)
    return total


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 10, part_chars: int = 1 << 24, into: str = "leaks") -> DataFrame:
    """``docs`` (text, any others) with struct column ``into``: n_words, n_hit, matches.

    Every task holds the windows of ``benchmark`` (item_id, text). One with more than ``part_chars``
    characters is searched for in parts of about that size, one after the other, and the matches are
    merged. Null and empty texts have no words, repeated items match like single ones, and an item with
    a null id marks words but has no name. An input column named ``into`` is replaced.
    """
    items = benchmark.select("item_id", "text").distinct()
    parts = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 1) // part_chars)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = search_part(docs, items.where(part == 0), size, into)
    for n in range(1, parts):
        found = search_part(stored(found, "searched"), items.where(part == n), size, into, merge=True)
    return found


def search_part(docs: DataFrame, items: DataFrame, size: int, into: str, merge: bool = False) -> DataFrame:
    """``docs`` with the matches of ``items`` in column ``into``, added to those there if ``merge``."""
    held = [(r["item_id"], r["text"]) for r in items.toLocalIterator()]
    shared = docs.sparkSession.sparkContext.broadcast(Windows(held, size))

    @F.pandas_udf("n_words long, n_hit long, matches array<struct<item_id: string, item_start: long, start: long, n_words: long>>")
    def add_up(before: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        matches = [[*a, *b] for a, b in zip(before["matches"], new["matches"])]
        return new.assign(matches=matches, n_hit=[covered([(m["start"], m["n_words"]) for m in found]) for found in matches])

    @F.pandas_udf("n_words long, n_hit long, matches array<struct<item_id: string, item_start: long, start: long, n_words: long>>")
    def search(texts: pd.Series) -> pd.DataFrame:
        out = []
        shard = texts.str.len().fillna(0).cumsum() // SHARD_CHARS
        for _, part in texts.groupby(shard.to_numpy(), sort=True):
            for n_words, n_hit, found in search_shard(part.tolist(), shared.value):
                named = [dict(zip(("item_id", "item_start", "start", "n_words"), m)) for m in found]
                out.append((n_words, n_hit, named))
        return pd.DataFrame(out, columns=["n_words", "n_hit", "matches"])

    return docs.withColumn(into, add_up(into, search("text")) if merge else search("text"))


def find_document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = find_leaks(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter("leaks.matches.item_id", lambda i: i.isNotNull())))
    return found.select("doc_id", "leaks.n_words", "leaks.n_hit", items.alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
