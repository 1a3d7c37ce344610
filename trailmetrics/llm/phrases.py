"""Phrases whose words stand together more often than their parts suggest, per language.

Each task folds its texts, block by block, into a count transducer: an acyclic automaton whose
states are word sequences and whose arcs carry how often a word followed. It grows by one word at
a time from the sorted arcs before. The arcs of all blocks are then summed by range of their text,
and every phrase is scored by looking its two parts up among the sums.

Only words, pairs and triples that are frequent enough can be part of a frequent phrase. They are
counted by hash first, and a bitmap of fixed size marks the frequent ones; the automata follow marked
ones only. Wrongly marked ones cost time but change no count.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmetrics.llm.common import hash_bits, join_hot, marked, stored
from trailmetrics.sources.tables import read_table

#: Words that one automaton reads.
BLOCK = 1 << 19
#: Lower-cases A-Z and turns all signs that end a piece of text into commas.
SIGNS = bytes(b + 32 if 65 <= b <= 90 else 44 if b in b".,;:!?\n\v\f\r" else b for b in range(256))


def read_blocks(batches, block: int = BLOCK):
    """(lang, words, path) of about ``block`` words at a time.

    A path holds the place of each word in ``words``; 0 stands after each piece.
    """
    held, size = {}, 0

    def blocks():
        for lang, (places, paths) in held.items():
            yield lang, list(places), np.concatenate(paths)

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            found = (text or "").encode().translate(SIGNS).replace(b",", b" , ").split()
            found.append(b",")
            places, paths = held.setdefault(lang, (defaultdict(count(1).__next__, {b",": 0}), []))
            paths.append(np.fromiter(map(places.__getitem__, found), dtype=np.int64, count=len(found)))
            size += len(found)
            if size >= block:
                yield from blocks()
                held, size = {}, 0
    yield from blocks()


def word_keys(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang)
    return np.array([xxhash.xxh64_intdigest(w, seed) for w in words], dtype=np.uint64)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    return mixed ^ mixed >> np.uint64(29)


def marked_runs(keys: np.ndarray, path: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the two words from each place of ``path`` on, and where both and their pair are marked."""
    pairs = pair_keys(keys[path[:-1]], keys[path[1:]])
    return pairs, (path[:-1] > 0) & (path[1:] > 0) & marked(pairs, bits)


def triple_keys(pairs: np.ndarray) -> np.ndarray:
    return pair_keys(pairs[:-1], ~pairs[1:])


def frequent_bits(texts: DataFrame, least: int) -> np.ndarray:
    """Bitmap of the hashes of all words, pairs and triples that occur ``least`` times in a language."""

    def count_short(batches):
        for lang, words, path in read_blocks(batches):
            keys = word_keys(lang, words)
            yield pa.record_batch({"key": keys[1:].view(np.int64), "n": np.bincount(path, minlength=len(words))[1:]})
            first, second = path[:-1], path[1:]
            both = (first > 0) & (second > 0)
            pairs, n = np.unique(first[both] * len(words) + second[both], return_counts=True)
            yield pa.record_batch({"key": pair_keys(keys[pairs // len(words)], keys[pairs % len(words)]).view(np.int64), "n": n})

    def frequent(count) -> np.ndarray:
        counts = texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        return hash_bits(counts.where(F.col("n") >= least))

    bits = frequent(count_short)
    held = texts.sparkSession.sparkContext.broadcast(bits)

    def count_triples(batches):
        for lang, words, path in read_blocks(batches):
            pairs, there = marked_runs(word_keys(lang, words), path, held.value)
            triples, n = np.unique(triple_keys(pairs)[there[:-1] & there[1:]], return_counts=True)
            yield pa.record_batch({"key": triples.view(np.int64), "n": n})

    return bits | frequent(count_triples)


def transducer_arcs(words: list[bytes], path: np.ndarray, starts: np.ndarray, goes_on: list[np.ndarray], longest: int):
    """(texts, counts) of the arcs of each depth: every marked sequence of up to ``longest`` words.

    ``starts`` marks the places where a sequence may begin, and ``goes_on`` for each depth those that the
    next word may follow; its last entry holds for all further depths.
    """
    texts, at = [b""], np.flatnonzero(starts)
    state = np.zeros(len(at), dtype=np.int64)
    for depth in range(longest):
        arcs, state, n = np.unique(state * len(words) + path[at], return_inverse=True, return_counts=True)
        texts = [texts[a] + b" " + words[w] if texts[a] else words[w] for a, w in zip((arcs // len(words)).tolist(), (arcs % len(words)).tolist())]
        yield texts, n
        more = goes_on[min(depth, len(goes_on) - 1)][at]
        at, state = at[more] + 1, state[more]


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, phrase, n) of all phrases of up to ``longest`` words that occur ``least`` times.

    The empty phrase counts all words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    held = docs.sparkSession.sparkContext.broadcast(frequent_bits(texts, least))

    def grow(batches):
        for lang, words, path in read_blocks(batches):
            keys = word_keys(lang, words)
            inside = path > 0
            starts = inside & marked(keys, held.value)[path]
            pairs, there = marked_runs(keys, path, held.value)
            triples = there[:-1] & there[1:] & marked(triple_keys(pairs), held.value)
            goes_on = [np.append(there, False), np.concatenate([[False], triples, [False]])]
            yield pa.record_batch({"lang": [lang], "phrase": [""], "n": [int(inside.sum())]})
            for found, n in transducer_arcs(words, path, starts, goes_on, longest):
                yield pa.record_batch({"lang": pa.repeat(lang, len(n)), "phrase": pa.array([t.decode() for t in found], pa.string()), "n": n})

    arcs = stored(texts.mapInArrow(grow, "lang string, phrase string, n long"), "phrase-arcs")
    sums = arcs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return stored(sums.where((F.col("n") >= least) | (F.col("phrase") == "")), "phrase-counts")


def association(a, n, l, r):
    """floor(1000 * a * n / (l * r)), exact beyond 64 bits."""
    wide = [c.cast("decimal(19,0)") for c in (a * 1000, n, l, r)]
    return F.call_function("div", wide[0] * wide[1], wide[2] * wide[3])


def mine_phrases(docs: DataFrame, longest: int = 5, least: int = 100, covered: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (lang, text): lang, rank, phrase, a, l, r, n, score.

    A phrase has 2 to ``longest`` words within one piece of text and occurs ``least`` times (a). Of
    its cuts into two parts, which occur l and r times, the one with the lowest score counts. Phrases
    go if a longer one that contains them occurs ``covered`` percent as often. Null langs are ``und``,
    null texts empty, repeated rows count each time, and an empty table gives an empty result.
    """
    counts = phrase_counts(docs, longest, least)
    # no phrase holds a comma
    named = counts.where("phrase != ''").withColumn("key", F.concat_ws(",", "phrase", "lang"))
    words = F.split("phrase", " ")
    longer = named.where(F.size(words) > 2)
    inner = F.explode(F.array(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1)))
    cover = longer.select("lang", "n", inner.alias("inner")).groupBy(F.concat_ws(",", F.concat_ws(" ", "inner"), "lang").alias("key")).agg(F.max("n").alias("cover"))
    open_ones = named.where(F.size(words) > 1).join(cover, "key", "left").where(F.coalesce(F.col("cover") * 100 < F.col("n") * covered, F.lit(True)))

    parts = open_ones.select("lang", "phrase", F.col("n").alias("a"), words.alias("w"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    left, right = F.slice("w", F.lit(1), F.col("k")), F.slice("w", F.col("k") + 1, F.size("w"))
    cuts = stored(parts.select("lang", "phrase", "a", "k", *[F.concat_ws(",", F.concat_ws(" ", p), "lang").alias(c) for p, c in ((left, "left"), (right, "right"))]), "phrase-cuts")
    cuts = join_hot(cuts, named.select(F.col("key").alias("left"), F.col("n").alias("l")), "left")
    cuts = join_hot(cuts, named.select(F.col("key").alias("right"), F.col("n").alias("r")), "right")
    cuts = join_hot(cuts, counts.where("phrase = ''").select("lang", "n"), "lang")
    cuts = cuts.withColumn("score", association(*map(F.col, "anlr")))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # the best of each part first, so that no task ranks a whole language
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(256))], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return mine_phrases(read_table(spark, root, "documents"))
