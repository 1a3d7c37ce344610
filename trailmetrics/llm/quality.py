"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

A word's vector is the sum of the fixed random vectors of its neighbours in all documents.
Documents are described by the mean of their words' vectors. A two-layer network turns that into a
probability, whose temperature is fitted on labelled rows it was not trained on.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmetrics.llm.common import hash_bits, marked, shuffles_dropped, stored, stored_meanwhile
from trailmetrics.sources.tables import read_table

#: Frequent words whose vectors every task holds; all others are looked up by a join.
SHARED = 1 << 17
#: Numbers in a word vector, and how many of them a fixed random vector sets.
WIDTH, SET = 128, 8
TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


def tokens(text: str | None) -> list[str]:
    """Words in lower case, numbers and runs of signs; long words in capitals get a token more."""
    out = []
    for token in TOKEN.findall(text or ""):
        if token.isupper() and len(token) > 1:
            out.append("<capitals>")
        out.append(token.lower())
    return out


def token_ids(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's tokens, which stand for the words from here on."""
    return np.array([xxhash.xxh64_intdigest(t) for t in tokens(text)], dtype=np.uint64).view(np.int64)


def index_places(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fixed sparse random vector of each word: the places it sets, and their signs."""
    bits, part = ids.view(np.uint64)[:, None], np.arange(SET, dtype=np.uint64)
    step = np.uint64(WIDTH // SET)
    places = part * step + (bits >> part * np.uint64(7)) % step
    return places.astype(np.int64), (bits >> part + np.uint64(56) & np.uint64(1)).astype(np.int32) * 2 - 1


def word_vectors(ids: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Sums of neighbours' vectors, brought to length one, plus each word's own random vector."""
    vectors = context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)
    places, signs = index_places(ids)
    vectors[np.arange(len(ids))[:, None], places] += signs / np.sqrt(SET)
    return vectors


def vectors_in_place(ids: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Vectors of the words at ``alone`` in a text, each from its two neighbours there."""
    places, signs = index_places(ids)
    context = np.zeros((len(alone), WIDTH))
    for step in (-1, 1):
        there = np.flatnonzero((alone + step >= 0) & (alone + step < len(ids)))
        near = alone[there] + step
        context[there[:, None], places[near]] += signs[near]
    return word_vectors(ids[alone], context)


def vectors_from(near: list[np.ndarray]) -> np.ndarray:
    """Vectors of words, each given as its own id and those of all its neighbours; 0 stands for none."""
    own = np.array([n[0] for n in near], dtype=np.int64)
    ids = np.concatenate([np.zeros(0, dtype=np.int64), *[n[1:] for n in near]])
    row = np.repeat(np.arange(len(near)), [len(n) - 1 for n in near])[ids != 0]
    places, signs = index_places(ids[ids != 0])
    context = np.bincount((row[:, None] * WIDTH + places).ravel(), signs.ravel(), len(near) * WIDTH).reshape(-1, WIDTH)
    return word_vectors(own, context)


def pack(near: np.ndarray) -> bytes:
    """A word's vector in half precision, or what ``vectors_from`` makes it of if that is shorter."""
    return near.tobytes() if near.nbytes < 2 * WIDTH else vectors_from([near])[0].astype(np.float16).tobytes()


def unpack(packed: list[bytes]) -> np.ndarray:
    short = np.array([len(p) < 2 * WIDTH for p in packed], dtype=bool)
    vectors = np.zeros((len(packed), WIDTH))
    vectors[short] = vectors_from([np.frombuffer(p, dtype=np.int64) for p in packed if len(p) < 2 * WIDTH])
    vectors[~short] = np.frombuffer(b"".join(p for p in packed if len(p) == 2 * WIDTH), dtype=np.float16).reshape(-1, WIDTH)
    return vectors


@dataclass
class WordVectors:
    #: sent to every task once: hashes of the shared words in order, their vectors in half precision,
    #: and marks of all words that occur more than once
    shared: Broadcast
    #: (word, packed vector) of the marked words that aren't shared
    others: DataFrame


def positions(ids: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of each id in the sorted ``known``, or -1."""
    if not len(known):
        return np.full(len(ids), -1)
    at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
    return np.where(known[at] == ids, at, -1)


def fit_vectors(docs: DataFrame, shared: int = SHARED) -> WordVectors:
    """Vectors of all words in ``docs`` (text); every task holds those of the ``shared`` most frequent.

    A word that occurs once has all its neighbours in its own text, so its vector is made there when
    the text is read, and is stored nowhere.
    """

    def count_words(batches):
        for batch in batches:
            counts = Counter()
            for text in batch["text"]:
                counts.update(token_ids(text).tolist())
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())}, dtype="int64")

    texts = docs.select("text")
    counts = texts.mapInPandas(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    with stored_meanwhile(counts, "repeated-words") as counts:
        top = np.sort(np.array([r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(shared).collect()], dtype=np.int64))
        repeated = hash_bits(counts.select(F.col("word").alias("key")))
    held = docs.sparkSession.sparkContext.broadcast((top, repeated))

    def sum_neighbours(batches):
        known, marks = held.value
        sums, seen = np.zeros(len(known) * WIDTH, dtype=np.int32), np.zeros(len(known), dtype=bool)
        for batch in batches:
            rare = [np.zeros((0, 3), dtype=np.int64)]
            for text in batch["text"]:
                ids = token_ids(text)
                at = positions(ids, known)
                places, signs = index_places(ids)
                seen[at[at >= 0]] = True
                for here, near in ((at[:-1], slice(1, None)), (at[1:], slice(None, -1))):
                    mine = here >= 0
                    np.add.at(sums, (here[mine, None] * WIDTH + places[near][mine]).ravel(), signs[near][mine].ravel())
                around = np.concatenate([[0], ids, [0]])
                rare.append(np.stack([ids, around[:-2], around[2:]], axis=1)[(at < 0) & marked(ids.view(np.uint64), marks)])
            yield pd.DataFrame(np.concatenate(rare), columns=["word", "before", "after"]).assign(sums=None)
        found = np.flatnonzero(seen)
        for part in np.array_split(found, len(found) // 8192 + 1):
            block = sums.reshape(-1, WIDTH)[part]
            # one byte a number where that is enough
            rows = [(b.astype(np.int8) if small else b).tobytes() for b, small in zip(block, np.abs(block).max(axis=1) < 128)]
            yield pd.DataFrame({"word": known[part], "before": 0, "after": 0, "sums": rows})

    def from_sums(word: int, parts: list[bytes]) -> bytes:
        total = sum(np.frombuffer(p, dtype=np.int8 if len(p) == WIDTH else np.int32).astype(np.int64) for p in parts)
        return word_vectors(np.array([word]), total[None].astype(float)).astype(np.float16).tobytes()

    @F.pandas_udf("binary")
    def vector_of(words: pd.Series, near: pd.Series, sums: pd.Series) -> pd.Series:
        found = [from_sums(word, parts) if len(parts) else pack(np.append(word, ids)) for word, ids, parts in zip(words, near, sums)]
        return pd.Series(found, dtype=object)

    # a task sends each shared word's sums once, so one task a core keeps them few however long the texts are;
    # dealt by word once, for both kinds; words with sums have no neighbours listed
    dealt = texts.coalesce(docs.sparkSession.sparkContext.defaultParallelism).mapInPandas(sum_neighbours, "word long, before long, after long, sums binary").repartition("word")
    lists = [F.collect_list(F.when(F.col("sums").isNull(), F.col(c))) for c in ("before", "after")]
    near = dealt.groupBy("word").agg(F.concat(*lists).alias("near"), F.collect_list("sums").alias("sums"))
    vectors = stored(near.select("word", (F.size("sums") > 0).alias("shared"), vector_of("word", "near", "sums").alias("vector")), "word-vectors")
    frequent = vectors.where("shared").select("word", "vector").toPandas().sort_values("word")
    others = vectors.where("not shared").select("word", "vector")
    vectors = np.frombuffer(b"".join(frequent["vector"]), dtype=np.float16).reshape(-1, WIDTH)
    held.unpersist()
    return WordVectors(docs.sparkSession.sparkContext.broadcast((top, vectors, repeated)), others)


def pool_texts(docs: DataFrame, words: WordVectors, onto: np.ndarray | None = None) -> DataFrame:
    """``docs`` with ``pooled``, the mean word vector of the whole text, in place of text.

    With ``onto``, it is that vector times the matrix ``onto``, whose columns have length one. Each word's
    vector is multiplied before it is sent to the texts, so only the few numbers of the product travel.
    It is zero for texts without known words, null ones included.
    """
    spark, held = docs.sparkSession, words.shared
    width, vectors_of, others = WIDTH, unpack, words.others
    if onto is not None:
        known, halves, marks = held.value
        parts = [halves[k : k + 8192].astype(float) @ onto for k in range(0, len(halves), 8192)]
        held = spark.sparkContext.broadcast((known, np.concatenate([np.zeros((0, onto.shape[1])), *parts]).astype(np.float32), marks))
        width = onto.shape[1]

        @F.pandas_udf("binary")
        def multiplied(packed: pd.Series) -> pd.Series:
            return pd.Series([v.tobytes() for v in (unpack(list(packed)) @ onto).astype(np.float16)], dtype=object)

        def vectors_of(packed: list[bytes]) -> np.ndarray:
            return np.frombuffer(b"".join(packed), dtype=np.float16).reshape(-1, width).astype(float)

        others = others.select("word", multiplied("vector").alias("vector"))

    @F.pandas_udf("n long, total binary, others array<long>, times array<long>")
    def add_shared(texts: pd.Series) -> pd.DataFrame:
        known, vectors, marks = held.value
        vectors, out = vectors.astype(np.float32, copy=False), []
        for text in texts:
            ids = token_ids(text)
            at = positions(ids, known)
            again = marked(ids.view(np.uint64), marks)
            others, times = np.unique(ids[(at < 0) & again], return_counts=True)
            alone = vectors_in_place(ids, np.flatnonzero((at < 0) & ~again)).sum(axis=0)
            total = vectors[at[at >= 0]].sum(axis=0, dtype=np.float64) + (alone if onto is None else alone @ onto)
            out.append((len(ids), total.astype(np.float32).tobytes(), others, times))
        return pd.DataFrame(out, columns=["n", "total", "others", "times"])

    @F.pandas_udf("array<float>")
    def add_others(n: pd.Series, total: pd.Series, times: pd.Series, vectors: pd.Series) -> pd.Series:
        out = []
        for size, start, often, found in zip(n, total, times, vectors):
            pooled = np.frombuffer(start, dtype=np.float32)
            if found is not None:
                pooled = pooled + often @ vectors_of(list(found))
            out.append((pooled / max(size, 1)).astype(np.float32))
        return pd.Series(out, dtype=object)

    kept = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    read = stored(docs.select(*kept, add_shared("text").alias("read"), F.monotonically_increasing_id().alias("text_id")), "pooled-texts")
    rare = read.select("text_id", F.explode(F.arrays_zip("read.others", "read.times")).alias("o")).select("text_id", F.col("o.others").alias("word"), "o.times")
    # dealt by text before they are gathered, as a list of one takes twice the room of its row
    dealt = rare.join(others, "word").select("text_id", "times", "vector").repartition("text_id")
    found = dealt.groupBy("text_id").agg(F.collect_list(F.struct("times", "vector")).alias("found"))
    return read.join(found, "text_id", "left").select(*kept, add_others("read.n", "read.total", "found.times", "found.vector").alias("pooled"))


@dataclass
class QualityModel:
    layers: tuple
    scale: tuple = (0.0, 1.0)
    temperature: float = 1.0
    words: WordVectors | None = None

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((pooled - self.scale[0]) / self.scale[1] @ w1 + b1) @ w2 + b2

    def first_layer(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(onto, lengths, offset): the first layer is tanh(pooled @ onto * lengths + offset)."""
        mean, spread = (np.broadcast_to(s, WIDTH) for s in self.scale)
        weights = self.layers[0] / spread[:, None]
        lengths = np.maximum(np.linalg.norm(weights, axis=0), 1e-12)
        return weights / lengths, lengths, self.layers[1] - mean @ weights


def train(x: np.ndarray, labels: list[int], hidden: int = 16, steps: int = 400) -> QualityModel:
    """A model of pooled texts fitted by full-batch Adam; every fifth text only sets the temperature."""
    rng = np.random.default_rng(11)
    layers = [rng.normal(0, WIDTH**-0.5, (WIDTH, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    model = QualityModel(tuple(layers))
    if not len(x):
        return model
    y = np.array(labels, dtype=float)
    model.scale = (x.mean(axis=0), x.std(axis=0) + 1e-3)
    aside = np.arange(len(y)) % 5 == 4
    z, t = (x[~aside] - model.scale[0]) / model.scale[1], y[~aside]
    m, v = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        h = np.tanh(z @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-np.clip(h @ layers[2] + layers[3], -50, 50))) - t) / len(t)
        back = np.outer(error, layers[2]) * (1 - h**2)
        slopes = [z.T @ back + 1e-3 * layers[0], back.sum(axis=0), h.T @ error + 1e-3 * layers[2], error.sum(keepdims=True)]
        for n, slope in enumerate(slopes):
            m[n] = 0.9 * m[n] + 0.1 * slope
            v[n] = 0.999 * v[n] + 0.001 * slope**2
            layers[n] -= 0.01 * (m[n] / (1 - 0.9**step)) / (np.sqrt(v[n] / (1 - 0.999**step)) + 1e-8)
    model.layers = tuple(layers)
    if aside.any():
        logits, t = model.logits(x[aside]), y[aside]
        choices = np.geomspace(0.25, 8, 61)
        loss = [np.logaddexp(0, np.where(t == 1, -logits, logits) / c).mean() for c in choices]
        model.temperature = float(choices[int(np.argmin(loss))])
    return model


def is_held_out(doc_id):
    """True for the fifth of the ids whose labels are never learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> QualityModel:
    """A model learnt from at most ``sample`` labelled documents outside the held-out fifth.

    Word vectors come from all of ``docs``; only the network is fitted on the sample. The sample is chosen by hash of doc_id. Null ids and labels are passed over, and an id with
    several labels counts by its highest.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.where(~is_held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    words = fit_vectors(docs)
    with shuffles_dropped(docs.sparkSession):
        rows = pool_texts(texts, words).orderBy(F.xxhash64("doc_id"), "doc_id").select("pooled", "quality").collect()
    model = train(np.array([r["pooled"] for r in rows], dtype=float), [r["quality"] for r in rows])
    model.words = words
    return model


def text_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality, in place of text."""
    (onto, lengths, offset), (_, _, w2, b2), temperature = model.first_layer(), model.layers, model.temperature

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        x = np.array(rows.tolist(), dtype=float).reshape(-1, len(lengths))
        logits = np.tanh(x * lengths + offset) @ w2 + b2
        return pd.Series(1 / (1 + np.exp(-np.clip(logits / temperature, -50, 50))), dtype="float64")

    return pool_texts(docs, model.words, onto).withColumn("score", score("pooled")).drop("pooled")


def score_quality(docs: DataFrame, model: QualityModel, into: str = "quality_score") -> DataFrame:
    """``docs`` with the probability of good quality in column ``into``, replacing one so named.

    Whole texts are read; null and empty texts get the score of a text without known words.
    """
    scored = text_scores(docs.select(F.struct("*").alias("row"), "text"), model)
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c != into]
    return scored.select(*kept, F.col("score").alias(into))


def score_documents(spark: SparkSession, root: str, least: float = 0.3) -> DataFrame:
    """Quality score of every document, and whether it reaches ``least``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, root, "labels"))
    scored = text_scores(docs, model)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
