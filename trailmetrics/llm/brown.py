"""Language-model scores from a Brown class-based bigram model.

Frequent words are put into classes by exchange clustering, which moves one word at a time to the
class that makes the corpus likeliest. Every other word then joins the class that fits its
neighbours best. A text's probability is the product of the smoothed chances of each class after
the one before, and of each word within its class. Counts cover the whole training text.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmetrics.llm.common import blank_words, stored, stored_meanwhile
from trailmetrics.sources.tables import read_table

#: Frequent words clustered one by one, and classes.
SINGLES, CLASSES = 512, 32
#: Frequent words whose counts and classes every task holds; all others are looked up by a join.
SHARED = 1 << 17
#: Distinct words, or words and places, that a task counts before it passes them on.
HELD = 1 << 18
#: Class of both ends of a text.
EDGE = CLASSES


def exchange_clusters(pairs: np.ndarray, classes: int, sweeps: int = 10) -> np.ndarray:
    """Class of each unit from the counts of adjacent units; the last two have a class each.

    Moves every unit in turn to the class with the highest likelihood of the class bigrams,
    until a sweep moves none or ``sweeps`` are done.
    """

    def f(n):
        return n * np.log(np.maximum(n, 1))

    n = len(pairs)
    of = np.append(np.arange(n - 2) % classes, [classes, classes + 1])
    member = np.eye(classes + 2)[of]
    links = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = False
        for u in range(n - 2):
            after, before, own = pairs[u] @ member, pairs[:, u] @ member, pairs[u, u]
            old = of[u]
            after[old] -= own
            before[old] -= own
            links[old] -= after
            links[:, old] -= before
            links[old, old] -= own
            rows, columns = links + after, links + before[:, None]
            gain = (f(rows) - f(links)).sum(axis=1) + (f(columns) - f(links)).sum(axis=0)
            d = np.diag(links)
            gain += f(d + after + before + own) - f(d + after) - f(d + before) + f(d)
            gain -= f(links.sum(axis=1) + after.sum() + own + before) - f(links.sum(axis=1))
            gain -= f(links.sum(axis=0) + before.sum() + own + after) - f(links.sum(axis=0))
            new = int(gain[:classes].argmax())
            if gain[new] <= gain[old] + 1e-9:
                new = old
            links[new] += after
            links[:, new] += before
            links[new, new] += own
            member[u, old], member[u, new], of[u] = 0, 1, new
            moved |= new != old
        if not moved:
            break
    return of


def word_codes(words: list[bytes], codes: dict[bytes, int], other: int) -> np.ndarray:
    return np.fromiter(map(codes.get, words, repeat(other)), dtype=np.int64, count=len(words))


@dataclass
class ClassModel:
    #: (word, n, class) of every word, and the position of each shared word in the arrays
    words: DataFrame
    shared: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    #: class of words that the training text lacks
    unseen: int
    step: np.ndarray
    members: np.ndarray
    ends: int
    tokens: int
    distinct: int


def frequent_classes(texts: DataFrame, singles: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Class of each frequent word, of text ends and of other words, and the counts of adjacent classes."""
    edge, other, size = len(singles), len(singles) + 1, len(singles) + 2

    def count_pairs(batches):
        pairs = np.zeros(size**2, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                path = np.concatenate([[edge], word_codes(blank_words(text), singles, other), [edge]])
                np.add.at(pairs, path[:-1] * size + path[1:], 1)
        seen = np.flatnonzero(pairs)
        yield pd.DataFrame({"pair": seen, "n": pairs[seen]})

    found = texts.mapInPandas(count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(size**2)
    pairs[found["pair"].to_numpy(dtype=np.int64)] = found["n"]
    pairs = pairs.reshape(size, size)
    classes = exchange_clusters(pairs, CLASSES)
    member = np.eye(CLASSES + 2)[classes]
    return classes, member.T @ pairs @ member


def word_classes(texts: DataFrame, singles: dict[bytes, int], classes: np.ndarray, links: np.ndarray) -> DataFrame:
    """(word, n, class) of all words outside ``singles``: the likeliest class between their neighbours' classes."""
    edge, other, size = len(singles), len(singles) + 1, CLASSES + 2

    def listed_places(seen: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": [w for w, _ in seen], "place": [p for _, p in seen], "n": list(seen.values())})

    def count_places(batches):
        seen = Counter()
        for batch in batches:
            for text in batch["text"]:
                words = blank_words(text)
                path = np.concatenate([[edge], word_codes(words, singles, other), [edge]])
                at = np.flatnonzero(path == other)
                places = classes[path[at - 1]] * size + classes[path[at + 1]]
                seen.update(zip([words[n] for n in (at - 1).tolist()], places.tolist()))
                if len(seen) >= HELD:
                    yield listed_places(seen)
                    seen = Counter()
        yield listed_places(seen)

    share = np.log(links + 0.5) - np.log(links.sum(axis=1) + 0.5 * size)[:, None]
    size_of = np.log(links.sum(axis=0) + 0.5 * size)
    # chance of a class after the left neighbour's and before the right one's, relative to its size
    fit = ((share - size_of)[:, None, :CLASSES] + share.T[None, :, :CLASSES]).reshape(-1, CLASSES)

    @F.pandas_udf("int")
    def likeliest(places: pd.Series, times: pd.Series) -> pd.Series:
        if places.empty:
            return pd.Series([], dtype="int32")
        starts = np.cumsum([0, *places.str.len()])[:-1]
        weighted = fit[np.concatenate(places.tolist())] * np.concatenate(times.tolist())[:, None]
        return pd.Series(np.add.reduceat(weighted, starts).argmax(axis=1), dtype="int32")

    # dealt by word once, for both sums
    places = texts.mapInPandas(count_places, "word binary, place int, n long").repartition("word").groupBy("word", "place").agg(F.sum("n").alias("n"))
    listed = places.groupBy("word").agg(F.sum("n").alias("n"), F.collect_list(F.struct("place", F.col("n").alias("times"))).alias("p"))
    return listed.select("word", "n", likeliest("p.place", "p.times").alias("class"))


def coded_texts(docs: DataFrame, shared: dict[bytes, int]) -> DataFrame:
    """``docs`` with ``coded`` in place of text: a path and the words in it that are not shared.

    A path holds the position of each shared word and -1 - at for any other word.
    """
    held = docs.sparkSession.sparkContext.broadcast(shared)

    @F.pandas_udf("path binary, others array<binary>")
    def code(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            found = blank_words(text)
            path, others = word_codes(found, held.value, -1), {}
            at = np.flatnonzero(path < 0)
            path[at] = [-1 - others.setdefault(found[n], len(others)) for n in at.tolist()]
            out.append((path.astype(np.int32).tobytes(), list(others)))
        return pd.DataFrame(out, columns=["path", "others"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(*kept, code("text").alias("coded"), F.monotonically_increasing_id().alias("path_id"))


def word_paths(coded: DataFrame, words: DataFrame) -> DataFrame:
    """Stored ``coded_texts`` with ``path`` and the (at, n, class) of the words in it that are not shared."""
    kept = [F.col(f"`{c}`") for c in coded.columns if c not in ("coded", "path_id")]
    others = coded.select("path_id", F.posexplode("coded.others").alias("at", "word")).join(words, "word", "left")
    found = others.groupBy("path_id").agg(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("class", F.lit(-1)).alias("class"))).alias("o"))
    return coded.join(found, "path_id", "left").select(*kept, "coded.path", "o.at", "o.n", "o.class")


def follow(path: bytes, at, n, of, counts: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count and class of each word of a path; unseen words have count 0 and class -1."""
    path = np.frombuffer(path, dtype=np.int32)
    if at is None:
        return counts[path], classes[path]
    order = np.argsort(at)[::-1]
    # negative positions of a path count from the end
    return np.append(counts, n[order])[path], np.append(classes, of[order])[path]


def fit_classes(docs: DataFrame, singles: int = SINGLES, shared: int = SHARED) -> ClassModel:
    """A model of all texts in ``docs`` (text). Null texts are empty; an empty table is allowed.

    The ``singles`` most frequent words are clustered one by one, and every task holds the
    ``shared`` most frequent ones.
    """

    def count_words(batches):
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(blank_words(text))
                if len(counts) >= HELD:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts = Counter()
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    texts = docs.select("text")
    counts = texts.mapInPandas(count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = stored(counts.orderBy(F.desc("n"), "word").limit(singles), "frequent-words").collect()
    top = sorted(((bytes(r["word"]), r["n"]) for r in top), key=lambda t: (-t[1], t[0]))
    codes = {w: n for n, (w, _) in enumerate(top)}
    classes, links = frequent_classes(texts, codes)
    frequent = docs.sparkSession.createDataFrame([(w, n, int(c)) for (w, n), c in zip(top, classes)], "word binary, n long, class int")
    words = stored(word_classes(texts, codes, classes, links).unionByName(frequent), "word-classes")

    top = words.orderBy(F.desc("n"), "word").limit(shared).collect()
    held = {bytes(r["word"]): n for n, r in enumerate(top)}
    top_counts, top_classes = np.array([r["n"] for r in top], dtype=np.int64), np.array([r["class"] for r in top], dtype=np.int64)

    def count_links(batches):
        links = np.zeros((CLASSES + 1) ** 2, dtype=np.int64)
        for batch in batches:
            for row in zip(batch["path"], batch["at"], batch["n"], batch["class"]):
                path = np.concatenate([[EDGE], follow(*row, top_counts, top_classes)[1], [EDGE]])
                np.add.at(links, path[:-1] * (CLASSES + 1) + path[1:], 1)
        seen = np.flatnonzero(links)
        yield pd.DataFrame({"link": seen, "n": links[seen]})

    with stored_meanwhile(coded_texts(texts, held), "training-paths") as coded:
        found = word_paths(coded, words).mapInPandas(count_links, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
        found = stored(found, "class-links").toPandas()
    links = np.zeros((CLASSES + 1) ** 2)
    links[found["link"].to_numpy(dtype=np.int64)] = found["n"]
    links = links.reshape(CLASSES + 1, -1)
    step = np.log10((links + 0.5) / (links.sum(axis=1, keepdims=True) + 0.5 * (CLASSES + 1)))
    members = np.zeros((CLASSES + 1, 2))
    for r in words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        members[r["class"]] = r["n"], r["v"]
    ends = int(links[EDGE].sum())
    size = np.log10(members[:, 0] + 0.5 * (members[:, 1] + 1))
    # words never seen are most like the rare ones, which most distinct words are
    unseen = int(members[:, 1].argmax())
    tokens, distinct = int(members[:, 0].sum()) + ends, int(members[:, 1].sum()) + (ends > 0)
    return ClassModel(words, held, top_counts, top_classes, unseen, step, size, ends, tokens, distinct)


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """All columns of ``docs`` but text as struct ``row``, with n_tokens, n_known, base_score and score.

    ``base_score`` is the log10 probability under single-word counts, ``score`` under the class
    model. Each text ends in one end token. Null texts are empty, and repeated rows are scored
    one by one.
    """
    counts, classes, unseen, step, members, ends = model.counts, model.classes, model.unseen, model.step, model.members, model.ends
    total = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def score(paths: pd.Series, at: pd.Series, n: pd.Series, of: pd.Series) -> pd.DataFrame:
        out = []
        for row in zip(paths, at, n, of):
            seen, found = follow(*row, counts, classes)
            found = np.where(found < 0, unseen, found)
            path = np.concatenate([[EDGE], found, [EDGE]])
            chance = float(np.log10(seen + 0.5).sum())
            base = chance + float(np.log10(ends + 0.5)) - total * (len(seen) + 1)
            inside = chance + float(step[path[:-1], path[1:]].sum() - members[found].sum())
            out.append((len(seen) + 1, int((seen > 0).sum()) + (ends > 0), base, inside))
        return pd.DataFrame(out, columns=["n_tokens", "n_known", "base_score", "score"])

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    paths = word_paths(stored(coded_texts(docs.select(row, "text"), model.shared), "word-paths"), model.words)
    return paths.select("row", score("path", "at", "n", "class").alias("s")).select("row", "s.*")


def score_document_texts(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model that never saw a held-out fifth of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    model = fit_classes(docs.where(~held_out))
    return score_texts(docs.withColumn("held_out", held_out), model).select(
        "row.doc_id", "row.held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
