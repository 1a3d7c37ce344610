"""Exact top-k inner-product search, score at a time over impact-ordered segments.

A component's impact is its magnitude, quantised to powers of two. Segments are added to all
scores from the highest impact down. What the remaining segments can still add is bounded, so
once few vectors can be among the best k, these alone are rescored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmetrics.llm.common import stored
from trailmetrics.sources.tables import read_table

QUERY_BLOCK, VECTOR_BLOCK = 512, 4096


def dense(vectors: pd.Series, width: int) -> np.ndarray:
    """Integer vectors as one matrix, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for n, v in enumerate(vectors):
        out[n, : len(v)] = v
    return out


def best_pairs(queries: np.ndarray, query_ids, vectors: np.ndarray, vector_ids, k: int):
    """(query row, vector row, score) of all pairs that can be among a query's best ``k``."""
    own = query_ids[:, None] == vector_ids[None, :]
    k = min(k, len(vectors))
    score = np.zeros(own.shape)
    impact = np.frexp(np.abs(vectors))[1]
    norms = np.sqrt((queries**2).sum(axis=1))[:, None]
    for level in range(int(impact.max(initial=0)), -1, -1):
        score += queries @ np.where(impact == level, vectors, 0).T
        # the relative margin covers rounding of the square roots
        rest = norms * np.sqrt((np.where(impact < level, vectors, 0) ** 2).sum(axis=1)) * (1 + 1e-9)
        floor = np.partition(np.where(own, -np.inf, score - rest), -k, axis=1)[:, -k]
        possible = (score + rest >= floor[:, None]) & ~own
        if level == 0 or possible.sum() <= 4 * k * len(queries):
            break
    q, v = np.nonzero(possible)
    return q, v, np.einsum("ij,ij->i", queries[q].astype(np.int64), vectors[v].astype(np.int64))


def top_k(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) for each row of ``vectors`` (vec_id, vector) where ``is_query``.

    ``vector`` holds integers; shorter vectors count as filled up with zeros. A query's own
    vec_id is no candidate, ties go to the smaller vec_id, and a repeated vec_id counts once,
    with its smallest vector. Null ids or vectors take no part. Empty tables give no rows.
    """
    unique = vectors.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    unique = stored(unique, "vectors")
    queries = unique.where(is_query)
    n, m, width = unique.agg(F.count("*"), F.count_if(is_query), F.max(F.size("vector"))).first()
    vector_blocks, query_blocks = n // VECTOR_BLOCK + 1, m // QUERY_BLOCK + 1
    spread = F.xxhash64("vec_id")

    def all_of(blocks):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    left = queries.select("*", F.pmod(spread, F.lit(query_blocks)).cast("int").alias("q"), all_of(vector_blocks).alias("v"))
    right = unique.select("*", F.pmod(spread, F.lit(vector_blocks)).cast("int").alias("v"), all_of(query_blocks).alias("q"))

    def search(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or found.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids, others = asked["vec_id"].to_numpy(), found["vec_id"].to_numpy()
        q, v, score = best_pairs(dense(asked["vector"], width), ids, dense(found["vector"], width), others, k)
        best = pd.DataFrame({"query_id": ids[q], "vec_id": others[v], "score": score})
        return best.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)

    pairs = left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding among all others, in steps of 1/1024."""
    rows = read_table(spark, root, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    return top_k(rows.where(finite).select("vec_id", steps.alias("vector")), F.col("vec_id") % 100 == 0)
