"""Whitening of embeddings: coordinates along the leading principal components, each of variance one.

The covariance is summed over all vectors after centring them. Its leading eigenvectors come from a
Householder tridiagonal form: bisection over Sturm counts finds the eigenvalues, inverse iteration
the vectors. Only tables of the vectors' width reach Spark's driver or are sent to the tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmetrics.llm.common import stored
from trailmetrics.sources.tables import read_table


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, beside it, turn) with ``matrix`` = turn @ tridiagonal @ turn.T, by reflections."""
    a, turn = matrix.astype(float), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v /= size
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        turn[:, k + 1 :] -= 2 * np.outer(turn[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), turn


def count_below(diagonal: np.ndarray, beside: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Sturm counts: how many eigenvalues of the tridiagonal matrix are below each ``x``."""
    tiny = np.finfo(float).tiny ** 0.5
    below, pivot = np.zeros(len(x), dtype=int), np.ones(len(x))
    for d, b in zip(diagonal, np.append(0, beside)):
        pivot = d - x - b * b / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_values(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by bisection to the last bit."""
    reach = np.append(np.abs(beside), 0) + np.append(0, np.abs(beside))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    rank = len(diagonal) - np.arange(k)
    for _ in range(100):
        middle = (low + high) / 2
        above = count_below(diagonal, beside, middle) >= rank
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    return (low + high) / 2


def leading_eigen(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns.

    Vectors of eigenvalues that lie close together are kept at right angles to each other.
    """
    diagonal, beside, turn = tridiagonal(matrix)
    values = leading_values(diagonal, beside, k)
    scale = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), np.finfo(float).tiny)
    form, rng = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1), np.random.default_rng(1)
    vectors, first = np.zeros((len(matrix), k)), 0
    for n, value in enumerate(values):
        if n and values[n - 1] - value > 1e-3 * scale:
            first = n
        # a slight shift apart, as equal shifts would find one vector twice
        shifted = form - (value - (n - first + 1) * 4 * np.finfo(float).eps * scale) * np.eye(len(matrix))
        v = rng.normal(size=len(matrix))
        for _ in range(5):
            for _ in range(2):
                v -= vectors[:, first:n] @ (vectors[:, first:n].T @ v)
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
        for _ in range(2):
            v -= vectors[:, first:n] @ (vectors[:, first:n].T @ v)
            v /= np.linalg.norm(v)
        vectors[:, n] = v
    return values, turn @ vectors


def moments(rows: DataFrame, column: str, width: int, centre: np.ndarray) -> np.ndarray:
    """Sum over all rows of the outer product of each vector, less ``centre``, with itself."""

    def add_up(batches):
        total = np.zeros((width, width))
        for batch in batches:
            centred = np.array(batch[column].tolist(), dtype=float).reshape(len(batch), width) - centre
            total += centred.T @ centred
        yield pd.DataFrame({"cell": np.arange(width**2), "total": total.ravel()})

    sums = rows.select(column).mapInPandas(add_up, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    total = np.zeros(width**2)
    for r in sums.collect():
        total[r["cell"]] = r["total"]
    return total.reshape(width, width)


def whiten(vectors: DataFrame, components: int = 32, into: str = "whitening") -> DataFrame:
    """``vectors`` (vector array<long>, any others) with struct ``into``: n, deviation, whitened, explained, identity_error.

    ``whitened`` and ``explained`` are arrays over the leading components: coordinates of variance one,
    and shares of the total variance. ``deviation`` is the exact squared distance from the mean, times n
    squared. ``identity_error`` is how far the coordinates' covariance is from the identity. Null vectors,
    those with null entries and those shorter than the longest are left out, and so are components without
    variance. Repeated rows count each time, an empty table gives an empty result, and an input column
    ``into`` is replaced.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != into]).alias("row")
    sound = vectors.where(F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())).select(kept, "vector")
    width = sound.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = stored(sound.where((F.size("vector") == width) & (F.size("vector") > 0)), "vectors")
    places = rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("total"))
    found = sorted(places.collect())
    n, sums = (found[0]["n"] if found else 0), np.array([int(r["total"]) for r in found], dtype=object)
    mean = np.array([s / n for s in sums], dtype=float)
    covariance = moments(rows, "vector", width, mean) / max(n, 1)
    trace = float(np.trace(covariance))
    values, axes = leading_eigen(covariance, min(components, width)) if trace > 0 else (np.zeros(0), np.zeros((width, 0)))
    there = values > trace * width * np.finfo(float).eps
    values, axes = values[there], axes[:, there]
    project = axes / np.sqrt(values)

    @F.pandas_udf("deviation long, whitened array<double>")
    def place(batch: pd.Series) -> pd.DataFrame:
        x = np.array(batch.tolist(), dtype=object).reshape(len(batch), width)
        apart = x * n - sums
        whitened = (x.astype(float) - mean) @ project
        return pd.DataFrame({"deviation": (apart**2).sum(axis=1).astype(np.int64), "whitened": list(whitened)})

    placed = stored(rows.select("row", place("vector").alias("w")), "whitened")
    spread = moments(placed.select("w.whitened"), "whitened", len(values), np.zeros(len(values))) / max(n, 1)
    error = float(np.abs(spread - np.eye(len(values))).max(initial=0))
    shares = F.lit((values / trace).tolist() if len(values) else []).cast("array<double>")
    result = F.struct(F.lit(n).cast("long").alias("n"), "w.deviation", "w.whitened", shares.alias("explained"), F.lit(error).alias("identity_error"))
    return placed.select("row.*", result.alias(into))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """One row per embedding and component, over entries scaled by 64 and rounded down."""
    entries = F.transform("embedding", lambda c: c.cast("double"))
    finite = ~F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = read_table(spark, root, "embeddings").where(finite)
    scaled = rows.select("vec_id", F.transform(entries, lambda c: F.floor(c * 64) + 1_000_000).alias("vector"))
    shown = whiten(scaled).select("vec_id", "whitening.*").withColumn("c", F.explode(F.arrays_zip("whitened", "explained", F.sequence(F.lit(1), F.size("whitened")).alias("component"))))
    return shown.select("vec_id", "c.component", "n", "deviation", "c.whitened", "c.explained", "identity_error")
