"""Rows to columns with a fixed column list, zero fill and a row total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_fill(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    values: Sequence,
    agg: Column,
    names: Sequence[str] | None = None,
    total: str | None = None,
) -> DataFrame:
    """Pivot on the full ``values`` list so an empty value never shifts the columns.

    Missing cells are 0; ``names`` renames the value columns; ``total`` adds their sum.
    """
    wide = df.groupBy(*keys).pivot(pivot_col, list(values)).agg(agg)
    names = list(names) if names is not None else [str(v) for v in values]
    out = wide.select(
        *keys, *[F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("bigint").alias(n) for v, n in zip(values, names)]
    )
    if total:
        out = out.withColumn(total, sum((F.col(n) for n in names), F.lit(0)).cast("bigint"))
    return out
