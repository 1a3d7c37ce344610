"""Writers: partitioned Parquet and CSV with per-partition overwrite, and text reports.

Partitioned writes use dynamic partition overwrite, so writing one day replaces that
day's folder and leaves the others alone: a rerun of a day never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Header CSV that keeps every text as it is: outer blanks, quotes, backslashes and line breaks.
#: An empty text is written as "" and NULL as nothing; ``read_csv`` tells them apart.
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _balanced(df: DataFrame, by: Sequence[str], rebalance: bool) -> DataFrame:
    """With ``rebalance``, a REBALANCE by the partition columns: rows of one partition value
    meet in few tasks (few files per folder), while adaptive execution splits a value too
    large for one task and merges small ones."""
    return df.hint("rebalance", *by) if rebalance and by else df


def write_parquet(
    df: DataFrame, path: str, by: Sequence[str] = (), mode: str = "overwrite", rebalance: bool = False, whole: bool = False
) -> None:
    """Parquet, partitioned by ``by``; ``overwrite`` replaces only the partitions written, or
    with ``whole`` the table, so partitions without new rows go too."""
    kind = "static" if whole else "dynamic"
    writer = _balanced(df, by, rebalance).write.mode(mode).option("partitionOverwriteMode", kind)
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(path)


def write_csv(
    df: DataFrame,
    path: str,
    by: Sequence[str] = (),
    mode: str = "overwrite",
    single_file: bool = False,
    rebalance: bool = False,
    whole: bool = False,
) -> None:
    """Header CSV, partitioned by ``by``; ``single_file`` is for small reports only.

    ``overwrite`` replaces only the partitions written, or with ``whole`` all of ``path``.
    """
    df = df.coalesce(1) if single_file else _balanced(df, by, rebalance)
    writer = df.write.mode(mode).options(**CSV_FORMAT).option("partitionOverwriteMode", "static" if whole else "dynamic")
    if by:
        writer = writer.partitionBy(*by)
    writer.csv(path)


def write_report(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Unquoted text lines: the row's values joined by ``sep``, NULL written as empty."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_ordered_text(df: DataFrame, path: str, order: Sequence, sep: str = "\t", mode: str = "overwrite") -> None:
    """Text lines in a global order: range-partitioned so file i holds only rows before file i+1."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.orderBy(*order).select(line.alias("value")).write.mode(mode).text(path)


def append_table(df: DataFrame, table: str, path: str | None = None, by: Sequence[str] = ()) -> None:
    """Appends ``df`` to catalog table ``table``, creating it (at ``path`` if given) when absent.

    Rows already in the table stay; the column order of an existing table is respected by
    matching columns by name.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        target = spark.table(table).columns
        df.select(*target).write.insertInto(table)
        return
    writer = df.write.mode("append").format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    if by:
        writer = writer.partitionBy(*by)
    writer.saveAsTable(table)
