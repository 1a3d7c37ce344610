"""Landing of the gift platform's daily CSV files, which changed their layout over time.

Each day's files lie in a folder ``feed_day=yyyy-MM-dd`` and begin with a header line. The old
layout is known by position, whatever its headings say. The new one is known by name, and the
order of its columns may change from file to file; files with the same order are read together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmetrics.sources.tables import read_csv

# The first day of the layout known by name.
LAYOUT_SWITCH = "2025-12-01"
POSITIONAL = ("user_id", "game_code", "create_at", "log_type", "game_type", "gift_id", "gift_type")
NAMED = (
    "user_id", "game_code", "create_at", "log_type", "log_plat", "gift_id", "cookie", "session_id", "session_views", "random_str",
)
LANDED = ("feed_day", *NAMED, "game_type", "gift_type")


def _texts(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def _days(rows: DataFrame, start: str | None, end: str | None) -> DataFrame:
    if start is not None:
        rows = rows.filter(F.col("feed_day") >= start)
    if end is not None:
        rows = rows.filter(F.col("feed_day") < end)
    return rows


def column_orders(spark: SparkSession, folder: str, start: str | None, end: str | None) -> dict[tuple[str, ...], list[str]]:
    """The files of the named layout by the order of their columns, read from each first line."""
    fields = [f"c{n}" for n in range(len(NAMED))]
    lines = _days(read_csv(spark, folder, _texts(*fields, "feed_day"), header=False), start, end)
    numbered = lines.select(F.col("_metadata.file_path").alias("file"), F.array(*fields).alias("heading"), F.monotonically_increasing_id().alias("n"))
    orders: dict[tuple[str, ...], list[str]] = {}
    for row in numbered.groupBy("file").agg(F.min_by("heading", "n").alias("heading")).toLocalIterator():
        if set(row["heading"]) != set(NAMED):
            raise ValueError(f"unknown columns in {row['file']}: {row['heading']}")
        orders.setdefault(tuple(row["heading"]), []).append(row["file"])
    return orders


def land_gift_files(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None, switch: str = LAYOUT_SWITCH) -> DataFrame:
    """All records of the daily files from day ``start`` up to, but not including, ``end``.

    Every value stays the text it was, NULL apart from empty; columns that a layout lacks are NULL.
    """
    old_end, new_start = min(end or switch, switch), max(start or switch, switch)
    landed = _days(read_csv(spark, folder, _texts(*POSITIONAL, "feed_day")), start, old_end)
    if end is None or end > switch:
        for order, files in column_orders(spark, folder, new_start, end).items():
            landed = landed.unionByName(read_csv(spark, files, _texts(*order, "feed_day"), folder), allowMissingColumns=True)
    missing = {c: F.lit(None).cast("string") for c in LANDED if c not in landed.columns}
    return landed.withColumns(missing).select(*LANDED)
