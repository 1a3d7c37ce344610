"""Latest earlier event per row (as-of join), with a very active key split by day.

Rows and events of a key are merged in time order within each day, and only one event per
key and day is carried over to later days. No row is ever paired with the whole history of
its key, and no task holds more of a key than one day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmetrics.functions import seconds_between
from trailmetrics.operators.ranking import top_k_per_group


def latest_before(rows: DataFrame, events: DataFrame, key: str, seconds: int, ties: Sequence[Column], into: str = "event") -> DataFrame:
    """``rows`` with struct ``into``: the latest of ``events`` at most ``seconds`` before ``time``.

    Both tables have ``key`` and a TIMESTAMP_NTZ ``time``; an event at the same time counts.
    Of events at one time the first by ``ties`` is taken. Rows without such an event, and
    those with a NULL key or time, get NULL. Repeated rows are kept.
    """
    known = F.col(key).isNotNull() & F.col("time").isNotNull()
    picked = top_k_per_group(events.filter(known), [key, "time"], ties, 1, "_rank").drop("_rank")
    picked = picked.select(key, "time", F.to_date("time").alias("_day"), F.struct(*picked.columns).alias(into))
    asking = rows.select(F.struct(*rows.columns).alias("_row"), key, "time", F.to_date("time").alias("_day"))

    merged = asking.filter(known).unionByName(picked, allowMissingColumns=True)
    so_far = Window.partitionBy(key, "_day").orderBy("time", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    same_day = merged.withColumn(into, F.last(into, ignorenulls=True).over(so_far)).filter(F.col("_row").isNotNull())

    days = merged.groupBy(key, "_day").agg(F.max_by(into, F.when(F.col(into).isNotNull(), F.col("time"))).alias("_last"))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(key, "_day", F.last("_last", ignorenulls=True).over(before).alias("_earlier"))
    found = same_day.join(carried, [key, "_day"]).withColumn(into, F.coalesce(into, "_earlier"))
    near = seconds_between(F.col("time"), F.col(into)["time"]) <= seconds
    return found.select("_row.*", F.when(near, F.col(into)).alias(into)).unionByName(
        asking.filter(~known).select("_row.*"), allowMissingColumns=True
    )
