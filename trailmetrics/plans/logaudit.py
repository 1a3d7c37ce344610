"""Audit of hourly raw log files before they are loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmetrics.functions import parse_compact, parse_log_time
from trailmetrics.plans.ingest import MIN_FIELDS

# Hourly files are named after the hour they cover.
LOG_FILE = r"^out-(\d{10})\.log\.gz$"


def file_hour(name: Column) -> Column:
    """The hour in a log file's name, NULL if it has none."""
    return parse_compact(F.concat(F.regexp_extract(name, LOG_FILE, 1), F.lit("0000")))


def _within(files: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Files named from ``start`` to ``end`` ('yyyyMMddHH', both included); all without bounds."""
    name = F.col("_metadata.file_name")
    if start is not None:
        files = files.filter(name >= f"out-{start}")
    if end is not None:
        files = files.filter(name <= f"out-{end}.log.gz")
    return files


def read_log_files(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Lines (source_file, line) of the hourly gzip files; files outside the hours are not opened."""
    lines = _within(spark.read.option("lineSep", "\n").text(folder), start, end)
    return lines.select(F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("line"))


def traffic_log_audit(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per hour: whether its file is missing, its lines, and how many are damaged or of another hour.

    Covers every hour from the first to the last file; files without an hour in their name
    share a row with hour NULL.
    """
    fields = F.split("line", "\t", -1)
    lines = read_log_files(spark, folder, start, end).select(
        file_hour(F.col("source_file")).alias("hour"), (F.size(fields) < MIN_FIELDS).alias("short"),
        parse_log_time(F.get(fields, 28)).alias("time"),
    )
    whole = ~F.col("short")
    counts = lines.groupBy("hour").agg(
        F.count("*").alias("lines"),
        F.count_if("short").alias("short_lines"),
        F.count_if(whole & F.col("time").isNull()).alias("bad_times"),
        F.count_if(whole & (F.date_trunc("hour", "time") != F.col("hour"))).alias("other_hour"),
    )
    # the list of files, so that one without lines isn't taken for missing
    files = _within(spark.read.format("binaryFile").load(folder), start, end)
    hours = files.select(file_hour(F.col("_metadata.file_name")).alias("hour"), F.lit(False).alias("missing")).distinct()
    span = hours.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).filter(F.col("a").isNotNull())
    spine = span.select(F.explode(F.sequence("a", "b", F.expr("interval 1 hour"))).alias("hour"))
    listed = hours.unionByName(spine.withColumn("missing", F.lit(True))).groupBy("hour").agg(F.min("missing").alias("missing"))
    found = listed.alias("f").join(counts.alias("c"), F.col("f.hour").eqNullSafe(F.col("c.hour")), "left")
    return found.select("f.hour", "missing", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("lines", "short_lines", "bad_times", "other_hour")])
