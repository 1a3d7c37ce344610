"""Streaming landing of raw log lines, and hourly view counts that drop late arrivals.

Parsed lines and short lines go to two file sinks, each its own query with its own
checkpoint. A file sink records the files of every committed batch in its ``_spark_metadata``
log, and readers of the folder see only those files, so a batch replayed after a stop is
never visible twice: the table holds every line exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmetrics.plans.ingest import parse_traffic_lines, short_lines
from trailmetrics.session import run_dir
from trailmetrics.sources.tables import PAGE_VIEWS_SCHEMA, TRAFFIC_LINES_SCHEMA, table_path
from trailmetrics.streaming.core import batch_writer, latest_per_key, read_batches, run_stateful, run_to_end, stream_table

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("login", T.StringType()),
        T.StructField("login_kind", T.IntegerType()),
        T.StructField("day", T.DateType()),
    ]
)
HOURLY_SCHEMA = T.StructType(
    [T.StructField("hour", T.TimestampType()), T.StructField("views", T.LongType())]
)


def stream_ingest_traffic_lines(lines: DataFrame, table: str, quarantine: str, checkpoint: str) -> DataFrame:
    """Parses a stream of raw lines into ``table`` by day of time, short lines to ``quarantine``.

    Runs over all input available now; a later call with the same folders and checkpoint
    continues with the lines that arrived since. Returns the parsed table.
    """
    parsed = parse_traffic_lines(lines).withColumn("day", F.to_date("time"))
    run_to_end(parsed.writeStream.format("parquet").option("path", table).partitionBy("day"), f"{checkpoint}/parsed")
    run_to_end(short_lines(lines).writeStream.format("parquet").option("path", quarantine), f"{checkpoint}/short")
    return lines.sparkSession.read.schema(PARSED_SCHEMA).parquet(table).drop("day")


def stream_ingest_traffic_lines_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = out or run_dir(spark, "traffic_lines_stream")
    lines = stream_table(spark, table_path(root, "traffic_lines"), TRAFFIC_LINES_SCHEMA)
    return stream_ingest_traffic_lines(lines, f"{base}/parsed", f"{base}/short", f"{base}/checkpoint")


def late_view_hourly_counts(views: DataFrame, out: str, checkpoint: str, lateness: str = "2 hours") -> DataFrame:
    """Views per event hour, where a view arriving after the watermark is dropped.

    The watermark trails the latest view time seen by ``lateness``; once it passes an hour,
    that hour's count is final and its state is dropped. A view older than the watermark in
    force when its micro-batch starts (the one set by the batches before) is not counted.
    Returns each hour's last count.
    """
    timed = views.select(F.try_to_timestamp(F.col("addtime"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("_t")).filter(
        F.col("_t").isNotNull()
    )
    counts = (
        timed.withWatermark("_t", lateness)
        .groupBy(F.window("_t", "1 hour").alias("_w"))
        .agg(F.count(F.lit(1)).alias("views"))
        .select(F.col("_w.start").alias("hour"), "views")
    )
    run_stateful(counts.writeStream.outputMode("update").foreachBatch(batch_writer(out)), checkpoint, views.sparkSession)
    return latest_per_key(read_batches(views.sparkSession, out, HOURLY_SCHEMA), ["hour"], ["views"])


def late_view_hourly_counts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = out or run_dir(spark, "late_view_hourly_counts")
    views = stream_table(spark, table_path(root, "page_views"), PAGE_VIEWS_SCHEMA)
    return late_view_hourly_counts(views, f"{base}/counts", f"{base}/checkpoint")
