"""Readers for the event and dimension tables.

Tables are Parquet folders or files named ``<root>/<name>.parquet``. Reading goes through
``spark.read.parquet`` so that column pruning, predicate pushdown and partition pruning all
reach the scan; callers select and filter after reading and Catalyst pushes it down.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmetrics.sources.sinks import CSV_FORMAT

PAGE_VIEWS_SCHEMA = T.StructType(
    [
        T.StructField("ssid", T.StringType()),
        T.StructField("suv", T.StringType()),
        T.StructField("svn", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("referurl", T.StringType()),
        T.StructField("referdomain", T.StringType()),
        T.StructField("refertype", T.IntegerType()),
        T.StructField("searchtype", T.IntegerType()),
        T.StructField("kw", T.StringType()),
        T.StructField("isnewer", T.IntegerType()),
        T.StructField("cnlids", T.ArrayType(T.IntegerType())),
        T.StructField("isoutsite", T.IntegerType()),
        T.StructField("clitype", T.IntegerType()),
        T.StructField("logintype", T.IntegerType()),
        T.StructField("uid", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("ua", T.StringType()),
        T.StructField("addtime", T.StringType()),
        T.StructField("dt", T.StringType()),
    ]
)

TRAFFIC_LINES_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line", T.StringType())]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Table ``name`` under ``root``; with ``schema`` the declared types are used as is."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_events(
    spark: SparkSession,
    path: str,
    partition_col: str | None = None,
    start: str | None = None,
    end: str | None = None,
    schema: T.StructType | None = None,
    base_path: str | None = None,
) -> DataFrame:
    """A partitioned event table by root folder or glob, with an inclusive partition range.

    ``base_path`` is the table root when ``path`` is a glob below it, so partition columns
    are still discovered.

    The bounds compare as text, which is the order of 'yyyyMMdd' and 'yyyyMMddHH' keys; with a
    declared schema a partition like ``dt=2017010101`` is never inferred as a number.
    """
    reader = spark.read
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if partition_col is not None:
        if start is not None:
            df = df.filter(df[partition_col] >= start)
        if end is not None:
            df = df.filter(df[partition_col] <= end)
    return df


def page_views(spark: SparkSession, root: str, dt_start: str | None = None, dt_end: str | None = None) -> DataFrame:
    """The page-view log, optionally restricted to an inclusive range of arrival hours ``dt``."""
    return read_events(spark, table_path(root, "page_views"), "dt", dt_start, dt_end, PAGE_VIEWS_SCHEMA)


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, base_path: str | None = None, header: bool = True) -> DataFrame:
    """CSV files with columns known by position, every text as it was written.

    A quoted empty text stays apart from an empty field, which is NULL: the reader marks it
    with a value made up for this read, which is then replaced.
    """
    mark = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**{**CSV_FORMAT, "header": header, "emptyValue": mark})
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    rows = reader.csv(paths)
    texts = {f.name: F.when(F.col(f.name) != mark, F.col(f.name)).when(F.col(f.name) == mark, F.lit("")) for f in schema if isinstance(f.dataType, T.StringType)}
    return rows.withColumns(texts)
