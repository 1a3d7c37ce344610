"""Landing jobs: validated page-view loads, late-view restatement and raw log parsing.

Loads read with a declared schema (an hour key such as '2017010101' must stay text) and mark
each row with the first rule it breaks. Good and quarantined rows of an hour lie in one folder,
so loading the hour again replaces both. The restatement merges a batch into hour partitions by
rewriting only the partitions the batch touches, with the union of what is stored and what
arrives, de-duplicated; the merged rows are checkpointed first so the write never reads the
folders it replaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmetrics.functions import parse_log_time, parse_wallclock
from trailmetrics.session import run_dir, shared_dir
from trailmetrics.sources.sinks import write_parquet
from trailmetrics.sources.tables import PAGE_VIEWS_SCHEMA, page_views, path_exists, read_table

MIN_FIELDS = 34
RESTATED_COLUMNS = ("ssid", "suv", "svn", "url", "addtime", "dt")


# ---------------------------------------------------------------- page view load


def rejection_reason() -> Column:
    """The first validation rule a page-view row breaks, NULL for a good row."""
    return (
        F.when(F.col("ssid").isNull(), F.lit("ssid is NULL"))
        .when(F.col("suv").isNull(), F.lit("suv is NULL"))
        .when(F.col("svn").isNull(), F.lit("svn is NULL"))
        .when(F.col("svn") < 1, F.lit("svn below 1"))
        .when(parse_wallclock("addtime", strict=True).isNull(), F.lit("addtime not yyyy-MM-dd HH:mm:ss"))
    )


def read_loaded_views(spark: SparkSession, table: str, quarantined: bool = False) -> DataFrame:
    """The good rows of ``table`` with the hour of the view, or the ``quarantined`` ones with their reason."""
    added = [T.StructField("event_hour", T.TimestampNTZType()), T.StructField("reason", T.StringType())]
    rows = spark.read.schema(T.StructType([*PAGE_VIEWS_SCHEMA.fields, *added])).parquet(table)
    if quarantined:
        return rows.filter(F.col("reason").isNotNull()).select(*PAGE_VIEWS_SCHEMA.fieldNames(), "reason")
    return rows.filter(F.col("reason").isNull()).select(*PAGE_VIEWS_SCHEMA.fieldNames(), "event_hour")


def ingest_page_views(views: DataFrame, table: str) -> DataFrame:
    """Writes ``views`` to ``table`` by dt, bad rows with the reason, and returns the good rows.

    Each hour loaded is replaced; good and quarantined rows of all others stay.
    """
    hour = F.date_trunc("hour", parse_wallclock("addtime", strict=True)).cast("timestamp_ntz")
    write_parquet(views.withColumns({"event_hour": hour, "reason": rejection_reason()}), table, by=["dt"], rebalance=True)
    return read_loaded_views(views.sparkSession, table)


def ingest_page_views_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return ingest_page_views(page_views(spark, root), out or run_dir(spark, "page_view_load"))


STRICT_TIME_SQL = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def _strict_ts_sql(expr: str) -> str:
    p = STRICT_TIME_SQL
    parts = ", ".join(f"try_cast(regexp_extract({expr}, '{p}', {i}) as bigint)" for i in range(1, 6))
    return (
        f"case when regexp_matches({expr}, '{p}') then try(make_timestamp({parts}, "
        f"try_cast(regexp_extract({expr}, '{p}', 6) as double))) end"
    )


INGEST_PAGE_VIEWS_SQL = f"""
select *, date_trunc('hour', {_strict_ts_sql('addtime')}) as event_hour from page_views
where ssid is not null and suv is not null and svn is not null and svn >= 1 and {_strict_ts_sql('addtime')} is not null
"""


# ---------------------------------------------------------------- late views


def target_hour() -> Column:
    """'yyyyMMddHH' of the view time; rows whose time does not parse keep their arrival hour."""
    return F.coalesce(F.date_format(parse_wallclock("addtime"), "yyyyMMddHH"), F.col("dt"))


def merge_late_views(batch: DataFrame, table: str) -> DataFrame:
    """Merges ``batch`` into the hour-partitioned ``table``; returns the whole table.

    Only the hours the batch touches are read and rewritten, each with the distinct union of its
    stored rows and the batch rows; merging the same rows again changes nothing. Their list holds
    one short text per hour of the calendar, whatever the size of the batch.
    """
    spark = batch.sparkSession
    shared_dir(spark)
    arriving = batch.select(*RESTATED_COLUMNS, target_hour().alias("hour"))
    schema = arriving.schema
    if path_exists(spark, table):
        stored = spark.read.schema(schema).parquet(table)
        touched = [r["hour"] for r in arriving.select("hour").distinct().collect()]
        in_batch = F.col("hour").isin([h for h in touched if h is not None])
        if None in touched:
            in_batch |= F.col("hour").isNull()
        merged = stored.filter(in_batch).unionByName(arriving)
    else:
        merged = arriving
    fixed = merged.distinct().checkpoint()
    write_parquet(fixed, table, by=["hour"], rebalance=True)
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())


def restate_late_views_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return merge_late_views(page_views(spark, root), out or run_dir(spark, "views_by_event_hour"))


RESTATE_LATE_VIEWS_SQL = """
select distinct ssid, suv, svn, url, addtime, dt,
       coalesce(strftime(try_strptime(addtime, '%Y-%m-%d %H:%M:%S'), '%Y%m%d%H'), dt) as hour
from page_views
"""


# ---------------------------------------------------------------- raw log lines


def _fields() -> Column:
    return F.split(F.col("line"), "\t", -1)


def login_kind(login: Column) -> Column:
    """0 anonymous ('0'), 1 half logged in ('...|1'), 2 logged in ('...|2'), else NULL."""
    return (
        F.when(login == "0", F.lit(0))
        .when(login.endswith("|1"), F.lit(1))
        .when(login.endswith("|2"), F.lit(2))
        .cast("int")
    )


def parse_traffic_lines(lines: DataFrame) -> DataFrame:
    """Typed columns of every line with at least 34 tab-separated fields."""
    f = lines.select("source_file", _fields().alias("_f")).filter(F.size("_f") >= MIN_FIELDS)
    return f.select(
        "source_file",
        F.col("_f")[0].alias("ip"),
        F.col("_f")[1].alias("url"),
        parse_log_time(F.col("_f")[28]).alias("time"),
        F.col("_f")[33].alias("login"),
        login_kind(F.col("_f")[33]).alias("login_kind"),
    )


def short_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.size(_fields()) < MIN_FIELDS)


def parse_with_quarantine(lines: DataFrame, quarantine: str) -> DataFrame:
    write_parquet(short_lines(lines), quarantine)
    return parse_traffic_lines(lines)


def parse_traffic_lines_job(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    return parse_with_quarantine(read_table(spark, root, "traffic_lines"), quarantine or run_dir(spark, "short_lines"))


LOG_TIME_SQL = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:[+-].*)?$"


def _log_ts_sql(expr: str) -> str:
    p = LOG_TIME_SQL
    parts = ", ".join(f"try_cast(regexp_extract({expr}, '{p}', {i}) as bigint)" for i in range(1, 6))
    return (
        f"case when regexp_matches({expr}, '{p}') then try(make_timestamp({parts}, "
        f"try_cast(regexp_extract({expr}, '{p}', 6) as double))) end"
    )


PARSE_TRAFFIC_LINES_SQL = f"""
with f as (select source_file, string_split(line, chr(9)) as f from traffic_lines)
select source_file, f[1] as ip, f[2] as url, {_log_ts_sql('f[29]')} as time, f[34] as login,
       case when f[34] = '0' then 0 when ends_with(f[34], '|1') then 1 when ends_with(f[34], '|2') then 2 end as login_kind
from f where len(f) >= 34
"""


def logged_in_share_hourly(parsed: DataFrame) -> DataFrame:
    """Per hour: requests, logged-in requests, distinct logged-in users and their share."""
    logged = F.col("login_kind").isin(1, 2)
    rows = parsed.filter(F.col("time").isNotNull())
    out = rows.groupBy(F.date_trunc("hour", "time").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(logged, 1)).alias("logged_in"),
        F.count_distinct(F.when(logged, F.substring_index("login", "|", 1))).alias("users"),
    )
    return out.withColumn("share", (F.col("logged_in") / F.col("requests")).cast("double"))


def logged_in_share_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    return logged_in_share_hourly(parse_traffic_lines(read_table(spark, root, "traffic_lines")))


LOGGED_IN_SHARE_HOURLY_SQL = f"""
with p as ({PARSE_TRAFFIC_LINES_SQL})
select date_trunc('hour', time) as hour, count(*)::bigint as requests,
       count(*) filter (where login_kind in (1, 2))::bigint as logged_in,
       count(distinct split_part(login, '|', 1)) filter (where login_kind in (1, 2))::bigint as users,
       count(*) filter (where login_kind in (1, 2)) / count(*) as share
from p where time is not null group by 1
"""
