"""Page-view enrichment and traffic reports.

Per-session and per-visitor facts (first and last page, first channel) are taken with
``min``/``max`` of structs in an ordinary aggregate, which combines partially on the map
side, rather than with windows: a crawler visitor that owns a large share of the rows then
costs no more than any other key. Distinct-value sets (URLs, hosts) are reduced before any
per-value work such as host extraction or cleaning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmetrics.functions import (
    CHANNELS,
    CLIENTS,
    NO_REFERRER,
    OWN_DOMAINS,
    VISITOR_KINDS,
    clean_url,
    decode,
    derive_channel,
    parse_wallclock,
    seconds_between,
    tokens,
    url_host,
    week_start,
)
from trailmetrics.operators import pagerank, top_k_per_group
from trailmetrics.session import run_dir
from trailmetrics.sources.sinks import write_parquet
from trailmetrics.sources.tables import page_views

# Hypothetical bot threshold of crawler_visitors: more views than this in one day.
MAX_DAILY_VIEWS = 500


def view_time(addtime: str = "addtime") -> Column:
    return parse_wallclock(addtime)


def view_day(addtime: str = "addtime") -> Column:
    return view_time(addtime).cast("date")


DAY_SQL = "cast(try_strptime(addtime, '%Y-%m-%d %H:%M:%S') as date)"
CHANNEL_SQL = """case when referdomain is null or referdomain in ('_', '0', '') then 'direct'
      when searchtype > 0 then 'search'
      when regexp_extract(referdomain, '([^.]*\\.)?[^.]*$', 0) in ('example.com', 'example.net') then 'internal'
      else 'external' end"""


# ---------------------------------------------------------------- row-level enrichment


def classify_traffic(views: DataFrame, own_domains: Sequence[str] = OWN_DOMAINS) -> DataFrame:
    """Each view with the channel derived from its referrer domain and search id."""
    return views.select(
        "ssid", "suv", "svn", "referdomain", "searchtype", "refertype",
        derive_channel("referdomain", "searchtype", own_domains).alias("channel"),
    )


def classify_traffic_job(spark: SparkSession, root: str) -> DataFrame:
    return classify_traffic(page_views(spark, root))


CLASSIFY_TRAFFIC_SQL = f"""
select ssid, suv, svn, referdomain, searchtype, refertype, {CHANNEL_SQL} as channel from page_views
"""


def decode_view_codes(views: DataFrame) -> DataFrame:
    """Channel, client and new/returning labels in place of the stored codes."""
    return views.select(
        "ssid",
        "svn",
        decode("refertype", CHANNELS).alias("channel"),
        decode("clitype", CLIENTS).alias("client"),
        decode("isnewer", VISITOR_KINDS).alias("visitor"),
    )


def decode_view_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return decode_view_codes(page_views(spark, root))


DECODE_VIEW_CODES_SQL = """
select ssid, svn,
  coalesce(case refertype when 1 then 'direct' when 2 then 'search' when 3 then 'internal' when 4 then 'external' end, 'unknown') as channel,
  coalesce(case clitype when 1 then 'desktop' when 2 then 'mobile' end, 'unknown') as client,
  coalesce(case isnewer when 1 then 'new' when 0 then 'returning' end, 'unknown') as visitor
from page_views
"""


def view_periods(views: DataFrame) -> DataFrame:
    """Views with day, Sunday week start, month key, hour and a late-arrival flag."""
    t = view_time()
    return views.select(
        "ssid", "suv", "svn", "url", "addtime", "dt",
        t.cast("date").alias("day"),
        week_start(t.cast("date")).alias("week_start"),
        F.date_format(t, "yyyy-MM").alias("month"),
        F.hour(t).alias("hour"),
        (F.col("dt") > F.date_format(t, "yyyyMMddHH")).alias("late"),
    )


def view_periods_job(spark: SparkSession, root: str) -> DataFrame:
    return view_periods(page_views(spark, root))


VIEW_PERIODS_SQL = f"""
with v as (select *, try_strptime(addtime, '%Y-%m-%d %H:%M:%S') as t from page_views)
select ssid, suv, svn, url, addtime, dt, cast(t as date) as day,
       cast(cast(t as date) - cast(dayofweek(t) as integer) as date) as week_start,
       strftime(t, '%Y-%m') as month, cast(hour(t) as integer) as hour, dt > strftime(t, '%Y%m%d%H') as late
from v
"""


def clean_urls(views: DataFrame) -> DataFrame:
    """Each distinct page URL with its cleaned form (scheme, host and path)."""
    return views.select("url").distinct().select("url", clean_url("url").alias("clean_url"))


def clean_urls_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_urls(page_views(spark, root))


URL_FORM_SQL = r"^([A-Za-z]+)://(?:[^/?#]*@)?([^\s/?#:@]+)(?::[0-9]*)?(/[^?#]*)?(?:[?#][\s\S]*)?$"

CLEAN_URLS_SQL = f"""
select url, case when regexp_matches(url, '{URL_FORM_SQL}')
  then lower(regexp_extract(url, '{URL_FORM_SQL}', 1)) || '://' || regexp_extract(url, '{URL_FORM_SQL}', 2)
       || regexp_extract(url, '{URL_FORM_SQL}', 3)
  else url end as clean_url
from (select distinct url from page_views)
"""


def url_hosts(views: DataFrame) -> DataFrame:
    """Each distinct page URL with its lower-cased host, NULL when malformed."""
    return views.select("url").distinct().select("url", url_host("url").alias("host"))


def url_hosts_job(spark: SparkSession, root: str) -> DataFrame:
    return url_hosts(page_views(spark, root))


HOST_SQL = "lower(regexp_replace(regexp_replace(regexp_extract(url, '://([^/?#]*)', 1), '^.*@', ''), ':.*$', ''))"

URL_HOSTS_SQL = f"""
with b as (select url, {HOST_SQL} as host from (select distinct url from page_views))
select url, case when contains(url, '://') and host <> '' and not contains(host, ' ') then host end as host from b
"""


def dedupe_page_views(views: DataFrame) -> DataFrame:
    """One copy of each exactly repeated row; rows differing in any column all stay.

    ``distinct`` combines copies map-side before the shuffle, so a group of many copies
    shrinks to one row per task before it moves.
    """
    return views.distinct()


def dedupe_page_views_job(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_page_views(page_views(spark, root))


DEDUPE_PAGE_VIEWS_SQL = "select distinct * from page_views"


# ---------------------------------------------------------------- daily and hourly reports


def channel_daily_traffic(views: DataFrame, own_domains: Sequence[str] = OWN_DOMAINS) -> DataFrame:
    """Views, distinct visitors and sessions per day, domain, derived channel and client."""
    keyed = views.select(
        view_day().alias("day"), "domain",
        derive_channel("referdomain", "searchtype", own_domains).alias("channel"),
        "clitype", "suv", "ssid",
    )
    return keyed.groupBy("day", "domain", "channel", "clitype").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("suv").alias("uv"), F.count_distinct("ssid").alias("sessions")
    )


def channel_daily_traffic_job(spark: SparkSession, root: str) -> DataFrame:
    return channel_daily_traffic(page_views(spark, root))


CHANNEL_DAILY_TRAFFIC_SQL = f"""
select {DAY_SQL} as day, domain, {CHANNEL_SQL} as channel, clitype,
       count(*)::bigint as pv, count(distinct suv)::bigint as uv, count(distinct ssid)::bigint as sessions
from page_views group by 1, 2, 3, 4
"""


def section_hourly_traffic(views: DataFrame) -> DataFrame:
    """Views and distinct visitors per hour and section id; a view counts once per section."""
    hour = F.date_trunc("hour", view_time()).cast("timestamp_ntz")
    exploded = views.select(hour.alias("hour"), "suv", F.explode(F.array_distinct("cnlids")).alias("section"))
    return (
        exploded.filter(F.col("section").isNotNull())
        .groupBy("hour", "section")
        .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("suv").alias("uv"))
    )


def section_hourly_traffic_job(spark: SparkSession, root: str) -> DataFrame:
    return section_hourly_traffic(page_views(spark, root))


SECTION_HOURLY_TRAFFIC_SQL = """
with e as (select date_trunc('hour', try_strptime(addtime, '%Y-%m-%d %H:%M:%S')) as hour, suv,
                  unnest(list_distinct(cnlids)) as section from page_views)
select hour, section, count(*)::bigint as pv, count(distinct suv)::bigint as uv from e where section is not null group by 1, 2
"""


def new_vs_returning_daily(views: DataFrame) -> DataFrame:
    """Daily distinct new and returning visitors and views per client type.

    A visitor is new on a day when any of its rows that day is flagged new. Rows are first
    reduced to one per (day, client, visitor); the day-level flag is then a small window
    over those few rows per visitor-day.
    """
    per_visitor = (
        views.filter(F.col("suv").isNotNull())
        .groupBy(view_day().alias("day"), "clitype", "suv")
        .agg(F.count(F.lit(1)).alias("pv"), F.max(F.coalesce(F.col("isnewer") == 1, F.lit(False))).alias("_new"))
    )
    is_new = F.max("_new").over(Window.partitionBy("day", "suv"))
    return (
        per_visitor.withColumn("_new_day", is_new)
        .groupBy("day", "clitype")
        .agg(
            F.count(F.when(F.col("_new_day"), 1)).alias("new_uv"),
            F.count(F.when(~F.col("_new_day"), 1)).alias("returning_uv"),
            F.sum("pv").alias("pv"),
        )
    )


def new_vs_returning_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return new_vs_returning_daily(page_views(spark, root))


NEW_VS_RETURNING_DAILY_SQL = f"""
with v as (select {DAY_SQL} as day, clitype, suv, coalesce(isnewer = 1, false) as n from page_views where suv is not null),
f as (select day, suv, bool_or(n) as is_new from v group by 1, 2)
select v.day, v.clitype, count(distinct v.suv) filter (where f.is_new)::bigint as new_uv,
       count(distinct v.suv) filter (where not f.is_new)::bigint as returning_uv, count(*)::bigint as pv
from v join f on v.day = f.day and v.suv = f.suv group by 1, 2
"""


def crawler_visitors(views: DataFrame, max_daily_views: int = MAX_DAILY_VIEWS) -> DataFrame:
    """Visitor-days with more than ``max_daily_views`` views, with their session counts."""
    return (
        views.filter(F.col("suv").isNotNull())
        .groupBy("suv", view_day().alias("day"))
        .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("ssid").alias("sessions"))
        .filter(F.col("views") > max_daily_views)
    )


def crawler_visitors_job(spark: SparkSession, root: str) -> DataFrame:
    return crawler_visitors(page_views(spark, root))


CRAWLER_VISITORS_SQL = f"""
select suv, {DAY_SQL} as day, count(*)::bigint as views, count(distinct ssid)::bigint as sessions
from page_views where suv is not null group by 1, 2 having count(*) > 500
"""


def referrer_domain_report(views: DataFrame, k: int = 10, own_domains: Sequence[str] = OWN_DOMAINS) -> DataFrame:
    """Top k search and external referrer domains per week by sessions they started."""
    channel = derive_channel("referdomain", "searchtype", own_domains)
    entries = views.filter((F.col("svn") == 1) & channel.isin("search", "external")).select(
        week_start(view_day()).alias("week_start"), F.lower("referdomain").alias("referdomain"), "ssid", "suv"
    )
    counted = entries.groupBy("week_start", "referdomain").agg(
        F.count_distinct("ssid").alias("sessions"), F.count_distinct("suv").alias("uv")
    )
    top = top_k_per_group(counted, ["week_start"], [F.desc("sessions"), F.asc("referdomain")], k, "rank")
    return top.select("week_start", "referdomain", "sessions", "uv", F.col("rank").cast("int"))


def referrer_domain_report_job(spark: SparkSession, root: str) -> DataFrame:
    return referrer_domain_report(page_views(spark, root))


REFERRER_DOMAIN_REPORT_SQL = f"""
with e as (select cast({DAY_SQL} - cast(dayofweek({DAY_SQL}) as integer) as date) as week_start,
                  lower(referdomain) as referdomain, ssid, suv
           from page_views where svn = 1 and ({CHANNEL_SQL}) in ('search', 'external')),
c as (select week_start, referdomain, count(distinct ssid)::bigint as sessions, count(distinct suv)::bigint as uv from e group by 1, 2),
r as (select *, cast(row_number() over (partition by week_start order by sessions desc, referdomain) as integer) as rank from c)
select * from r where rank <= 10
"""


def top_search_terms_daily(views: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent search words per day, exactly; ties by word."""
    words = views.select(view_day().alias("day"), F.explode(tokens("kw")).alias("token"))
    counted = words.groupBy("day", "token").agg(F.count(F.lit(1)).alias("count"))
    top = top_k_per_group(counted, ["day"], [F.desc("count"), F.asc("token")], k, "rank")
    return top.select("day", F.col("rank").cast("int"), "token", "count")


def top_search_terms_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return top_search_terms_daily(page_views(spark, root))


TOKENS_CTE = "t as (select {cols}, unnest(list_filter(string_split(kw, ' '), lambda x: x <> '')) as token from page_views where kw is not null)"

TOP_SEARCH_TERMS_DAILY_SQL = f"""
with {TOKENS_CTE.format(cols=DAY_SQL + ' as day')},
c as (select day, token, count(*)::bigint as count from t group by 1, 2),
r as (select day, cast(row_number() over (partition by day order by count desc, token) as integer) as rank, token, count from c)
select * from r where rank <= 10
"""


def channel_agreement_daily(views: DataFrame, own_domains: Sequence[str] = OWN_DOMAINS) -> DataFrame:
    """Views and distinct visitors per day and pair of stored and derived channel.

    The stored channel is the upstream refertype decoded ('unknown' for stray codes), the
    derived one comes from the referrer rules of ``classify_traffic``; pairs that differ show
    where the upstream tagging and the referrer disagree.
    """
    keyed = views.select(
        view_day().alias("day"),
        decode("refertype", CHANNELS).alias("stored"),
        derive_channel("referdomain", "searchtype", own_domains).alias("derived"),
        "suv",
    )
    return keyed.groupBy("day", "stored", "derived").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("suv").alias("uv")
    )


def channel_agreement_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return channel_agreement_daily(page_views(spark, root))


CHANNEL_AGREEMENT_DAILY_SQL = f"""
select {DAY_SQL} as day,
       coalesce(case refertype when 1 then 'direct' when 2 then 'search' when 3 then 'internal' when 4 then 'external' end, 'unknown') as stored,
       {CHANNEL_SQL} as derived, count(*)::bigint as pv, count(distinct suv)::bigint as uv
from page_views group by 1, 2, 3
"""


# ---------------------------------------------------------------- sessions and visitors


def _session_order_struct(*extra: str) -> Column:
    return F.struct(F.col("svn"), F.col("addtime"), F.col("url"), *[F.col(c) for c in extra])


def session_summary(views: DataFrame) -> DataFrame:
    """One row per session: visitor, start, end, views, duration, landing, exit, channel."""
    t = view_time()
    views = views.withColumn("_rt_missing", F.col("refertype").isNull())
    per = views.filter(F.col("ssid").isNotNull()).groupBy("ssid").agg(
        F.min("suv").alias("suv"),
        F.min(t).alias("start"),
        F.max(t).alias("end"),
        F.count(F.lit(1)).alias("views"),
        # rows tied on the order keys differ at most in refertype: a known code wins over NULL
        F.min(_session_order_struct("_rt_missing", "refertype")).alias("_first"),
        F.max(_session_order_struct()).alias("_last"),
    )
    return per.select(
        "ssid", "suv", "start", "end", "views",
        seconds_between("end", "start").alias("duration"),
        F.col("_first.url").alias("landing"),
        F.col("_last.url").alias("exit"),
        decode(F.col("_first.refertype"), CHANNELS).alias("channel"),
    )


def session_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return session_summary(page_views(spark, root))


SESSION_SUMMARY_SQL = """
with v as (select *, try_strptime(addtime, '%Y-%m-%d %H:%M:%S') as t from page_views where ssid is not null),
s as (select ssid, min(suv) as suv, min(t) as start, max(t) as "end", count(*)::bigint as views,
             arg_min(url, (svn, addtime, url)) as landing, arg_max(url, (svn, addtime, url)) as exit,
             arg_min({'v': refertype}, (svn, addtime, url, refertype is null, refertype)).v as rt
      from v group by 1)
select ssid, suv, start, "end", views, cast(epoch("end") - epoch(start) as bigint) as duration, landing, exit,
       coalesce(case rt when 1 then 'direct' when 2 then 'search' when 3 then 'internal' when 4 then 'external' end, 'unknown') as channel
from s
"""


def session_landing_exit(views: DataFrame) -> DataFrame:
    """Per day and page: sessions landing there, exiting there, and single-view bounces."""
    per = views.filter(F.col("ssid").isNotNull()).groupBy("ssid").agg(
        F.min(_session_order_struct()).alias("_first"),
        F.max(_session_order_struct()).alias("_last"),
        F.count_distinct("svn").alias("_nsvn"),
    )
    day = parse_wallclock(F.col("_first.addtime")).cast("date")
    landings = per.select(day.alias("day"), F.col("_first.url").alias("url"), F.lit(1).alias("l"), F.lit(0).alias("e"),
                          (F.col("_nsvn") == 1).cast("int").alias("b"))
    exits = per.select(day.alias("day"), F.col("_last.url").alias("url"), F.lit(0).alias("l"), F.lit(1).alias("e"), F.lit(0).alias("b"))
    return landings.unionByName(exits).groupBy("day", "url").agg(
        F.sum("l").cast("bigint").alias("landings"), F.sum("e").cast("bigint").alias("exits"), F.sum("b").cast("bigint").alias("bounces")
    )


def session_landing_exit_job(spark: SparkSession, root: str) -> DataFrame:
    return session_landing_exit(page_views(spark, root))


SESSION_LANDING_EXIT_SQL = """
with s as (select ssid, arg_min(addtime, (svn, addtime, url)) as fa, arg_min(url, (svn, addtime, url)) as landing,
                  arg_max(url, (svn, addtime, url)) as exit, count(distinct svn) as nsvn
           from page_views where ssid is not null group by 1),
u as (select cast(try_strptime(fa, '%Y-%m-%d %H:%M:%S') as date) as day, landing as url, 1 as l, 0 as e, case when nsvn = 1 then 1 else 0 end as b from s
      union all
      select cast(try_strptime(fa, '%Y-%m-%d %H:%M:%S') as date), exit, 0, 1, 0 from s)
select day, url, sum(l)::bigint as landings, sum(e)::bigint as exits, sum(b)::bigint as bounces from u group by 1, 2
"""


def visitor_first_seen(views: DataFrame, own_domains: Sequence[str] = OWN_DOMAINS) -> DataFrame:
    """Each visitor's first time, day, Sunday week and the derived channel of its first view."""
    first = (
        views.filter(F.col("suv").isNotNull())
        .groupBy("suv")
        .agg(F.min(F.struct(view_time().alias("t"), "svn", "url", "referdomain", "searchtype")).alias("_f"))
    )
    return first.select(
        "suv",
        F.col("_f.t").alias("first_time"),
        F.col("_f.t").cast("date").alias("first_day"),
        week_start(F.col("_f.t").cast("date")).alias("first_week"),
        derive_channel(F.col("_f.referdomain"), F.col("_f.searchtype"), own_domains).alias("channel"),
    )


def visitor_first_seen_job(spark: SparkSession, root: str) -> DataFrame:
    return visitor_first_seen(page_views(spark, root))


VISITOR_FIRST_SEEN_SQL = f"""
with v as (select suv, try_strptime(addtime, '%Y-%m-%d %H:%M:%S') as t, svn, url, referdomain, searchtype from page_views where suv is not null),
f as (select suv, min(t) as first_time, arg_min({{'referdomain': referdomain, 'searchtype': searchtype}}, (t, svn, url, referdomain)) as r
      from v group by 1)
select suv, first_time, cast(first_time as date) as first_day,
       cast(cast(first_time as date) - cast(dayofweek(first_time) as integer) as date) as first_week,
       {CHANNEL_SQL.replace('referdomain', 'r.referdomain').replace('searchtype', 'r.searchtype')} as channel
from f
"""


# ---------------------------------------------------------------- URLs and hosts


def url_hits(views: DataFrame) -> DataFrame:
    """Rows per URL with the URL's host; URLs without a host are dropped."""
    counted = views.groupBy("url").agg(F.count(F.lit(1)).alias("hits"))
    return counted.withColumn("host", url_host("url")).filter(F.col("host").isNotNull())


def top_urls_per_host(views: DataFrame, k: int = 3, hosts: Sequence[str] | None = None) -> DataFrame:
    """The k most viewed URLs of each host (optionally only ``hosts``), ties by URL."""
    hits = url_hits(views)
    if hosts is not None:
        hits = hits.filter(F.col("host").isin(*hosts))
    top = top_k_per_group(hits, ["host"], [F.desc("hits"), F.asc("url")], k, "rank")
    return top.select("host", F.col("rank").cast("int"), "url", "hits")


def top_urls_per_host_job(spark: SparkSession, root: str) -> DataFrame:
    return top_urls_per_host(page_views(spark, root))


TOP_URLS_PER_HOST_SQL = f"""
with c as (select url, count(*)::bigint as hits from page_views group by 1),
h as (select url, hits, case when contains(url, '://') and {HOST_SQL} <> '' and not contains({HOST_SQL}, ' ') then {HOST_SQL} end as host from c),
r as (select host, cast(row_number() over (partition by host order by hits desc, url) as integer) as rank, url, hits from h where host is not null)
select * from r where rank <= 3
"""

TOP_URLS_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("hits", T.LongType()),
        T.StructField("host", T.StringType()),
    ]
)


def export_top_urls(views: DataFrame, path: str, k: int = 2) -> DataFrame:
    """Writes the top k URLs of every host as one folder per host; returns the written rows."""
    top = top_urls_per_host(views, k)
    write_parquet(top.repartition("host"), path, by=["host"], whole=True)
    spark = views.sparkSession
    return spark.read.schema(TOP_URLS_SCHEMA).parquet(path).select("host", "rank", "url", "hits")


def export_top_urls_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return export_top_urls(page_views(spark, root), out or run_dir(spark, "export_top_urls"))


EXPORT_TOP_URLS_SQL = TOP_URLS_PER_HOST_SQL.replace("rank <= 3", "rank <= 2")


# ---------------------------------------------------------------- page importance


def page_transitions(views: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges (src, dst, count) from referrer URL to URL, and the node table (node)."""
    valid_ref = F.col("referurl").isNotNull() & ~F.col("referurl").isin(*NO_REFERRER)
    edges = (
        views.filter(valid_ref & (F.col("referurl") != F.col("url")))
        .groupBy(F.col("referurl").alias("src"), F.col("url").alias("dst"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    nodes = views.select(F.col("url").alias("node")).unionByName(edges.select(F.col("src").alias("node"))).distinct()
    return edges, nodes


def page_transition_rank(views: DataFrame, damping: float = 0.85, tol: float = 1e-9) -> DataFrame:
    """PageRank of pages under the observed referrer-to-page moves, ranks summing to 1."""
    edges, nodes = page_transitions(views)
    return pagerank(edges, nodes, damping, tol).select(F.col("node").alias("url"), "rank")


def page_transition_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return page_transition_rank(page_views(spark, root))
