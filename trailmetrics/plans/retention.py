"""Weekly cohort retention of visitors, by the channel of their activity.

Visitors are first reduced to distinct (visitor, channel, week) activity rows and to their
cohort weeks; the cohort-to-activity join is then on (visitor[, channel]) with at most one
row per week on each side, so even the crawler visitor joins at most weeks x weeks rows.
The long table is turned into the week-by-week matrix with a pivot on a fixed week list,
so a week without activity never shifts the later columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmetrics.functions import CHANNELS, decode, parse_wallclock, week_start
from trailmetrics.operators import pivot_fill
from trailmetrics.session import run_dir
from trailmetrics.sources.sinks import write_parquet
from trailmetrics.sources.tables import page_views

# The 16 Sunday week starts covered by the logs.
SPAN_START = dt.date(2025, 11, 2)
SPAN_WEEKS = 16
# Section whose visitors make up the weekly cohort report.
COHORT_SECTION = 101


def span_weeks(start: dt.date = SPAN_START, weeks: int = SPAN_WEEKS) -> list[dt.date]:
    return [start + dt.timedelta(days=7 * i) for i in range(weeks)]


def _week() -> Column:
    return week_start(parse_wallclock("addtime").cast("date"))


def _channel() -> Column:
    return decode("refertype", CHANNELS, default=None)


def same_channel_retention(views: DataFrame, end: dt.date | None = None) -> DataFrame:
    """Per channel and cohort week, distinct cohort members active in that channel each later week.

    A visitor enters the cohort (channel, week) with any row flagged new there; every week
    from the cohort week to week ``end`` gets a row, zero when nobody returned. Without
    ``end`` the span closes with the last active week; cohorts after a given one are left out.
    """
    rows = views.filter(F.col("suv").isNotNull()).select("suv", _week().alias("week"), _channel().alias("channel"), "isnewer")
    rows = rows.filter(F.col("channel").isNotNull())
    if end is None:
        end = rows.agg(F.max("week")).first()[0]
    cohorts = rows.filter((F.col("isnewer") == 1) & (F.col("week") <= F.lit(end))).select("suv", "channel", F.col("week").alias("cohort_week")).distinct()
    active = rows.select("suv", "channel", F.col("week").alias("active_week")).distinct()
    counted = (
        cohorts.join(active, ["suv", "channel"])
        .filter(F.col("active_week") >= F.col("cohort_week"))
        .groupBy("channel", "cohort_week", "active_week")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    grid = (
        cohorts.select("channel", "cohort_week")
        .distinct()
        .withColumn("active_week", F.explode(F.sequence("cohort_week", F.lit(end).cast("date"), F.expr("interval 7 days"))))
    )
    return grid.join(counted, ["channel", "cohort_week", "active_week"], "left").select(
        "channel", "cohort_week", "active_week", F.coalesce("users", F.lit(0)).cast("bigint").alias("users")
    )


def same_channel_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return same_channel_retention(page_views(spark, root), span_weeks()[-1])


WEEK_SQL = "cast(cast(try_strptime(addtime, '%Y-%m-%d %H:%M:%S') as date) - cast(dayofweek(try_strptime(addtime, '%Y-%m-%d %H:%M:%S')) as integer) as date)"
CHANNEL_SQL = "case refertype when 1 then 'direct' when 2 then 'search' when 3 then 'internal' when 4 then 'external' end"

SAME_CHANNEL_RETENTION_SQL = f"""
with r as (select suv, {WEEK_SQL} as week, {CHANNEL_SQL} as channel, isnewer from page_views where suv is not null),
r2 as (select * from r where channel is not null),
c as (select distinct suv, channel, week as cohort_week from r2 where isnewer = 1),
a as (select distinct suv, channel, week as active_week from r2),
g as (select distinct channel, cohort_week, cast(unnest(generate_series(cohort_week, date '2026-02-15', interval 7 day)) as date) as active_week from c)
select g.channel, g.cohort_week, g.active_week,
       (select count(*) from c join a on c.suv = a.suv and c.channel = a.channel
        where c.channel = g.channel and c.cohort_week = g.cohort_week and a.active_week = g.active_week)::bigint as users
from g
"""


def weekly_cohorts(
    views: DataFrame, section: int = COHORT_SECTION, dt_start: str | None = None, dt_end: str | None = None
) -> DataFrame:
    """Long table: distinct visitors of each cohort week active per later week and channel.

    Rows are those of ``section``, not off-site, within the inclusive arrival-hour range. A
    visitor's cohort is its first week with a row flagged new, where everyone seen in the
    range's first week counts as new.
    """
    rows = views.filter(
        F.col("suv").isNotNull()
        & F.col("cnlids").isNotNull()
        & F.array_contains("cnlids", section)
        & ~F.coalesce(F.col("isoutsite") == 1, F.lit(False))
    )
    if dt_start is not None:
        rows = rows.filter(F.col("dt") >= dt_start)
    if dt_end is not None:
        rows = rows.filter(F.col("dt") <= dt_end)
    rows = rows.select("suv", _week().alias("week"), _channel().alias("channel"), "isnewer")
    # one scalar: the first week of the range, read from the week column alone
    first_week = rows.agg(F.min("week")).first()[0]
    cohorts = (
        rows.filter((F.col("isnewer") == 1) | (F.col("week") == F.lit(first_week)))
        .groupBy("suv")
        .agg(F.min("week").alias("cohort_week"))
    )
    active = rows.filter(F.col("channel").isNotNull()).select("suv", "channel", F.col("week").alias("active_week")).distinct()
    return (
        cohorts.join(active, "suv")
        .filter(F.col("active_week") >= F.col("cohort_week"))
        .groupBy("channel", "cohort_week", "active_week")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def retention_matrix(long: DataFrame, span: list[dt.date] | None = None) -> DataFrame:
    """One row per channel and cohort week; columns w01.. hold users per span week, 0 if none.

    Without ``span`` the weeks run from the first cohort week to the last active one.
    """
    if span is None:
        first, last = long.agg(F.min("cohort_week"), F.max("active_week")).first()
        span = span_weeks(first, (last - first).days // 7 + 1) if first else []
    cols = [f"w{i + 1:02d}" for i in range(len(span))]
    return pivot_fill(long, ["channel", "cohort_week"], "active_week", span, F.sum("users"), cols)


def weekly_cohort_retention(
    views: DataFrame,
    out: str,
    section: int = COHORT_SECTION,
    dt_start: str | None = None,
    dt_end: str | None = None,
    span: list[dt.date] | None = None,
) -> DataFrame:
    """Writes the long table to ``out``/long and the matrix to ``out``/matrix; returns the long rows.

    The long table is computed once and written; the matrix is built from the written table.
    """
    long = weekly_cohorts(views, section, dt_start, dt_end)
    write_parquet(long, f"{out}/long")
    spark = views.sparkSession
    written = spark.read.parquet(f"{out}/long")
    write_parquet(retention_matrix(written, span), f"{out}/matrix")
    return written.select("channel", "cohort_week", "active_week", F.col("users").cast("bigint"))


def weekly_cohort_retention_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return weekly_cohort_retention(page_views(spark, root), out or run_dir(spark, "weekly_cohort_retention"), span=span_weeks())


def retention_matrix_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target = out or run_dir(spark, "weekly_cohort_retention")
    weekly_cohort_retention(page_views(spark, root), target, span=span_weeks())
    return spark.read.parquet(f"{target}/matrix")


WEEKLY_COHORT_RETENTION_SQL = f"""
with r as (select suv, {WEEK_SQL} as week, {CHANNEL_SQL} as channel, isnewer from page_views
           where suv is not null and cnlids is not null and list_contains(cnlids, 101) and coalesce(isoutsite, 0) <> 1),
f as (select min(week) as w from r),
c as (select suv, min(week) as cohort_week from r, f where isnewer = 1 or week = f.w group by 1),
a as (select distinct suv, channel, week as active_week from r where channel is not null)
select a.channel, c.cohort_week, a.active_week, count(*)::bigint as users
from c join a on c.suv = a.suv where a.active_week >= c.cohort_week group by 1, 2, 3
"""

RETENTION_MATRIX_SQL = (
    "with l as ("
    + WEEKLY_COHORT_RETENTION_SQL
    + ")\nselect channel, cohort_week, "
    + ", ".join(
        f"coalesce(sum(users) filter (where active_week = date '{d.isoformat()}'), 0)::bigint as w{i + 1:02d}"
        for i, d in enumerate(span_weeks())
    )
    + "\nfrom l group by 1, 2\n"
)


def weekly_visitor_growth(views: DataFrame) -> DataFrame:
    """Active visitors per week, split into new, retained and returned ones, and those lost since the week before.

    Each visitor's active weeks are compared with the active week before and after; weeks
    without any activity get a row too.
    """
    weeks = views.filter(F.col("suv").isNotNull()).select("suv", _week().alias("week_start")).filter(F.col("week_start").isNotNull()).distinct()
    visitor = Window.partitionBy("suv").orderBy("week_start")
    before, after = F.lag("week_start").over(visitor), F.lead("week_start").over(visitor)
    seen = weeks.select("week_start", before.alias("before"), after.alias("after"))
    next_week = F.date_add("week_start", 7)
    kind = (
        F.when(F.col("before").isNull(), F.lit("new"))
        .when(F.date_add("before", 7) == F.col("week_start"), F.lit("retained"))
        .otherwise(F.lit("returned"))
    )
    stays = F.coalesce(F.col("after") == next_week, F.lit(False))
    changes = F.array(F.struct("week_start", kind.alias("kind")), F.struct(F.when(~stays, next_week).alias("week_start"), F.lit("lost").alias("kind")))
    counts = seen.select(F.explode(changes).alias("c")).select("c.*").groupBy("week_start", "kind").count()
    span = weeks.agg(F.min("week_start").alias("a"), F.max("week_start").alias("b")).filter(F.col("a").isNotNull())
    spine = span.select(F.explode(F.sequence("a", "b", F.expr("interval 7 days"))).alias("week_start"))

    def total(*kinds: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind").isin(*kinds), F.col("count"))), F.lit(0))

    return spine.join(counts, "week_start", "left").groupBy("week_start").agg(
        total("new", "retained", "returned").alias("active"), *[total(k).alias(k) for k in ("new", "retained", "returned", "lost")]
    )


def weekly_visitor_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_visitor_growth(page_views(spark, root))


WEEKLY_VISITOR_GROWTH_SQL = f"""
with v as (select distinct suv, {WEEK_SQL} as w from page_views where suv is not null and {WEEK_SQL} is not null),
s as (select cast(unnest(generate_series(min(w), max(w), interval 7 day)) as date) as w from v)
select s.w as week_start,
       (select count(*) from v where v.w = s.w)::bigint as active,
       (select count(*) from v where v.w = s.w and not exists (select 1 from v o where o.suv = v.suv and o.w < s.w))::bigint as new,
       (select count(*) from v join v o on o.suv = v.suv and o.w = v.w - 7 where v.w = s.w)::bigint as retained,
       (select count(*) from v where v.w = s.w and exists (select 1 from v o where o.suv = v.suv and o.w < s.w - 7)
          and not exists (select 1 from v o where o.suv = v.suv and o.w = s.w - 7))::bigint as returned,
       (select count(*) from v where v.w = s.w - 7 and not exists (select 1 from v o where o.suv = v.suv and o.w = s.w))::bigint as lost
from s
"""
