"""Click-path analyses: where visitors go in the steps after an entry event.

Every job follows one recipe (see ``operators.steps``): filter and project narrowly, locate
the anchor of each group and number the rows after it with windows, keep a range of offsets,
then aggregate. Groups are sessions, or visitor-hours and visitor-days; very long ones are cut
in blocks first. Lists are built only after the step
filter, so they hold at most ``n`` elements.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmetrics.functions import CHANNELS, contains_any, decode
from trailmetrics.operators import (
    clean_dictionary,
    label,
    number_steps,
    ordered_values,
    pivot_fill,
    rank_all,
    step_pv_uv,
    steps_after,
    top_k_per_group,
)
from trailmetrics.session import run_dir, shared_dir
from trailmetrics.sources.sinks import write_csv, write_report
from trailmetrics.sources.tables import page_views, read_csv, read_table

# Default hosts of the entry: a view of the partner site referred by the portal.
PORTAL_HOST = "www.example.com"
PARTNER_HOST = "play.example.net"
# The portal home page as a module-click page and as a page URL.
HOME_PAGE = "http://www.example.com/"
HOME_PREFIX = "www.example.com/"
# Link targets that are adverts.
AD_PREFIXES = ("http://ad.example.com/",)
# Module names containing any of these words are adverts or sponsored slots.
EXCLUSION_KEYWORDS = ("广告位", "赞助", "推广", "合作")
# Landing catalogue of next_pages_by_landing: (label, url).
LANDING_CATALOGUE = (
    ("portal_home", "http://www.example.com/"),
    ("gift_home", "http://gift.example.com/"),
    ("play_p0", "http://play.example.net/p0"),
)

VIEW_ORDER = ("svn", "addtime", "url")
CLICK_ORDER = ("svn", "ts", "ads_code")


def _views(views: DataFrame, *cols: str) -> DataFrame:
    return views.select(*cols).filter(F.col("ssid").isNotNull() & F.col("suv").isNotNull())


def _session_block() -> Column:
    """Thousands of views of a session, the part that one task orders at a time."""
    return F.floor(F.col("svn") / 1000)


def _entry(url_needle: str, ref_col: str, ref_needle: str):
    return F.col("url").contains(url_needle) & F.col(ref_col).contains(ref_needle)


# ---------------------------------------------------------------- views after an entry


def pages_after_entry(
    views: DataFrame, page_host: str = PARTNER_HOST, referrer_host: str = PORTAL_HOST, n: int = 3
) -> DataFrame:
    """Views and distinct visitors per step 1..n and URL after each session's first entry.

    Sessions are (ssid, suv) ordered by svn, addtime, url. The entry is the first view whose
    URL contains ``page_host`` and whose referrer domain contains ``referrer_host``; step k
    is the view k positions after it, wherever it leads.
    """
    v = _views(views, "ssid", "suv", "svn", "addtime", "url", "referdomain")
    steps = steps_after(v, ["ssid", "suv"], VIEW_ORDER, _entry(page_host, "referdomain", referrer_host), 1, n, block=_session_block())
    return step_pv_uv(steps, "url", "suv").select(F.col("step").cast("int"), "url", "pv", "uv")


def pages_after_entry_job(
    spark: SparkSession,
    root: str,
    dt_start: str | None = None,
    dt_end: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Daily job: the step report over an hour range of ``dt``, written as text lines.

    The report is computed once and checkpointed; the text lines and the returned rows both
    come from the checkpoint.
    """
    shared_dir(spark)
    report = pages_after_entry(page_views(spark, root, dt_start, dt_end)).checkpoint()
    write_report(report.orderBy("step", F.desc("pv"), "url"), out or run_dir(spark, "pages_after_entry"))
    return report


PAGES_AFTER_ENTRY_SQL = """
with v as (
  select ssid, suv, url,
         row_number() over (partition by ssid, suv order by svn, addtime, url) as rn,
         coalesce(contains(url, 'play.example.net') and contains(referdomain, 'www.example.com'), false) as is_entry
  from page_views where ssid is not null and suv is not null),
e as (select *, min(case when is_entry then rn end) over (partition by ssid, suv) as arn from v)
select cast(rn - arn as integer) as step, url, count(*)::bigint as pv, count(distinct suv)::bigint as uv
from e where rn - arn between 1 and 3 group by 1, 2
"""


def entry_step_funnel(
    views: DataFrame, page_host: str = PARTNER_HOST, referrer_host: str = PORTAL_HOST, n: int = 3
) -> DataFrame:
    """Sessions with an entry view that go on to step k = 0 (the entry) .. n, and their share.

    Entry and steps as in ``pages_after_entry``; share = sessions reaching step k over sessions
    with an entry. The share is taken over the aggregate of at most n + 1 rows.
    """
    v = _views(views, "ssid", "suv", "svn", "addtime", "url", "referdomain")
    steps = steps_after(v, ["ssid", "suv"], VIEW_ORDER, _entry(page_host, "referdomain", referrer_host), 0, n, block=_session_block())
    per_step = steps.groupBy("step").agg(F.count(F.lit(1)).alias("sessions"))
    entered = F.max(F.when(F.col("step") == 0, F.col("sessions"))).over(Window.partitionBy())
    return per_step.select(F.col("step").cast("int"), "sessions", (F.col("sessions") / entered).alias("share"))


def entry_step_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return entry_step_funnel(page_views(spark, root))


ENTRY_STEP_FUNNEL_SQL = """
with v as (
  select ssid, suv, row_number() over (partition by ssid, suv order by svn, addtime, url) as rn,
         coalesce(contains(url, 'play.example.net') and contains(referdomain, 'www.example.com'), false) as is_entry
  from page_views where ssid is not null and suv is not null),
e as (select *, min(case when is_entry then rn end) over (partition by ssid, suv) as arn from v),
c as (select cast(rn - arn as integer) as step, count(*)::bigint as sessions from e where rn - arn between 0 and 3 group by 1)
select step, sessions, sessions / max(case when step = 0 then sessions end) over () as share from c
"""


def path_page_stats(views: DataFrame, page_host: str = PARTNER_HOST, referrer_host: str = PORTAL_HOST, n: int = 3) -> DataFrame:
    """Page totals over steps 1..n after the entry: views and distinct sessions per URL."""
    v = _views(views, "ssid", "suv", "svn", "addtime", "url", "referdomain")
    steps = steps_after(v, ["ssid", "suv"], VIEW_ORDER, _entry(page_host, "referdomain", referrer_host), 1, n, block=_session_block())
    return steps.groupBy("url").agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("ssid").alias("sessions"))


def path_page_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return path_page_stats(page_views(spark, root))


PATH_PAGE_STATS_SQL = """
with v as (
  select ssid, suv, url,
         row_number() over (partition by ssid, suv order by svn, addtime, url) as rn,
         coalesce(contains(url, 'play.example.net') and contains(referdomain, 'www.example.com'), false) as is_entry
  from page_views where ssid is not null and suv is not null),
e as (select *, min(case when is_entry then rn end) over (partition by ssid, suv) as arn from v)
select url, count(*)::bigint as pv, count(distinct ssid)::bigint as sessions
from e where rn - arn between 1 and 3 group by 1
"""


def step_page_counts(views: DataFrame) -> DataFrame:
    """Views and distinct visitors per position in the session and URL, for every view."""
    v = _views(views, "ssid", "suv", "svn", "addtime", "url")
    numbered = number_steps(v, ["ssid", "suv"], VIEW_ORDER, "step")
    return step_pv_uv(numbered, "url", "suv").select(F.col("step").cast("int"), "url", "pv", "uv")


def step_page_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return step_page_counts(page_views(spark, root))


STEP_PAGE_COUNTS_SQL = """
with v as (
  select suv, url, row_number() over (partition by ssid, suv order by svn, addtime, url) as rn
  from page_views where ssid is not null and suv is not null)
select cast(rn as integer) as step, url, count(*)::bigint as pv, count(distinct suv)::bigint as uv from v group by 1, 2
"""


def first_pages_after_entry(
    views: DataFrame,
    referrer_host: str = PORTAL_HOST,
    page_host: str = PARTNER_HOST,
    n: int = 3,
    dim: str = "url",
) -> DataFrame:
    """In sessions with an entry view, the first n views referred by the partner site.

    Kept views need not follow the entry. ``dim`` is ``url`` or ``domain``.
    """
    v = _views(views, "ssid", "suv", "svn", "addtime", "url", "domain", "referdomain")
    sessions = v.filter(_entry(page_host, "referdomain", referrer_host)).select("ssid", "suv").distinct()
    kept = v.filter(F.col("referdomain").contains(page_host)).join(sessions, ["ssid", "suv"], "left_semi")
    first = top_k_per_group(kept, ["ssid", "suv"], [F.col(c).asc() for c in VIEW_ORDER], n, "step")
    return step_pv_uv(first, dim, "suv").select(F.col("step").cast("int"), F.col(dim).alias("dim"), "pv", "uv")


def first_pages_after_entry_job(spark: SparkSession, root: str, dim: str = "url") -> DataFrame:
    return first_pages_after_entry(page_views(spark, root), dim=dim)


FIRST_PAGES_AFTER_ENTRY_SQL = """
with v as (select * from page_views where ssid is not null and suv is not null),
s as (select distinct ssid, suv from v where contains(url, 'play.example.net') and contains(referdomain, 'www.example.com')),
k as (select v.suv, v.url, row_number() over (partition by v.ssid, v.suv order by v.svn, v.addtime, v.url) as rn
      from v join s on v.ssid = s.ssid and v.suv = s.suv where contains(v.referdomain, 'play.example.net'))
select cast(rn as integer) as step, url as dim, count(*)::bigint as pv, count(distinct suv)::bigint as uv
from k where rn <= 3 group by 1, 2
"""


# ---------------------------------------------------------------- module clicks after an entry


def module_dictionary(names: DataFrame) -> DataFrame:
    """The module dictionary: one row per trimmed code with its smallest non-NULL name."""
    return clean_dictionary(names)


def _clicks(clicks: DataFrame, *cols: str) -> DataFrame:
    return clicks.select(*cols).filter(F.col("ssid").isNotNull() & F.col("uv").isNotNull())


def first_modules_after_entry(
    clicks: DataFrame,
    names: DataFrame,
    referrer_host: str = PORTAL_HOST,
    page_prefix: str = HOME_PREFIX,
    n: int = 3,
) -> DataFrame:
    """In sessions with an entry click, the first n module clicks on kept pages, with names."""
    c = _clicks(clicks, "ssid", "uv", "svn", "ts", "ads_code", "url", "ref_url")
    sessions = c.filter(_entry(page_prefix, "ref_url", referrer_host)).select("ssid", "uv").distinct()
    kept = c.filter(F.col("url").contains(page_prefix)).join(sessions, ["ssid", "uv"], "left_semi")
    first = top_k_per_group(kept, ["ssid", "uv"], [F.col(x).asc() for x in CLICK_ORDER], n, "step")
    counts = step_pv_uv(first, "ads_code", "uv")
    return label(counts, "ads_code", module_dictionary(names)).select(
        F.col("step").cast("int"), "ads_code", "name", "pv", "uv"
    )


def first_modules_after_entry_job(spark: SparkSession, root: str) -> DataFrame:
    return first_modules_after_entry(read_table(spark, root, "module_clicks"), read_table(spark, root, "module_names"))


NAMES_CTE = "names as (select trim(code) as code, min(name) as name from module_names group by 1)"

FIRST_MODULES_AFTER_ENTRY_SQL = f"""
with {NAMES_CTE},
c as (select * from module_clicks where ssid is not null and uv is not null),
s as (select distinct ssid, uv from c where contains(url, 'www.example.com/') and contains(ref_url, 'www.example.com')),
k as (select c.uv, c.ads_code, row_number() over (partition by c.ssid, c.uv order by c.svn, c.ts, c.ads_code) as rn
      from c join s on c.ssid = s.ssid and c.uv = s.uv where contains(c.url, 'www.example.com/')),
a as (select cast(rn as integer) as step, ads_code, count(*)::bigint as pv, count(distinct uv)::bigint as uv
      from k where rn <= 3 group by 1, 2)
select a.step, a.ads_code, coalesce(names.name, a.ads_code) as name, a.pv, a.uv
from a left join names on a.ads_code = names.code
"""


def modules_after_entry(
    clicks: DataFrame,
    names: DataFrame,
    referrer_host: str = PORTAL_HOST,
    page_prefix: str = HOME_PREFIX,
    n: int = 3,
) -> DataFrame:
    """Module clicks at steps 1..n after each session's first entry click, with names."""
    c = _clicks(clicks, "ssid", "uv", "svn", "ts", "ads_code", "url", "ref_url")
    steps = steps_after(c, ["ssid", "uv"], CLICK_ORDER, _entry(page_prefix, "ref_url", referrer_host), 1, n, block=_session_block())
    counts = step_pv_uv(steps, "ads_code", "uv")
    return label(counts, "ads_code", module_dictionary(names)).select(
        F.col("step").cast("int"), "ads_code", "name", "pv", "uv"
    )


def modules_after_entry_job(spark: SparkSession, root: str) -> DataFrame:
    return modules_after_entry(read_table(spark, root, "module_clicks"), read_table(spark, root, "module_names"))


MODULES_AFTER_ENTRY_SQL = f"""
with {NAMES_CTE},
c as (select ssid, uv, ads_code,
             row_number() over (partition by ssid, uv order by svn, ts, ads_code) as rn,
             coalesce(contains(url, 'www.example.com/') and contains(ref_url, 'www.example.com'), false) as is_entry
      from module_clicks where ssid is not null and uv is not null),
e as (select *, min(case when is_entry then rn end) over (partition by ssid, uv) as arn from c),
a as (select cast(rn - arn as integer) as step, ads_code, count(*)::bigint as pv, count(distinct uv)::bigint as uv
      from e where rn - arn between 1 and 3 group by 1, 2)
select a.step, a.ads_code, coalesce(names.name, a.ads_code) as name, a.pv, a.uv
from a left join names on a.ads_code = names.code
"""


# ---------------------------------------------------------------- trails of link clicks


def _numbered_links(links: DataFrame) -> DataFrame:
    """Link clicks numbered per session in (ts, u, cur_url) order; repeats are separate rows."""
    return number_steps(links.select("ssid", "ts", "u", "cur_url").filter(F.col("ssid").isNotNull()), ["ssid"], ["ts", "u", "cur_url"], "rn")


def _trail(starts: DataFrame, keys: Sequence[str], links: DataFrame, first_offset: int, n: int) -> DataFrame:
    """For each row of ``starts`` (keys, ssid, start rn), the list of ``u`` at positions
    start+first_offset .. start+first_offset+n-1, cut at the session's end.

    Positions are exploded and equi-joined on (ssid, rn), so no pairs of rows within a
    session are ever formed.
    """
    wanted = starts.select(
        *keys, "ssid", F.explode(F.sequence(F.col("start") + first_offset, F.col("start") + first_offset + n - 1)).alias("rn")
    )
    hits = wanted.join(links.select("ssid", "rn", "u"), ["ssid", "rn"])
    return ordered_values(hits, list(dict.fromkeys([*keys, "ssid"])), ["rn"], "u", "urls")


def dated_click_trails(clicks: DataFrame, links: DataFrame, page: str = HOME_PAGE, n: int = 5) -> DataFrame:
    """``module_click_trails`` with ``ddate``, the day of the module's first click."""
    numbered = _numbered_links(links)
    first_at = numbered.groupBy("ssid", "ts").agg(F.min("rn").alias("start"))
    mods = (
        clicks.filter((F.col("url") == page) & F.col("uv").isNotNull() & F.col("ssid").isNotNull() & F.col("ads_code").isNotNull())
        .groupBy("uv", "ssid", "ads_code")
        .agg(F.min("ts").alias("t0"), F.min(F.when(F.col("ts").isNotNull(), F.struct("ts", "ddate")))["ddate"].alias("ddate"))
        .join(numbered.select("ssid").distinct(), "ssid", "left_semi")
    )
    keys = ["uv", "ssid", "ads_code"]
    starts = mods.join(first_at, (mods["ssid"] == first_at["ssid"]) & (mods["t0"] == first_at["ts"]), "left").select(
        *[mods[k] for k in keys], "ddate", "start"
    )
    trails = _trail(starts.filter(F.col("start").isNotNull()), keys, numbered, 0, n)
    return starts.select(*keys, "ddate").join(trails, keys, "left").select(
        *keys, "ddate", F.coalesce(F.col("urls"), F.array().cast("array<string>")).alias("urls")
    )


def module_click_trails(clicks: DataFrame, links: DataFrame, page: str = HOME_PAGE, n: int = 5) -> DataFrame:
    """Per (visitor, session, module) clicked on ``page``: link targets from the module's
    first click time on, at most n; an empty list when no link click has exactly that time.

    Sessions without any link click give no rows.
    """
    return dated_click_trails(clicks, links, page, n).drop("ddate")


def module_click_trails_job(spark: SparkSession, root: str) -> DataFrame:
    return module_click_trails(read_table(spark, root, "module_clicks"), read_table(spark, root, "link_clicks"))


MODULE_CLICK_TRAILS_SQL = """
with l as (select ssid, ts, u, row_number() over (partition by ssid order by ts, u, cur_url) as rn
           from link_clicks where ssid is not null),
f as (select ssid, ts, min(rn) as start from l group by 1, 2),
m as (select uv, ssid, ads_code, min(ts) as t0 from module_clicks
      where url = 'http://www.example.com/' and uv is not null and ssid is not null and ads_code is not null
        and ssid in (select ssid from l) group by 1, 2, 3),
s as (select m.*, f.start from m left join f on m.ssid = f.ssid and m.t0 = f.ts),
t as (select s.uv, s.ssid, s.ads_code, list(l.u order by l.rn) as urls
      from s join l on s.ssid = l.ssid and l.rn between s.start and s.start + 4 group by 1, 2, 3)
select s.uv, s.ssid, s.ads_code, coalesce(t.urls, []::varchar[]) as urls
from s left join t on s.uv = t.uv and s.ssid = t.ssid and s.ads_code = t.ads_code
"""


def module_trail_report(clicks: DataFrame, links: DataFrame, names: DataFrame) -> DataFrame:
    """Per day and home-page module: each click trail, joined by '|', and how often it occurs."""
    trails = dated_click_trails(clicks, links).withColumn("trail", F.array_join("urls", "|"))
    counted = trails.groupBy("ddate", "ads_code", "trail").agg(F.count(F.lit(1)).alias("trails"))
    return label(counted, "ads_code", module_dictionary(names)).select("ddate", "ads_code", "name", "trail", "trails")


def module_trail_report_job(spark: SparkSession, root: str) -> DataFrame:
    return module_trail_report(*[read_table(spark, root, t) for t in ("module_clicks", "link_clicks", "module_names")])


MODULE_TRAIL_REPORT_SQL = f"""
with t as ({MODULE_CLICK_TRAILS_SQL}), {NAMES_CTE},
c as (select uv, ssid, ads_code, ddate, ts, min(ts) over (partition by uv, ssid, ads_code) as t0
      from module_clicks where url = 'http://www.example.com/'),
d as (select uv, ssid, ads_code, min(ddate) as ddate from c where ts = t0 group by 1, 2, 3),
r as (select d.ddate, t.ads_code, array_to_string(t.urls, '|') as trail, count(*)::bigint as trails
      from t left join d on t.uv = d.uv and t.ssid = d.ssid and t.ads_code = d.ads_code group by 1, 2, 3)
select r.ddate, r.ads_code, coalesce(names.name, r.ads_code) as name, r.trail, r.trails
from r left join names on r.ads_code = names.code
"""


def trails_after_target(
    clicks: DataFrame,
    links: DataFrame,
    page: str = HOME_PAGE,
    target: str = "http://gift.example.com/",
    codes: Sequence[str] | None = None,
    n: int = 4,
) -> DataFrame:
    """Sessions that clicked ``target`` from a listed module on ``page``: the n link targets
    after the session's first link click from ``page`` to ``target``."""
    m = clicks.filter((F.col("url") == page) & (F.col("click_url") == target) & F.col("ssid").isNotNull())
    if codes is not None:
        m = m.filter(F.col("ads_code").isin(*codes))
    sessions = m.groupBy("ssid").agg(F.min(F.struct("ts", "ads_code"))["ads_code"].alias("ads_code"))
    numbered = _numbered_links(links)
    anchors = (
        numbered.filter((F.col("cur_url") == page) & (F.col("u") == target))
        .groupBy("ssid")
        .agg(F.min("rn").alias("start"))
        .join(sessions.select("ssid"), "ssid", "left_semi")
    )
    trails = _trail(anchors, ["ssid"], numbered, 1, n)
    return sessions.join(trails, "ssid").select("ssid", "ads_code", "urls")


def trails_after_target_job(spark: SparkSession, root: str) -> DataFrame:
    return trails_after_target(read_table(spark, root, "module_clicks"), read_table(spark, root, "link_clicks"))


TRAILS_AFTER_TARGET_SQL = """
with s as (select ssid, arg_min(ads_code, (ts, ads_code)) as ads_code from module_clicks
           where url = 'http://www.example.com/' and click_url = 'http://gift.example.com/' and ssid is not null group by 1),
l as (select ssid, ts, u, cur_url, row_number() over (partition by ssid order by ts, u, cur_url) as rn
      from link_clicks where ssid is not null),
a as (select ssid, min(rn) as start from l where cur_url = 'http://www.example.com/' and u = 'http://gift.example.com/' group by 1),
t as (select a.ssid, list(l.u order by l.rn) as urls from a join l on a.ssid = l.ssid and l.rn between a.start + 1 and a.start + 4 group by 1)
select s.ssid, s.ads_code, t.urls from s join t on s.ssid = t.ssid
"""


# ---------------------------------------------------------------- next pages after a landing page


def next_pages_by_landing(
    views: DataFrame,
    catalogue: Sequence[tuple[str, str]] = LANDING_CATALOGUE,
    n: int = 5,
    min_count: int = 2,
) -> DataFrame:
    """Counts of the n views after a catalogue landing view in the same visitor-hour.

    Visitors qualify by an exact catalogue URL. In each (visitor, hour) the anchor is the
    first view whose URL contains a catalogue URL; it is labelled by the catalogue URL it
    equals exactly, and an anchor with no exact match drops its group. So a visitor can only
    count in the hours of an exact match, and qualifies hour by hour: no task has to hold all
    views of a visitor.
    """
    urls = [u for _, u in catalogue]
    labels = F.create_map(*[x for lab, u in catalogue for x in (F.lit(u), F.lit(lab))])
    v = views.select("suv", "svn", "addtime", "url", F.substring("addtime", 1, 13).alias("hour")).filter(F.col("suv").isNotNull())
    visitors = v.filter(F.col("url").isin(*urls)).select("suv", "hour").distinct()
    v = v.join(visitors, ["suv", "hour"], "left_semi")
    v = v.withColumn("label", F.try_element_at(labels, F.col("url")))
    minute = F.substring("addtime", 1, 16)
    steps = steps_after(
        v, ["suv", "hour"], ["addtime", "svn", "url"], contains_any("url", urls), 1, n, carry=["label"], block=minute
    )
    return (
        steps.filter(F.col("anchor_label").isNotNull())
        .groupBy(F.col("anchor_label").alias("label"), F.col("step").cast("int").alias("step"), "url")
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") >= min_count)
    )


def next_pages_by_landing_job(spark: SparkSession, root: str) -> DataFrame:
    return next_pages_by_landing(page_views(spark, root))


NEXT_PAGES_BY_LANDING_SQL = """
with cat(label, url) as (values ('portal_home', 'http://www.example.com/'), ('gift_home', 'http://gift.example.com/'),
                                ('play_p0', 'http://play.example.net/p0')),
v as (select suv, svn, addtime, url, substr(addtime, 1, 13) as hour from page_views
      where suv is not null and suv in (select suv from page_views where url in (select url from cat))),
n as (select v.*, row_number() over (partition by suv, hour order by addtime, svn, url) as rn,
             exists (select 1 from cat where contains(v.url, cat.url)) as is_anchor
      from v),
a as (select suv, hour, min(rn) as arn from n where is_anchor group by 1, 2),
al as (select a.*, cat.label from a join n on n.suv = a.suv and n.hour = a.hour and n.rn = a.arn
       join cat on n.url = cat.url)
select al.label, cast(n.rn - al.arn as integer) as step, n.url, count(*)::bigint as count
from n join al on n.suv = al.suv and n.hour = al.hour
where n.rn - al.arn between 1 and 5 group by 1, 2, 3 having count(*) >= 2
"""


# ---------------------------------------------------------------- session depth


def session_depth(views: DataFrame, k: int = 100) -> DataFrame:
    """The k sessions with the highest view number, ties by views then ssid."""
    per_session = (
        views.filter(F.col("ssid").isNotNull())
        .groupBy("ssid")
        .agg(F.max("svn").alias("max_seq"), F.count(F.lit(1)).alias("views"))
    )
    order = [F.desc("max_seq"), F.desc("views"), F.asc("ssid")]
    top = per_session.orderBy(*order).limit(k)
    return top_k_per_group(top.withColumn("_all", F.lit(0)), ["_all"], order, k, "rank").select(
        F.col("rank").cast("int"), "ssid", "max_seq", "views"
    )


def session_depth_job(spark: SparkSession, root: str) -> DataFrame:
    return session_depth(page_views(spark, root))


SESSION_DEPTH_SQL = """
with s as (select ssid, max(svn) as max_seq, count(*)::bigint as views from page_views where ssid is not null group by 1)
select cast(row_number() over (order by max_seq desc, views desc, ssid) as integer) as rank, ssid, max_seq, views
from s order by max_seq desc, views desc, ssid limit 100
"""


# ---------------------------------------------------------------- home-page module paths


def excluded_modules(names: DataFrame, keywords: Sequence[str] = EXCLUSION_KEYWORDS) -> DataFrame:
    """Trimmed codes with any dictionary name containing an exclusion keyword."""
    return (
        names.filter(F.col("name").isNotNull() & contains_any("name", keywords))
        .select(F.trim("code").alias("code"))
        .distinct()
    )


def excluded_modules_job(spark: SparkSession, root: str) -> DataFrame:
    return excluded_modules(read_table(spark, root, "module_names"))


EXCLUDED_MODULES_SQL = """
select distinct trim(code) as code from module_names
where name is not null and (contains(name, '广告位') or contains(name, '赞助') or contains(name, '推广') or contains(name, '合作'))
"""


def portal_visitor_days(views: DataFrame, domain: str = PORTAL_HOST) -> DataFrame:
    """Distinct (uv, ddate) of visitors with a view on ``domain`` that day."""
    day = F.regexp_replace(F.substring("addtime", 1, 10), "-", "")
    return (
        views.filter((F.col("domain") == domain) & F.col("suv").isNotNull())
        .select(F.col("suv").alias("uv"), day.alias("ddate"))
        .distinct()
    )


def home_module_paths(
    clicks: DataFrame,
    names: DataFrame,
    views: DataFrame,
    home: str = HOME_PAGE,
    n: int = 5,
    keywords: Sequence[str] = EXCLUSION_KEYWORDS,
) -> DataFrame:
    """Per visitor-day seen on the portal: the n module codes from the first home-page click.

    Excluded modules are removed first. Groups are (uv, ddate, isnew) ordered by ts, svn,
    ads_code. The channel is the anchor click's; a group without an anchor gives an empty
    path with channel 'unknown'.
    """
    keys = ["uv", "ddate", "isnew"]
    c = clicks.select("uv", "ddate", "isnew", "ts", "svn", "ads_code", "url", "ref_type").filter(
        F.col("uv").isNotNull() & F.col("ddate").isNotNull() & F.col("isnew").isNotNull()
    )
    deny = excluded_modules(names, keywords)
    c = c.join(deny, F.trim(c["ads_code"]) == deny["code"], "left_anti")
    c = c.join(portal_visitor_days(views), ["uv", "ddate"], "left_semi")
    minute = F.floor(F.col("ts") / 60_000)
    steps = steps_after(
        c, keys, ["ts", "svn", "ads_code"], F.col("url") == home, 0, n - 1, keep_unanchored=True, carry=["ref_type"], block=minute
    )
    packed = F.when(F.col("step").isNotNull(), F.struct(F.col("step"), F.col("ads_code")))
    return steps.groupBy(*keys).agg(
        F.first(decode(F.col("anchor_ref_type"), CHANNELS)).alias("channel"),
        F.transform(F.array_sort(F.collect_list(packed)), lambda s: s["ads_code"]).alias("path"),
    ).select(*keys, "channel", "path")


def home_module_paths_job(spark: SparkSession, root: str) -> DataFrame:
    return home_module_paths(
        read_table(spark, root, "module_clicks"), read_table(spark, root, "module_names"), page_views(spark, root)
    )


HOME_MODULE_PATHS_SQL = """
with deny as (select distinct trim(code) as code from module_names
              where name is not null and (contains(name, '广告位') or contains(name, '赞助') or contains(name, '推广') or contains(name, '合作'))),
days as (select distinct suv as uv, replace(substr(addtime, 1, 10), '-', '') as ddate from page_views
         where domain = 'www.example.com' and suv is not null),
c as (select m.*, row_number() over (partition by m.uv, m.ddate, m.isnew order by m.ts, m.svn, m.ads_code) as rn
      from module_clicks m
      where m.uv is not null and m.ddate is not null and m.isnew is not null
        and trim(m.ads_code) not in (select code from deny)
        and (m.uv, m.ddate) in (select (uv, ddate) from days)),
a as (select uv, ddate, isnew, min(rn) as arn from c where url = 'http://www.example.com/' group by 1, 2, 3),
g as (select distinct uv, ddate, isnew from c)
select g.uv, g.ddate, g.isnew,
       coalesce(case ac.ref_type when 1 then 'direct' when 2 then 'search' when 3 then 'internal' when 4 then 'external' end, 'unknown') as channel,
       coalesce((select list(c.ads_code order by c.rn) from c
                 where c.uv = g.uv and c.ddate = g.ddate and c.isnew = g.isnew and c.rn between a.arn and a.arn + 4), []::varchar[]) as path
from g left join a on g.uv = a.uv and g.ddate = a.ddate and g.isnew = a.isnew
left join c ac on ac.uv = a.uv and ac.ddate = a.ddate and ac.isnew = a.isnew and ac.rn = a.arn
"""


def advert_visitor_days(links: DataFrame, page: str = HOME_PAGE, ad_prefixes: Sequence[str] = AD_PREFIXES) -> DataFrame:
    """Distinct (uv, ddate) with a link click from ``page`` to an advert target."""
    target = F.lower(F.col("u"))
    is_ad = F.lit(False)
    for p in ad_prefixes:
        is_ad = is_ad | target.startswith(p)
    return (
        links.filter((F.col("cur_url") == page) & is_ad & F.col("suv").isNotNull())
        .select(F.col("suv").alias("uv"), "ddate")
        .distinct()
    )


def ad_clicker_paths(
    clicks: DataFrame,
    links: DataFrame,
    names: DataFrame,
    views: DataFrame,
    ad_prefixes: Sequence[str] = AD_PREFIXES,
    home: str = HOME_PAGE,
) -> DataFrame:
    """Home-page module paths of the visitor-days that clicked an advert from the home page."""
    paths = home_module_paths(clicks, names, views, home)
    return paths.join(advert_visitor_days(links, home, ad_prefixes), ["uv", "ddate"], "left_semi")


def ad_clicker_paths_job(spark: SparkSession, root: str) -> DataFrame:
    return ad_clicker_paths(
        read_table(spark, root, "module_clicks"),
        read_table(spark, root, "link_clicks"),
        read_table(spark, root, "module_names"),
        page_views(spark, root),
    )


AD_CLICKER_PATHS_SQL = (
    "with hp as (" + HOME_MODULE_PATHS_SQL + """)
select * from hp where (uv, ddate) in (
  select (suv, ddate) from link_clicks
  where cur_url = 'http://www.example.com/' and starts_with(lower(u), 'http://ad.example.com/') and suv is not null)
"""
)


def daily_path_groups(paths: DataFrame) -> DataFrame:
    """Visitor-days per day, new flag, channel and path (codes joined with '|')."""
    return paths.groupBy("ddate", "isnew", "channel", F.array_join("path", "|").alias("path")).agg(
        F.count(F.lit(1)).alias("visitor_days")
    )


def daily_path_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_path_groups(home_module_paths_job(spark, root))


DAILY_PATH_GROUPS_SQL = (
    "with hp as (" + HOME_MODULE_PATHS_SQL + """)
select ddate, isnew, channel, array_to_string(path, '|') as path, count(*)::bigint as visitor_days from hp group by 1, 2, 3, 4
"""
)


def name_paths(paths: DataFrame, names: DataFrame, keys: Sequence[str], path: str = "path", out: str = "names") -> DataFrame:
    """Replaces each code of the list ``path`` by its dictionary name (or itself), in order.

    Lists are exploded with their positions, named by a broadcast join, and gathered back
    per ``keys``; empty lists stay empty.
    """
    exploded = paths.select(*keys, F.posexplode_outer(path).alias("_pos", "_code"))
    named = label(exploded, "_code", module_dictionary(names), "_name")
    packed = F.when(F.col("_pos").isNotNull(), F.struct("_pos", "_name"))
    return named.groupBy(*keys).agg(F.transform(F.array_sort(F.collect_list(packed)), lambda s: s["_name"]).alias(out))


def monthly_path_report(paths: DataFrame, names: DataFrame, months: Sequence[str] | None = None) -> DataFrame:
    """Visitor-days per named path and month, months as columns with zeros, a total and a rank.

    Paths are first counted per (isnew, channel, codes, month), then only those distinct
    paths are named; paths whose names coincide are summed.
    """
    month = F.substring("ddate", 1, 6)
    counted = paths.groupBy("isnew", "channel", "path", month.alias("month")).agg(F.count(F.lit(1)).alias("n"))
    distinct_paths = counted.select("path").distinct()
    named = name_paths(distinct_paths, names, ["path"], "path", "names").select(
        "path", F.array_join("names", "|").alias("path_names")
    )
    by_name = counted.join(named, "path").groupBy("isnew", "channel", "path_names", "month").agg(F.sum("n").alias("n"))
    if months is None:
        months = sorted(r[0] for r in by_name.select("month").distinct().collect())
    cols = [f"m_{m}" for m in months]
    wide = pivot_fill(by_name, ["isnew", "channel", "path_names"], "month", list(months), F.sum("n"), cols, "total")
    order = [F.desc("total"), F.asc("isnew"), F.asc("channel"), F.asc("path_names")]
    ranked = rank_all(wide, order, "rank")
    return ranked.select("isnew", "channel", "path_names", *cols, "total", F.col("rank").cast("int"))


def monthly_path_report_job(spark: SparkSession, root: str, months: Sequence[str] | None = None) -> DataFrame:
    """The report over all months in which modules were clicked, or over the given ``months``."""
    if months is None:
        clicked = read_table(spark, root, "module_clicks").select(F.substring("ddate", 1, 6)).distinct()
        months = sorted(r[0] for r in clicked.collect())
    paths = home_module_paths_job(spark, root)
    return monthly_path_report(paths, read_table(spark, root, "module_names"), months)


def export_path_report(report: DataFrame, path: str) -> DataFrame:
    """Writes the monthly report as one header CSV file in rank order and returns it read back.

    The file replaces all that ``path`` held. It is written by one task, since a spreadsheet
    opens one file.
    """
    write_csv(report.orderBy("rank"), path, single_file=True, whole=True)
    return read_csv(report.sparkSession, path, report.schema)


def path_report_export_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return export_path_report(monthly_path_report_job(spark, root), out or run_dir(spark, "path_report"))


MONTHLY_PATH_REPORT_SQL = (
    "with hp as (" + HOME_MODULE_PATHS_SQL + f"""),
{NAMES_CTE},
e as (select hp.uv, hp.ddate, hp.isnew, hp.channel, substr(hp.ddate, 1, 6) as month,
             coalesce((select string_agg(coalesce(names.name, x.code), '|' order by x.pos)
                       from (select unnest(hp.path) as code, generate_subscripts(hp.path, 1) as pos) x
                       left join names on names.code = x.code), '') as path_names
      from hp),
p as (select isnew, channel, path_names,
             count(*) filter (where month = '202511')::bigint as m_202511,
             count(*) filter (where month = '202512')::bigint as m_202512,
             count(*) filter (where month = '202601')::bigint as m_202601,
             count(*) filter (where month = '202602')::bigint as m_202602,
             count(*)::bigint as total
      from e group by 1, 2, 3)
select *, cast(row_number() over (order by total desc, isnew, channel, path_names) as integer) as rank from p
"""
)
PATH_REPORT_EXPORT_SQL = MONTHLY_PATH_REPORT_SQL


def label_module_paths(clicks: DataFrame, names: DataFrame) -> DataFrame:
    """Per session, its module codes in (ts, svn, ads_code) order and the same list named."""
    c = clicks.select("ssid", "ts", "svn", "ads_code").filter(F.col("ssid").isNotNull())
    named = label(c, "ads_code", module_dictionary(names), "name")
    packed = F.struct("ts", "svn", "ads_code", "name")
    return named.groupBy("ssid").agg(F.array_sort(F.collect_list(packed)).alias("_l")).select(
        "ssid",
        F.transform("_l", lambda s: s["ads_code"]).alias("codes"),
        F.transform("_l", lambda s: s["name"]).alias("names"),
    )


def label_module_paths_job(spark: SparkSession, root: str) -> DataFrame:
    return label_module_paths(read_table(spark, root, "module_clicks"), read_table(spark, root, "module_names"))


LABEL_MODULE_PATHS_SQL = f"""
with {NAMES_CTE}
select c.ssid, list(c.ads_code order by c.ts, c.svn, c.ads_code) as codes,
       list(coalesce(names.name, c.ads_code) order by c.ts, c.svn, c.ads_code) as names
from module_clicks c left join names on c.ads_code = names.code where c.ssid is not null group by 1
"""


def span_months(span_start: str, span_end: str) -> list[tuple[str, int]]:
    """('YYYY-MM', days of that month inside the inclusive span) for each month of the span."""
    first, last = date.fromisoformat(span_start), date.fromisoformat(span_end)
    out: dict[str, int] = {}
    d = first
    while d <= last:
        key = d.strftime("%Y-%m")
        out[key] = out.get(key, 0) + 1
        d += timedelta(days=1)
    return list(out.items())


def path_daily_average(
    paths: DataFrame,
    min_avg: float = 1000.0,
    span_start: str = "2025-11-02",
    span_end: str = "2026-02-21",
) -> DataFrame:
    """Average daily distinct visitors per non-empty path, per month and over the span.

    Each month's average divides by the month's days inside the span, days without visitors
    included; paths whose overall average reaches ``min_avg`` get one row per month.
    """
    months = span_months(span_start, span_end)
    span_days = sum(n for _, n in months)
    lo, hi = span_start.replace("-", ""), span_end.replace("-", "")
    p = paths.filter((F.size("path") > 0) & F.col("ddate").between(lo, hi)).select(
        "uv", "ddate", F.array_join("path", "|").alias("path")
    )
    daily = p.groupBy("path", "ddate").agg(F.count_distinct("uv").alias("uv"))
    month = F.concat_ws("-", F.substring("ddate", 1, 4), F.substring("ddate", 5, 2))
    per_month = daily.groupBy("path", month.alias("month")).agg(F.sum("uv").alias("uv"))
    overall = (
        per_month.groupBy("path")
        .agg((F.sum("uv") / F.lit(span_days)).alias("overall_avg_uv"))
        .filter(F.col("overall_avg_uv") >= min_avg)
    )
    grid = F.array(*[F.struct(F.lit(m).alias("month"), F.lit(n).alias("ndays")) for m, n in months])
    cells = overall.select("path", "overall_avg_uv", F.inline(grid))
    return cells.join(per_month, ["path", "month"], "left").select(
        "path", "month", (F.coalesce(F.col("uv"), F.lit(0)) / F.col("ndays")).alias("avg_uv"), "overall_avg_uv"
    )


def path_daily_average_job(spark: SparkSession, root: str, min_avg: float = 1000.0) -> DataFrame:
    return path_daily_average(home_module_paths_job(spark, root), min_avg)


def path_daily_average_sql(min_avg: float = 1000.0) -> str:
    """The SQL statement of ``path_daily_average_job`` for threshold ``min_avg``."""
    months = span_months("2025-11-02", "2026-02-21")
    grid = ", ".join(f"('{m}', {n})" for m, n in months)
    total = sum(n for _, n in months)
    return (
        "with hp as (" + HOME_MODULE_PATHS_SQL + f"""),
p as (select uv, ddate, array_to_string(path, '|') as path from hp
      where len(path) > 0 and ddate between '20251102' and '20260221'),
d as (select path, ddate, count(distinct uv) as uv from p group by 1, 2),
m as (select path, substr(ddate, 1, 4) || '-' || substr(ddate, 5, 2) as month, sum(uv) as uv from d group by 1, 2),
o as (select path, sum(uv) / {total} as overall_avg_uv from m group by 1 having sum(uv) / {total} >= {min_avg}),
g as (select * from (values {grid}) t(month, ndays))
select o.path, g.month, coalesce(m.uv, 0) / g.ndays as avg_uv, o.overall_avg_uv
from o cross join g left join m on m.path = o.path and m.month = g.month
"""
    )


PATH_DAILY_AVERAGE_SQL = path_daily_average_sql()
