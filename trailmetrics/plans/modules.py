"""Module (page widget) reach, category overlap, daily clicks and link-click alignment.

Reach counts reduce clicks to distinct (module, visitor) pairs first; those pairs are also
what gets exported, so the export and the counts come from one pass. Category overlap
reduces each visitor to its set of categories, counts visitors per distinct set, and only
then expands each distinct set into its category pairs, weighted by its visitor count: the
work grows with the number of distinct sets, not with visitors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmetrics.operators import clean_dictionary, label, rank_all
from trailmetrics.session import run_dir, shared_dir
from trailmetrics.sources.sinks import write_parquet, write_report
from trailmetrics.sources.tables import read_table

# The page whose modules are measured: the portal home page.
HOME_PAGE = "http://www.example.com/"
# Click targets that are adverts (compared lower-cased).
AD_PREFIX = "http://ad.example.com/"

NAMES_CTE = "names as (select trim(code) as code, min(name) as name from module_names group by 1)"
MEMBER_SCHEMA = T.StructType([T.StructField("ads_code", T.StringType()), T.StructField("uv", T.StringType())])


# ---------------------------------------------------------------- reach


def module_members(clicks: DataFrame, page: str = HOME_PAGE, codes: Sequence[str] | None = None) -> DataFrame:
    """Distinct (ads_code, uv) of clicks on ``page``, optionally for listed codes only."""
    c = clicks.filter((F.col("url") == page) & F.col("uv").isNotNull())
    if codes is not None:
        c = c.filter(F.col("ads_code").isin(*codes))
    return c.select("ads_code", "uv").distinct()


def module_reach(clicks: DataFrame, page: str = HOME_PAGE, codes: Sequence[str] | None = None) -> DataFrame:
    """Distinct visitors per module code clicked on ``page``."""
    c = clicks.filter(F.col("url") == page)
    if codes is not None:
        c = c.filter(F.col("ads_code").isin(*codes))
    return c.groupBy("ads_code").agg(F.count_distinct("uv").alias("uv"))


def export_module_reach(
    clicks: DataFrame, path: str, page: str = HOME_PAGE, codes: Sequence[str] | None = None
) -> DataFrame:
    """Writes each module's distinct visitor ids to ``path`` and returns the reach per module.

    A module's list lies in one file, or in several if it is too large for one task; the
    counts are taken from the written lists. Modules with clicks only from NULL visitors
    have reach 0.
    """
    members = module_members(clicks, page, codes)
    write_parquet(members.hint("rebalance", "ads_code").sortWithinPartitions("ads_code", "uv"), path)
    spark = clicks.sparkSession
    written = spark.read.schema(MEMBER_SCHEMA).parquet(path).groupBy("ads_code").agg(F.count(F.lit(1)).alias("uv"))
    c = clicks.filter(F.col("url") == page)
    if codes is not None:
        c = c.filter(F.col("ads_code").isin(*codes))
    clicked = c.select("ads_code").distinct()
    return clicked.join(written, "ads_code", "left").select("ads_code", F.coalesce("uv", F.lit(0)).cast("bigint").alias("uv"))


def module_reach_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return export_module_reach(read_table(spark, root, "module_clicks"), out or run_dir(spark, "module_members"))


MODULE_REACH_SQL = """
select ads_code, count(distinct uv)::bigint as uv from module_clicks where url = 'http://www.example.com/' group by 1
"""


def segment_of(name: Column) -> Column:
    """A module's category: its name without a trailing '(旧)', then without a trailing '-<digits>'."""
    return F.regexp_replace(F.regexp_replace(name, r"\(旧\)$", ""), r"-[0-9]+$", "")


def segment_members(clicks: DataFrame, names: DataFrame, page: str = HOME_PAGE) -> DataFrame:
    """Distinct (segment, uv) of clicks on ``page`` by modules that have a name."""
    pairs = clicks.filter((F.col("url") == page) & F.col("uv").isNotNull()).select("ads_code", "uv").distinct()
    named = label(pairs, "ads_code", clean_dictionary(names), "name", fallback=False)
    return named.filter(F.col("name").isNotNull()).select(segment_of(F.col("name")).alias("segment"), "uv").distinct()


def segment_reach(clicks: DataFrame, names: DataFrame, page: str = HOME_PAGE) -> DataFrame:
    """Distinct visitors per module category; a visitor counts once per category."""
    return segment_members(clicks, names, page).groupBy("segment").agg(F.count(F.lit(1)).alias("uv"))


def _segments_clicked(clicks: DataFrame, names: DataFrame, page: str) -> DataFrame:
    c = clicks.filter(F.col("url") == page).select("ads_code").distinct()
    named = label(c, "ads_code", clean_dictionary(names), "name", fallback=False)
    return named.filter(F.col("name").isNotNull()).select(segment_of(F.col("name")).alias("segment")).distinct()


def segment_reach_job(spark: SparkSession, root: str) -> DataFrame:
    clicks, names = read_table(spark, root, "module_clicks"), read_table(spark, root, "module_names")
    reach = segment_reach(clicks, names)
    return _segments_clicked(clicks, names, HOME_PAGE).join(reach, "segment", "left").select(
        "segment", F.coalesce("uv", F.lit(0)).cast("bigint").alias("uv")
    )


SEGMENT_SQL = r"regexp_replace(regexp_replace(names.name, '\(旧\)$', ''), '-[0-9]+$', '')"

SEGMENT_REACH_SQL = f"""
with {NAMES_CTE}
select {SEGMENT_SQL} as segment, count(distinct c.uv)::bigint as uv
from module_clicks c join names on c.ads_code = names.code
where c.url = 'http://www.example.com/' and names.name is not null group by 1
"""


def _pairs(arr: Column) -> Column:
    """All (a, b) with a before b in the sorted array ``arr``."""
    return F.flatten(
        F.transform(arr, lambda x, i: F.transform(F.slice(arr, i + 2, F.size(arr)), lambda y: F.struct(x.alias("a"), y.alias("b"))))
    )


def segment_overlap(clicks: DataFrame, names: DataFrame, page: str = HOME_PAGE) -> DataFrame:
    """Shared distinct visitors for every pair of observed categories, zeros included.

    Visitors are reduced to their sorted category set, sets are counted, and each distinct
    set contributes its count to each of its pairs. The list of all category pairs comes
    from the observed categories, a dimension-sized list.
    """
    members = segment_members(clicks, names, page)
    sets = members.groupBy("uv").agg(F.array_sort(F.collect_set("segment")).alias("_set"))
    weighted = sets.groupBy("_set").agg(F.count(F.lit(1)).alias("_n"))
    shared = (
        weighted.select(F.explode(_pairs(F.col("_set"))).alias("_p"), "_n")
        .groupBy(F.col("_p.a").alias("segment_a"), F.col("_p.b").alias("segment_b"))
        .agg(F.sum("_n").alias("shared_uv"))
    )
    observed = _segments_clicked(clicks, names, page)
    all_pairs = observed.agg(F.array_sort(F.collect_set("segment")).alias("_all")).select(
        F.explode(_pairs(F.col("_all"))).alias("_p")
    ).select(F.col("_p.a").alias("segment_a"), F.col("_p.b").alias("segment_b"))
    return all_pairs.join(shared, ["segment_a", "segment_b"], "left").select(
        "segment_a", "segment_b", F.coalesce("shared_uv", F.lit(0)).cast("bigint").alias("shared_uv")
    )


def segment_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    return segment_overlap(read_table(spark, root, "module_clicks"), read_table(spark, root, "module_names"))


SEGMENT_OVERLAP_SQL = f"""
with {NAMES_CTE},
m as (select distinct {SEGMENT_SQL} as segment, c.uv
      from module_clicks c join names on c.ads_code = names.code
      where c.url = 'http://www.example.com/' and names.name is not null),
s as (select distinct segment from m)
select a.segment as segment_a, b.segment as segment_b,
       (select count(*) from m x join m y on x.uv = y.uv where x.segment = a.segment and y.segment = b.segment)::bigint as shared_uv
from s a join s b on a.segment < b.segment
"""


# ---------------------------------------------------------------- daily clicks


def module_daily_clicks(clicks: DataFrame, names: DataFrame, ad_prefix: str = AD_PREFIX) -> DataFrame:
    """Clicks, distinct visitors and advert clicks per day and module, with the module name."""
    is_ad = F.lower(F.col("click_url")).startswith(ad_prefix)
    per = clicks.groupBy("ddate", "ads_code").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("uv").alias("uv"),
        F.count(F.when(is_ad, 1)).alias("ad_clicks"),
    )
    return label(per, "ads_code", clean_dictionary(names), "name").select(
        "ddate", "ads_code", "name", "clicks", "uv", "ad_clicks"
    )


def module_daily_clicks_job(spark: SparkSession, root: str) -> DataFrame:
    return module_daily_clicks(read_table(spark, root, "module_clicks"), read_table(spark, root, "module_names"))


MODULE_DAILY_CLICKS_SQL = f"""
with {NAMES_CTE},
p as (select ddate, ads_code, count(*)::bigint as clicks, count(distinct uv)::bigint as uv,
             count(*) filter (where starts_with(lower(click_url), 'http://ad.example.com/'))::bigint as ad_clicks
      from module_clicks group by 1, 2)
select p.ddate, p.ads_code, coalesce(names.name, p.ads_code) as name, p.clicks, p.uv, p.ad_clicks
from p left join names on p.ads_code = names.code
"""


def module_link_alignment(clicks: DataFrame, links: DataFrame) -> DataFrame:
    """Per day: module clicks, those with a link click of the same session and ts, and the rate.

    Module clicks are counted per (day, session, ts) before the join, and link clicks are
    reduced to their distinct (session, ts), so the join is one-to-one per key.
    """
    per_key = clicks.groupBy("ddate", "ssid", "ts").agg(F.count(F.lit(1)).alias("_n"))
    link_keys = links.select("ssid", "ts").distinct().withColumn("_hit", F.lit(True))
    joined = per_key.join(link_keys, ["ssid", "ts"], "left")
    out = joined.groupBy("ddate").agg(
        F.sum("_n").cast("bigint").alias("clicks"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("_n"))), F.lit(0)).cast("bigint").alias("aligned"),
    )
    return out.withColumn("rate", (F.col("aligned") / F.col("clicks")).cast("double"))


def module_link_alignment_job(spark: SparkSession, root: str) -> DataFrame:
    return module_link_alignment(read_table(spark, root, "module_clicks"), read_table(spark, root, "link_clicks"))


MODULE_LINK_ALIGNMENT_SQL = """
with k as (select distinct ssid, ts from link_clicks),
j as (select m.ddate, k.ts is not null as hit from module_clicks m left join k on m.ssid = k.ssid and m.ts = k.ts)
select ddate, count(*)::bigint as clicks, count(*) filter (where hit)::bigint as aligned,
       count(*) filter (where hit) / count(*) as rate
from j group by 1
"""


# ---------------------------------------------------------------- ordered export

LINK_ORDER = ("ts", "ssid", "u", "cur_url")


def sorted_link_clicks(links: DataFrame, day: str | None = None) -> DataFrame:
    """Link clicks (of ``day`` if given) with their 1-based position in time order.

    Order: ts, ssid, u, cur_url, then suv with NULL last; rows equal in all of these are
    identical apart from ddate, which breaks the remaining ties.
    """
    shared_dir(links.sparkSession)
    rows = links if day is None else links.filter(F.col("ddate") == day)
    order = [F.asc(c) for c in LINK_ORDER] + [F.asc_nulls_last("suv"), F.asc("ddate")]
    ranked = rank_all(rows.select("ssid", "suv", "cur_url", "u", "ts", "ddate"), order, "pos")
    return ranked.select("pos", "ssid", "suv", "cur_url", "u", "ts", "ddate")


def export_sorted_link_clicks(links: DataFrame, path: str, day: str | None = None) -> DataFrame:
    """Writes the positioned rows as tab-separated text, files in order, and returns them.

    The ranked table is already range-partitioned in order, so only a sort inside each
    partition is needed: file i holds positions before those of file i + 1.
    """
    ranked = sorted_link_clicks(links, day)
    write_report(ranked.sortWithinPartitions("pos"), path, sep="\t")
    return ranked


def export_sorted_link_clicks_job(spark: SparkSession, root: str, out: str | None = None, day: str | None = None) -> DataFrame:
    return export_sorted_link_clicks(read_table(spark, root, "link_clicks"), out or run_dir(spark, "sorted_link_clicks"), day)


EXPORT_SORTED_LINK_CLICKS_SQL = """
select row_number() over (order by ts, ssid, u, cur_url, suv nulls last, ddate) as pos, ssid, suv, cur_url, u, ts, ddate
from link_clicks
"""
