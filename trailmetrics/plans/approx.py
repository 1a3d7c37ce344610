"""Estimates in bounded memory: distinct visitors, frequent search words and quantiles.

* Distinct visitors use Spark's HLL sketch aggregate (Apache DataSketches): a fixed-size
  state per group that merges map-side, exact as a list of hashes while a group is small
  and a 2^14-register HyperLogLog (about 0.8% relative standard error) once it is large.
* Frequent words use Spark's frequent-items sketch (``approx_top_k``), one state of fixed size per
  week that merges map-side and is exact while a week has fewer distinct words than it tracks.
* Quantiles use ``percentile_approx``, a mergeable quantile sketch that returns actual
  values with a bounded rank error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmetrics.functions import parse_wallclock, seconds_between, tokens, week_start
from trailmetrics.sources.tables import page_views

# log2 of the HLL register count of the distinct-visitor sketch.
UV_LG_K = 14
# Words per week that the frequent-word sketch tracks.
TRACKED_WORDS = 10_000
# Requested quantiles of session views and duration.
QUANTILES = (0.25, 0.5, 0.75, 0.95)
# Accuracy of percentile_approx: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_daily_uv_by_domain(views: DataFrame, lg_k: int = UV_LG_K) -> DataFrame:
    """Exact views and estimated distinct visitors per day and site domain."""
    day = parse_wallclock("addtime").cast("date")
    per = views.groupBy(day.alias("day"), "domain").agg(
        F.hll_sketch_agg("suv", lg_k).alias("_sketch"), F.count(F.lit(1)).alias("pv")
    )
    return per.select("day", "domain", F.hll_sketch_estimate("_sketch").cast("bigint").alias("approx_uv"), "pv")


def approx_daily_uv_by_domain_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_uv_by_domain(page_views(spark, root))


# ---------------------------------------------------------------- frequent words


def approx_top_search_terms(views: DataFrame, n: int = 20, tracked: int = TRACKED_WORDS) -> DataFrame:
    """Per Sunday week, the n words with the largest estimated counts, ties by word."""
    words = views.select(
        week_start(parse_wallclock("addtime").cast("date")).alias("week_start"), F.explode(tokens("kw")).alias("token")
    ).filter(F.col("week_start").isNotNull())
    # more than n words are asked for, so that words with equal counts at the end can be put in order
    found = words.groupBy("week_start").agg(F.call_function("approx_top_k", "token", F.lit(10 * n), F.lit(tracked)).alias("_top"))
    ordered = F.array_sort(F.transform("_top", lambda t: F.struct((-t["count"]).alias("minus"), t["item"].alias("token"))))
    top = found.select("week_start", F.explode(F.slice(ordered, 1, n)).alias("_t"))
    return top.select("week_start", "_t.token", (-F.col("_t.minus")).cast("bigint").alias("approx_count"))


def approx_top_search_terms_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_search_terms(page_views(spark, root))


# ---------------------------------------------------------------- session quantiles


def approx_session_length_quantiles(views: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per day of session start: approximate quartiles and 95th percentile of views and duration."""
    t = parse_wallclock("addtime")
    sessions = (
        views.filter(F.col("ssid").isNotNull())
        .groupBy("ssid")
        .agg(F.min(t).alias("_start"), F.max(t).alias("_end"), F.count(F.lit(1)).alias("_views"))
        .select(
            F.col("_start").cast("date").alias("day"),
            "_views",
            seconds_between("_end", "_start").alias("_duration"),
        )
    )
    q = F.array(*[F.lit(x) for x in QUANTILES])
    per_day = sessions.groupBy("day").agg(
        F.percentile_approx("_views", q, accuracy).alias("_v"),
        F.percentile_approx("_duration", F.array(F.lit(0.5), F.lit(0.95)), accuracy).alias("_d"),
    )
    return per_day.select(
        "day",
        *[F.col("_v")[i].cast("bigint").alias(f"views_p{int(x * 100)}") for i, x in enumerate(QUANTILES)],
        F.col("_d")[0].cast("bigint").alias("duration_p50"),
        F.col("_d")[1].cast("bigint").alias("duration_p95"),
    )


def approx_session_length_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_session_length_quantiles(page_views(spark, root))
