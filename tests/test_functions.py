"""Column expressions on small made-up values, including malformed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trailmetrics.functions import times
from trailmetrics.functions import (
    chinese_day,
    clean_url,
    derive_channel,
    parse_chinese,
    url_host,
    week_start,
)


def _one(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_clean_url_keeps_scheme_host_and_path(spark):
    values = ["http://u@a.example.com:80/p?q=1#f", "HTTP://A.example.com", "not a url", "http:///x", "ftp://h/p#x", None]
    got = _one(spark, values, "u string", clean_url(F.col("u")))
    assert got == ["http://a.example.com/p", "http://A.example.com", "not a url", "http:///x", "ftp://h/p", None]


def test_url_host_is_lower_case_or_null(spark):
    values = ["http://u:pw@WWW.Example.com:8080/x", "https://a.example.com?x=1", "no scheme", "http://bad host/", "http:///p"]
    got = _one(spark, values, "u string", url_host(F.col("u")))
    assert got == ["www.example.com", "a.example.com", None, None, None]


def test_channel_rules_in_order(spark):
    rows = [(None, 5), ("_", 0), ("0", 3), ("", None), ("www.baidu.com", 2), ("bbs.example.com", 0),
            ("a.b.example.net", None), ("example.com.evil.org", 0), ("Example.COM", 0)]
    df = spark.createDataFrame(rows, "d string, s int")
    got = [r[0] for r in df.select(derive_channel("d", "s")).collect()]
    assert got == ["direct", "direct", "direct", "direct", "search", "internal", "internal", "external", "external"]


def test_sunday_weeks_across_the_year_end(spark):
    days = [dt.date(2025, 12, 31), dt.date(2026, 1, 4), dt.date(2026, 1, 3), dt.date(2025, 11, 2)]
    got = _one(spark, days, "d date", week_start(F.col("d")))
    assert got == [dt.date(2025, 12, 28), dt.date(2026, 1, 4), dt.date(2025, 12, 28), dt.date(2025, 11, 2)]


def test_chinese_times_ignore_the_weekday(spark):
    values = ["2025年11月3日,星期五,10:01:37", "2025年11月3日", "2025年2月30日,星期一,10:00:00", "garbage"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(parse_chinese("t"), chinese_day("t")).collect()
    assert [tuple(r) for r in rows] == [
        (dt.datetime(2025, 11, 3, 10, 1, 37), dt.date(2025, 11, 3)),
        (None, dt.date(2025, 11, 3)),
        (None, None),
        (None, None),
    ]


def test_wallclock_times_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # this clock time is skipped there by the change to summer time
        row = spark.sql("select '2026-03-08 02:30:00' as a, '2026-03-08T02:30:00+08:00' as b, '20260308023000' as c")
        parsed = row.select(*[f(c).cast("string") for f, c in ((times.parse_wallclock, "a"), (times.parse_log_time, "b"), (times.parse_compact, "c"))])
        assert set(parsed.first()) == {"2026-03-08 02:30:00"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
