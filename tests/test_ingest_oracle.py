"""Landing jobs against their SQL statements, with reruns and quarantines."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck, rows_of_spark
from trailmetrics.plans import ingest

CASES = [
    (ingest.ingest_page_views_job, ingest.INGEST_PAGE_VIEWS_SQL),
    (ingest.restate_late_views_job, ingest.RESTATE_LATE_VIEWS_SQL),
    (ingest.parse_traffic_lines_job, ingest.PARSE_TRAFFIC_LINES_SQL),
    (ingest.logged_in_share_hourly_job, ingest.LOGGED_IN_SHARE_HOURLY_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), duck(sf), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), duck(odd), sql)


def test_good_and_quarantined_rows_add_up(spark, data_root, tmp_out):
    odd = f"{data_root}/odd"
    good = ingest.ingest_page_views_job(spark, odd, tmp_out).count()
    bad = ingest.read_loaded_views(spark, tmp_out, quarantined=True)
    total = duck(odd).execute("select count(*) from page_views").fetchone()[0]
    assert good + bad.count() == total
    assert bad.filter("reason is null").count() == 0


def test_hour_keys_stay_text(spark, data_root, tmp_out):
    rows = ingest.ingest_page_views_job(spark, f"{data_root}/sf0.01", tmp_out)
    assert dict(rows.dtypes)["dt"] == "string"


def test_restatement_in_any_order_and_repeated_is_the_same(spark, sf, tmp_out):
    views = spark.read.parquet(f"{sf}/page_views.parquet")
    first, second = views.filter("dt < '2025120100'"), views.filter("dt >= '2025120100'")
    ingest.merge_late_views(second, f"{tmp_out}/a")
    ingest.merge_late_views(first, f"{tmp_out}/a")
    ingest.merge_late_views(second, f"{tmp_out}/a")
    once = ingest.merge_late_views(views, f"{tmp_out}/b")
    assert rows_of_spark(spark.read.schema(once.schema).parquet(f"{tmp_out}/a")) == rows_of_spark(once)


def test_restatement_reads_touched_hours_only_and_keeps_rows_without_hour(spark, tmp_out):
    # made-up views; the last of each batch has neither a view time nor an arrival hour
    schema = "ssid string, suv string, svn int, url string, addtime string, dt string"
    hour = [("s", "v", 1, "u", "2025-12-01 10:00:00", "2025120110"), ("s", "v", 2, "u", "2025-12-01 11:00:00", "2025120111")]
    ingest.merge_late_views(spark.createDataFrame([*hour, ("s", "v", 3, "u", None, None)], schema), tmp_out)
    late = [("s", "v", 4, "u", "2025-12-01 10:30:00", "2025120112"), ("s", "v", 5, "u", None, None)]
    merged = ingest.merge_late_views(spark.createDataFrame(late, schema), tmp_out)
    assert sorted((r.svn, r.hour) for r in merged.collect()) == [
        (1, "2025120110"), (2, "2025120111"), (3, None), (4, "2025120110"), (5, None)
    ]


def test_short_lines_go_to_quarantine(spark, sf, tmp_out):
    parsed = ingest.parse_traffic_lines_job(spark, sf, tmp_out).count()
    total = duck(sf).execute("select count(*) from traffic_lines").fetchone()[0]
    assert parsed + spark.read.parquet(tmp_out).count() == total
