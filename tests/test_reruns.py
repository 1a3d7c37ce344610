"""Jobs on later data, and rerun on fewer rows."""

from pyspark.sql import functions as F

from trailmetrics.plans import  ingest, paths, retention, traffic
from trailmetrics.sources.sinks import write_csv
from trailmetrics.sources.tables import page_views, read_csv


def test_same_channel_retention_reaches_the_last_week(spark):
    rows = [("v", "2026-03-01 10:00:00", 1, 1), ("v", "2026-03-09 10:00:00", 1, 0)]
    views = spark.createDataFrame(rows, "suv string, addtime string, refertype int, isnewer int")
    got = {str(r["active_week"]): r["users"] for r in retention.same_channel_retention(views).collect()}
    assert got == {"2026-03-01": 1, "2026-03-08": 1}
    assert retention.same_channel_retention(views, retention.span_weeks()[-1]).count() == 0


def test_export_of_fewer_hosts_replaces_the_old_one(spark, sf, tmp_out):
    views = page_views(spark, sf)
    traffic.export_top_urls(views, tmp_out)
    host = traffic.top_urls_per_host(views, 1).first()["host"]
    again = traffic.export_top_urls(views.where(F.lower("url").contains(host)), tmp_out)
    expected = traffic.top_urls_per_host(views.where(F.lower("url").contains(host)), 2)
    assert again.count() == expected.count()


def test_quarantine_of_other_hours_stays(spark, sf, tmp_out):
    views = page_views(spark, sf).limit(4).withColumn("suv", F.lit(None).cast("string"))
    for hour in ("2025120100", "2025120101", "2025120101"):
        assert ingest.ingest_page_views(views.withColumn("dt", F.lit(hour)), tmp_out).count() == 0
    assert ingest.read_loaded_views(spark, tmp_out, quarantined=True).count() == 8


def test_path_report_has_a_column_for_each_month_and_one_file(spark, tmp_out):
    # made-up names with signs that CSV readers often change
    names = spark.createDataFrame([("a", ' "x", \\'), ("b", "line\nbreak")], "code string, name string")
    rows = [("u", "20260301", 1, "direct", ["a", "b"]), ("v", "20260401", 1, "direct", ["a", "b"]), ("w", "20260401", 0, None, [])]
    clicks = spark.createDataFrame(rows, "uv string, ddate string, isnew int, channel string, path array<string>")
    report = paths.monthly_path_report(clicks, names)
    assert report.columns[3:] == ["m_202603", "m_202604", "total", "rank"]
    for expected in (report, report.filter("rank = 1")):
        back = paths.export_path_report(expected, tmp_out)
        assert sorted(map(str, back.collect())) == sorted(map(str, expected.collect()))
        assert back.inputFiles() and len(back.inputFiles()) == 1


def test_csv_keeps_texts_as_they_are(spark, tmp_out):
    # made-up texts that CSV readers often change
    texts = [" outer ", 'a "quoted" word', "back\\slash\\", "two\nlines", "cr\r\n", "a,b", None, "", '""', " "]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    write_csv(rows, tmp_out)
    stored = read_csv(spark, tmp_out, rows.schema)
    assert [r["text"] for r in stored.orderBy("n").collect()] == texts
