"""Module reach, overlap, daily click and link alignment jobs against their SQL statements."""

from __future__ import annotations

import glob
import os

import pytest

from tests.oracle import assert_same, duck
from trailmetrics.plans import modules

CASES = [
    (modules.module_reach_job, modules.MODULE_REACH_SQL),
    (modules.segment_reach_job, modules.SEGMENT_REACH_SQL),
    (modules.segment_overlap_job, modules.SEGMENT_OVERLAP_SQL),
    (modules.module_daily_clicks_job, modules.MODULE_DAILY_CLICKS_SQL),
    (modules.module_link_alignment_job, modules.MODULE_LINK_ALIGNMENT_SQL),
    (modules.export_sorted_link_clicks_job, modules.EXPORT_SORTED_LINK_CLICKS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), duck(sf), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), duck(odd), sql)


def test_exported_members_are_the_distinct_visitors(spark, sf, tmp_out):
    out = f"{tmp_out}/members"
    reach = {r.ads_code: r.uv for r in modules.module_reach_job(spark, sf, out).collect()}
    written = spark.read.parquet(out)
    assert written.count() == written.distinct().count() == sum(reach.values())


def test_sorted_export_keeps_order_across_files(spark, sf, tmp_out):
    out = f"{tmp_out}/sorted"
    modules.export_sorted_link_clicks_job(spark, sf, out)
    positions = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            positions += [int(line.split("\t", 1)[0]) for line in fh]
    assert positions == list(range(1, len(positions) + 1))


def test_overlap_is_bounded_by_reach(spark, sf):
    clicks = spark.read.parquet(f"{sf}/module_clicks.parquet")
    names = spark.read.parquet(f"{sf}/module_names.parquet")
    reach = {r.segment: r.uv for r in modules.segment_reach(clicks, names).collect()}
    for r in modules.segment_overlap(clicks, names).collect():
        assert r.segment_a < r.segment_b
        assert r.shared_uv <= min(reach[r.segment_a], reach[r.segment_b])
