"""Cohort retention against SQL, and the estimates against exact answers within their bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.oracle import assert_same, duck
from trailmetrics.plans import approx, retention

CASES = [
    (retention.same_channel_retention_job, retention.SAME_CHANNEL_RETENTION_SQL),
    (retention.weekly_cohort_retention_job, retention.WEEKLY_COHORT_RETENTION_SQL),
    (retention.retention_matrix_job, retention.RETENTION_MATRIX_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), duck(sf), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), duck(odd), sql)


def test_same_channel_diagonal_is_cohort_size(spark, sf):
    con = duck(sf)
    sizes = dict(
        ((c, w), n)
        for c, w, n in con.execute(
            f"select channel, cohort_week, count(distinct suv) from (select suv, {retention.WEEK_SQL} as cohort_week, "
            f"{retention.CHANNEL_SQL} as channel from page_views where suv is not null and isnewer = 1) where channel is not null group by 1, 2"
        ).fetchall()
    )
    rows = retention.same_channel_retention_job(spark, sf).filter("active_week = cohort_week").collect()
    assert {(r.channel, r.cohort_week): r.users for r in rows} == sizes


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_approx_uv_within_five_percent(spark, data_root, root):
    sf = f"{data_root}/{root}"
    exact = {
        (d, dom): (uv, pv)
        for d, dom, uv, pv in duck(sf).execute(
            "select cast(try_strptime(addtime, '%Y-%m-%d %H:%M:%S') as date), domain, count(distinct suv), count(*) from page_views group by 1, 2"
        ).fetchall()
    }
    got = {(r.day, r.domain): (r.approx_uv, r.pv) for r in approx.approx_daily_uv_by_domain_job(spark, sf).collect()}
    assert set(got) == set(exact)
    for key, (uv, pv) in exact.items():
        assert got[key][1] == pv
        assert abs(got[key][0] - uv) <= 0.05 * uv


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_approx_top_terms_within_bounds(spark, data_root, root):
    sf = f"{data_root}/{root}"
    rows = duck(sf).execute(
        "select cast(try_strptime(addtime, '%Y-%m-%d %H:%M:%S') as date) as d, kw from page_views where kw is not null"
    ).fetchall()
    true = defaultdict(Counter)
    for d, kw in rows:
        week = d.toordinal() - (d.isoweekday() % 7)
        for tok in kw.split(" "):
            if tok:
                true[week][tok] += 1
    got = defaultdict(dict)
    for r in approx.approx_top_search_terms_job(spark, sf).collect():
        got[r.week_start.toordinal()][r.token] = r.approx_count
    assert set(got) == {w for w in true if true[w]}
    for week, counts in true.items():
        total = sum(counts.values())
        ordered = sorted(counts.values(), reverse=True)
        c20 = ordered[19] if len(ordered) >= 20 else 0
        assert len(got[week]) == min(20, len(counts))
        for tok, est in got[week].items():
            assert counts[tok] >= c20 - 0.01 * total
            assert abs(est - counts[tok]) <= 0.01 * total


def test_top_terms_summary_is_exact_when_small(spark):
    # made-up search lines: fewer distinct words than counters, so counts are exact
    rows = [("2025-11-03 10:00:00", "a b  a"), ("2025-11-04 10:00:00", "B a"), ("2025-11-10 10:00:00", None)]
    views = spark.createDataFrame(rows, "addtime string, kw string")
    got = {(str(r.week_start), r.token): r.approx_count for r in approx.approx_top_search_terms(views).collect()}
    assert got == {("2025-11-02", "a"): 3, ("2025-11-02", "b"): 1, ("2025-11-02", "B"): 1}


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_session_quantiles_rank_within_one_percent(spark, data_root, root):
    sf = f"{data_root}/{root}"
    sessions = duck(sf).execute(
        """select cast(min(t) as date), count(*), epoch(max(t)) - epoch(min(t)) from
           (select ssid, try_strptime(addtime, '%Y-%m-%d %H:%M:%S') as t from page_views where ssid is not null) group by ssid"""
    ).fetchall()
    per_day = defaultdict(lambda: ([], []))
    for d, v, dur in sessions:
        per_day[d][0].append(v)
        per_day[d][1].append(int(dur))
    got = {r.day: r for r in approx.approx_session_length_quantiles_job(spark, sf).collect()}
    assert set(got) == set(per_day)

    def ok(values, value, q):
        values = sorted(values)
        n = len(values)
        lo = sum(1 for x in values if x < value)
        hi = sum(1 for x in values if x <= value)
        target = q * n
        return value in values and lo - 0.01 * n <= target <= hi + 0.01 * n

    for d, (views, durations) in per_day.items():
        r = got[d]
        for q, value in zip((0.25, 0.5, 0.75, 0.95), (r.views_p25, r.views_p50, r.views_p75, r.views_p95)):
            assert ok(views, value, q)
        assert ok(durations, r.duration_p50, 0.5) and ok(durations, r.duration_p95, 0.95)
