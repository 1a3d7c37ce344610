"""Page-view reports against their SQL statements over the sf0.01 tables and the odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from tests.oracle import assert_same, duck
from trailmetrics.plans import traffic

CASES = [
    (traffic.classify_traffic_job, traffic.CLASSIFY_TRAFFIC_SQL),
    (traffic.decode_view_codes_job, traffic.DECODE_VIEW_CODES_SQL),
    (traffic.view_periods_job, traffic.VIEW_PERIODS_SQL),
    (traffic.clean_urls_job, traffic.CLEAN_URLS_SQL),
    (traffic.url_hosts_job, traffic.URL_HOSTS_SQL),
    (traffic.dedupe_page_views_job, traffic.DEDUPE_PAGE_VIEWS_SQL),
    (traffic.channel_daily_traffic_job, traffic.CHANNEL_DAILY_TRAFFIC_SQL),
    (traffic.section_hourly_traffic_job, traffic.SECTION_HOURLY_TRAFFIC_SQL),
    (traffic.new_vs_returning_daily_job, traffic.NEW_VS_RETURNING_DAILY_SQL),
    (traffic.crawler_visitors_job, traffic.CRAWLER_VISITORS_SQL),
    (traffic.referrer_domain_report_job, traffic.REFERRER_DOMAIN_REPORT_SQL),
    (traffic.top_search_terms_daily_job, traffic.TOP_SEARCH_TERMS_DAILY_SQL),
    (traffic.session_summary_job, traffic.SESSION_SUMMARY_SQL),
    (traffic.session_landing_exit_job, traffic.SESSION_LANDING_EXIT_SQL),
    (traffic.visitor_first_seen_job, traffic.VISITOR_FIRST_SEEN_SQL),
    (traffic.top_urls_per_host_job, traffic.TOP_URLS_PER_HOST_SQL),
    (traffic.export_top_urls_job, traffic.EXPORT_TOP_URLS_SQL),
    (traffic.channel_agreement_daily_job, traffic.CHANNEL_AGREEMENT_DAILY_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), duck(sf), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), duck(odd), sql)


def test_dedupe_is_idempotent(spark, sf):
    once = traffic.dedupe_page_views_job(spark, sf)
    assert once.count() == traffic.dedupe_page_views(once).count()


def test_export_top_urls_writes_one_folder_per_host(spark, sf, tmp_out):
    import os

    rows = traffic.export_top_urls_job(spark, sf, f"{tmp_out}/top")
    hosts = {r.host for r in rows.select("host").distinct().collect()}
    folders = {d.split("=", 1)[1] for d in os.listdir(f"{tmp_out}/top") if d.startswith("host=")}
    assert hosts == folders and hosts


def _power_iteration(edges, nodes, d=0.85, tol=1e-12):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for a, b, c in edges:
        m[idx[b], idx[a]] += c
        out[idx[a]] += c
    for j in range(n):
        if out[j]:
            m[:, j] /= out[j]
    r = np.full(n, 1.0 / n)
    while True:
        dangling = r[out == 0].sum()
        new = (1 - d) / n + d * (m @ r + dangling / n)
        if np.abs(new - r).sum() < tol:
            return {k: new[i] for k, i in idx.items()}
        r = new


def test_page_transition_rank_matches_power_iteration(spark):
    # made-up moves between pages, with a repeated edge, a self move, a sink page and a
    # referrer that only appears as a source
    rows = [
        ("a", "b"), ("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("c", "c"),
        ("x", "a"), ("_", "d"), (None, "e"), ("", "b"), ("d", "e"),
    ]
    views = spark.createDataFrame(rows, "referurl string, url string")
    got = {r.url: r.rank for r in traffic.page_transition_rank(views, tol=1e-12).collect()}
    edges = {}
    for ref, url in rows:
        if ref not in (None, "_", "0", "") and ref != url:
            edges[(ref, url)] = edges.get((ref, url), 0) + 1
    nodes = sorted({u for _, u in rows} | {a for a, _ in edges})
    want = _power_iteration([(a, b, c) for (a, b), c in edges.items()], nodes)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9
