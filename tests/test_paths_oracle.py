"""Click-path jobs against their SQL statements over the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from trailmetrics.plans import paths

CASES = [
    (paths.pages_after_entry_job, paths.PAGES_AFTER_ENTRY_SQL),
    (paths.path_page_stats_job, paths.PATH_PAGE_STATS_SQL),
    (paths.step_page_counts_job, paths.STEP_PAGE_COUNTS_SQL),
    (paths.first_pages_after_entry_job, paths.FIRST_PAGES_AFTER_ENTRY_SQL),
    (paths.first_modules_after_entry_job, paths.FIRST_MODULES_AFTER_ENTRY_SQL),
    (paths.modules_after_entry_job, paths.MODULES_AFTER_ENTRY_SQL),
    (paths.module_click_trails_job, paths.MODULE_CLICK_TRAILS_SQL),
    (paths.module_trail_report_job, paths.MODULE_TRAIL_REPORT_SQL),
    (paths.trails_after_target_job, paths.TRAILS_AFTER_TARGET_SQL),
    (paths.next_pages_by_landing_job, paths.NEXT_PAGES_BY_LANDING_SQL),
    (paths.session_depth_job, paths.SESSION_DEPTH_SQL),
    (paths.excluded_modules_job, paths.EXCLUDED_MODULES_SQL),
    (paths.home_module_paths_job, paths.HOME_MODULE_PATHS_SQL),
    (paths.ad_clicker_paths_job, paths.AD_CLICKER_PATHS_SQL),
    (paths.daily_path_groups_job, paths.DAILY_PATH_GROUPS_SQL),
    (paths.monthly_path_report_job, paths.MONTHLY_PATH_REPORT_SQL),
    (paths.path_report_export_job, paths.PATH_REPORT_EXPORT_SQL),
    (paths.label_module_paths_job, paths.LABEL_MODULE_PATHS_SQL),
    (paths.entry_step_funnel_job, paths.ENTRY_STEP_FUNNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), duck(sf), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), duck(odd), sql)


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_path_daily_average_with_a_low_threshold(spark, data_root, root):
    folder = f"{data_root}/{root}"
    job = paths.path_daily_average(paths.home_module_paths_job(spark, folder), min_avg=0.05)
    assert job.count() > 0
    assert_same(job, duck(folder), paths.path_daily_average_sql(0.05))
