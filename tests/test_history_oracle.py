"""Jobs that look back or ahead in a visitor's or account's history, against their SQL and small cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same, duck
from trailmetrics.plans import claims, playtime, retention

CASES = [
    (claims.last_touch_gift_claims_job, claims.LAST_TOUCH_GIFT_CLAIMS_SQL),
    (playtime.daily_play_time_job, playtime.DAILY_PLAY_TIME_SQL),
    (playtime.peak_concurrent_players_job, playtime.PEAK_CONCURRENT_PLAYERS_SQL),
    (retention.weekly_visitor_growth_job, retention.WEEKLY_VISITOR_GROWTH_SQL),
]


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, root, job, sql):
    folder = f"{data_root}/{root}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_touches_count_up_to_seven_days_and_ties_go_to_the_latest_view(spark):
    # made-up visits: v1 has two at the same time, v2 one exactly and one just over seven days before
    views = [
        ("v1", "2025-12-01 10:00:00", 1, "b.test", 0), ("v1", "2025-12-01 10:00:00", 2, "z.test", 0),
        ("v1", "2025-12-01 10:00:00", 2, "c.test", 1), ("v1", "2025-12-03 10:00:00", 3, None, 0),
        ("v2", "2025-12-01 10:00:00", 1, "b.test", 0), (None, "2025-12-01 10:00:00", 1, "b.test", 0),
    ]
    asked = [("v1", "2025-12-01 10:00:00"), ("v1", "2025-12-05 00:00:00"), ("v2", "2025-12-08 10:00:00"), ("v2", "2025-12-08 10:00:01"), (None, "2025-12-02 00:00:00")]
    actions = [("u", "g", "1", c, t, "领号") for c, t in [*asked, asked[2]]] + [("u", "g", "1", "v1", "2025-12-02 00:00:00", "预定")]
    found = claims.last_touch_gift_claims(
        spark.createDataFrame(actions, "user_id string, game_code string, gift_id string, cookie string, create_at string, log_type string"),
        spark.createDataFrame(views, "suv string, addtime string, svn int, referdomain string, searchtype int"),
    )
    got = sorted((str(r["cookie"]), str(r["time"]), r["channel"], r["referdomain"]) for r in found.collect())
    best = [("search", "c.test"), ("search", "c.test"), ("external", "b.test"), ("none", None), ("none", None), ("external", "b.test")]
    assert got == sorted((str(c), t, *b) for (c, t), b in zip([*asked, asked[2]], best))


def test_sessions_pass_midnight_and_open_logins_do_not_count_as_online(spark):
    # made-up events of one game: 2 login, 3 logout
    day = "2025年12月{}日,星期一,{}"
    rows = [("a", 2, 1, "23:00:00"), ("a", 3, 3, "01:00:00"), ("b", 2, 1, "23:30:00"), ("b", 2, 1, "23:40:00"), ("b", 3, 2, "00:10:00"), ("c", 2, 2, "00:10:00")]
    events = spark.createDataFrame([(u, "g", "z", str(k), day.format(d, t)) for u, k, d, t in rows], "user_id string, game_code string, zone string, event_type string, event_time string")
    played = {str(r["day"])[-1]: tuple(r)[3:] for r in playtime.daily_play_time(events).collect()}
    assert played == {"1": (2, 2, 1, 26 * 3600 + 1800), "2": (1, 0, 1, 0)}
    online = {str(r["day"])[-1]: tuple(r)[3:] for r in playtime.peak_concurrent_players(events).collect()}
    at = dt.datetime(2025, 12, 1)
    assert online == {
        "1": (2, at.replace(hour=23, minute=40), 3600 + 1200),
        "2": (2, at.replace(day=2), 24 * 3600 + 600),
        "3": (1, at.replace(day=3), 3600),
    }


def test_growth_of_a_week_without_visits(spark):
    views = [("a", "2025-12-01 10:00:00"), ("b", "2025-12-01 10:00:00"), ("a", "2025-12-15 10:00:00"), ("c", "2025-12-15 10:00:00"), (None, "2025-12-29 10:00:00"), ("a", "?")]
    got = [tuple(r)[1:] for r in retention.weekly_visitor_growth(spark.createDataFrame(views, "suv string, addtime string")).orderBy("week_start").collect()]
    assert got == [(2, 2, 0, 0, 0), (0, 0, 0, 0, 2), (2, 1, 0, 1, 0)]
