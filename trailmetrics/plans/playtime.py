"""Play sessions from login and logout events, and how many players are online at once.

The event after a login is looked for within its day first; only the first event of each
day is carried back to earlier days, so a very busy account is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmetrics.functions import parse_chinese, seconds_between
from trailmetrics.plans.games import LOGIN, LOGOUT, TS_SQL
from trailmetrics.sources.tables import read_table

ACCOUNT = ("user_id", "game_code", "zone")


def logins_with_logout(events: DataFrame) -> DataFrame:
    """Every login with the logout that directly follows it, NULL if none does.

    Exact repeats count once, rows without a valid time are ignored, and at equal times a
    logout comes before a login.
    """
    rows = events.filter(F.col("event_type").isin(LOGIN, LOGOUT)).select(
        *ACCOUNT, parse_chinese("event_time").alias("time"), (F.col("event_type") == LOGIN).alias("enters")
    )
    rows = rows.filter(F.col("time").isNotNull()).distinct().withColumn("day", F.to_date("time"))
    event = F.struct("time", "enters")
    following = F.lead(event).over(Window.partitionBy(*ACCOUNT, "day").orderBy("time", "enters"))
    days = rows.groupBy(*ACCOUNT, "day").agg(F.min(event).alias("first"))
    later = days.select(*ACCOUNT, "day", F.lead("first").over(Window.partitionBy(*ACCOUNT).orderBy("day")).alias("later"))
    keys = [F.col(f"r.{c}").eqNullSafe(F.col(f"l.{c}")) for c in (*ACCOUNT, "day")]
    found = rows.withColumn("next", following).filter("enters").alias("r").join(later.alias("l"), keys, "left")
    after = F.coalesce("next", "later")
    return found.select(*[f"r.{c}" for c in (*ACCOUNT, "day")], F.col("r.time").alias("login"), F.when(~after["enters"], after["time"]).alias("logout"))


def daily_play_time(events: DataFrame) -> DataFrame:
    """Players, closed and open sessions and seconds played per game, zone and day of the login."""
    return logins_with_logout(events).groupBy("game_code", "zone", "day").agg(
        F.count_distinct("user_id").alias("players"),
        F.count("logout").alias("sessions"),
        F.count(F.when(F.col("logout").isNull(), 1)).alias("open_logins"),
        F.coalesce(F.sum(seconds_between("logout", "login")), F.lit(0)).alias("play_seconds"),
    )


def daily_play_time_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_play_time(read_table(spark, root, "game_events"))


SESSIONS_SQL = f"""
select user_id, game_code, zone, ts as login, case when next_type = '3' then next_ts end as logout
from (select *, lead(event_type) over w as next_type, lead(ts) over w as next_ts
      from (select distinct user_id, game_code, zone, event_type, {TS_SQL} as ts from game_events where event_type in ('2', '3'))
      where ts is not null window w as (partition by user_id, game_code, zone order by ts, event_type desc))
where event_type = '2'
"""

DAILY_PLAY_TIME_SQL = f"""
select game_code, zone, cast(login as date) as day, count(distinct user_id)::bigint as players, count(logout)::bigint as sessions,
       (count(*) - count(logout))::bigint as open_logins, coalesce(sum(date_diff('second', login, logout)), 0)::bigint as play_seconds
from ({SESSIONS_SQL}) group by all
"""


def peak_concurrent_players(events: DataFrame) -> DataFrame:
    """Most players online at the same moment per game, zone and day, when first, and all online time.

    A session counts from its login up to, but not including, its logout, on every day it
    reaches; open logins do not count. Changes are summed per second before they are run
    through, so a day's work is bounded by its seconds.
    """
    sessions = logins_with_logout(events).filter(F.col("logout") > F.col("login"))
    last_day = F.to_date(F.col("logout") - F.expr("interval 1 second"))
    parts = sessions.withColumn("day", F.explode(F.sequence(F.to_date("login"), last_day)))
    midnight = F.col("day").cast("timestamp_ntz")
    parts = parts.select(
        "game_code", "zone", "day",
        F.greatest("login", midnight).alias("start"), F.least("logout", midnight + F.expr("interval 1 day")).alias("end"),
    )
    place = ["game_code", "zone", "day"]
    seconds = seconds_between("end", "start")
    changes = parts.select(*place, F.col("start").alias("at"), F.lit(1).alias("change"), seconds.alias("online")).unionByName(
        parts.select(*place, F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("online"))
    )
    changes = changes.groupBy(*place, "at").agg(F.sum("change").alias("change"), F.sum("online").alias("online"))
    running = F.sum("change").over(Window.partitionBy(*place).orderBy("at"))
    return changes.withColumn("players", running).groupBy(*place).agg(
        F.max("players").alias("peak"),
        F.min_by("at", F.struct(-F.col("players"), "at")).alias("peak_time"),
        F.sum("online").alias("online_seconds"),
    )


def peak_concurrent_players_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_concurrent_players(read_table(spark, root, "game_events"))


PEAK_CONCURRENT_PLAYERS_SQL = f"""
with s as (select * from ({SESSIONS_SQL}) where logout > login),
d as (select game_code, zone, cast(unnest(generate_series(date_trunc('day', login), logout - interval 1 second, interval 1 day)) as timestamp) as d, login, logout from s),
p as (select game_code, zone, cast(d as date) as day, greatest(login, d) as a, least(logout, d + interval 1 day) as b from d),
n as (select q.game_code, q.zone, q.day, q.a as moment, count(*)::bigint as players
      from (select distinct game_code, zone, day, a from p) q join p on p.game_code is not distinct from q.game_code
      and p.zone is not distinct from q.zone and p.day = q.day and p.a <= q.a and q.a < p.b group by all),
t as (select game_code, zone, day, sum(date_diff('second', a, b))::bigint as online_seconds from p group by all)
select t.game_code, t.zone, t.day, max(players) as peak, arg_min(moment, struct_pack(n := -players, m := moment)) as peak_time, any_value(online_seconds) as online_seconds
from n join t on t.game_code is not distinct from n.game_code and t.zone is not distinct from n.zone and t.day = n.day group by all
"""
