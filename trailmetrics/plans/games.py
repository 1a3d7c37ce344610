"""Game server KPIs: new and active users, day-n retention and level-up rankings.

The event log writes times as a Chinese date with weekday and clock. Days come from the
date part alone, so rows without a clock still count. Retention joins registrations with
logins on (user, day) after both sides are reduced to one row per key, so a very busy
account never makes a hot join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmetrics.functions import chinese_day, parse_chinese
from trailmetrics.operators import rank_all
from trailmetrics.session import run_dir, shared_dir
from trailmetrics.sources.sinks import write_parquet
from trailmetrics.sources.tables import read_table

# Event type codes of the game log.
REGISTER, LOGIN, LOGOUT, LEVEL_UP = "1", "2", "3", "4"
KNOWN_TYPES = (REGISTER, LOGIN, LOGOUT, LEVEL_UP)

CN_TIME = r"^(\d{4})年(\d{1,2})月(\d{1,2})日,[^,]*,(\d{1,2}):(\d{2}):(\d{2})$"
CN_DAY = r"^(\d{4})年(\d{1,2})月(\d{1,2})日(,|$)"
TS_SQL = f"""try(make_timestamp(try_cast(regexp_extract(event_time, '{CN_TIME}', 1) as bigint),
    try_cast(regexp_extract(event_time, '{CN_TIME}', 2) as bigint), try_cast(regexp_extract(event_time, '{CN_TIME}', 3) as bigint),
    try_cast(regexp_extract(event_time, '{CN_TIME}', 4) as bigint), try_cast(regexp_extract(event_time, '{CN_TIME}', 5) as bigint),
    try_cast(regexp_extract(event_time, '{CN_TIME}', 6) as double)))"""
DAY_SQL = f"""try(make_date(try_cast(regexp_extract(event_time, '{CN_DAY}', 1) as bigint),
    try_cast(regexp_extract(event_time, '{CN_DAY}', 2) as bigint), try_cast(regexp_extract(event_time, '{CN_DAY}', 3) as bigint)))"""


def _typed(events: DataFrame) -> DataFrame:
    return events.withColumn("day", chinese_day("event_time"))


# ---------------------------------------------------------------- parsing


def parse_game_event_times(events: DataFrame) -> DataFrame:
    """Each row with its typed event code, parsed wall-clock time and a validity flag."""
    ts = parse_chinese("event_time")
    return events.select(
        "user_id",
        "zone",
        "game_code",
        F.when(F.col("event_type").isin(*KNOWN_TYPES), F.col("event_type").cast("int")).alias("type"),
        ts.alias("ts"),
        ts.isNotNull().alias("valid"),
    )


def quarantine_game_events(events: DataFrame, path: str) -> DataFrame:
    """Parses the times, writes the rows with unparseable time to ``path``, returns all rows.

    The parsed table is written once and read back, so the valid and quarantined parts come
    from one pass over the input.
    """
    parsed = parse_game_event_times(events)
    part = F.when(F.col("valid"), "valid").otherwise("quarantine")
    write_parquet(parsed.withColumn("_part", part), path, by=["_part"], rebalance=True)
    spark = events.sparkSession
    return spark.read.parquet(path).drop("_part").select(*parsed.columns)


def parse_game_event_times_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return quarantine_game_events(read_table(spark, root, "game_events"), out or run_dir(spark, "game_event_times"))


PARSE_GAME_EVENT_TIMES_SQL = f"""
select user_id, zone, game_code,
       case when event_type in ('1', '2', '3', '4') then cast(event_type as integer) end as type,
       {TS_SQL} as ts, {TS_SQL} is not null as valid
from game_events
"""


def rank_players_by_level(events: DataFrame) -> DataFrame:
    """Accounts with level-ups ranked by level-ups, then first event time, then user id."""
    shared_dir(events.sparkSession)
    per = (
        events.groupBy("user_id")
        .agg(
            F.count(F.when(F.col("event_type") == LEVEL_UP, 1)).alias("levelups"),
            F.min(parse_chinese("event_time")).alias("first_seen"),
        )
        .filter(F.col("levelups") > 0)
    )
    order = [F.desc("levelups"), F.asc_nulls_last("first_seen"), F.asc("user_id")]
    return rank_all(per, order, "rank").select("user_id", "levelups", "first_seen", "rank")


def rank_players_by_level_job(spark: SparkSession, root: str) -> DataFrame:
    return rank_players_by_level(read_table(spark, root, "game_events"))


RANK_PLAYERS_BY_LEVEL_SQL = f"""
with p as (select user_id, count(*) filter (where event_type = '4')::bigint as levelups, min({TS_SQL}) as first_seen
           from game_events group by 1)
select user_id, levelups, first_seen,
       row_number() over (order by levelups desc, first_seen asc nulls last, user_id) as rank
from p where levelups > 0
"""


# ---------------------------------------------------------------- daily KPIs


def daily_new_users(events: DataFrame) -> DataFrame:
    """Register rows per day, for every day with any row."""
    return (
        _typed(events)
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.when(F.col("event_type") == REGISTER, 1)).alias("dnu"))
    )


def daily_new_users_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_new_users(read_table(spark, root, "game_events"))


DAILY_NEW_USERS_SQL = f"""
with e as (select {DAY_SQL} as day, event_type from game_events)
select day, count(*) filter (where event_type = '1')::bigint as dnu from e where day is not null group by 1
"""


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct users with a register or login row per day, for every day with any row."""
    active = F.col("event_type").isin(REGISTER, LOGIN)
    return (
        _typed(events)
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count_distinct(F.when(active, F.col("user_id"))).alias("dau"))
    )


def daily_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_users(read_table(spark, root, "game_events"))


DAILY_ACTIVE_USERS_SQL = f"""
with e as (select {DAY_SQL} as day, event_type, user_id from game_events)
select day, count(distinct user_id) filter (where event_type in ('1', '2'))::bigint as dau from e where day is not null group by 1
"""


def _retention(typed: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Per keys and later day: register rows of day - n and those whose user logs in on day."""
    regs = (
        typed.filter((F.col("event_type") == REGISTER) & F.col("day").isNotNull())
        .groupBy(*keys, "day", "user_id")
        .agg(F.count(F.lit(1)).alias("_regs"))
        .withColumn("day", F.date_add("day", n))
    )
    logins = (
        typed.filter((F.col("event_type") == LOGIN) & F.col("day").isNotNull())
        .select(*keys, "day", "user_id")
        .distinct()
        .withColumn("_in", F.lit(1))
    )
    joined = regs.join(logins, [*keys, "day", "user_id"], "left")
    return joined.groupBy(*keys, "day").agg(
        F.sum("_regs").cast("bigint").alias("registered"),
        F.sum(F.when(F.col("_in").isNotNull(), F.col("_regs")).otherwise(0)).cast("bigint").alias("retained"),
    )


def day_n_retention(events: DataFrame, n: int = 1) -> DataFrame:
    """Per day d: register rows of d - n, those whose user logs in on d, and their ratio."""
    r = _retention(_typed(events), [], n)
    rate = F.when(F.col("registered") > 0, F.col("retained") / F.col("registered"))
    return r.select("day", "registered", "retained", rate.cast("double").alias("rate"))


def day_n_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return day_n_retention(read_table(spark, root, "game_events"))


DAY_N_RETENTION_SQL = f"""
with e as (select {DAY_SQL} as day, event_type, user_id from game_events),
r as (select day, user_id from e where event_type = '1' and day is not null),
l as (select distinct day, user_id from e where event_type = '2' and day is not null),
j as (select cast(r.day + 1 as date) as day, l.user_id is not null as kept
      from r left join l on l.user_id = r.user_id and l.day = r.day + 1)
select day, count(*)::bigint as registered, count(*) filter (where kept)::bigint as retained,
       count(*) filter (where kept) / count(*) as rate
from j group by 1
"""


def game_kpi_table(events: DataFrame) -> DataFrame:
    """Per game, zone and day with any row: dnu, dau, and day-1 and day-7 retention rates."""
    typed = _typed(events).filter(F.col("day").isNotNull())
    keys = ["game_code", "zone"]
    base = typed.groupBy(*keys, "day").agg(
        F.count(F.when(F.col("event_type") == REGISTER, 1)).alias("dnu"),
        F.count_distinct(F.when(F.col("event_type").isin(REGISTER, LOGIN), F.col("user_id"))).alias("dau"),
    )
    out = base
    for n, name in ((1, "d1"), (7, "d7")):
        r = _retention(typed, keys, n).select(
            *keys, "day", (F.col("retained") / F.col("registered")).cast("double").alias(name)
        )
        out = out.join(r, [*keys, "day"], "left")
    return out.select(*keys, "day", "dnu", "dau", "d1", "d7")


def game_kpi_table_job(spark: SparkSession, root: str) -> DataFrame:
    return game_kpi_table(read_table(spark, root, "game_events"))


GAME_KPI_TABLE_SQL = f"""
with e as (select game_code, zone, {DAY_SQL} as day, event_type, user_id from game_events),
b as (select game_code, zone, day, count(*) filter (where event_type = '1')::bigint as dnu,
             count(distinct user_id) filter (where event_type in ('1', '2'))::bigint as dau
      from e where day is not null group by 1, 2, 3),
r as (select game_code, zone, day, user_id from e where event_type = '1' and day is not null),
l as (select distinct game_code, zone, day, user_id from e where event_type = '2' and day is not null),
k as (select n, r.game_code, r.zone, cast(r.day + n as date) as day, l.user_id is not null as kept
      from r cross join (values (1), (7)) t(n)
      left join l on l.game_code = r.game_code and l.zone = r.zone and l.user_id = r.user_id and l.day = r.day + n),
rate as (select game_code, zone, day, count(*) filter (where kept and n = 1) / nullif(count(*) filter (where n = 1), 0) as d1,
                count(*) filter (where kept and n = 7) / nullif(count(*) filter (where n = 7), 0) as d7
         from k group by 1, 2, 3)
select b.game_code, b.zone, b.day, b.dnu, b.dau, rate.d1, rate.d7
from b left join rate on b.game_code = rate.game_code and b.zone = rate.zone and b.day = rate.day
"""
