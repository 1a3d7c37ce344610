"""Which search or external visit led to each gift claim."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmetrics.functions import derive_channel, parse_wallclock
from trailmetrics.operators import latest_before
from trailmetrics.plans.traffic import CHANNEL_SQL
from trailmetrics.sources.tables import page_views, read_table

# The action label of a gift claim, and the channels that bring visitors in.
CLAIM = "领号"
TOUCH_CHANNELS = ("search", "external")


def last_touch_gift_claims(actions: DataFrame, views: DataFrame, days: int = 7) -> DataFrame:
    """Every gift claim with the search or external view that last brought its visitor in.

    The view lies at most ``days`` before the claim. Of views at one time the one with the
    largest view number counts, then the smallest referrer domain. Claims without such a
    view have channel 'none'.
    """
    claims = actions.filter(F.col("log_type") == CLAIM).select(
        "user_id", "game_code", "gift_id", "cookie", parse_wallclock("create_at").alias("time")
    )
    touches = views.select(
        F.col("suv").alias("cookie"), parse_wallclock("addtime").alias("time"), "svn", "referdomain",
        derive_channel("referdomain", "searchtype").alias("channel"),
    ).filter(F.col("channel").isin(*TOUCH_CHANNELS))
    ties = [F.desc("svn"), F.asc("referdomain"), F.asc("channel")]
    return latest_before(claims, touches, "cookie", days * 86400, ties, "touch").select(
        *claims.columns,
        F.coalesce("touch.channel", F.lit("none")).alias("channel"),
        "touch.referdomain",
        F.col("touch.time").alias("touch_time"),
    )


def last_touch_gift_claims_job(spark: SparkSession, root: str) -> DataFrame:
    return last_touch_gift_claims(read_table(spark, root, "gift_actions"), page_views(spark, root))


LAST_TOUCH_GIFT_CLAIMS_SQL = f"""
with c as (select row_number() over () as id, user_id, game_code, gift_id, cookie,
                  try_strptime(replace(substr(create_at, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') as time
           from gift_actions where log_type = '{CLAIM}'),
t as (select suv, try_strptime(addtime, '%Y-%m-%d %H:%M:%S') as time, svn, referdomain, {CHANNEL_SQL} as channel from page_views),
p as (select c.id, t.*, row_number() over (partition by c.id order by t.time desc, svn desc, referdomain, channel) as place
      from c join t on c.cookie = t.suv and t.time between c.time - interval 7 day and c.time
      where channel in ('search', 'external'))
select c.user_id, c.game_code, c.gift_id, c.cookie, c.time, coalesce(p.channel, 'none') as channel, p.referdomain, p.time as touch_time
from c left join p on c.id = p.id and place = 1
"""
