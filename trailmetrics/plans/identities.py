"""People behind cookies and accounts, so that reports can count people instead of browsers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmetrics.operators import connected_components
from trailmetrics.session import shared_dir
from trailmetrics.sources.tables import page_views, read_table


def visitor_identities(views: DataFrame, actions: DataFrame) -> DataFrame:
    """One row per cookie and per account with its person and how many of each the person has.

    A view or gift action that holds a cookie and an account links the two; all that hangs
    together through links is one person, named after its smallest account ('a:...') or, without
    any, its smallest cookie ('c:...'). NULL and empty text name nothing.
    """
    def named(prefix: str, column: str):
        return F.when(F.col(column) != "", F.concat(F.lit(prefix), F.col(column)))

    shared_dir(views.sparkSession)
    seen = (
        views.select(named("c:", "suv").alias("cookie"), named("a:", "uid").alias("account"))
        .unionByName(actions.select(named("c:", "cookie").alias("cookie"), named("a:", "user_id").alias("account")))
        .distinct()
        .checkpoint()
    )
    nodes = seen.select(F.explode(F.array("cookie", "account")).alias("node")).filter(F.col("node").isNotNull()).distinct()
    # accounts sort before cookies, so the smallest node is the person's name
    members = connected_components(nodes, seen).withColumnRenamed("component", "person").checkpoint()
    is_cookie = F.col("node").startswith("c:")
    sizes = members.groupBy("person").agg(F.count_if(is_cookie).alias("cookies"), F.count_if(~is_cookie).alias("accounts"))
    return members.join(sizes, "person").select(
        F.when(is_cookie, "cookie").otherwise("account").alias("kind"),
        F.substring("node", 3, 2**31 - 1).alias("id"),
        "person", "cookies", "accounts",
    )


def visitor_identities_job(spark: SparkSession, root: str) -> DataFrame:
    return visitor_identities(page_views(spark, root), read_table(spark, root, "gift_actions"))
