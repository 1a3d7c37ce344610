"""SQL access: the tables as temporary views and the code tables as SQL functions.

With ``register_tables`` and ``register_functions`` an analyst can write the same analyses
in ``spark.sql``; the functions are SQL-bodied, so they are inlined into the plan and stay
inside whole-stage code generation like any built-in expression.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from trailmetrics.functions import ACTION_CODES, CHANNELS
from trailmetrics.sources.tables import read_table

# The event and dimension tables of the portal's logs.
TABLES = (
    "page_views", "module_clicks", "link_clicks", "gift_actions", "traffic_lines", "gifts", "game_pages",
    "module_names", "towers", "tower_events", "ip_ranges", "game_events",
)


def register_tables(spark: SparkSession, root: str, names: Iterable[str] = TABLES) -> None:
    """Creates or replaces a temporary view per table under ``root``, named like the table."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _case(arg: str, mapping: Mapping) -> str:
    whens = " ".join(
        f"WHEN {_quote(k) if isinstance(k, str) else k} THEN {_quote(v) if isinstance(v, str) else v}"
        for k, v in mapping.items()
    )
    return f"CASE {arg} {whens} END"


def register_functions(spark: SparkSession) -> None:
    """``action_code(label)``: gift action label to 1-4; ``channel_name(code)``: channel label."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION action_code(label STRING) RETURNS INT RETURN "
        + _case("label", ACTION_CODES)
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION channel_name(code INT) RETURNS STRING RETURN "
        + f"coalesce({_case('code', CHANNELS)}, 'unknown')"
    )
