"""Code tables and referrer classification as column expressions.

Enumerations are decoded with a literal map, so an unknown value gives the default instead
of an error; the maps are tiny and are folded into the generated code.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Channel codes of the page-view and module-click logs.
CHANNELS = {1: "direct", 2: "search", 3: "internal", 4: "external"}
# Client type codes.
CLIENTS = {1: "desktop", 2: "mobile"}
# New-visitor flag.
VISITOR_KINDS = {1: "new", 0: "returning"}
# Gift platform action labels and their codes: visit, claim, reserve, take part.
ACTION_CODES = {"用户访问": 1, "领号": 2, "预定": 3, "活动": 4}
# Referrer domains that mean "no referrer".
NO_REFERRER = ("_", "0", "")
# Domains owned by the portal; a referrer under one of them is internal traffic.
OWN_DOMAINS = ("example.com", "example.net")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(code: Column | str, mapping: Mapping, default: str | None = "unknown") -> Column:
    """Look ``code`` up in ``mapping``; values not in it, and NULL, give ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked_up = F.try_element_at(F.create_map(*pairs), _col(code))
    if default is None:
        return looked_up
    return F.coalesce(looked_up, F.lit(default))


def derive_channel(
    referdomain: Column | str,
    searchtype: Column | str,
    own_domains: Iterable[str] = OWN_DOMAINS,
) -> Column:
    """Channel of a view from its referrer, checked in order.

    No referrer (NULL, '_', '0' or empty) is direct; a positive search engine id is search;
    a referrer whose last two labels are an own domain is internal; anything else external.
    """
    d = _col(referdomain)
    s = _col(searchtype)
    last_two = F.substring_index(d, ".", -2)
    return (
        F.when(d.isNull() | d.isin(*NO_REFERRER), F.lit("direct"))
        .when(F.coalesce(s.cast("bigint") > 0, F.lit(False)), F.lit("search"))
        .when(last_two.isin(*list(own_domains)), F.lit("internal"))
        .otherwise(F.lit("external"))
    )


def contains_any(text: Column | str, needles: Iterable[str]) -> Column:
    """True when ``text`` contains any of ``needles`` (case-sensitive); NULL text is False."""
    t = _col(text)
    arr = F.array(*[F.lit(n) for n in needles])
    return F.coalesce(F.exists(arr, lambda n: F.instr(t, n) > 0), F.lit(False))
