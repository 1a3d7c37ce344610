"""URL column expressions: cleaning to scheme, host and path, and host extraction.

Both are plain regular-expression column expressions, so they run inside whole-stage
codegen and never fail on malformed input: ANSI-mode ``parse_url`` throws on a space and
``try_parse_url`` rejects hosts that the logs do contain, so neither is used here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme of letters, optional user info, a host without blanks or delimiters, an optional
# numeric port, then a path that starts with '/' and an optional query or fragment.
URL_FORM = r"^([A-Za-z]+)://(?:[^/?#]*@)?([^\s/?#:@]+)(?::[0-9]*)?(/[^?#]*)?(?:[?#][\s\S]*)?$"


def clean_url(url: Column | str) -> Column:
    """Scheme (lower-cased), host and path of a URL; anything not of URL form is kept as is."""
    u = F.col(url) if isinstance(url, str) else url
    cleaned = F.concat(
        F.lower(F.regexp_extract(u, URL_FORM, 1)),
        F.lit("://"),
        F.regexp_extract(u, URL_FORM, 2),
        F.regexp_extract(u, URL_FORM, 3),
    )
    return F.when(u.rlike(URL_FORM), cleaned).otherwise(u)


def url_host(url: Column | str) -> Column:
    """Lower-cased host: text after '://' and any 'userinfo@', up to '/', ':', '?' or '#'.

    NULL when the URL has no '://', or when the host is empty or contains a blank.
    """
    u = F.col(url) if isinstance(url, str) else url
    authority = F.regexp_extract(u, r"://([^/?#]*)", 1)
    host = F.lower(F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r":.*$", ""))
    return F.when(u.contains("://") & (host != "") & ~host.contains(" "), host)
