"""Column expressions shared by the analyses: URLs, codes, times, IPv4 numbers, tokens."""

from trailmetrics.functions.codes import (
    ACTION_CODES,
    CHANNELS,
    CLIENTS,
    NO_REFERRER,
    OWN_DOMAINS,
    VISITOR_KINDS,
    contains_any,
    decode,
    derive_channel,
)
from trailmetrics.functions.times import (
    chinese_day,
    parse_chinese,
    parse_compact,
    parse_log_time,
    parse_wallclock,
    seconds_between,
    week_start,
    yyyymmdd,
)
from trailmetrics.functions.urls import clean_url, url_host

__all__ = [
    "ACTION_CODES",
    "CHANNELS",
    "CLIENTS",
    "NO_REFERRER",
    "OWN_DOMAINS",
    "VISITOR_KINDS",
    "chinese_day",
    "clean_url",
    "contains_any",
    "decode",
    "derive_channel",
    "parse_chinese",
    "parse_compact",
    "parse_log_time",
    "parse_wallclock",
    "seconds_between",
    "url_host",
    "week_start",
    "yyyymmdd",
]
