"""Wall-clock time parsing and calendar keys.

The logs write local wall-clock time as text in several layouts. Parsing goes through
``try_make_timestamp_ntz`` on the parts, so the result never depends on the session time
zone and invalid text gives NULL rather than an error under ANSI mode.

Fixed-width layouts take their parts by position, and a value is accepted only when the
parsed time formatted back in the same layout gives the text itself: that checks digits,
separators and field ranges in one comparison, at a fraction of the cost of a regular
expression per part. Variable-width layouts (the Chinese date) use a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss', also with 'T' and a trailing UTC offset that is discarded.
ISO_LIKE = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})([+-]\d{2}:?\d{2})?$"
# Web log time: 'yyyy-MM-ddTHH:mm:ss' followed by any offset that starts with '+' or '-'.
LOG_TIME = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:[+-].*)?$"
# Exactly 'yyyy-MM-dd HH:mm:ss'.
PLAIN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
# 'yyyyMMddHHmmss'.
COMPACT = r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})$"
# Chinese date with weekday and clock, such as '2025年11月3日,星期一,10:01:37'.
CHINESE = r"^(\d{4})年(\d{1,2})月(\d{1,2})日,[^,]*,(\d{1,2}):(\d{2}):(\d{2})$"
# The date part alone of the Chinese layout, before the first comma.
CHINESE_DAY = r"^(\d{4})年(\d{1,2})月(\d{1,2})日(?:,|$)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parts_to_ts(text: Column, pattern: str) -> Column:
    p = [F.regexp_extract(text, pattern, i).cast("int") for i in range(1, 7)]
    made = F.try_make_timestamp_ntz(p[0], p[1], p[2], p[3], p[4], p[5])
    return F.when(text.rlike(pattern), made)


def _positional(text: Column, starts: tuple[int, ...]) -> Column:
    """The time made of the two-digit fields at ``starts`` after a four-digit year."""
    year = F.substring(text, 1, 4).try_cast("int")
    rest = [F.substring(text, i, 2).try_cast("int") for i in starts]
    return F.try_make_timestamp_ntz(year, *rest)


DASHED_STARTS = (6, 9, 12, 15, 18)
COMPACT_STARTS = (5, 7, 9, 11, 13)


def _dashed(text: Column, tail_ok) -> Column:
    """'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss' followed by a tail that ``tail_ok`` accepts."""
    ts = _positional(text, DASHED_STARTS)
    head = F.substring(text, 1, 19)
    # a cast to text never converts between time zones, which date_format does
    spaced = ts.cast("string")
    head_ok = (spaced == head) | (F.concat(F.substring(spaced, 1, 10), F.lit("T"), F.substring(spaced, 12, 8)) == head)
    tail = F.substring(text, 20, 1 << 30)
    return F.when(head_ok & ((tail == "") | tail_ok(tail)), ts)


def parse_wallclock(text: Column | str, strict: bool = False) -> Column:
    """Wall-clock TIMESTAMP_NTZ from 'yyyy-MM-dd HH:mm:ss' or the ISO form with an offset.

    The offset is dropped, not applied. With ``strict`` only the plain layout is accepted.
    """
    t = _col(text)
    if strict:
        ts = _positional(t, DASHED_STARTS)
        return F.when(ts.cast("string") == t, ts)
    return _dashed(t, lambda tail: tail.rlike(r"^[+-]\d{2}:?\d{2}$"))


def parse_log_time(text: Column | str) -> Column:
    """Wall-clock TIMESTAMP_NTZ of a web log time; whatever offset follows is dropped, not applied."""
    return _dashed(_col(text), lambda tail: tail.startswith("+") | tail.startswith("-"))


def parse_compact(text: Column | str) -> Column:
    """Wall-clock TIMESTAMP_NTZ from 'yyyyMMddHHmmss'."""
    t = _col(text)
    ts = _positional(t, COMPACT_STARTS)
    return F.when(F.translate(ts.cast("string"), "-: ", "") == t, ts)


def parse_chinese(text: Column | str) -> Column:
    """Wall-clock TIMESTAMP_NTZ from the Chinese layout; the weekday text is ignored."""
    return _parts_to_ts(_col(text), CHINESE)


def chinese_day(text: Column | str) -> Column:
    """DATE of the Chinese layout, also for rows without the clock part."""
    t = _col(text)
    p = [F.regexp_extract(t, CHINESE_DAY, i).cast("int") for i in range(1, 4)]
    return F.when(t.rlike(CHINESE_DAY), F.try_make_timestamp_ntz(p[0], p[1], p[2], F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def week_start(day: Column | str, first_day: str = "sunday") -> Column:
    """The first day of the week containing ``day``: Sunday by default, or Monday."""
    d = _col(day)
    if first_day == "monday":
        return F.date_trunc("week", d).cast("date")
    return F.date_sub(d, F.dayofweek(d) - 1)


def yyyymmdd(ts: Column | str) -> Column:
    """Integer yyyyMMdd of a timestamp or date."""
    t = _col(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, with no time-zone conversion."""
    return F.timestamp_diff("SECOND", _col(earlier), _col(later))
