"""Landing of daily CSV files in two layouts, and the audit of hourly gzip logs."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest

from trailmetrics.plans import giftfiles, logaudit


def write(folder: str, day: str, text: str) -> None:
    path = Path(folder, f"feed_day={day}")
    path.mkdir(parents=True)
    path.joinpath("actions.csv").write_bytes(text.encode())


@pytest.fixture()
def feed(tmp_out):
    """Made-up feed files; values hold blanks, quotes, backslashes, line breaks and leading zeros."""
    names = list(giftfiles.NAMED)
    write(tmp_out, "2025-11-30", 'A,B,C,D,E,F,G\n007," g ",2025-11-30 10:00:00,,"",12,"a ""b"", c\\"\n')
    write(tmp_out, "2025-12-01", ",".join(names) + '\nu1,g1,t1,l1,"",5,"two\r\nlines",s1,01,r1\nu1,g1,t1,l1,"",5,"two\r\nlines",s1,01,r1\n')
    write(tmp_out, "2025-12-02", ",".join(reversed(names)) + "\nr2,02,s2,,6,p2,l2,t2,g2,u2\n")
    return tmp_out


def test_both_layouts_keep_every_value(spark, feed):
    got = sorted(tuple(r) for r in giftfiles.land_gift_files(spark, feed).collect())
    new = ("2025-12-01", "u1", "g1", "t1", "l1", "", "5", "two\r\nlines", "s1", "01", "r1", None, None)
    assert got == [
        ("2025-11-30", "007", " g ", "2025-11-30 10:00:00", None, None, "12", None, None, None, None, "", 'a "b", c\\'),
        new, new,
        ("2025-12-02", "u2", "g2", "t2", "l2", "p2", "6", None, "s2", "02", "r2", None, None),
    ]


@pytest.mark.parametrize("days,rows", [((None, "2025-12-01"), 1), (("2025-12-01", None), 3), (("2025-12-02", "2025-12-03"), 1), (("2025-11-30", "2025-12-02"), 3), (("2026-01-01", None), 0)])
def test_day_range(spark, feed, days, rows):
    assert giftfiles.land_gift_files(spark, feed, *days).count() == rows


def test_unknown_columns_stop_the_landing(spark, feed):
    write(feed, "2025-12-03", "a,b\n1,2\n")
    with pytest.raises(ValueError, match="unknown columns"):
        giftfiles.land_gift_files(spark, feed)


def test_log_audit_lists_missing_hours_and_counts_every_line(spark, tmp_out):
    # made-up lines of 36 fields with the time in field 28
    def line(time):
        return "\t".join([*map(str, range(28)), time, *["0"] * 7])

    files = {
        "out-2025120110.log.gz": [line("2025-12-01T10:59:59+08:00"), line("2025-12-01T11:00:00+08:00"), line("?"), "", "a\tb"],
        "out-2025120112.log.gz": [],
        "out-2025129999.log.gz": [line("2025-12-01T10:00:00+08:00")],
    }
    for name, lines in files.items():
        Path(tmp_out, name).write_bytes(gzip.compress("".join(f"{t}\n" for t in lines).encode()))
    got = {str(r["hour"])[-8:-6] or None: tuple(r)[1:] for r in logaudit.traffic_log_audit(spark, tmp_out).collect()}
    assert got == {"10": (False, 5, 2, 1, 1), "11": (True, 0, 0, 0, 0), "12": (False, 0, 0, 0, 0), None: (False, 1, 0, 0, 0)}
    inside = logaudit.traffic_log_audit(spark, tmp_out, "2025120111", "2025120112")
    assert [tuple(r)[1:] for r in inside.collect()] == [(False, 0, 0, 0, 0)]
