"""Operators against brute-force versions on small made-up tables with odd rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from trailmetrics.operators import steps_after


def _brute_steps(rows, lo, hi, which="first"):
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    out = []
    for g, rs in groups.items():
        rs = sorted(rs, key=lambda r: (r[1], not r[2]))
        idx = [i for i, r in enumerate(rs) if r[2]]
        if not idx:
            continue
        a = idx[0] if which == "first" else idx[-1]
        if which == "last":
            # the last anchor by order; among tied anchors the first position
            key = rs[a][1]
            a = min(i for i in idx if rs[i][1] == key)
        for i in range(a + lo, min(a + hi, len(rs) - 1) + 1):
            out.append((g, rs[i][1], i - a))
    return sorted(out)


@pytest.mark.parametrize("block", [None, 1, 7, 50])
@pytest.mark.parametrize("which", ["first", "last"])
def test_steps_after_matches_brute_force(spark, block, which):
    # made-up groups: one hot group of 400 rows, small groups, groups without anchor, tied rows
    rnd = random.Random(7)
    rows = [("hot", i, rnd.random() < 0.05) for i in range(400)]
    for g in range(30):
        n = rnd.randint(1, 12)
        rows += [(f"g{g}", rnd.randint(0, 50) * 2 + 1, rnd.random() < 0.3) for _ in range(n)]
    rows += [("tied", t, t == 3) for t in (1, 3, 3, 4, 4, 4)]
    df = spark.createDataFrame(rows, "g string, t int, a boolean")
    got = steps_after(df, ["g"], ["t"], F.col("a"), 1, 3, which=which, block=block and F.floor(F.col("t") / block))
    got_rows = sorted((r.g, r.t, r.step) for r in got.collect())
    assert got_rows == _brute_steps(rows, 1, 3, which)


@pytest.mark.parametrize("block", [None, 1])
def test_keep_unanchored_gives_one_placeholder_per_group(spark, block):
    rows = [("x", 1, False), ("x", 2, False), ("y", 1, True), ("y", 2, False)]
    df = spark.createDataFrame(rows, "g string, t int, a boolean")
    got = sorted((r.g, r.t, r.step) for r in steps_after(df, ["g"], ["t"], F.col("a"), 0, 4, keep_unanchored=True, block=block and F.col("t")).collect())
    assert got == [("x", None, None), ("y", 1, 0), ("y", 2, 1)]


def test_steps_after_reads_its_table_once(spark, sf):
    views = spark.read.parquet(f"{sf}/page_views.parquet")
    steps = steps_after(views, ["ssid"], ["svn"], F.col("url").contains("play"), 1, 3, block=F.floor(F.col("svn") / 10))
    plan = steps._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_blocks_are_dealt_out_after_a_join_on_the_group(spark):
    views = spark.range(100).selectExpr("id % 2 as g", "id as t", "id = 50 as a")
    known = views.select("g").distinct().hint("merge")
    steps = steps_after(views.join(known, "g", "left_semi"), ["g"], ["t"], F.col("a"), 1, 3, block=F.floor(F.col("t") / 10))
    plan = steps._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(g#\d+L, _block#\d+L", plan)
    assert sorted((r.t, r.step) for r in steps.collect()) == [(52, 1), (54, 2), (56, 3)]
