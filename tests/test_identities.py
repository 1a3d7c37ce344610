"""Connected components and visitor identities against a union-find in plain Python."""

from __future__ import annotations

import pytest

from tests.oracle import duck
from trailmetrics.operators import connected_components
from trailmetrics.plans.identities import visitor_identities_job


def _smallest_reachable(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        x, y = sorted((root(a), root(b)))
        parent[y] = x
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_odd_links(spark):
    # made-up links: a shuffled chain, a star, a ring, a pair linked twice, a self link and NULL ends
    chain = [((i * 37) % 101, ((i + 1) * 37) % 101) for i in range(100)]
    star = [(1500, 1000 + i) for i in range(300)]
    ring = [(2000 + i, 2000 + (i + 1) % 5) for i in range(5)]
    links = chain + star + ring + [(3000, 3001), (3001, 3000), (4000, 4000)]
    nodes = sorted({n for link in links for n in link} | {5000, 5001})
    found = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node int"),
        spark.createDataFrame(links + [(5000, None), (None, 5001)], "x int, y int"),
    )
    assert {r.node: r.component for r in found.collect()} == _smallest_reachable(nodes, links)


def test_no_links_leave_every_node_alone(spark):
    found = connected_components(spark.createDataFrame([("x",), ("y",)], "node string"), spark.createDataFrame([], "a string, b string"))
    assert sorted(map(tuple, found.collect())) == [("x", "x"), ("y", "y")]


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_identities_match_union_find(spark, data_root, root):
    folder = f"{data_root}/{root}"
    rows = duck(folder).execute("select suv, uid from page_views union select cookie, user_id from gift_actions").fetchall()
    rows = [(c and f"c:{c}", a and f"a:{a}") for c, a in rows]
    person = _smallest_reachable({n for r in rows for n in r if n}, [r for r in rows if r[0] and r[1]])
    sizes = {}
    for n, p in person.items():
        sizes.setdefault(p, {"c": 0, "a": 0})[n[0]] += 1
    want = {("cookie" if n[0] == "c" else "account", n[2:], p, sizes[p]["c"], sizes[p]["a"]) for n, p in person.items()}
    got = [tuple(r) for r in visitor_identities_job(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
