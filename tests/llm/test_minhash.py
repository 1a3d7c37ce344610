"""Near copies on made-up texts against a comparison of all pairs."""

import numpy as np
import pytest

from trailmetrics.llm import minhash


def word_runs(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [word_runs(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    return sorted((str(d), len(s), str(least[g])) for (d, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("part", [minhash.PART, 400])
def test_groups_equal_a_comparison_of_all_pairs(spark, part):
    # copies that differ in one word are often linked through the original only
    rng = np.random.default_rng(1)
    original = [f"w{k}" for k in range(90)]
    rows = [(50, " ".join(original))]
    for n in range(30):
        copy = list(original)
        copy[rng.integers(90)] = f"new{n}"
        rows.append((n, " ".join(copy)))
    rows += [(n, " ".join(f"v{k}" for k in rng.integers(0, 40, 30))) for n in range(60, 80)]
    rows += [(90, "One two"), (91, "one  two"), (92, None), (93, ""), (None, "one two"), (None, "alone"), (3, rows[3][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")
    found = minhash.near_copies(docs, part=part).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in found) == expected(rows)


def test_no_rows_give_no_groups(spark):
    assert minhash.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equal_registers_estimate_the_similarity():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 2**64, 8000, dtype=np.uint64)
    for shared in (0, 2000, 3700):
        a, b = pool[:4000], pool[4000 - shared : 8000 - shared]
        true = shared / (8000 - shared)
        equal = (minhash.registers(np.unique(a)) == minhash.registers(np.unique(b))).mean()
        chance = minhash.equal_by_chance(len(a), np.array([len(b)]))[0]
        assert abs((equal - chance) / (1 - chance) - true) < 0.12 and 0 < chance < 0.01


def test_bands_that_stand_alone_stay_out_of_the_join(spark):
    bands = spark.range(5000).selectExpr("id as node", "xxhash64(id) as band")
    both = bands.unionByName(bands.where("node < 7").selectExpr("node + 5000 as node", "band"))
    met = {r["node"] for r in minhash.bands_met(both).collect()}
    assert {*range(7), *range(5000, 5007)} <= met and len(met) < 20
