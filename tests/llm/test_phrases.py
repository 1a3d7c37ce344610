"""Mined phrases on made-up texts against a brute-force count."""

import re
from collections import Counter
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from trailmetrics.llm import phrases

PIECE, WORD = re.compile("[.,;:!?\n-\r]"), re.compile("[^ \t]+")


def expected(rows, least, top):
    n, f = Counter(), Counter()
    for lang, text in rows:
        for piece in PIECE.split((text or "").lower()):
            words = WORD.findall(piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = {}
    for (lang, w), a in f.items():
        longer = any(len(v) > len(w) and b >= a and any(v[i : i + len(w)] == w for i in range(len(v))) for (other, v), b in f.items() if other == lang)
        if len(w) > 1 and a >= least and not longer:
            score, _, l, r = min((1000 * a * n[lang] // (f[lang, w[:k]] * f[lang, w[k:]]), k, f[lang, w[:k]], f[lang, w[k:]]) for k in range(1, len(w)))
            out.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), l, r))
    return sorted((lang, k + 1, p.decode(), -a, l, r, n[lang], -s) for lang, found in out.items() for k, (s, a, p, l, r) in enumerate(sorted(found)[:top]))


def test_phrases_equal_a_brute_force_count(spark):
    # made-up sentences with repeated rows, a text without lang, odd blanks and signs
    rows = [("a", f"Big red fox {n % 3} ran home, big red  fox. the the the the the the\x01 {n % 2}") for n in range(12)]
    rows += [("a", None), ("b", ""), ("b", "\tone two;one two\vone two!"), (None, "é ü é ü é ü é ü"), rows[0]]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, n string")
    for top in (4, 100):
        found = phrases.mine_phrases(docs.repartition(3), least=3, top=top).collect()
        assert sorted(tuple(r) for r in found) == expected(rows, 3, top)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_blocks_cut_between_texts_only():
    batch = pa.record_batch({"lang": ["x", "x", "y", "x"], "text": ["a b c, d", "a b", None, "e"]})
    whole, parts = ([[w[k] for k in path] for _, w, path in phrases.read_blocks([batch], n)] for n in (100, 1))
    assert whole == [[b"a", b"b", b"c", b",", b"d", b",", b"a", b"b", b",", b"e", b","], [b","]]
    assert sum(map(len, parts)) == sum(map(len, whole)) and len(parts) == 4


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, l, r = 4_000_000_000_000, 9_000_000_000_000_001, 5_000_000_000_000, 7_000_000_000_001
    row = spark.range(1).select(phrases.association(*[F.lit(v).cast("long") for v in (a, n, l, r)]).alias("s")).first()
    assert Decimal(row["s"]) == 1000 * a * n // (l * r)
