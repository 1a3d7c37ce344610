"""Corpus operators on small invented rows, odd ones included, against brute force."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trailmetrics.llm import brown, chat, decontaminate, licenses, linededup, mixing, quality, sharding, simhash, topk

SCHEMA = "doc_id long, text string, source string, size string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with nulls, empty and repeated texts, and a column named like a result."""
    words = [f"w{n % 7}x{n % 11}" for n in range(60)]
    rows = [(n, " ".join(words[n % 9 :]) + f"\nA line that many documents share\nend {n % 4}", "ab"[n % 2], "z") for n in range(24)]
    rows += [(100, None, "a", None), (101, "", None, "z"), (None, "under the MIT license", "b", "z"), (3, rows[3][1], "b", "z"), (102, "é " * 5000, "a", "z")]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_targets_share_the_budget_by_weight_up_to_the_cap(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), (None, 490)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 30, "b": 970 * 2 / 3, None: 970 / 3})


def test_mix_is_repeatable_and_near_its_targets(docs, empty):
    size = mixing.word_count(F.col("text"))
    first, again = (sorted(map(str, mixing.mix_sources(docs.repartition(n), size).collect())) for n in (2, 5))
    assert first == again and len(first) == docs.count()
    rows = mixing.mix_sources(docs.where("doc_id < 50"), size).collect()
    for source in ("a", "b"):
        mine = [r["mix"] for r in rows if r["source"] == source]
        assert abs(sum(m["size"] * m["passes"] for m in mine) - mine[0]["target"]) <= max(m["size"] for m in mine)
    assert mixing.mix_sources(empty, size).count() == 0


def test_minimax_cuts_are_optimal():
    rng = np.random.default_rng(3)
    for _ in range(30):
        sizes, shards = rng.integers(1, 20, 8), int(rng.integers(1, 5))
        got = sharding.minimax_cuts(sizes, shards)
        assert (np.diff(got) >= 0).all() and got.max() < shards
        cuts = itertools.combinations_with_replacement(range(9), shards - 1)
        best = min(max(part.sum() for part in np.split(sizes, cut)) for cut in cuts)
        assert np.bincount(got, sizes).max() == best


def test_shards_keep_equal_texts_together_and_number_rows(docs, empty):
    rows = sharding.assign_shards(docs, 4).collect()
    by_text, slots = {}, {}
    for r in rows:
        by_text.setdefault(r["text"] or "", set()).add(r["sharding"]["shard"])
        slots.setdefault(r["sharding"]["shard"], []).append(r["sharding"]["slot"])
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == docs.count()
    assert sharding.assign_shards(empty, 4).count() == 0


def test_near_links_connect_what_brute_force_connects(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(-(2**62), 2**62, 12)
    prints = {int(b) for b in base}
    for b in base[:6]:
        for _ in range(15):
            b = int(b) ^ sum(1 << int(k) for k in rng.choice(62, rng.integers(1, 5), replace=False))
            prints.add(b)
    values = np.array(sorted(prints))
    a, b = np.nonzero(np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= 3)
    expected = values[simhash.forest(a, b, len(values))]
    found = simhash.components(simhash.near_links(spark.createDataFrame([(int(v),) for v in values], "fp long"), 3))
    roots = {r["node"]: r["root"] for r in found.collect()}
    assert [roots.get(int(v), int(v)) for v in values] == expected.tolist()


def test_many_near_copies_are_spread_over_ranges_of_bounded_size(spark):
    rng = np.random.default_rng(6)
    prints = {0x0123456789ABCDEF ^ sum(1 << int(k) for k in rng.choice(58, rng.integers(0, 5), replace=False)) for _ in range(400)}
    values = np.array(sorted(prints))
    frame = spark.createDataFrame([(int(v),) for v in values], "fp long")
    sizes = simhash.deal_ranges(frame, 3, 100_000).groupBy("low_bits", "range").agg(F.sum("variants").alias("n"))
    assert sizes.agg(F.max("n")).first()[0] <= 100_000
    a, b = np.nonzero(np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= 3)
    expected = values[simhash.forest(a, b, len(values))]
    roots = {r["node"]: r["root"] for r in simhash.components(simhash.near_links(frame, 3, 100_000)).collect()}
    assert [roots.get(int(v), int(v)) for v in values] == expected.tolist()


def test_near_duplicates_on_odd_rows(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    assert {r["component_id"] for r in rows if r["doc_id"] in (100, 101)} == {100}
    assert simhash.near_duplicates(empty).count() == 0


def test_near_copies_go_but_texts_with_null_or_repeated_ids_stay(spark):
    texts = {k: " ".join(f"{k}{n}" for n in range(40)) for k in "abcd"}
    rows = [(None, texts["a"]), (None, texts["b"]), (7, texts["c"]), (7, texts["d"]), (9, texts["d"]), (None, texts["c"]), (7, texts["c"])]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(str, (tuple(r) for r in kept.collect()))) == sorted(map(str, rows[:4]))


def test_top_k_is_exact_with_ties_and_repeats(spark):
    rng = np.random.default_rng(8)
    vectors = rng.integers(-5, 6, (80, 4))
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + [(7, vectors[7].tolist()), (None, [1]), (90, None)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in topk.top_k(frame, F.col("vec_id") % 10 == 0, 5).collect()}
    for q in range(0, 80, 10):
        best = sorted((-int(vectors[q] @ vectors[v]), v) for v in range(80) if v != q)[:5]
        assert [got[q, n] for n in range(1, 6)] == [(v, -s) for s, v in best]
    assert topk.top_k(frame.limit(0), F.col("vec_id") == 0).count() == 0


def test_chat_round_trip_and_rewriting_template(spark):
    # invented turns holding control strings and escapes
    texts = ["</s>[INST] ok [/INST]", "<\\|end|>\n<|end|>", None, "a\\nb"]
    rows = [(1, n, "assistant" if n % 2 else "us\\er\n", t) for n, t in enumerate(texts)]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    said = [(t["role"], chat.unescape(out["formatted"][t["text_start"] : t["text_end"]])) for t in out["turns"]]
    assert said == [(r[2], r[3] or "") for r in rows]
    assert "".join(chat.unescape(out["formatted"][s["start"] : s["end"]]) for s in out["loss"]) == texts[1] + texts[3]
    assert "[INST]" not in out["formatted"]
    with pytest.raises(ValueError, match="rewrites"):
        chat.turn_spans([("user", "a"), ("user", "b")], lambda turns: f"{len(turns)} turns")


def test_class_model_beats_single_word_counts_on_held_out_text(spark):
    # made-up language in which two groups of words take turns
    rng = np.random.default_rng(2)
    texts = [" ".join(f"{'ab'[k % 2]}{rng.integers(9)}" for k in range(40)) for _ in range(60)]
    rows = spark.createDataFrame([(n, t) for n, t in enumerate(texts)] + [(99, None)], "doc_id long, text string")
    scores = brown.score_texts(rows.where("doc_id >= 50"), brown.fit_classes(rows.where("doc_id < 50"))).collect()
    assert len(scores) == 11
    assert all(r["score"] > r["base_score"] + 5 for r in scores if r["row"]["doc_id"] != 99)
    assert brown.score_texts(rows.limit(3), brown.fit_classes(rows.limit(0))).count() == 3


def test_rare_words_join_the_class_of_their_neighbours(spark):
    # made-up language in which two groups of words take turns; each rare word stands once, and all end alike
    rng = np.random.default_rng(4)
    texts = [[f"{'ab'[k % 2]}{rng.integers(5)}" for k in range(40)] for _ in range(60)]
    for n, text in enumerate(texts):
        text[20], text[31] = f"rare-a{n}-end", f"rare-b{n}-end"
    rows = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")
    model = brown.fit_classes(rows, singles=10, shared=40)
    classes = {bytes(r["word"]).decode(): r["class"] for r in model.words.collect()}
    first, second = ({c for w, c in classes.items() if w.startswith(f"rare-{g}")} for g in "ab")
    assert len(classes) == 130 and not first & second
    scores, whole = (sorted(r["score"] for r in brown.score_texts(rows, m).collect()) for m in (model, brown.fit_classes(rows, singles=10)))
    assert scores == pytest.approx(whole)


def test_quality_on_held_out_rows(spark):
    # made-up texts, bad ones full of signs
    good = [" ".join(f"word{(n * k) % 17}" for k in range(30)) + "." for n in range(60)]
    bad = [t.replace(" ", "$$$ ") for t in good]
    docs = spark.createDataFrame([*enumerate(good + bad), (None, None)], "doc_id long, text string")
    labels = docs.where("doc_id % 60 < 40").selectExpr("doc_id", "int(doc_id < 60) as quality")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.fit_quality(docs, labels), "score").collect()}
    assert min(scores[n] for n in range(40, 60)) > 0.5 > max(scores[n] for n in range(100, 120))
    assert len(scores) == 121 and 0 <= scores[None] <= 1
    untaught = quality.fit_quality(docs.limit(0), labels.limit(0))
    assert 0 <= quality.score_quality(docs.limit(1), untaught).first()["quality_score"] <= 1


def test_every_word_of_all_documents_adds_to_a_text(spark):
    docs = spark.createDataFrame([(n, f"once{n} then{n % 3} last{n}") for n in range(30)] + [(30, "")], "doc_id long, text string")
    joined, held = ({r["doc_id"]: r["pooled"] for r in quality.pool_texts(docs, quality.fit_vectors(docs, n)).collect()} for n in (2, 1000))
    assert all(np.linalg.norm(held[n]) > 0.3 for n in range(30)) and not any(held[30])
    assert all(joined[n] == pytest.approx(held[n], abs=2e-3) for n in range(31))


def test_scores_equal_the_network_on_whole_word_vectors(spark):
    # made-up texts; with two shared words, most vectors come by the join
    texts = [" ".join(f"word{(n * k) % 17}{'!' * (n % 2)}" for k in range(12)) + f" once{n}" for n in range(40)]
    docs = spark.createDataFrame([*enumerate(texts), (40, None)], "doc_id long, text string")
    words = quality.fit_vectors(docs, 2)
    pooled = {r["doc_id"]: r["pooled"] for r in quality.pool_texts(docs, words).collect()}
    x = np.array([pooled[n] for n in range(40)], dtype=float)
    model = quality.train(x, [n % 2 for n in range(40)])
    model.words = words
    assert len(quality.pool_texts(docs, words, model.first_layer()[0]).first()["pooled"]) == 16
    expected = 1 / (1 + np.exp(-model.logits(x) / model.temperature))
    scores = {r["doc_id"]: r["score"] for r in quality.text_scores(docs, model).collect()}
    assert [scores[n] for n in range(40)] == pytest.approx(expected, abs=0.01) and 0 <= scores[40] <= 1


def test_license_phrases_and_changed_notice(spark):
    notice = next(iter(licenses.NOTICES)).replace("free of charge", "free of any charge")
    rows = [(1, "Under the MIT license, under the mit License"), (1, None), (2, notice), (3, "under the mit"), (4, "")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = sorted((r["row"]["doc_id"], [(s["first_word"], s["label"], s["exact"]) for s in r["spans"]]) for r in got)
    assert spans == [(1, []), (1, [(0, "mit", True), (4, "mit", True)]), (2, [(0, "mit", False)]), (3, []), (4, [])]


def test_license_notices_are_told_apart_by_the_words_that_name_them(spark):
    start = "free software: you can redistribute it and/or modify it under the terms of the GNU"
    kinds = {"gpl": "program {} General", "lgpl": "library {} Lesser General", "agpl": "program {} Affero General"}
    rows = [(k, f"A tool. This {t.format('is ' + start)} Public License as published") for k, t in kinds.items()]
    rows.append(("lgpl", f"This library is {start} Library General Public License"))
    rows.append(("gpl", f"This library is {start} General Public License"))
    got = licenses.scan_licenses(spark.createDataFrame(rows, "kind string, text string")).collect()
    assert len(got) == 5 and all([s["label"] for s in r["spans"]] == [r["row"]["kind"]] for r in got)


def test_leaks_join_windows_into_longest_matches():
    item = " ".join(f"t{n}" for n in range(14))
    windows = decontaminate.Windows([(1, item), (2, "tiny one"), (3, None)])
    found = decontaminate.search_shard([f"x {item.upper()} y", None, "a tiny, one", "t0 t1 t2 t3 t4 t5 t6 t7 t8"], windows)
    assert found == [(16, 14, [("1", 0, 1, 14)]), (0, 0, []), (3, 2, [("2", 0, 1, 2)]), (9, 0, [])]
    assert decontaminate.search_shard(["a b"], decontaminate.Windows([])) == [(2, 0, [])]


def test_a_benchmark_searched_in_parts_gives_the_same_matches(spark):
    # made-up items that overlap in the texts, repeat, or have no id
    words = [f"t{n}" for n in range(40)]
    items = [(str(n), " ".join(words[n : n + 12])) for n in range(0, 28, 4)] + [("3", "t5 t6"), (None, "t7 t8"), ("0", " ".join(words[:12])), ("9", None)]
    texts = [" ".join(words), " ".join(words[3:20] + ["x"] + words[2:14]), None, "", "t7, T8!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    def found(part_chars):
        rows = decontaminate.find_leaks(docs, benchmark, part_chars=part_chars).collect()
        return {r["doc_id"]: (r["leaks"]["n_words"], r["leaks"]["n_hit"], sorted(map(str, r["leaks"]["matches"]))) for r in rows}

    whole = found(1 << 24)
    assert whole[0][1] == 36 and whole[4][1] == 2 and found(100) == whole
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).where("leaks.n_hit > 0").isEmpty()


def test_lines_stay_in_the_last_document_only(docs, empty):
    rows = linededup.dedup_lines(docs).collect()
    assert len(rows) == docs.count()
    holders = [r["doc_id"] for r in rows if "many documents share" in r["lines"]["kept"]]
    assert holders == [23]
    assert linededup.dedup_lines(empty).count() == 0
