"""License scans by diagonal voting.

Word 3-grams of texts are joined to their positions in license templates. Hits with the same
offset between text and template lie on one diagonal; a copied notice puts many votes on one
diagonal, or on neighbouring ones where words were added or lost. The words of such a span are then
compared with the template, as notices of related licenses differ in little but the name.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmetrics.llm.common import alnum_words, stored
from trailmetrics.sources.tables import read_table

GRAM = 3
#: Phrases that name a license wherever they stand word for word.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Opening sentences of public license notices, found even if some words differ.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu library general public license": "lgpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license": "agpl",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis": "apache-2",
}
#: Words that make another license of the one they stand in, when they follow "gnu".
NAMING = {"lesser", "library", "affero"}


def same_notice(span: list[str], template: list[str], least: float) -> bool:
    """Whether a span names the template's license and has the share ``least`` of its words in order."""
    named, wanted = ({b for a, b in zip(words, words[1:]) if a == "gnu" and b in NAMING} for words in (span, template))
    if named != wanted:
        return False
    return sum(m.size for m in SequenceMatcher(None, template, span, autojunk=False).get_matching_blocks()) >= least * len(template)


def template_grams(spark: SparkSession, texts: dict[str, str]) -> DataFrame:
    """(gram, place, template, grams, label) for every 3-gram of the templates."""
    rows = []
    for n, (text, label) in enumerate(texts.items()):
        words = text.split()
        last = len(words) - GRAM + 1
        rows += [(" ".join(words[p : p + GRAM]), p, n, last, label) for p in range(last)]
    return spark.createDataFrame(rows, "gram string, place long, template long, grams long, label string")


def scan_licenses(docs: DataFrame, phrases: dict = PHRASES, notices: dict = NOTICES, least: float = 0.6, drift: int = 3) -> DataFrame:
    """All columns of ``docs`` but text as struct ``row``, with n_words and ``spans``.

    A span has its first word, label, score and whether it is an exact phrase. Phrases, of 3
    words or more, need every vote of one diagonal. Notices need the share ``least`` of their 3-grams on diagonals at
    most ``drift`` apart, and pass ``same_notice``. Null texts have no words; repeated rows are scanned one by one.
    """
    spark = docs.sparkSession
    vocabulary = {w.encode() for t in [*phrases, *notices] for w in t.split()}
    templates = [t.split() for t in [*phrases, *notices]]
    known = {" ".join(t[p : p + GRAM]).encode() for t in templates for p in range(len(t) - GRAM + 1)}
    fewest = least * min((len(t.split()) - GRAM + 1 for t in notices), default=0)

    @F.pandas_udf("n_words long, grams array<struct<gram: string, at: long>>, words string")
    def grams(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            words = alnum_words(text)
            run, found = 0, []
            # only grams made of template words can join a template
            for n, word in enumerate(words):
                run = run + 1 if word in vocabulary else 0
                if run >= GRAM and (gram := b" ".join(words[n - GRAM + 1 : n + 1])) in known:
                    found.append({"gram": gram.decode(), "at": n - GRAM + 1})
            # the words are kept where a notice can be, to compare them
            out.append((len(words), found, b" ".join(words).decode() if len(found) >= fewest else None))
        return pd.DataFrame(out, columns=["n_words", "grams", "words"])

    @F.pandas_udf("boolean")
    def verified(words: pd.Series, begin: pd.Series, end: pd.Series, template: pd.Series) -> pd.Series:
        rows = zip(words, begin, end, template)
        return pd.Series([same_notice(w.split(" ")[a:b], templates[t], least) for w, a, b, t in rows], dtype="bool")

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    read = stored(docs.select(row, grams("text").alias("g"), F.monotonically_increasing_id().alias("id")), "license-grams")
    texts = template_grams(spark, {**phrases, **notices}).withColumn("exact", F.col("template") < len(phrases))
    hits = read.select("id", F.explode("g.grams").alias("h")).select("id", "h.*").join(F.broadcast(texts), "gram")
    votes = hits.groupBy("id", "template", "label", "grams", "exact", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), F.min("at").alias("begin"), F.max("at").alias("end")
    )
    exact = votes.where(F.col("exact") & (F.size("places") == F.col("grams")))
    near = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(near) > drift, F.lit(True))
    merged = (
        votes.where(~F.col("exact"))
        .withColumn("apart", apart.cast("int"))
        .withColumn("band", F.sum("apart").over(near))
        .groupBy("id", "template", "label", "grams", "band")
        .agg(
            F.min("diagonal").alias("diagonal"),
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n"),
            F.min("begin").alias("begin"),
            # one word more, which can be a name
            (F.max("end") + GRAM + 1).alias("end"),
        )
        .where(F.col("n") >= F.col("grams") * least)
        .join(read.where("g.words is not null").select("id", "g.words"), "id")
        .where(verified("words", "begin", "end", "template"))
    )
    first = F.greatest("diagonal", F.lit(0)).alias("first_word")
    spans = exact.select("id", F.struct(first, "label", F.lit(1.0).alias("score"), F.lit(True).alias("exact")).alias("span")).unionByName(
        merged.select("id", F.struct(first, "label", (F.col("n") / F.col("grams")).alias("score"), F.lit(False).alias("exact")).alias("span"))
    )
    found = spans.groupBy("id").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    return read.select("id", "row", "g.n_words").join(found, "id", "left").select("row", "n_words", F.coalesce("spans", F.array()).alias("spans"))


def scan_document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document, and where exact phrases stand."""
    found = scan_licenses(read_table(spark, root, "documents").select("doc_id", "text"))
    exact = F.filter("spans", lambda s: s["exact"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "row.doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(exact["first_word"]).alias("first_word"),
        F.array_max(exact["first_word"]).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.col("spans.score")), F.lit(0.0)).alias("score"),
    )
