"""What the corpus operators leave on disk, on made-up texts."""

import os

import pytest
from pyspark.sql import functions as F

from trailmetrics.llm import brown, common, minhash, quality
from trailmetrics.session import shared_dir


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for n in range(files.size()) if (name := files.apply(n).getName()).startswith("shuffle_")}


@pytest.fixture()
def new_folders(spark):
    folder = shared_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    return lambda: {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before}


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(n, f"one two three four five six {n % 7} eight nine ten") for n in range(40)], "doc_id long, text string")


def test_storing_rows_leaves_no_shuffle_files(spark):
    option = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    setting, before = spark.conf.get(option, "false"), shuffle_files(spark)
    counts = common.stored(spark.range(1000).repartition(4).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    assert counts.count() == 10 and spark.conf.get(option) == setting
    # the count's own files stay until Spark collects them
    left = {name.split("_")[1] for name in shuffle_files(spark) - before}
    assert len(left) <= 1


def test_near_copies_delete_their_working_tables(docs, new_folders):
    assert minhash.near_copies(docs).count() == 40
    assert new_folders() and not new_folders() & {"bands", "members", "cluster-texts"}


def test_class_model_deletes_the_paths_it_learns_from(docs, new_folders):
    model = brown.fit_classes(docs, singles=3, shared=5)
    assert not new_folders() & {"word-paths", "training-paths"}
    assert brown.score_texts(docs, model).count() == 40


def test_neighbours_of_words_are_never_stored(docs, monkeypatch):
    names, run_dir = [], common.run_dir
    monkeypatch.setattr(common, "run_dir", lambda spark, name: names.append(name) or run_dir(spark, name))
    words = quality.fit_vectors(docs, 4)
    ids, vectors, _ = words.shared.value
    assert len(ids) == len(vectors) == 4 and words.others.count() == 12
    assert "word-vectors" in names and "neighbours" not in names
