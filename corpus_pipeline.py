"""A training corpus from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage takes (spark, docs, root) and returns a DataFrame, which ``run`` stores and reads
again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmetrics.llm import decontaminate, mixing, quality, sharding, simhash
from trailmetrics.llm.common import stored
from trailmetrics.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit_quality(docs, read_table(spark, root, "labels"))
    return quality.score_quality(docs, model).where("quality_score >= 0.3").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group: the first stored row with its smallest doc_id.

    Rows are told apart by an id of their own, so null and repeated doc_ids lose no text.
    """
    rows = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_id")), "numbered")
    key = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "row_id")
    found = simhash.near_duplicates(rows.select(key.alias("doc_id"), "row.text"))
    kept = found.select("component_id.row_id").distinct()
    return rows.join(kept, "row_id", "left_semi").select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = decontaminate.find_leaks(docs, read_table(spark, root, "benchmark"))
    return found.where("leaks.n_hit = 0").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixing.mix_sources(docs, mixing.word_count(F.col("text")))
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("mix.passes").cast("int")))).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return sharding.assign_shards(docs, 40).select(*docs.columns, "sharding.shard", "sharding.slot")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages applied to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
