"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its shuffled documents. A document's virtual finish time is the
number of words its source has sent up to its end, divided by the source's target. Merging the
queues by finish time and stopping at the total budget gives each source its target, short or
over by at most about the longest documents. Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmetrics.llm.common import stored
from trailmetrics.sources.tables import read_table

WEIGHTS = (5, 2, 1)
#: Hash ranges a source is cut into, so that no task has to number a whole source.
SLICES = 1024
#: Ranges of finish times per unit, and the range that takes everything later.
TICKS, LAST_TICK = 8192, 1 << 17


def word_count(text):
    """Number of words between ASCII white space; 0 for null.

    Each word becomes one character, so a long text is never held as an array of its words.
    """
    marks = F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w"), " \t\n\v\f\r", "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_passes: int = 3) -> DataFrame:
    """Targets of all sources from one row (source, source_size) each.

    Sources in code-point order, null last, take ``weights`` in turn and share the sum of all
    sizes. None gets more than ``max_passes`` times its size; the excess goes to the others by
    weight. With sources ordered by cap / weight, the level at which they fill is the highest
    of (budget - caps before) / (weights from here on).
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    place = F.row_number().over(by_name) - 1
    caps = (
        sizes.withColumn("place", place)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * max_passes)
        .withColumn("budget", F.sum("source_size").over(everything))
    )
    before = F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = caps.withColumn("level", (F.col("budget") - before) / rest)
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everything))
    return level.select("source", "source_size", "budget", target.alias("target"))


def mix_sources(docs: DataFrame, size, weights=WEIGHTS, max_passes: int = 3, seed: int = 7, into: str = "mix") -> DataFrame:
    """``docs`` (doc_id, source, any others) with struct column ``into``: size, source_size, target, passes.

    ``size`` is a column expression; ``passes`` says how often the mix takes the document, 0 to
    ``max_passes``. Order depends on ``seed`` and the rows alone, so reruns agree. Null sources
    form one source, documents of size 0 are taken no times, repeated rows count one by one and
    an empty table gives an empty result. An input column named ``into`` is replaced.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != into]).alias("row")
    keyed = docs.select(row, size.alias("size")).select(
        "row", "size", F.col("row.source").alias("source"), F.xxhash64(F.lit(seed), "row.doc_id", "size").alias("order")
    )
    keyed = keyed.withColumn("slice", F.pmod("order", F.lit(SLICES))).withColumn(
        "queue", F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
    )
    cells = keyed.groupBy("queue", "source", "slice").agg(F.sum("size").alias("cell"))
    targets = source_targets(cells.groupBy("source").agg(F.sum("cell").alias("source_size")), weights, max_passes)
    earlier = Window.partitionBy("queue").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    plan = stored(
        cells.withColumn("sent", F.coalesce(F.sum("cell").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .select("queue", "slice", "sent", "source_size", "target", "budget"),
        "mix-plan",
    )
    in_cell = Window.partitionBy("queue", "slice").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = keyed.join(plan, ["queue", "slice"]).withColumn("sent", F.col("sent") + F.sum("size").over(in_cell))

    def tick(turn):
        finish = (F.col("source_size") * turn + F.col("sent")) / F.col("target")
        return F.least(F.ceil(finish * TICKS), F.lit(LAST_TICK))

    ticks = F.array(*[tick(n) for n in range(max_passes)])
    live = (F.col("size") > 0) & (F.col("target") > 0)
    spent = queued.where(live).select("size", "budget", F.explode(ticks).alias("tick")).groupBy("tick", "budget").agg(F.sum("size").alias("spent"))
    upto = F.sum("spent").over(Window.orderBy("tick").rowsBetween(Window.unboundedPreceding, 0))
    end = spent.withColumn("upto", upto).where("upto >= budget").agg(F.min("tick")).first()[0] or 0
    passes = F.when(live, F.size(F.filter(ticks, lambda t: t <= end))).otherwise(0)
    return queued.select("row.*", F.struct("size", "source_size", "target", passes.alias("passes")).alias(into))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The words each document gives to a mix of all documents at the default weights."""
    docs = read_table(spark, root, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    mix = mix_sources(sized, F.col("size"))
    return mix.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.passes")).alias("taken"))
