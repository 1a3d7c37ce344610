"""Click-path steps: positions relative to an anchor event within ordered groups.

``steps_after`` finds each group's anchor and the rows after it with windows over one read of
the table, and can split very large groups into blocks. ``number_steps`` numbers every row of
a group with one window, for groups that are bounded by nature (a session). Neither needs a
UDF or builds a group as an array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = Column | str


def _cols(cols: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_steps(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], name: str = "rn") -> DataFrame:
    """Adds the 1-based position ``name`` of each row within ``keys`` in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w))


def _from_anchor(rows: DataFrame, groups: Sequence[ColumnLike], which: str) -> DataFrame:
    """Adds each row's ``_position`` in its group, and from the anchor on ``_a`` and ``step``.

    ``_a`` is the anchor's order key and carried values. All columns share one exchange and sort.
    """
    ordered = Window.partitionBy(*groups).orderBy(F.col("_okey"), F.col("_is_anchor").desc())
    found = F.when(F.col("_is_anchor"), F.struct(F.col("_okey").alias("key"), "_carried"))
    if which == "first":
        anchor = F.min(found).over(ordered)
    else:
        anchor = F.max(found).over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    after = F.col("_okey") >= F.col("_a.key")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumn("_position", F.row_number().over(ordered))
        .withColumn("_last", F.lead(F.lit(True)).over(ordered).isNull())
        .withColumn("_a", anchor)
        .withColumn("step", F.when(after, F.count(F.when(after, True)).over(so_far).cast("int") - 1))
    )


def steps_after(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    anchor: Column,
    lo: int,
    hi: int,
    which: str = "first",
    keep_unanchored: bool = False,
    carry: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Rows at offsets ``lo..hi`` (0 <= lo <= hi) from the first (or ``which="last"``) anchor row.

    Adds ``step`` (offset from the anchor) and ``anchor_<c>`` for each column ``c`` in
    ``carry`` (its value on the anchor row). Short groups give fewer rows; groups without an
    anchor give none, or with ``keep_unanchored`` one row of the keys with NULL elsewhere so
    the caller can report an empty path. Repeated rows are separate positions; among rows
    tied on ``order`` the anchor comes first. Rows with a NULL key belong to no group.

    The table is read once. ``block`` splits groups too large for one task: it is computed from
    the ``order`` columns and never falls along that order, such as the minute of an ordering
    time. Each block is first cut to the rows that can still count, its first hi + 1 and those
    up to hi after its own anchor, and only these meet in their group. Blocks are dealt out
    even if a join before this step has already brought the rows of each group together.
    """
    if not 0 <= lo <= hi:
        raise ValueError("steps_after needs 0 <= lo <= hi")
    rows = df.dropna(subset=list(keys)).withColumns(
        {
            "_okey": F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(_cols(order))]),
            "_is_anchor": F.coalesce(anchor, F.lit(False)),
            "_carried": F.struct(F.lit(0).alias("_"), *carry),
        }
    )
    if block is not None:
        blocks = rows.withColumn("_block", block).repartition(*keys, "_block")
        cut = _from_anchor(blocks, [*keys, "_block"], which)
        rows = cut.filter((F.col("_position") <= hi + 1) | (F.col("step") <= hi)).select(*rows.columns)
    steps = _from_anchor(rows, keys, which)
    kept = F.col("step").between(lo, hi)
    if keep_unanchored:
        kept = kept | (F.col("_last") & F.col("_a").isNull())
    values = [c if c in keys else F.when(F.col("_a").isNotNull(), F.col(c)).alias(c) for c in df.columns]
    return steps.filter(kept).select(
        *(values if keep_unanchored else df.columns), "step", *[F.col(f"_a._carried.{c}").alias(f"anchor_{c}") for c in carry]
    )


def step_pv_uv(steps: DataFrame, dim: str, visitor: str, step: str = "step") -> DataFrame:
    """Rows (``pv``) and distinct non-NULL visitors (``uv``) per step and ``dim`` value.

    A visitor with two sessions at the same step and value adds 2 to pv and 1 to uv.
    """
    return steps.groupBy(step, dim).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct(F.col(visitor)).alias("uv")
    )


def ordered_values(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], value: str, name: str) -> DataFrame:
    """Per group, the list of ``value`` sorted by ``order``; use after the step filter only.

    The list is built from (order..., value) structs sorted inside the aggregate, so the
    result does not depend on partition arrival order.
    """
    order_cols = _cols(order)
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)], F.col(value).alias("_v"))
    return df.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(packed)), lambda s: s["_v"]).alias(name)
    )
