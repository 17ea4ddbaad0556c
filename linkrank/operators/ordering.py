"""Global orderings with explicit positions, and bounded top-k.

``add_positions`` numbers rows 1..N in a total order without funnelling them
through one task: the rows are range-partitioned and sorted, the sorted result
is checkpointed so that partition contents and row order are fixed, each row
gets its partition index and offset from ``monotonically_increasing_id``, and a
table with one row per partition (its size is bounded by the partition count)
supplies the running offset.  Positions are therefore stable under task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def rank_order(rank: str = "rank", node: str = "node") -> list[Column]:
    """Descending rank, ties by node ascending in code-point order."""
    return [F.col(rank).desc(), F.col(node).asc()]


def _laid_out(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rows sorted over all partitions, with their partition ``_part`` and place ``_at`` in it (from 0)."""
    ordered = df.orderBy(*order).checkpoint(eager=True)
    with_id = ordered.withColumn("_rid", F.monotonically_increasing_id())
    return with_id.select(
        "*",
        F.shiftright(F.col("_rid"), _ROW_BITS).alias("_part"),
        F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("_at"),
    ).drop("_rid")


def add_positions(df: DataFrame, order: Sequence[Column], pos: str = "pos") -> DataFrame:
    """Add a 1-based position column in the given total order; rows come out in that order."""
    laid = _laid_out(df, order)
    counts = laid.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = laid.join(F.broadcast(offsets), "_part")
    return joined.select((F.col("_off") + F.col("_at") + F.lit(1)).alias(pos), *df.columns)


def add_places(df: DataFrame, group: str, order: Sequence[Column], place: str = "place", part: str | None = None) -> DataFrame:
    """Add a 1-based place within each ``group`` in the given order.

    A window would gather a group in one task.  Here all rows are sorted by group and order together,
    so a large group covers several partitions; a row's place follows from its place in the partition
    and from how many rows of its group lie in earlier ones.  With ``part`` the number of the
    partition is returned too: rows of one partition are neighbours in the order.
    """
    laid = _laid_out(df, [F.col(group).asc(), *order])
    pieces = laid.groupBy("_part", group).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("_part", group, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_off"))
    found = laid.join(offsets, ["_part", group])
    extra = [F.col("_part").cast("int").alias(part)] if part else []
    return found.select(*df.columns, (F.col("_off") + F.col("_at") + F.lit(1)).alias(place), *extra)


def top_k(df: DataFrame, order: Sequence[Column], k: int, pos: str = "pos") -> DataFrame:
    """The first ``k`` rows in ``order`` with positions 1..k (a top-k report)."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("long").alias(pos), *df.columns)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, place: str = "place"
) -> DataFrame:
    """The first ``k`` rows of every group with places 1..k.

    ``row_number() <= k`` lets Spark insert a partial window-group limit before
    the shuffle, so no more than ``k`` rows per group leave each map task, even
    for a group that holds a large share of the input.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(place, F.row_number().over(w))
    return ranked.where(F.col(place) <= k)
