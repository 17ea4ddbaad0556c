"""Joins of many rows with one row per key, where a few keys may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it has more than this share of all rows, so there are at most as many hot keys.
MOST_HOT_KEYS = 1000
# Keys with fewer rows than this never need a join of their own.
HOT_ROWS = 200_000


def attach(rows: DataFrame, table: DataFrame, key: str, size: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row for every ``key`` and its row count in ``size``.

    A shuffle would send all rows of a key to one task.  Rows of hot keys stay where they are instead:
    at most MOST_HOT_KEYS rows of ``table`` are broadcast to them.  All others are joined by a shuffle.
    ``table`` is read more than once, so pass one that is checkpointed.
    """
    total, largest = table.agg(F.sum(size), F.max(size)).first()
    limit = max((total or 0) // MOST_HOT_KEYS, hot_rows)
    if (largest or 0) <= limit:
        return rows.join(table, key)
    hot = table.where(F.col(size) > F.lit(limit))
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(table.where(F.col(size) <= F.lit(limit)), key)
    return rows.join(F.broadcast(hot), key).unionByName(others)
