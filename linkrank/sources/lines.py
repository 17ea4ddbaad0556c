"""Parsers for the tab-separated exchange formats.

Each parser takes a DataFrame of raw lines with a ``value`` column (from
``spark.read.text`` or a table of lines) and returns typed rows; every other
column of the input is carried along, so line ids and file names survive.

Edge lists: ``source<TAB>target``; a line whose first character is ``#`` is a
comment (an indented ``#`` is data).  The line is stripped of characters up to
U+0020 at both ends but the fields are not; fields after the second are ignored.

Adjacency lists: ``source<TAB>t1,t2,...``; trailing commas and empty items are
dropped, repeated targets are kept.

Rank and contribution folders: ``node<TAB>number``, or ``number<TAB>node`` in an
ordered ranking; the number must be a finite decimal with a dot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numeric import is_decimal_text
from linkrank.functions.text import strip_line


def parse_edge_text(lines: DataFrame) -> DataFrame:
    """Classify every line: adds ``kind`` ('comment', 'blank', 'edge', 'malformed'),
    ``src``, ``dst`` and ``reason`` ('one_field' or 'empty_field' for malformed lines)."""
    value = F.col("value")
    stripped = strip_line(value)
    fields = F.split(stripped, "\t", -1)
    src = F.get(fields, 0)
    dst = F.get(fields, 1)
    is_comment = value.startswith("#")
    is_blank = stripped == ""
    reason = F.when(F.size(fields) < 2, "one_field").when((src == "") | (dst == ""), "empty_field")
    kind = (
        F.when(value.isNull() | is_comment, "comment")
        .when(is_blank, "blank")
        .when(reason.isNotNull(), "malformed")
        .otherwise("edge")
    )
    return lines.select(
        "*",
        kind.alias("kind"),
        F.when(kind == "edge", src).alias("src"),
        F.when(kind == "edge", dst).alias("dst"),
        F.when(kind == "malformed", reason).alias("reason"),
    )


def edges_from_text(lines: DataFrame) -> DataFrame:
    """Valid edge rows of an edge list; other input columns are kept."""
    parsed = parse_edge_text(lines)
    return parsed.where(F.col("kind") == "edge").drop("kind", "reason")


def malformed_edge_text(lines: DataFrame) -> DataFrame:
    """Lines that cannot be read as edges, with their reason; comments and blank lines are fine."""
    parsed = parse_edge_text(lines)
    return parsed.where(F.col("kind") == "malformed").drop("kind", "src", "dst")


def parse_adjacency_text(lines: DataFrame) -> DataFrame:
    """One row per kept adjacency line with ``src`` and ``dsts`` in file order, repeats kept.

    Lines with no tab, or nothing but white space after it, are skipped.
    """
    stripped = strip_line(F.col("value"))
    tab = F.instr(stripped, "\t")
    src = F.substring_index(stripped, "\t", 1)
    rest = F.expr("substring(_stripped, instr(_stripped, '\t') + 1)")
    items = F.split(F.regexp_replace(F.col("_rest"), ",+$", ""), ",", -1)
    out = (
        lines.withColumn("_stripped", stripped)
        .where(F.col("value").isNotNull() & (tab > 0))
        .withColumn("_rest", rest)
        .where(strip_line(F.col("_rest")) != "")
        .withColumn("src", src)
        .withColumn("dsts", F.filter(items, lambda x: x != ""))
    )
    return out.drop("_stripped", "_rest")


_FOLDER_ROUND = r"^(rank|unit)([0-9]+)$"


def parse_rank_text(lines: DataFrame, number_first: bool = False) -> DataFrame:
    """Split rank or contribution lines: adds ``node``, ``number`` and ``valid``.

    A line is valid when, stripped and split on tab, it has a non-empty node
    and a finite decimal number with a dot; ``number`` is NULL otherwise.
    """
    stripped = strip_line(F.col("value"))
    fields = F.split(stripped, "\t", -1)
    a, b = F.get(fields, 0), F.get(fields, 1)
    node, text = (b, a) if number_first else (a, b)
    valid = F.coalesce(node.isNotNull() & (node != "") & is_decimal_text(text), F.lit(False))
    return lines.select(
        "*",
        node.alias("node"),
        F.when(valid, text.cast("double")).alias("number"),
        valid.alias("valid"),
    )


def folder_round(folder_col: str = "folder") -> tuple:
    """(kind, round) parsed from folder names ``rank<i>`` and ``unit<i>``."""
    kind = F.regexp_extract(F.col(folder_col), _FOLDER_ROUND, 1)
    rnd = F.regexp_extract(F.col(folder_col), _FOLDER_ROUND, 2)
    return (
        F.when(kind != "", kind),
        F.when(kind != "", rnd.cast("int")),
    )
