"""Text rules for node ids and exchange lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters up to U+0020 count as white space at the ends of a line, the way
# Java's String.trim sees it.  Spark's trim removes only spaces.
_EDGE_SPACE = r"^[\x00-\x20]+|[\x00-\x20]+$"

# Characters that the tab/comma exchange formats cannot carry inside an id.
_ADJACENCY_UNSAFE = "[\t,\r\n]"
_LINE_UNSAFE = "[\t\r\n]"


def strip_line(col: Column) -> Column:
    """Remove characters <= U+0020 from both ends."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def host_of(node: Column) -> Column:
    """Host of a URL-like id: the text between the first '://' and the next '/', '?' or the end,
    lower-cased.  NULL when the id has no '://'."""
    return F.when(
        F.instr(node, "://") > 0,
        F.lower(F.regexp_extract(node, r"://([^/?]*)", 1)),
    )


def unsafe_for_adjacency(col: Column) -> Column:
    """True when the id holds a tab, comma, CR or LF."""
    return col.rlike(_ADJACENCY_UNSAFE)


def unsafe_for_line(col: Column) -> Column:
    """True when the text holds a tab, CR or LF."""
    return col.rlike(_LINE_UNSAFE)
