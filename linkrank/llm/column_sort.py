"""Order and common prefixes of many strings at once, built one column of symbols at a time."""

from __future__ import annotations

import numpy as np


def prefix_classes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Number the ``length``-byte strings of ``text`` that begin at ``starts``; equal ones share a number.

    Numbers follow the strings' order.  Each round puts the next symbol in front of every string: a
    stable sort by that symbol turns the order of the shorter strings into that of the longer ones,
    and two neighbours still have all symbols in common if they had before and the new ones match.
    """
    order = np.arange(len(starts), dtype=np.int32)
    common = np.zeros(len(starts), np.int32)
    for column in range(length - 1, -1, -1):
        symbol = text[starts[order] + column]
        step = np.argsort(symbol, kind="stable")
        order, common, symbol = order[step], common[step], symbol[step]
        differs = np.zeros(len(order), bool)
        differs[1:] = (symbol[1:] != symbol[:-1]) | (common[1:] != common[:-1])
        common = np.cumsum(differs, dtype=np.int32)
    out = np.empty_like(common)
    out[order] = common
    return out
