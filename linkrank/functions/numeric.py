"""Numeric rules of the rank computation.

The damping factor is a 32-bit float: ``0.85`` means ``0.8500000238418579``, and
the retained share ``1 - d`` is a float32 subtraction, ``0.1499999761581421``.
Both constants are narrowed on the Spark driver and enter the plan as double
literals, so the executors do plain double arithmetic.

Every round is rounded to six decimals, half-even on the exact binary value of
the double.  Spark's ``round`` rounds half-up and ``bround`` works on the
decimal form, so both disagree with that rule near ties; ``format_number`` with
a pattern uses ``DecimalFormat`` (half-even, exact value, US symbols), which
matches it, and stays inside whole-stage code generation.
"""

from __future__ import annotations

import math
import struct
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DAMPING = 0.85

# Pattern for six fixed decimals without grouping separators.
SIX_DECIMALS = "#.000000"


def float32(value: float) -> float:
    """Round a double to the nearest float32 and widen it back."""
    return struct.unpack("f", struct.pack("f", float(value)))[0]


@dataclass(frozen=True)
class Damping:
    """Damping as typed by the user plus the two float32 constants derived from it."""

    written: float
    factor: float
    keep: float

    @classmethod
    def of(cls, value: float | "Damping" = DEFAULT_DAMPING) -> "Damping":
        if isinstance(value, Damping):
            return value
        value = float(value)
        if math.isnan(value) or not 0.0 <= value <= 1.0:
            raise ValueError(f"damping must lie in [0, 1], got {value!r}")
        factor = float32(value)
        # The difference of two float32 values is exact in double precision, so
        # narrowing it once gives the float32 subtraction result.
        keep = float32(1.0 - factor)
        return cls(value, factor, keep)


def round6(col: Column | str) -> Column:
    """Round to six decimals, half-even on the exact binary value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.call_function("format_number", c, F.lit(SIX_DECIMALS)).cast("double")


# A finite decimal number with a dot, optionally signed, with an optional
# Java-style exponent such as ``1.0E-6``.  NaN, infinities, decimal commas and
# bare integers do not match.
DECIMAL_WITH_DOT = r"^[+-]?[0-9]+\.[0-9]+([eE][+-]?[0-9]+)?$"


def is_decimal_text(col: Column) -> Column:
    """True when ``col`` is a finite decimal number written with a dot."""
    return F.coalesce(col.rlike(DECIMAL_WITH_DOT), F.lit(False))


def java_double_text(col: Column | str) -> Column:
    """Print a double the way Java's ``Double.toString`` does (``1.0``, ``0.25``, ``1.0E-6``)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")
