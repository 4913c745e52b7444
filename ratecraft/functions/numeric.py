"""Exact numeric helpers built from Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(a: Column, b: Column) -> Column:
    """Integer floor division of longs for a positive divisor, exact for any sign of ``a``."""
    return (a - F.pmod(a, b)) / b


def round_ratio_half_up(total: Column, count: Column, places: int = 3) -> Column:
    """``total / count`` rounded to ``places`` decimals, exact halves going up.

    Works on the integer numerator and denominator, so a mean such as 323/80
    rounds to 4.038 no matter how the quotient would be represented as a double.
    ``count`` must be positive; ``total`` must be an integer column.
    """
    scale = 10 ** places
    num = F.lit(2 * scale).cast("long") * total.cast("long") + count.cast("long")
    den = F.lit(2).cast("long") * count.cast("long")
    return floor_div(num, den).cast("double") / F.lit(float(scale))


def clear_negative_zero(c: Column) -> Column:
    """Maps -0.0 to 0.0 and leaves every other value unchanged."""
    return c + F.lit(0.0)
