"""Integer arithmetic helpers with SQL NULL semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trunc_div(c: Column | str, divisor: int) -> Column:
    """Integer quotient with the fraction dropped toward zero (-1500 / 1000 -> -1)."""
    x = _col(c).cast("decimal(38,0)")
    return (x / F.lit(int(divisor))).cast("long")


def half_even_div(c: Column | str, divisor: int) -> Column:
    """Integer quotient rounded to nearest, halves to the even neighbour (2500 / 1000 -> 2)."""
    x = _col(c).cast("decimal(38,0)")
    return F.bround(x / F.lit(int(divisor)), 0).cast("long")


def clamp(c: Column | str, lo, hi) -> Column:
    """Clamp into [lo, hi]; NULL stays NULL (``greatest`` alone would skip it)."""
    x = _col(c)
    return F.when(x.isNull(), F.lit(None)).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))
