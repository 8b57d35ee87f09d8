"""Guarded and exactly rounded ratios.

``safe_ratio`` divides as doubles and yields NULL for a zero or NULL divisor.
``rounded_ratio`` rounds half up to a number of decimals from the exact
quotient of two integers: it works in integer arithmetic, so large sums never
pick up binary floating point error or a second rounding step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or either is NULL."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def rounded_ratio(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    Both operands are integers.  The result is a double carrying the exactly
    rounded decimal value; it is NULL when ``den`` is 0 or either is NULL.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    scale = 10**places
    # (2 * scale * |n| + |d|) div (2 * |d|) is |n| / |d| * scale rounded half up,
    # computed with exact integer division.
    twice = F.abs(n) * F.lit(2 * scale) + F.abs(d)
    rounded = F.call_function("div", twice, F.abs(d) * F.lit(2))
    signed = rounded * F.signum(n).cast("long") * F.signum(d).cast("long")
    value = signed.cast("decimal(38,0)").cast(f"decimal(38,{places})") / F.lit(scale)
    return F.when(d != 0, value.cast("double"))
