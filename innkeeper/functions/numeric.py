"""Exact ratios.

``avg`` and decimal division round intermediate results; reported shares and
means here are computed from exact sums and counts and rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNSCALE = 10_000  # inputs carry at most four decimal places (money has two)


def _unscaled(c: Column) -> Column:
    return (c.cast("decimal(38,4)") * F.lit(_UNSCALE)).cast("decimal(38,0)")


def exact_round_ratio(num: Column, den: Column, places: int, multiplier: int = 1) -> Column:
    """``round(multiplier * num / den, places)`` with halves away from zero, as a double.

    ``num`` and ``den`` are integer or decimal columns.  The quotient is formed
    on unscaled integers as ``(2·|n|·m·10^p + |d|) div (2·|d|)``, which is the
    correctly rounded value, so no intermediate rounding can move a result
    across a half.  NULL when ``den`` is zero or NULL.
    """
    n, d = _unscaled(num), _unscaled(den)
    sign = F.signum(n) * F.signum(d)
    scale = F.lit(2 * multiplier * 10 ** places).cast("decimal(38,0)")
    top = F.abs(n) * scale + F.abs(d)
    bottom = F.abs(d) * F.lit(2).cast("decimal(38,0)")
    q = F.call_function("div", top, bottom)
    value = (q * sign).cast("decimal(38,0)") / F.lit(10 ** places).cast("decimal(38,0)")
    return F.when(d != 0, value.cast(f"decimal(38,{places})").cast("double"))


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` as a double from an exact sum, NULL for an empty group."""
    return F.when(count != 0, total.cast("double") / count.cast("double"))
