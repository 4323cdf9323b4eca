"""Exact half-away-from-zero rounding of means and shares.

Scores carry four decimals, so the mean of n scores is the rational number
S / (10000 n) with S an integer.  Rounding it in integer arithmetic gives the
exactly rounded value, independent of summation order and of how a binary
double happens to sit near a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(x: Column, y: Column) -> Column:
    """Exact floor of x / y for non-negative 64-bit integers, y > 0."""
    return ((x - F.pmod(x, y)) / y).cast("bigint")


def mean4(score, weight=None) -> Column:
    """Aggregate: mean of a four-decimal score column, rounded half away from zero to 4 places.

    `weight` (optional) counts each row that many times.
    """
    s = _c(score)
    w = F.lit(1).cast("bigint") if weight is None else _c(weight).cast("bigint")
    units = F.round(s * F.lit(10000)).cast("bigint")
    total = F.sum(units * w)
    n = F.sum(F.when(s.isNotNull(), w))
    rounded = _floor_div(F.abs(total) * 2 + n, n * 2)
    return F.when(n > 0, F.signum(total) * rounded / F.lit(10000.0))


def share2(part, whole) -> Column:
    """part * 100 / whole rounded half away from zero to 2 places (non-negative counts)."""
    p = _c(part).cast("bigint")
    w = _c(whole).cast("bigint")
    return F.when(w > 0, _floor_div(p * 20000 + w, w * 2) / F.lit(100.0))
