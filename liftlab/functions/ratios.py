"""Exact half-up rounding of ratios of counts and money.

Rounding a floating-point quotient differs between engines at ties and can
round twice. These helpers divide integers exactly: for non-negative n and a
positive d, round_half_up(n / d, dp) = floor((2 * 10^dp * n + d) / (2 * d)) / 10^dp,
with the sign of n applied afterwards (half away from zero). A zero or null
divisor gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(numerator: Column | str, denominator: Column | str, dp: int) -> Column:
    """numerator / denominator rounded half up to dp decimals, as a double."""
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    scale = 10**dp
    a = F.abs(n) * F.lit(2 * scale) + d
    b = d * F.lit(2)
    quotient = (a - F.pmod(a, b)) / b
    return F.when(d > 0, F.signum(n) * quotient / F.lit(float(scale)))


def percent(numerator: Column | str, denominator: Column | str, dp: int = 2) -> Column:
    """100 * numerator / denominator rounded half up to dp decimals."""
    return rounded_ratio(_col(numerator).cast("long") * F.lit(100), denominator, dp)


def cents(amount: Column | str) -> Column:
    """A decimal money amount as whole cents (bigint)."""
    return (_col(amount) * F.lit(100)).cast("long")


def money_ratio(amount: Column | str, denominator: Column | str) -> Column:
    """Decimal amount / count rounded half up to whole cents, as a double."""
    return rounded_ratio(cents(amount), _col(denominator).cast("long") * F.lit(100), 2)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Unrounded numerator / denominator as a double; null when the divisor is 0."""
    d = _col(denominator).cast("double")
    return F.when(d != 0, _col(numerator).cast("double") / d)
