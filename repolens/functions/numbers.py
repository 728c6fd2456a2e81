"""Exact rounding to one decimal, halves towards +infinity.

Means are formed from integer sums and counts and rounded in integer
arithmetic, so results do not depend on row or partition order and a mean of
exactly 0.25 h gives 0.3 while -0.25 h gives -0.2.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(numerator, denominator) -> Column:
    """Integer division rounding towards -infinity, for a positive denominator."""
    n, d = _col(numerator), _col(denominator)
    # n - pmod(n, d) is an exact multiple of d, so rounding the quotient only
    # removes floating-point noise; truncation could land one below.
    return F.round((n - F.pmod(n, d)) / d).cast("long")


def tenths_of_ratio(numerator, denominator) -> Column:
    """``floor(10 * n / d + 1/2)`` exactly, for integers n and d > 0."""
    n, d = _col(numerator).cast("long"), _col(denominator).cast("long")
    return floor_div(n * F.lit(20) + d, d * F.lit(2))


def tenths_of_mean(total_seconds, count) -> Column:
    """Tenths of an hour of the mean of ``count`` integer second values that
    sum to ``total_seconds``, halves up: ``floor(10 * mean / 3600 + 1/2)``."""
    return tenths_of_ratio(total_seconds, _col(count).cast("long") * F.lit(3600))


def round_half_up_tenths(tenths) -> Column:
    """Hours as a double from integer tenths."""
    return _col(tenths).cast("double") / F.lit(10.0)
