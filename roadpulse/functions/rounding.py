"""Rounding and number formatting that match decimal rounding of the exact
binary value of a double, ties to even.

Spark's ``round`` rounds half up and ``bround`` rounds the decimal form of
the double; both differ from rounding the exact binary value on values such
as 0.3125 (exact) or 39/80. The recipe below stays in native expressions:
take ``p = x * 10^d`` and ``rint(p)``; only when ``p`` lands exactly on a
half does the sign of the product's rounding error (found with Dekker's
split) decide the direction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEKKER_SPLIT = 134217729.0  # 2^27 + 1


def round_half_even(x: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals by its exact binary value,
    ties to even. Nulls stay null; NaN and infinities pass through."""
    m = F.lit(float(10**digits))
    p = x * m
    fl = F.floor(p).cast("double")
    at_half = (p - fl) == F.lit(0.5)
    c = x * F.lit(_DEKKER_SPLIT)
    hi = c - (c - x)
    err = (hi * m - p) + (x - hi) * m
    rounded = (
        F.when(~at_half, F.rint(p))
        .when(err > 0, fl + F.lit(1.0))
        .when(err < 0, fl)
        .otherwise(F.rint(p))
    )
    finite = ~(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.when(finite, rounded / m).otherwise(x)


def format_fixed(x: Column, digits: int) -> Column:
    """Text of ``x`` rounded as in :func:`round_half_even` with exactly
    ``digits`` decimals; null stays null. Formatting after rounding keeps
    Spark's half-up ``format_string`` from changing the digits."""
    r = round_half_even(x, digits)
    return F.when(r.isNull(), F.lit(None).cast("string")).otherwise(
        F.format_string(f"%.{digits}f", r)
    )
