"""Exact decimal rounding of ratios, half to even.

Scores and percentages are ratios of counts rounded to one decimal with ties
going to the even digit, decided on the exact ratio rather than on its
floating-point image (1 of 16 = 6.25 rounds to 6.2). Doing it with integer
quotient and remainder keeps the rule exact and inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even_tenths(numerator: Column, denominator: Column) -> Column:
    """Round ``numerator / denominator`` to whole tenths, as a long count of tenths.

    Both inputs are non-negative integer columns and the denominator is
    positive. ``half_even_tenths(25, 4)`` is 62 (6.25 -> 6.2).
    """
    scaled = numerator.cast("long") * F.lit(10)
    den = denominator.cast("long")
    quotient = F.floor(scaled / den).cast("long")
    remainder = scaled - quotient * den
    round_up = (remainder * 2 > den) | ((remainder * 2 == den) & (quotient % 2 == 1))
    return quotient + F.when(round_up, F.lit(1)).otherwise(F.lit(0))


def tenths_to_double(tenths: Column) -> Column:
    """Turn a count of tenths into the double it stands for."""
    return (tenths.cast("double") / F.lit(10.0))


def round_ratio(numerator: Column, denominator: Column) -> Column:
    """``round(numerator / denominator, 1)`` half-even on the exact ratio, as a double."""
    return tenths_to_double(half_even_tenths(numerator, denominator))
