"""Probability → class and probability → action-tier expressions.

Class and tier are taken from the unrounded probability, so a score stored as
0.60000 can still be High.  The class rounds half to even (0.5 gives 0).  A
NULL probability falls through to the Low tier.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default action-tier cut points: Critical, High, Medium (Low below the last).
DEFAULT_TIER_CUTS = (0.60, 0.35, 0.15)
TIER_NAMES = ("Critical", "High", "Medium", "Low")


def predicted_class(p: Column) -> Column:
    """0/1 class: probability rounded half to even; NULL stays NULL."""
    return F.bround(p, 0).cast(T.ShortType())


def risk_tier(p: Column, cuts: tuple[float, float, float] = DEFAULT_TIER_CUTS) -> Column:
    """Critical / High / Medium / Low by descending cut points; NULL gives Low."""
    c1, c2, c3 = cuts
    if not (c1 > c2 > c3):
        raise ValueError("tier cuts must be strictly decreasing")
    return (F.when(p >= F.lit(c1), "Critical")
            .when(p >= F.lit(c2), "High")
            .when(p >= F.lit(c3), "Medium")
            .otherwise("Low"))


def stored_probability(p: Column) -> Column:
    """The probability as stored: half away from zero to 5 places, decimal(6,5)."""
    return F.round(p.cast(T.DecimalType(38, 18)), 5).cast(T.DecimalType(6, 5))
