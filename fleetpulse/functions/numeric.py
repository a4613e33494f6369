"""Exact decimal arithmetic helpers.

Spark divides decimals at a bounded scale and then rounds, so rounding that
quotient again to 3 or 4 places can round twice.  ``with_exact_ratio`` works on
the unscaled integers instead: for a/b rounded half away from zero to k places,
with N = A*10^(sb+k) and D = B*10^sa (A, B the unscaled values), it takes
remainder r = |N| mod |D| and q = (|N| - r) / |D|, a whole number, adds one when
2r >= |D|, and restores the sign.  All of it stays in decimal(38,0), so the
result is exact for any inputs whose unscaled values fit there.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT38 = T.DecimalType(38, 0)


def _unscaled(col: str, scale: int, extra_digits: int):
    """col * 10^(scale + extra_digits) as decimal(38,0) (exact for values of that scale)."""
    shifted = F.col(col).cast(T.DecimalType(38, scale)) * F.lit(Decimal(10 ** (scale + extra_digits))).cast(_INT38)
    return shifted.cast(_INT38)


def with_exact_ratio(df: DataFrame, out: str, num: str, den: str, places: int,
                     num_scale: int, den_scale: int, precision: int = 18) -> DataFrame:
    """Add ``out`` = num / den rounded half away from zero to ``places``.

    NULL when either input is NULL or the denominator is 0.  ``num_scale`` and
    ``den_scale`` are the declared decimal scales (0 for integers).  The result
    type is ``decimal(precision, places)``.
    """
    n, d, q, r = (f"_{out}_{x}" for x in "ndqr")
    df = df.withColumns({
        n: _unscaled(num, num_scale, den_scale + places),
        d: _unscaled(den, den_scale, 0) * F.lit(Decimal(10 ** num_scale)).cast(_INT38),
    })
    df = df.withColumn(d, F.col(d).cast(_INT38))
    size, base = F.abs(F.col(n)), F.nullif(F.abs(F.col(d)), F.lit(0).cast(_INT38))
    df = df.withColumn(r, F.try_mod(size, base).cast(_INT38))
    df = df.withColumn(q, F.try_divide((size - F.col(r)).cast(_INT38), base).cast(_INT38))
    magnitude = F.col(q) + F.when(F.lit(2) * F.col(r) >= F.abs(F.col(d)), 1).otherwise(0)
    signed = F.when((F.col(n) < 0) != (F.col(d) < 0), -magnitude).otherwise(magnitude)
    # decimal(36-k,0) * decimal(k+1,k) has precision 38 and keeps all k places
    unit = F.lit(10 ** -places if places else 1).cast(T.DecimalType(places + 1, places))
    value = (signed.cast(T.DecimalType(36 - places, 0)) * unit).cast(T.DecimalType(precision, places))
    return df.withColumn(out, value).drop(n, d, q, r)


def exact_mean(col: str, places: int) -> Column:
    """Aggregate: mean of a decimal column of at most 6 digits, rounded once, half away from zero.

    The quotient of sum and count keeps 26 places, far beyond the nearest that a
    mean of this many digits can come to a tie without being one."""
    return F.round(F.try_divide(F.sum(col), F.count(col)), places)
