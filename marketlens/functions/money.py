"""Exact money arithmetic.

Prices, freight and payments arrive as doubles but stand for amounts with two
decimals.  Summing doubles makes a result on a rounding tie depend on the order
of summation, so sums run over ``decimal(18,2)`` amounts and means are rounded
half up (away from zero) from the exact rational value with integer arithmetic.
All helpers build JVM-side expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
# Wide enough for sums over any realistic number of rows.
TOTAL = DecimalType(38, 2)
WHOLE = DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A double amount as an exact two-decimal value (rounded half up)."""
    return _col(c).cast(MONEY)


def exact_sum(c: Column | str) -> Column:
    """Aggregate: exact sum of a money column, as ``decimal(38,2)``."""
    return F.sum(money(c)).cast(TOTAL)


def half_up(c: Column | str, places: int) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(_col(c), places).cast("double")


def to_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def half_up_quotient(
    numerator: Column | str,
    denominator: Column | str,
    places: int,
    numerator_scale: int = 0,
) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``.

    ``numerator`` is an exact value with at most ``numerator_scale`` decimals (an
    integer count or sum, or a money sum with scale 2); ``denominator`` is a
    positive whole number (a row count) or an exact amount with the same scale as
    the numerator when ``numerator_scale`` is 0.  The quotient is computed with
    integer division on unscaled values, so no intermediate rounding can move a
    value across a half:  ``q = (2·|u|·10^p + d·10^s) div (2·d·10^s)``.
    Returns null when the denominator is zero or null.
    """
    scale = 10**numerator_scale
    unit = 10**places
    u = (_col(numerator) * F.lit(scale)).cast(WHOLE)
    d = _col(denominator).cast(WHOLE)
    q = F.call_function(
        "div",
        (F.abs(u) * F.lit(2 * unit) + d * F.lit(scale)).cast(WHOLE),
        (d * F.lit(2 * scale)).cast(WHOLE),
    )
    signed = F.when(u < 0, -q).otherwise(q)
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(float(unit))
    )
