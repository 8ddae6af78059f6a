"""Exact rounding of means and shares.

Reports show means rounded half away from zero on the exact value, the way
a SQL database rounds a DECIMAL average. Dividing two doubles first would
land just beside a tie (23/80*100 is 28.749999...), so these helpers round
the exact fraction num/den with integer arithmetic and convert to double
only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_ratio(num: str | Column, den: str | Column, digits: int) -> Column:
    """num / den rounded half away from zero to `digits` places, as double.

    num and den are whole numbers (counts, sums of integers, or sums scaled
    to integers); den must be positive. Null when den is null or zero.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    scale = 10**digits
    a = F.abs(n) * F.lit(2 * scale) + d
    twice = d * F.lit(2)
    # floor(a / twice) with exact integer arithmetic.
    q = (a - F.pmod(a, twice)) / twice
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, (signed.cast("decimal(38,0)") / F.lit(scale)).cast("double"))


def round_mean(total: str | Column, count: str | Column, digits: int) -> Column:
    """Mean of whole numbers total/count rounded half away from zero."""
    return round_ratio(total, count, digits)


def round_decimal(value: str | Column, digits: int) -> Column:
    """A decimal value rounded half away from zero, as double."""
    return F.round(_col(value), digits).cast("double")
