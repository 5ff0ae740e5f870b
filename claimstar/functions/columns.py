"""Column expressions shared by the loads and the analytics.

All are built from Spark's built-in functions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

# The open end of a Type 2 version and the start of the unknown member.
OPEN_END = dt.date(9999, 12, 31)
UNKNOWN_START = dt.date(1900, 1, 1)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: str | Column) -> Column:
    """The calendar key ``yyyymmdd`` of a date, as an int."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast(IntegerType())


def year_month(d: str | Column) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(col(d), "yyyy-MM")


def differs(a: str | Column, b: str | Column) -> Column:
    """Null-safe inequality: NULL vs NULL is equal, NULL vs a value differs."""
    return ~col(a).eqNullSafe(col(b))


def later_of(ts: str | Column, day: str | Column) -> Column:
    """The later of a timestamp and a date taken at midnight, ignoring NULLs."""
    return F.greatest(col(ts).cast("timestamp_ntz"), col(day).cast("timestamp_ntz"))


def _as_integer(c: Column, scale: int) -> Column:
    """``c * 10**scale`` as an exact integer-valued decimal(38,0)."""
    if scale:
        c = c * F.lit(10**scale)
    return c.cast(DecimalType(38, 0))


def round_div(
    num: str | Column,
    den: str | Column,
    scale: int,
    *,
    num_scale: int = 2,
    den_scale: int = 0,
    factor: int = 1,
) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places, exactly.

    Spark's decimal division keeps only a few fractional digits before a second
    rounding, which can move a result by one unit in the last place. Here the
    quotient is formed in integers: with ``n`` and ``d`` scaled to whole
    numbers, ``floor((2|n|·10^s + |d|) / (2|d|))`` is the magnitude, and the
    floor is taken with an exact remainder. NULL when ``den`` is 0 or NULL.
    """
    n = _as_integer(col(num), num_scale) * F.lit(factor)
    d = _as_integer(col(den), den_scale)
    shift = scale + den_scale - num_scale
    abs_n = F.abs(n).cast(DecimalType(38, 0))
    abs_d = F.abs(d).cast(DecimalType(38, 0))
    if shift >= 0:
        top = (abs_n * F.lit(2 * 10**shift)).cast(DecimalType(38, 0)) + abs_d
        bottom = (abs_d * F.lit(2)).cast(DecimalType(38, 0))
    else:
        top = (abs_n * F.lit(2)).cast(DecimalType(38, 0)) + abs_d * F.lit(10**-shift)
        bottom = (abs_d * F.lit(2 * 10**-shift)).cast(DecimalType(38, 0))
    top = top.cast(DecimalType(38, 0))
    bottom = bottom.cast(DecimalType(38, 0))
    whole = ((top - (top % bottom)) / bottom).cast(DecimalType(38, 0))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (whole != 0), -whole).otherwise(whole)
    value = (signed / F.lit(10**scale)).cast(DecimalType(38, scale)) if scale else signed
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None)).otherwise(value)


def round_div_long(num: str | Column, den: str | Column) -> Column:
    """``num / den`` of integers rounded half away from zero to a whole number, as long."""
    return round_div(num, den, 0, num_scale=0, den_scale=0).cast(LongType())


def uniform_draw(seed: int, row_id: str | Column, tag: str) -> Column:
    """A reproducible draw in [0, 1) from a hash of (seed, row id, column tag).

    The value depends only on its inputs, never on partitioning or task order.
    """
    bits = F.xxhash64(F.lit(seed), col(row_id), F.lit(tag))
    return F.pmod(bits, F.lit(1 << 53)).cast("double") / float(1 << 53)


def uniform_int(seed: int, row_id: str | Column, tag: str, low: int, high: int) -> Column:
    """A reproducible whole number drawn uniformly from ``low..high`` inclusive."""
    span = high - low + 1
    return (F.pmod(F.xxhash64(F.lit(seed), col(row_id), F.lit(tag)), F.lit(span)) + F.lit(low)).cast(LongType())
