"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, scale: int) -> Column:
    """Round with halves away from zero, as SQL NUMERIC rounding does.

    Going through a decimal first makes the result independent of the binary
    representation of the double (1.005 rounds to 1.01).
    """
    return F.round(col(c).cast("decimal(28,9)"), scale).cast("double")


def floor_hour(c: str | Column) -> Column:
    """The UTC hour an instant falls in (session zone is UTC)."""
    return F.date_trunc("hour", col(c))


def weekday_sunday0(c: str | Column) -> Column:
    """Day of week with 0 = Sunday through 6 = Saturday."""
    return (F.dayofweek(col(c)) - 1).cast("int")


def weekday_monday0(c: str | Column) -> Column:
    """Day of week with 0 = Monday through 6 = Sunday."""
    return F.weekday(col(c)).cast("int")


def is_weekend_flag(c: str | Column) -> Column:
    """1 on Saturday or Sunday, else 0."""
    return F.when(F.weekday(col(c)) >= 5, 1).otherwise(0).cast("int")


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in minutes with fractions; NULL if either side is NULL."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(60_000_000.0)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def haversine_km(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """Great-circle distance in km; NULL if any coordinate is NULL.

    ``a`` is capped at 1 with ``when`` rather than ``least``, which would turn a
    NULL into 1.
    """
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = p2 - p1
    dlam = F.radians(col(lon2)) - F.radians(col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(a))


def hash_id(c: str | Column, length: int = 16) -> Column:
    """First ``length`` hex characters of the unsalted SHA-256 of the text; NULL stays NULL."""
    return F.substring(F.sha2(col(c).cast("string"), 256), 1, length)


def month_label(c: str | Column) -> Column:
    """``YYYY-MM`` of an instant in UTC."""
    return F.date_format(col(c), "yyyy-MM")


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def avg_where(c: str | Column, cond: Column) -> Column:
    """Mean of non-null values of ``c`` on rows where ``cond`` holds."""
    return F.avg(F.when(cond, col(c)))
