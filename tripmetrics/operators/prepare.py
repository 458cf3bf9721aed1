"""Row-level preparation: calendar features, holiday flags, timings, distances, pseudonyms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.columns import (
    haversine_km,
    hash_id,
    is_weekend_flag,
    minutes_between,
    weekday_monday0,
)
from tripmetrics.functions.stats import bounded_broadcast

# A holiday calendar has at most one row per date, so a few thousand rows cover centuries.
CALENDAR_MAX_ROWS = 100_000


def add_time_features(df: DataFrame, ts_col: str = "request_time") -> DataFrame:
    """Add ``hour``, ``weekday`` (0 = Monday), ``is_weekend``, ``date``, ``month`` and ISO ``week``."""
    ts = F.col(ts_col)
    return df.withColumns({
        "hour": F.hour(ts),
        "weekday": weekday_monday0(ts),
        "is_weekend": is_weekend_flag(ts),
        "date": F.to_date(ts),
        "month": F.month(ts),
        "week": F.weekofyear(ts),
    })


def add_holiday_flag(df: DataFrame, calendar: DataFrame | None, country: str = "IN",
                     date_col: str = "date") -> DataFrame:
    """Add 0/1 ``is_holiday``: 1 when ``calendar`` lists ``date_col`` for ``country``.

    The calendar is reduced to the distinct dates of one country, so a holiday
    listed twice cannot repeat rows, and it is broadcast after a size check.
    Without a calendar every row gets 0.
    """
    if calendar is None:
        return df.withColumn("is_holiday", F.lit(0))
    dates = (
        calendar.where(F.col("country") == F.lit(country))
        .select(F.col("date").alias("__holiday")).distinct()
    )
    dates = bounded_broadcast(dates, CALENDAR_MAX_ROWS)
    return (
        df.join(dates, F.col(date_col) == F.col("__holiday"), "left")
        .withColumn("is_holiday", F.col("__holiday").isNotNull().cast("int"))
        .drop("__holiday")
    )


def add_trip_timings(trips: DataFrame) -> DataFrame:
    """Add ``wait_time_min`` (pickup - request) and replace ``duration_min`` (dropoff - pickup)."""
    return trips.withColumns({
        "wait_time_min": minutes_between("request_time", "pickup_ts"),
        "duration_min": minutes_between("pickup_ts", "dropoff_ts"),
    })


def trip_distance(df: DataFrame, lat1: str = "pickup_lat", lon1: str = "pickup_lon",
                  lat2: str = "dropoff_lat", lon2: str = "dropoff_lon", out: str = "haversine_km") -> DataFrame:
    """Add the great-circle distance in km between two coordinate pairs."""
    return df.withColumn(out, haversine_km(lat1, lon1, lat2, lon2))


def hash_ids(df: DataFrame, cols: Sequence[str] = ("rider_id", "driver_id"), length: int = 16) -> DataFrame:
    """Replace id columns by the first ``length`` hex characters of their SHA-256; NULL stays NULL."""
    return df.withColumns({c: hash_id(c, length) for c in cols})


def to_utc(df: DataFrame, col: str) -> DataFrame:
    """Read a wall-clock timestamp without zone as a UTC instant, whatever the session zone."""
    c = F.col(col)
    instant = F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
        F.date_part(F.lit("SECOND"), c), F.lit("UTC"),
    )
    return df.withColumn(col, F.when(c.isNotNull(), instant))
