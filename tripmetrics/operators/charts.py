"""Chart-ready datasets: density samples, heat matrices, animation frames, series and fits.

Rendering is left to the caller; each function returns the table a chart draws.
Samples are chosen by a hash of the seed and the trip id, so they do not depend
on input order or partitioning and every qualifying trip is equally likely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.columns import weekday_monday0
from tripmetrics.operators.base import COMPLETED, status_is, trips_once
from tripmetrics.operators.demand import time_bucket

HOURS = list(range(24))


def sample_order(seed: int, key: str = "trip_id") -> list[Column]:
    """Sort keys of a seeded uniform sample: MD5 of ``"<seed>:<key>"``, then the key itself."""
    return [F.md5(F.concat(F.lit(f"{seed}:"), F.col(key))), F.col(key)]


def pickup_density_points(trips: DataFrame, lat_col: str = "pickup_lat", lon_col: str = "pickup_lon",
                          max_points: int = 20_000, seed: int = 42, deduplicated: bool = False) -> DataFrame:
    """At most ``max_points`` pickup coordinates of trips of any status, as a seeded uniform sample.

    The top-k runs per partition and merges ``max_points`` rows per partition.
    """
    t = trips_once(trips, [lat_col, lon_col], where=F.col(lat_col).isNotNull() & F.col(lon_col).isNotNull(),
                   deduplicated=deduplicated)
    return t.orderBy(*sample_order(seed)).limit(max_points).select("trip_id", lat_col, lon_col)


def weekday_hour_matrix(trips: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Request counts with one row per observed day name (Monday first) and 24 hour columns.

    Cells without requests are NULL. The pivot values are fixed, so no extra
    job is needed to discover them.
    """
    t = trips_once(trips, [F.date_format("request_time", "EEEE").alias("day_name"),
                           weekday_monday0("request_time").alias("__dow"), F.hour("request_time").alias("__hour")],
                   deduplicated=deduplicated)
    wide = t.groupBy("__dow", "day_name").pivot("__hour", HOURS).count()
    return wide.orderBy("__dow").select("day_name", *[F.col(str(h)).alias(f"hour_{h}") for h in HOURS])


def pickup_frames(trips: DataFrame, limit: int = 30_000, deduplicated: bool = False) -> DataFrame:
    """The first ``limit`` completed trips with pickup coordinates, by request time then trip id."""
    t = trips_once(trips, ["request_time", "pickup_lat", "pickup_lon", "surge_multiplier"],
                   where=status_is(COMPLETED) & F.col("pickup_lat").isNotNull() & F.col("pickup_lon").isNotNull(),
                   deduplicated=deduplicated)
    return (
        t.orderBy("request_time", "trip_id").limit(limit)
        .select("trip_id", "pickup_lat", "pickup_lon", F.date_format("request_time", "HH:00").alias("hour_label"),
                "surge_multiplier")
    )


def demand_series(trips: DataFrame, freq: str = "h", deduplicated: bool = False) -> DataFrame:
    """Requests per time bucket over all zones with a boolean weekend flag; empty buckets are absent."""
    t = trips_once(trips, [time_bucket("request_time", freq).alias("hour")], deduplicated=deduplicated)
    return (
        t.groupBy("hour").agg(F.count(F.lit(1)).alias("demand"))
        .withColumn("is_weekend", F.weekday("hour") >= 5)
        .orderBy("hour")
    )


def _fit_rows(trips: DataFrame, max_km: float, deduplicated: bool) -> DataFrame:
    return trips_once(
        trips, ["distance_km", "fare_amount"],
        where=status_is(COMPLETED) & F.col("fare_amount").isNotNull() & F.col("distance_km").isNotNull()
        & (F.col("distance_km") < max_km),
        deduplicated=deduplicated,
    )


def fare_distance_fit(trips: DataFrame, max_km: float = 50.0, points: int = 100,
                      deduplicated: bool = False) -> DataFrame:
    """Least-squares line of fare on distance, evaluated at ``points`` evenly spaced distances.

    Slope, intercept and R² come from one aggregate over all fit rows; the
    curve is generated from that single row with ``explode``.
    """
    fit = _fit_rows(trips, max_km, deduplicated).agg(
        F.regr_slope("fare_amount", "distance_km").alias("slope"),
        F.regr_intercept("fare_amount", "distance_km").alias("intercept"),
        F.regr_r2("fare_amount", "distance_km").alias("r2"),
        F.min("distance_km").alias("__lo"),
        F.max("distance_km").alias("__hi"),
    )
    curve = fit.select(F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"), "*").where(
        F.col("__lo").isNotNull())
    dist = F.col("__lo") + F.col("point") * (F.col("__hi") - F.col("__lo")) / F.lit(float(points - 1))
    return curve.select(
        F.col("point").cast("int").alias("point"), dist.alias("distance_km"),
        (F.col("intercept") + F.col("slope") * dist).alias("fitted_fare"),
        "slope", "intercept", "r2",
    ).orderBy("point")


def fare_distance_sample(trips: DataFrame, max_km: float = 50.0, n: int = 10_000, seed: int = 42,
                         deduplicated: bool = False) -> DataFrame:
    """A seeded uniform sample of at most ``n`` fit rows for the scatter behind the fitted line."""
    return _fit_rows(trips, max_km, deduplicated).orderBy(*sample_order(seed)).limit(n)


def trip_distribution_histograms(trips: DataFrame, distance_bin_km: float = 1.0, duration_bin_min: float = 5.0,
                                 deduplicated: bool = False) -> DataFrame:
    """Counts of completed trips per distance bin and per duration bin, in one scan and one shuffle."""
    t = trips_once(trips, ["distance_km", "duration_min"], where=status_is(COMPLETED), deduplicated=deduplicated)
    bins = F.array(
        F.struct(F.lit("distance_km").alias("measure"),
                 (F.floor(F.col("distance_km") / distance_bin_km) * distance_bin_km).cast("double").alias("bin_start")),
        F.struct(F.lit("duration_min").alias("measure"),
                 (F.floor(F.col("duration_min") / duration_bin_min) * duration_bin_min).cast("double")
                 .alias("bin_start")),
    )
    return (
        t.select(F.inline(bins))
        .where(F.col("bin_start").isNotNull())
        .groupBy("measure", "bin_start").agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("measure", "bin_start")
    )


def weekday_weekend_demand(trips: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Mean requests per hour of day on weekdays and on weekend days.

    The divisor counts calendar dates of each type between the first and last
    request date, including dates without requests.
    """
    day_type = F.when(F.weekday("request_time") >= 5, "weekend").otherwise("weekday")
    t = trips_once(trips, [day_type.alias("day_type"), F.hour("request_time").alias("hour_of_day"),
                           F.to_date("request_time").alias("__date")], deduplicated=deduplicated)
    requests = t.groupBy("day_type", "hour_of_day").agg(F.count(F.lit(1)).alias("requests"))
    days = (
        t.agg(F.min("__date").alias("lo"), F.max("__date").alias("hi"))
        .select(F.explode(F.sequence("lo", "hi")).alias("d"))
        .groupBy(F.when(F.weekday("d") >= 5, "weekend").otherwise("weekday").alias("day_type"))
        .agg(F.count(F.lit(1)).alias("days"))
        .select("day_type", "days", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    )
    return (
        days.join(requests, ["day_type", "hour_of_day"], "left")
        .select("day_type", "hour_of_day", F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
                "days", (F.coalesce("requests", F.lit(0)) / F.col("days")).alias("avg_requests"))
        .orderBy("day_type", "hour_of_day")
    )


__all__ = [
    "demand_series", "fare_distance_fit", "fare_distance_sample", "pickup_density_points",
    "pickup_frames", "trip_distribution_histograms", "weekday_hour_matrix", "weekday_weekend_demand",
]
