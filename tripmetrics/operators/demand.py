"""Demand and supply by place and hour, shortages and peak hours.

Rollups keep NULL keys as groups of their own (SQL semantics); the pandas-style
operators ``compute_demand``, ``compute_supply`` and ``compute_gap`` drop rows
with NULL keys. Text keys compare exactly as stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.functions.columns import (
    avg_where,
    count_where,
    floor_hour,
    safe_ratio,
    weekday_sunday0,
)
from tripmetrics.functions.stats import zscore
from tripmetrics.operators.base import (
    CANCELLED,
    COMPLETED,
    NO_DRIVER,
    ONLINE,
    ON_TRIP,
    status_is,
    trips_once,
)

_FREQ_UNITS = {"h": "hour", "min": "minute", "t": "minute", "d": "day", "s": "second", "w": "week"}


def bucket_duration(freq: str) -> str:
    """Translate a pandas-style frequency (``h``, ``15min``, ``D``) to a Spark window duration."""
    f = freq.strip().lower()
    digits = "".join(ch for ch in f if ch.isdigit())
    unit = f[len(digits):]
    if unit not in _FREQ_UNITS:
        return freq
    return f"{int(digits) if digits else 1} {_FREQ_UNITS[unit]}s"


def time_bucket(c: str, freq: str = "h"):
    """Start of the fixed bucket holding ``c``; buckets align to the Unix epoch."""
    duration = bucket_duration(freq)
    if duration == "1 hours":
        return floor_hour(c)
    return F.window(c, duration)["start"]


# --------------------------------------------------------------------------- demand rollups

def hourly_cell_demand(trips: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Requests by outcome per UTC hour, city, zone and pickup cell (NULL keys are groups)."""
    t = trips_once(
        trips,
        [floor_hour("request_time").alias("hour"), "city", "zone_id", F.col("h3_pickup").alias("h3_index"),
         "status", "surge_multiplier", "fare_amount", "duration_min", "distance_km"],
        deduplicated=deduplicated,
    )
    done = status_is(COMPLETED)
    return t.groupBy("hour", "city", "zone_id", "h3_index").agg(
        F.count(F.lit(1)).alias("requests"),
        count_where(done).alias("completed"),
        count_where(status_is(CANCELLED)).alias("cancelled"),
        count_where(status_is(NO_DRIVER)).alias("no_driver"),
        F.avg("surge_multiplier").alias("avg_surge"),
        avg_where("fare_amount", done).alias("avg_fare"),
        avg_where("duration_min", done).alias("avg_duration"),
        avg_where("distance_km", done).alias("avg_distance"),
    )


def hourly_zone_demand(trips: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Requests, completed trips, cancellations, mean surge and completed fare per hour, city and zone."""
    t = trips_once(
        trips,
        [floor_hour("request_time").alias("hour"), "city", "zone_id", "status", "surge_multiplier", "fare_amount"],
        deduplicated=deduplicated,
    )
    done = status_is(COMPLETED)
    return t.groupBy("hour", "city", "zone_id").agg(
        F.count(F.lit(1)).alias("requests"),
        count_where(done).alias("completed_trips"),
        count_where(status_is(CANCELLED)).alias("cancellations"),
        F.avg("surge_multiplier").alias("avg_surge"),
        avg_where("fare_amount", done).alias("avg_fare"),
    )


def hourly_requests(trips: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Requests per UTC hour and zone, ordered by hour, then busiest zone first."""
    t = trips_once(trips, [floor_hour("request_time").alias("hour"), "zone_id"], deduplicated=deduplicated)
    return (
        t.groupBy("hour", "zone_id").agg(F.count(F.lit(1)).alias("requests"))
        .orderBy(F.col("hour"), F.col("requests").desc(), F.col("zone_id").asc_nulls_last())
    )


def compute_demand(
    trips: DataFrame,
    time_unit: str = "h",
    spatial_col: str = "h3_pickup",
    deduplicated: bool = False,
) -> DataFrame:
    """Demand per time bucket (column ``hour``), spatial key and city; NULL keys are dropped."""
    where = F.col(spatial_col).isNotNull() & F.col("city").isNotNull()
    t = trips_once(
        trips,
        [time_bucket("request_time", time_unit).alias("hour"), spatial_col, "city", "status", "surge_multiplier"],
        where=where,
        deduplicated=deduplicated,
    )
    return t.groupBy("hour", spatial_col, "city").agg(
        F.count("trip_id").alias("demand"),
        count_where(status_is(COMPLETED)).alias("completed"),
        count_where(status_is(CANCELLED)).alias("cancelled"),
        F.avg("surge_multiplier").alias("avg_surge"),
    )


def dropoff_hotspots(trips: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Demand per hour, dropoff cell and city: where trips end."""
    return compute_demand(trips, "h", "h3_dropoff", deduplicated)


def surge_alert_hours(trips: DataFrame, threshold: float = 1.2, deduplicated: bool = False) -> DataFrame:
    """Hour, city and zone groups whose mean surge reaches ``threshold``."""
    t = trips_once(
        trips, [floor_hour("request_time").alias("hour"), "city", "zone_id", "surge_multiplier"],
        deduplicated=deduplicated,
    )
    return (
        t.groupBy("hour", "city", "zone_id")
        .agg(F.count(F.lit(1)).alias("requests"), F.avg("surge_multiplier").alias("avg_surge"))
        .where(F.col("avg_surge") >= F.lit(threshold))
    )


def holiday_demand(trips: DataFrame, dates: Sequence[dt.date | str] | None = None, deduplicated: bool = False) -> DataFrame:
    """Daily requests and mean surge per city, labelled ``holiday`` or ``regular``."""
    dates = list(dates) if dates is not None else list(DEFAULT_HOLIDAY_DATES)
    t = trips_once(
        trips, [F.to_date("request_time").alias("request_date"), "city", "surge_multiplier"],
        deduplicated=deduplicated,
    )
    holiday = F.col("request_date").isin([F.lit(d).cast("date") for d in dates]) if dates else F.lit(False)
    return (
        t.groupBy("request_date", "city")
        .agg(F.count(F.lit(1)).alias("total_requests"), F.avg("surge_multiplier").alias("avg_surge"))
        .withColumn("day_type", F.when(holiday, "holiday").otherwise("regular"))
        .orderBy("request_date", F.col("city").asc_nulls_last())
    )


# Public holidays the holiday report labels by default (India, 2024).
DEFAULT_HOLIDAY_DATES = ("2024-01-01", "2024-01-26", "2024-08-15", "2024-10-02", "2024-10-24", "2024-12-25")


def peak_hour_totals(trips: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Requests per weekday (0 = Sunday), hour of day and city, by weekday then total descending."""
    t = trips_once(
        trips,
        [weekday_sunday0("request_time").alias("weekday"), F.hour("request_time").alias("hour_of_day"), "city"],
        deduplicated=deduplicated,
    )
    return (
        t.groupBy("weekday", "hour_of_day", "city").agg(F.count(F.lit(1)).alias("total_requests"))
        .orderBy("weekday", F.col("total_requests").desc(), "hour_of_day", F.col("city").asc_nulls_last())
    )


def peak_hours(trips: DataFrame, deduplicated: bool = False) -> DataFrame:
    """``peak_hour_totals`` with ``demand_rank``: rank of the hour within its weekday and city.

    The window runs over at most 24 aggregated rows per weekday and city.
    """
    totals = peak_hour_totals(trips, deduplicated)
    w = Window.partitionBy("weekday", "city").orderBy(F.col("total_requests").desc())
    return (
        totals.withColumn("demand_rank", F.rank().over(w).cast("int"))
        .orderBy("weekday", F.col("total_requests").desc(), "hour_of_day", F.col("city").asc_nulls_last())
    )


# --------------------------------------------------------------------------- supply

def hourly_supply(drivers: DataFrame) -> DataFrame:
    """Distinct active (online or on_trip) and available (online) drivers per hour, city and zone.

    Each driver's reports are first reduced to two flags per hour and group, so
    repeated reports collapse in the map-side partial aggregate and no distinct
    aggregate has to copy rows. Groups whose rows are all offline stay, with zeros.
    """
    status = F.col("current_status")
    per_driver = (
        drivers.select(
            floor_hour("driver_status_ts").alias("hour"), "city", "zone_id", "driver_id",
            status.isin(ONLINE, ON_TRIP).cast("int").alias("active"),
            (status == ONLINE).cast("int").alias("available"),
        )
        .groupBy("hour", "city", "zone_id", "driver_id")
        .agg(F.max("active").alias("active"), F.max("available").alias("available"))
    )
    return per_driver.groupBy("hour", "city", "zone_id").agg(
        F.sum(F.when(F.col("driver_id").isNotNull(), F.coalesce("active", F.lit(0))).otherwise(0)).cast("long")
        .alias("active_drivers"),
        F.sum(F.when(F.col("driver_id").isNotNull(), F.coalesce("available", F.lit(0))).otherwise(0)).cast("long")
        .alias("available_drivers"),
    )


def compute_supply(drivers: DataFrame, spatial_col: str = "zone_id", time_unit: str = "h") -> DataFrame:
    """Supply from online and on_trip rows only; groups with NULL keys or only offline rows vanish."""
    status = F.col("current_status")
    keep = status.isin(ONLINE, ON_TRIP) & F.col(spatial_col).isNotNull() & F.col("city").isNotNull()
    per_driver = (
        drivers.where(keep & F.col("driver_id").isNotNull())
        .select(time_bucket("driver_status_ts", time_unit).alias("hour"), spatial_col, "city", "driver_id",
                (status == ONLINE).cast("int").alias("available"))
        .groupBy("hour", spatial_col, "city", "driver_id")
        .agg(F.max("available").alias("available"))
    )
    return per_driver.groupBy("hour", spatial_col, "city").agg(
        F.count(F.lit(1)).alias("active_drivers"),
        F.sum("available").cast("long").alias("available_drivers"),
    )


# --------------------------------------------------------------------------- gaps

def demand_supply_gap(demand: DataFrame, supply: DataFrame) -> DataFrame:
    """Demand rows beside available drivers of the same hour, city and zone.

    ``demand`` is ``hourly_cell_demand`` (every cell sees the whole zone's supply)
    or ``hourly_zone_demand``; ``supply`` is ``hourly_supply``. NULL keys never
    match, so they get supply 0. Supply-only hours do not appear.
    """
    keys = ["hour", "city", "zone_id"]
    sup = supply.select(*keys, F.col("available_drivers").alias("__available"))
    cell = ["h3_index"] if "h3_index" in demand.columns else []
    joined = demand.select(*keys, *cell, F.col("requests").alias("demand")).join(sup, keys, "left")
    supply_col = F.coalesce(F.col("__available"), F.lit(0)).cast("long")
    return joined.select(
        *keys, *cell, "demand",
        supply_col.alias("supply"),
        (F.col("demand") - supply_col).alias("gap"),
        safe_ratio("demand", supply_col).alias("demand_supply_ratio"),
    )


def worst_shortages(gap: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest demand-to-supply ratio among rows with some supply."""
    order = [F.col("demand_supply_ratio").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("hour", "city", "zone_id", "h3_index") if c in gap.columns
    ]
    return gap.where(F.col("supply") > 0).orderBy(*order).limit(k)


def compute_gap(demand: DataFrame, supply: DataFrame, spatial_col: str = "zone_id",
                ratio_threshold: float = 1.5, zscore_threshold: float = 1.5) -> DataFrame:
    """``compute_demand`` beside ``compute_supply`` with gap, ratio, gap z-score and a shortage flag.

    ``gap_zscore`` standardizes the gap over all rows of the same spatial key (0
    for a constant key, NULL for a single row). A row is a significant shortage
    when ``ratio`` or ``gap_zscore`` exceeds its threshold; a NULL compares false.
    """
    keys = ["hour", spatial_col, "city"]
    sup = supply.select(*keys, F.col("available_drivers").alias("__available"))
    available = F.coalesce(F.col("__available"), F.lit(0)).cast("long")
    joined = (
        demand.join(sup, keys, "left")
        .withColumn("available_drivers", available)
        .withColumn("gap", F.col("demand") - F.col("available_drivers"))
        .withColumn("ratio", safe_ratio("demand", "available_drivers"))
        .drop("__available")
    )
    scored = zscore(joined, "gap", [spatial_col], "gap_zscore", constant_group="zero")
    flag = (F.coalesce(F.col("ratio") > ratio_threshold, F.lit(False))
            | F.coalesce(F.col("gap_zscore") > zscore_threshold, F.lit(False)))
    return scored.withColumn("is_significant_shortage", flag.cast("int"))


def peak_gap_by_zone(gap: DataFrame, zones: DataFrame, spatial_col: str = "zone_id") -> DataFrame:
    """For every zone, its ``compute_gap`` row with the largest gap (earliest hour, then city, on ties).

    The pick is a ``min`` over a struct, a partial aggregate, so a hot zone is
    never sorted in one task. Zones without rows get gap 0 and NULL elsewhere.
    """
    fields = ["hour", "city", "demand", "available_drivers", "gap", "ratio", "gap_zscore"]
    best = (
        gap.groupBy(spatial_col)
        .agg(F.min(F.struct((-F.col("gap")).alias("neg_gap"), *[F.col(f) for f in fields])).alias("best"))
        .select(F.col(spatial_col).alias("zone_id"), *[F.col(f"best.{f}").alias(f) for f in fields])
    )
    z = zones.select("zone_id", F.col("name").alias("zone_name"))
    return (
        z.join(best, "zone_id", "left")
        .withColumn("gap", F.coalesce(F.col("gap"), F.lit(0)).cast("long"))
        .select("zone_id", "zone_name", "hour", "city", "demand", "available_drivers", "gap", "ratio", "gap_zscore")
    )


def gap_frames(gap: DataFrame, spatial_col: str = "zone_id") -> DataFrame:
    """``compute_gap`` rows projected for map frames, with a ``YYYY-MM-DD HH:00`` label."""
    return gap.select(
        spatial_col,
        F.date_format("hour", "yyyy-MM-dd HH:00").alias("hour_str"),
        "city", "demand", "available_drivers", "gap", "ratio", "gap_zscore",
    )


def top_gap_hours(gap: DataFrame, k: int = 5, spatial_col: str = "zone_id") -> DataFrame:
    """Each zone's ``k`` hours with the largest gap (earliest hour, then city, on ties), ranked from 1.

    The window is partitioned by zone over zone-hour rows, at most one row per
    hour and city, so a group is bounded by the hours covered; Spark limits each
    group to ``k`` rows before the final ranking.
    """
    w = Window.partitionBy(spatial_col).orderBy(F.col("gap").desc(), F.col("hour"), F.col("city").asc_nulls_last())
    return (
        gap.withColumn("gap_rank", F.row_number().over(w).cast("int"))
        .where(F.col("gap_rank") <= k)
        .select(spatial_col, "gap_rank", F.date_format("hour", "yyyy-MM-dd HH:00").alias("hour_str"), "city",
                "demand", "available_drivers", "gap", "ratio")
    )


def zone_request_zscore(trips: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Hourly requests per zone standardized within the zone (0 if constant, NULL for one hour)."""
    t = trips_once(trips, ["zone_id", floor_hour("request_time").alias("hour")], deduplicated=deduplicated)
    counts = t.groupBy("zone_id", "hour").agg(F.count(F.lit(1)).alias("requests"))
    return zscore(counts, "requests", ["zone_id"], "requests_zscore", constant_group="zero")


# --------------------------------------------------------------------------- rankings

def _since(trips: DataFrame, as_of: dt.datetime, days: int) -> tuple[DataFrame, dt.datetime]:
    start = as_of - dt.timedelta(days=days)
    return trips.where(F.col("request_time") >= F.lit(start - dt.timedelta(hours=1))), start


def top_demand_zones(trips: DataFrame, zones: DataFrame, as_of: dt.datetime, days: int = 30,
                     deduplicated: bool = False) -> DataFrame:
    """Zones ranked by requests within their city over the ``days`` before ``as_of`` (no upper bound).

    ``avg_fare`` and ``avg_surge`` are unweighted means of the cell-hour means.
    The time filter is also applied to the raw request time, one hour wider, so
    it reaches the Parquet scan.
    """
    recent, start = _since(trips, as_of, days)
    cells = hourly_cell_demand(recent, deduplicated).where(F.col("hour") >= F.lit(start))
    z = zones.select("zone_id", F.col("name").alias("zone_name"))
    totals = (
        cells.join(z, "zone_id")
        .groupBy("zone_id", "city", "zone_name")
        .agg(F.sum("requests").alias("total_requests"), F.avg("avg_fare").alias("avg_fare"),
             F.avg("avg_surge").alias("avg_surge"))
    )
    w = Window.partitionBy("city").orderBy(F.col("total_requests").desc())
    return (
        totals.withColumn("demand_rank", F.rank().over(w).cast("int"))
        .select("zone_id", "city", "zone_name", "total_requests", "demand_rank", "avg_fare", "avg_surge")
        .orderBy(F.col("total_requests").desc(), "zone_id", F.col("city").asc_nulls_last())
    )


def top_pickup_zones(trips: DataFrame, zones: DataFrame, as_of: dt.datetime, days: int = 7, k: int = 5,
                     deduplicated: bool = False) -> DataFrame:
    """The ``k`` zones with most completed pickups requested in the ``days`` before ``as_of``."""
    start = as_of - dt.timedelta(days=days)
    t = trips_once(trips, ["zone_id", "city"],
                   where=status_is(COMPLETED) & (F.col("request_time") >= F.lit(start)),
                   deduplicated=deduplicated)
    z = zones.select("zone_id", F.col("name").alias("zone_name"))
    return (
        t.join(z, "zone_id")
        .groupBy("zone_id", "zone_name", "city").agg(F.count(F.lit(1)).alias("pickups"))
        .orderBy(F.col("pickups").desc(), F.col("zone_id").asc_nulls_last(), F.col("city").asc_nulls_last(),
                 F.col("zone_name").asc_nulls_last())
        .limit(k)
    )


__all__ = [
    "bucket_duration", "compute_demand", "compute_gap", "compute_supply", "demand_supply_gap",
    "dropoff_hotspots", "gap_frames", "holiday_demand", "hourly_cell_demand", "hourly_requests",
    "hourly_supply", "hourly_zone_demand", "peak_gap_by_zone", "peak_hour_totals", "peak_hours",
    "surge_alert_hours", "top_demand_zones", "top_gap_hours", "top_pickup_zones", "worst_shortages",
    "zone_request_zscore",
]
