"""Demand in context: weather, venue events, cell-to-zone mapping and origin-destination flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.columns import floor_hour, round_half_up
from tripmetrics.functions.stats import bounded_broadcast, zscore
from tripmetrics.operators.base import COMPLETED, status_is, trips_once
from tripmetrics.operators.forecast import zone_hour_series
from tripmetrics.operators.prepare import add_holiday_flag

# Distinct pickup cells of the service area; far below this at resolution 8.
CELL_LOOKUP_MAX_ROWS = 2_000_000


def weather_demand(weather: DataFrame, demand: DataFrame) -> DataFrame:
    """Each weather reading beside the demand rows of its city and floored hour.

    ``demand`` is ``hourly_cell_demand`` (one output row per matching cell) or
    any rollup with ``hour, city, requests, avg_surge``. A reading without
    demand keeps one row with demand 0 and surge 1.0; repeated readings repeat.
    """
    w = weather.select("city", floor_hour("time").alias("hour"), "time", "temp_c", "precip_mm", "wind_kmh",
                       "weather_desc")
    d = demand.select(F.col("city").alias("__city"), F.col("hour").alias("__hour"), "requests",
                      F.col("avg_surge").alias("__surge"))
    joined = w.join(d, (w["city"] == d["__city"]) & (w["hour"] == d["__hour"]), "left")
    return (
        joined.select(
            "city", "hour", "temp_c", "precip_mm", "wind_kmh", "weather_desc",
            F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("demand"),
            F.coalesce(F.col("__surge"), F.lit(1.0)).alias("avg_surge"),
            "time",
        )
        .orderBy("time", "city", F.col("demand").desc())
        .drop("time")
    )


def weather_anomalies(weather_demand_rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows whose demand stands highest above normal for their city and hour of day.

    The score is NULL when the group's deviation is 0 or undefined; NULL scores sort last.
    """
    rows = weather_demand_rows.withColumn("__hod", F.hour("hour"))
    scored = zscore(rows, "demand", ["city", "__hod"], "demand_zscore", constant_group="null")
    return (
        scored.select("city", "hour", "precip_mm", "weather_desc", "demand", "demand_zscore")
        .orderBy(F.col("demand_zscore").desc_nulls_last(), F.col("city").asc_nulls_last(),
                 F.col("hour").asc_nulls_last(), F.col("precip_mm").asc_nulls_last(),
                 F.col("weather_desc").asc_nulls_last(), F.col("demand").asc_nulls_last())
        .limit(k)
    )


def cell_zone_lookup(trips: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Map each pickup cell to the zone recorded on most of its trips (ties to the lowest zone id).

    Counts per (cell, zone) and the pick per cell are both partial aggregates:
    the pick is a ``min`` over (negated count, zone id).
    """
    t = trips_once(trips, ["h3_pickup", "zone_id"],
                   where=F.col("h3_pickup").isNotNull() & F.col("zone_id").isNotNull(), deduplicated=deduplicated)
    counts = t.groupBy("h3_pickup", "zone_id").agg(F.count(F.lit(1)).alias("pickups"))
    return (
        counts.groupBy("h3_pickup")
        .agg(F.min(F.struct((-F.col("pickups")).alias("neg"), F.col("zone_id"), F.col("pickups"))).alias("best"))
        .select(F.col("h3_pickup").alias("h3_cell"), F.col("best.zone_id").alias("zone_id"),
                F.col("best.pickups").alias("pickups"))
    )


def od_flows(trips: DataFrame, zones: DataFrame, cell_zones: DataFrame, min_trips: int = 100, k: int = 20,
             deduplicated: bool = False) -> DataFrame:
    """Top ``k`` origin-destination zone-name pairs by completed trips, among pairs above ``min_trips``.

    The destination zone comes from the dropoff cell through ``cell_zones``
    (``cell_zone_lookup`` or a supplied mapping). Zones and the cell mapping are
    dimension tables; the mapping is broadcast only after a size check.
    """
    t = trips_once(trips, ["zone_id", "h3_dropoff", "distance_km", "fare_amount"], where=status_is(COMPLETED),
                   deduplicated=deduplicated)
    origin = zones.select(F.col("zone_id").alias("__o_id"), F.col("name").alias("origin_zone"))
    dest = zones.select(F.col("zone_id").alias("__d_id"), F.col("name").alias("destination_zone"))
    cells = bounded_broadcast(cell_zones.select(F.col("h3_cell").alias("__cell"), F.col("zone_id").alias("__dz")),
                              CELL_LOOKUP_MAX_ROWS)
    flows = (
        t.join(origin, t["zone_id"] == origin["__o_id"])
        .join(cells, F.col("h3_dropoff") == F.col("__cell"))
        .join(dest, F.col("__dz") == dest["__d_id"])
        .groupBy("origin_zone", "destination_zone")
        .agg(F.count(F.lit(1)).alias("trips"),
             round_half_up(F.avg("distance_km"), 2).alias("avg_km"),
             round_half_up(F.avg("fare_amount"), 2).alias("avg_fare"))
    )
    return (
        flows.where(F.col("trips") > min_trips)
        .orderBy(F.col("trips").desc(), F.col("origin_zone").asc_nulls_last(),
                 F.col("destination_zone").asc_nulls_last())
        .limit(k)
    )


def event_hours(venue_events: DataFrame) -> DataFrame:
    """Distinct (zone_id, hour) pairs where an event overlaps ``[hour, hour + 1h)``.

    An event covers hours from the floor of its start to the floor of the
    instant just before its end, at most 49 for a two-day event.
    """
    lo = floor_hour("start_time")
    hi = F.date_trunc("hour", F.col("end_time") - F.expr("INTERVAL 1 MICROSECOND"))
    return (
        venue_events.where(F.col("zone_id").isNotNull())
        .select("zone_id", lo.alias("__lo"), hi.alias("__hi"))
        .where(F.col("__lo") <= F.col("__hi"))
        .select("zone_id", F.explode(F.sequence("__lo", "__hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
        .distinct()
    )


def hourly_weather(weather: DataFrame) -> DataFrame:
    """Mean readings per city and floored hour (repeated or off-hour readings averaged)."""
    return weather.groupBy("city", floor_hour("time").alias("hour")).agg(
        F.avg("temp_c").alias("temp_c"), F.avg("precip_mm").alias("precip_mm"), F.avg("wind_kmh").alias("wind_kmh"))


def enrich_hourly(demand: DataFrame, weather: DataFrame, venue_events: DataFrame) -> DataFrame:
    """Add weather regressors and ``is_event_hour`` to hourly zone rows; the row count never changes.

    ``demand`` has ``hour``, ``city`` and ``zone_id``. Weather is matched on the
    exact city and hour, events on a non-null zone.
    """
    hw = hourly_weather(weather).withColumnsRenamed({"city": "__w_city", "hour": "__w_hour"})
    ev = event_hours(venue_events).select(F.col("zone_id").alias("__e_zone"), F.col("hour").alias("__e_hour"),
                                          F.lit(1).alias("__event"))
    out = (
        demand.join(hw, (F.col("city") == F.col("__w_city")) & (F.col("hour") == F.col("__w_hour")), "left")
        .join(ev, (F.col("zone_id") == F.col("__e_zone")) & (F.col("hour") == F.col("__e_hour")), "left")
        .withColumn("is_event_hour", F.coalesce(F.col("__event"), F.lit(0)).cast("int"))
    )
    return out.drop("__w_city", "__w_hour", "__e_zone", "__e_hour", "__event")


def series_with_context(trips: DataFrame, zones: DataFrame, weather: DataFrame, venue_events: DataFrame,
                        holidays: DataFrame, country: str = "IN", deduplicated: bool = False) -> DataFrame:
    """The zero-filled zone-hour demand series with the six regressors of the demand features.

    Weather is that of the zone's city; readings that an hour lacks stay NULL. ``avg_surge`` is 1.0
    in hours without a value. Each regressor table has at most one row per zone or city and hour.
    """
    series = zone_hour_series(trips, "zone_id", deduplicated, means={"avg_surge": "surge_multiplier"})
    cities = zones.select(F.col("zone_id").alias("__zone"), "city")
    located = series.join(cities, F.col("zone_id") == F.col("__zone"), "left").drop("__zone")
    dated = enrich_hourly(located, weather, venue_events).withColumn("__date", F.to_date("hour"))
    return (add_holiday_flag(dated, holidays, country, "__date")
            .withColumn("avg_surge", F.coalesce("avg_surge", F.lit(1.0))).drop("__date", "city"))
