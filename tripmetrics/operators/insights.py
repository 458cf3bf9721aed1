"""Cleaned trips in their context, and what drives demand, surge prices and cancellations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.functions.columns import floor_hour, is_weekend_flag
from tripmetrics.operators.base import ONLINE, trips_once
from tripmetrics.operators.context import event_hours, hourly_weather, series_with_context

REASONS = ["wait_too_long", "price", "wrong_pickup", "changed_mind", "driver_unavailable", "other"]
RAIN_MM = 5.0


def plain(text: str | Column) -> Column:
    """One spelling of a text: lower case, no outer white space, single spaces inside."""
    return F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))


def code(text: str | Column) -> Column:
    """The plain form as a code, with ``_`` for spaces and hyphens; an empty text is NULL."""
    return F.nullif(F.translate(plain(text), " -", "__"), F.lit(""))


def clean_and_enrich_trips(trips: DataFrame, zones: DataFrame, weather: DataFrame, venue_events: DataFrame,
                           deduplicated: bool = False) -> DataFrame:
    """Every trip once, with one spelling of status, payment type and city, and its weather and events.

    A city that no zone has, in any spelling, is taken from the trip's zone. Readings of the hour
    are averaged. All other columns stay as they are. The joined tables have one row per city,
    zone or hour, so no trip is repeated.
    """
    rows = trips if deduplicated else trips.distinct()
    names = zones.groupBy(plain("city").alias("__plain")).agg(F.min("city").alias("__named"))
    homes = zones.select(F.col("zone_id").alias("__zone"), F.col("city").alias("__home"))
    readings = (hourly_weather(weather.withColumn("city", plain("city")))
                .withColumnsRenamed({"city": "__w_city", "hour": "__w_hour"}))
    events = event_hours(venue_events).select(F.col("zone_id").alias("__e_zone"), F.col("hour").alias("__e_hour"))
    hour = floor_hour("request_time")
    return (rows.join(names, plain("city") == F.col("__plain"), "left")
            .join(homes, F.col("zone_id") == F.col("__zone"), "left")
            .withColumns({"status": code("status"), "payment_type": code("payment_type"),
                          "city": F.coalesce("__named", "__home")})
            .join(readings, (plain("city") == F.col("__w_city")) & (hour == F.col("__w_hour")), "left")
            .join(events, (F.col("zone_id") == F.col("__e_zone")) & (hour == F.col("__e_hour")), "left")
            .select(*trips.columns, "temp_c", "precip_mm", "wind_kmh",
                    F.col("__e_zone").isNotNull().cast("int").alias("is_event_hour")))


def cancellation_reasons(cancellations: DataFrame, trips: DataFrame) -> DataFrame:
    """Cancellations per canceller, reason and hour of day, with their share of the hour and mean waits.

    Unknown reasons count as ``other``; a missing one stays a group of its own. Trips give the
    surge price, and cancellations without a known trip count, too.
    """
    def trimmed(c: str) -> Column:
        return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))

    reason = F.translate(trimmed("cancel_reason"), " ", "_")
    once = cancellations.select(
        "trip_id", F.hour("cancel_time").alias("hour_of_day"), trimmed("cancelled_by").alias("cancelled_by"),
        F.when(reason.isin(REASONS) | reason.isNull(), reason).otherwise("other").alias("cancel_reason"),
        "wait_time_sec", "eta_at_request").distinct()
    surge = trips_once(trips, ["surge_multiplier"])
    counted = once.join(surge, "trip_id", "left").groupBy("cancelled_by", "cancel_reason", "hour_of_day").agg(
        F.count("*").alias("cancellations"), F.avg("wait_time_sec").alias("avg_wait_sec"),
        F.avg("eta_at_request").alias("avg_eta_sec"), F.avg("surge_multiplier").alias("avg_surge"))
    share = 100.0 * F.col("cancellations") / F.sum("cancellations").over(Window.partitionBy("hour_of_day"))
    return counted.select("cancelled_by", "cancel_reason", "hour_of_day", "cancellations", share.alias("share_pct"),
                          "avg_wait_sec", "avg_eta_sec", "avg_surge")


def demand_uplift(trips: DataFrame, zones: DataFrame, weather: DataFrame, venue_events: DataFrame,
                  holidays: DataFrame) -> DataFrame:
    """How each zone's hourly requests change on weekends, on holidays, during events and in rain.

    One row per zone and factor. Hours without a rain reading count on neither side.
    """
    factors = {"weekend": is_weekend_flag("hour") == 1, "holiday": F.col("is_holiday") == 1,
               "event": F.col("is_event_hour") == 1, "rain": F.col("precip_mm") > RAIN_MM}

    def sides(name: str, holds: Column) -> Column:
        return F.struct(F.lit(name).alias("factor"), F.count_if(holds).alias("hours_with"),
                        F.count_if(~holds).alias("hours_without"), F.avg(F.when(holds, F.col("demand"))).alias("avg_with"),
                        F.avg(F.when(~holds, F.col("demand"))).alias("avg_without"))

    series = series_with_context(trips, zones, weather, venue_events, holidays)
    rows = series.groupBy("zone_id").agg(F.array(*[sides(*f) for f in factors.items()]).alias("factors"))
    uplift = 100.0 * (F.try_divide("avg_with", "avg_without") - 1)
    return rows.select("zone_id", F.inline("factors")).withColumn("uplift_pct", uplift)


def surge_timing(trips: DataFrame, drivers: DataFrame, surge_events: DataFrame) -> DataFrame:
    """Per zone and hour of day: hours with trips, short of drivers, under surge prices, and both.

    The gap is an hour's requests less the distinct drivers who reported to be online in the zone.
    Surge periods that end before they start are ignored.
    """
    keys = ["zone_id", "hour"]
    demand = (trips_once(trips, ["zone_id", floor_hour("request_time").alias("hour")], F.col("zone_id").isNotNull())
              .groupBy(*keys).agg(F.count("*").alias("requests")))
    supply = (drivers.where((F.col("current_status") == ONLINE) & F.col("zone_id").isNotNull())
              .select("zone_id", floor_hour("driver_status_ts").alias("hour"), "driver_id").distinct()
              .groupBy(*keys).agg(F.count("*").alias("online")))
    surges = event_hours(surge_events.where(F.col("end_time") >= F.col("start_time"))).withColumn("surge", F.lit(True))
    rows = (demand.join(supply, keys, "left").join(surges, keys, "left").select(
        "zone_id", F.hour("hour").alias("hour_of_day"), F.coalesce("surge", F.lit(False)).alias("surge"),
        (F.col("requests") - F.coalesce("online", F.lit(0))).alias("gap")))
    short, surge = F.col("gap") > 0, F.col("surge")
    return rows.groupBy("zone_id", "hour_of_day").agg(
        F.count("*").alias("hours"), F.count_if(short).alias("shortage_hours"), F.count_if(surge).alias("surge_hours"),
        F.count_if(short & surge).alias("both_hours"), F.avg(F.when(surge, F.col("gap"))).alias("avg_gap_surge"),
        F.avg(F.when(~surge, F.col("gap"))).alias("avg_gap_other"))
