"""Driver utilization, fares, revenue, cancellations, surge and trip outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.columns import (
    count_where,
    floor_hour,
    minutes_between,
    round_half_up,
    weekday_sunday0,
)
from tripmetrics.functions.stats import small_enough
from tripmetrics.operators.base import CANCELLED, COMPLETED, once, status_is, trips_once

# --------------------------------------------------------------------------- drivers


def _driver_totals(trips: DataFrame, deduplicated: bool) -> DataFrame:
    t = trips_once(
        trips, ["driver_id", "city", "duration_min", "fare_amount", "pickup_ts", "dropoff_ts"],
        where=status_is(COMPLETED) & F.col("driver_id").isNotNull(), deduplicated=deduplicated,
    )
    return (
        t.groupBy("driver_id", "city")
        .agg(
            F.count(F.lit(1)).alias("trips_completed"),
            F.sum("duration_min").alias("total_drive_minutes"),
            F.sum("fare_amount").alias("total_earnings"),
            F.min("pickup_ts").alias("__first_pickup"),
            F.max("dropoff_ts").alias("__last_dropoff"),
        )
        .withColumn("total_shift_minutes", minutes_between("__first_pickup", "__last_dropoff"))
        .drop("__first_pickup", "__last_dropoff")
    )


def driver_utilization(trips: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per driver and city over completed trips: trips, drive minutes, earnings and utilization.

    The shift is the span from the first pickup to the last dropoff over the
    whole data set, nights included; utilization is NULL for a zero or NULL span.
    """
    d = _driver_totals(trips, deduplicated)
    shift = F.col("total_shift_minutes")
    util = F.when(shift != 0, 100.0 * F.col("total_drive_minutes") / shift)
    return d.select(
        "driver_id", "city", "trips_completed", "total_drive_minutes", "total_earnings",
        round_half_up(F.col("total_earnings") / F.col("trips_completed"), 2).alias("avg_fare_per_trip"),
        "total_shift_minutes",
        round_half_up(util, 1).alias("utilization_pct"),
    )


def city_utilization(utilization: DataFrame) -> DataFrame:
    """``driver_utilization`` rolled up by city, highest mean utilization first."""
    return (
        utilization.groupBy("city")
        .agg(
            F.count_distinct("driver_id").alias("total_drivers"),
            F.avg("trips_completed").alias("avg_trips_per_driver"),
            F.avg("utilization_pct").alias("avg_utilization_pct"),
            F.avg("total_earnings").alias("avg_earnings"),
        )
        .orderBy(F.col("avg_utilization_pct").desc_nulls_last(), F.col("city").asc_nulls_last())
    )


def driver_idle_time(trips: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Minutes between a driver's first pickup and last dropoff not spent driving."""
    d = _driver_totals(trips, deduplicated)
    return d.select(
        "driver_id", "city", "trips_completed", "total_drive_minutes", "total_shift_minutes",
        (F.col("total_shift_minutes") - F.col("total_drive_minutes")).alias("idle_minutes"),
    )


# --------------------------------------------------------------------------- surge


def surge_summary(surge_events: DataFrame) -> DataFrame:
    """Surges per city, zone and start hour: peak multiplier, total minutes and event count.

    The whole duration is credited to the start hour and overlapping events add up.
    """
    return (
        surge_events.groupBy("city", "zone_id", floor_hour("start_time").alias("surge_hour"))
        .agg(
            F.max("multiplier").alias("peak_multiplier"),
            F.sum(minutes_between("start_time", "end_time")).alias("total_surge_minutes"),
            F.count_distinct("surge_id").alias("surge_events_count"),
        )
        .orderBy(F.col("peak_multiplier").desc(), "city", F.col("zone_id").asc_nulls_last(), "surge_hour")
    )


def surge_cancellations(surge_events: DataFrame, trips: DataFrame, deduplicated: bool = False,
                        broadcast_max: int = 2_000_000, salts: int = 32) -> DataFrame:
    """Trips requested during each surge (same zone, request time within the surge, ends inclusive).

    An interval join on zone alone would compare every trip with every surge of
    its zone. Each surge is expanded to the UTC hours it touches (bounded by its
    length), trips are joined on zone and request hour, and the exact interval
    predicate is applied to the matches. A trip has one hour, so a pair is never
    produced twice.

    The expanded surges are broadcast when they have at most ``broadcast_max``
    rows. Beyond that the join is shuffled, and a hot zone-hour is split: each
    trip takes one of ``salts`` salt values from its id and each surge-hour row
    is copied once per salt, so no single task receives a whole hot group.
    """
    hours = F.sequence(floor_hour("start_time"), floor_hour("end_time"), F.expr("INTERVAL 1 HOUR"))
    surges = (
        surge_events.where(F.col("zone_id").isNotNull() & (F.col("end_time") >= F.col("start_time")))
        .select("zone_id", "city", F.col("multiplier").alias("surge_multiplier"), "start_time", "end_time",
                F.explode(hours).alias("hour"))
    )
    surges, small = small_enough(surges, broadcast_max)
    t = trips_once(
        trips, [F.col("zone_id").alias("trip_zone"), "request_time", "status",
                floor_hour("request_time").alias("trip_hour")],
        where=F.col("zone_id").isNotNull(), deduplicated=deduplicated,
    )
    on = [F.col("zone_id") == F.col("trip_zone"), F.col("hour") == F.col("trip_hour")]
    if small:
        surges = F.broadcast(surges)
    else:
        t = t.withColumn("__salt", F.pmod(F.xxhash64("trip_id"), F.lit(salts)))
        surges = surges.withColumn("__salt_s", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
        on.append(F.col("__salt") == F.col("__salt_s"))
    cond = on[0]
    for c in on[1:]:
        cond = cond & c
    pairs = surges.join(t, cond & F.col("request_time").between(F.col("start_time"), F.col("end_time")))
    return (
        pairs.groupBy("zone_id", "city", "surge_multiplier")
        .agg(F.count(F.lit(1)).alias("trips_during_surge"), count_where(status_is(CANCELLED)).alias("cancellations"))
        .withColumn("cancel_rate_pct",
                    round_half_up(100.0 * F.col("cancellations") / F.col("trips_during_surge"), 2))
        .orderBy(F.col("surge_multiplier").desc(), F.col("cancel_rate_pct").desc(), "zone_id", "city")
    )


# --------------------------------------------------------------------------- fares


def _fare_rows(trips: DataFrame, deduplicated: bool) -> DataFrame:
    good = status_is(COMPLETED) & (F.col("fare_amount") > 0) & (F.col("distance_km") > 0)
    return trips_once(
        trips, ["zone_id", "city", F.hour("request_time").alias("hour_of_day"), "fare_amount", "distance_km",
                "surge_multiplier"],
        where=good, deduplicated=deduplicated,
    )


def fare_analysis(trips: DataFrame, approximate: bool = False, accuracy: int = 10_000,
                  deduplicated: bool = False) -> DataFrame:
    """Fare statistics per zone, city and hour of day over completed trips with positive fare and distance.

    The exact median keeps each group's distinct fares in memory; with
    ``approximate=True`` it is a quantile sketch whose rank error is at most
    ``n / accuracy``, for very large groups.
    """
    fare = F.col("fare_amount")
    median = F.percentile_approx(fare, 0.5, accuracy) if approximate else F.median(fare)
    return (
        _fare_rows(trips, deduplicated)
        .groupBy("zone_id", "city", "hour_of_day")
        .agg(
            round_half_up(F.avg(fare), 2).alias("avg_fare"),
            round_half_up(median, 2).alias("median_fare"),
            round_half_up(F.stddev_samp(fare), 2).alias("stddev_fare"),
            F.min(fare).alias("min_fare"),
            F.max(fare).alias("max_fare"),
            round_half_up(F.avg("distance_km"), 2).alias("avg_distance_km"),
            round_half_up(F.avg(fare / F.col("distance_km")), 2).alias("avg_fare_per_km"),
            F.avg("surge_multiplier").alias("avg_surge_multiplier"),
        )
        .orderBy(F.col("avg_fare").desc(), F.col("zone_id").asc_nulls_last(), F.col("city").asc_nulls_last(),
                 "hour_of_day")
    )


def revenue_by_payment(trips: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Completed-trip revenue per payment type and city as stored, largest first."""
    t = trips_once(trips, ["payment_type", "city", "fare_amount"], where=status_is(COMPLETED),
                   deduplicated=deduplicated)
    return (
        t.groupBy("payment_type", "city")
        .agg(F.count(F.lit(1)).alias("trips"),
             round_half_up(F.sum("fare_amount"), 2).alias("total_revenue"),
             round_half_up(F.avg("fare_amount"), 2).alias("avg_fare"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("payment_type").asc_nulls_last(),
                 F.col("city").asc_nulls_last())
    )


# --------------------------------------------------------------------------- cancellations


def cancellation_rate(trips: DataFrame, cancellations: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Cancellation rate per zone, city, hour of day and weekday (0 = Sunday).

    Both sides are collapsed to one row per trip before the join (copies merge
    in the map-side partial aggregate). Rider and driver shares are fractions
    of all requests.
    """
    t = trips_once(
        trips, ["zone_id", "city", F.hour("request_time").alias("hour_of_day"),
                weekday_sunday0("request_time").alias("weekday"), "status"],
        deduplicated=deduplicated,
    )
    c = once(cancellations.select("trip_id", "cancelled_by"), ("trip_id",), deduplicated)
    by = F.col("cancelled_by")
    return (
        t.join(c, "trip_id", "left")
        .groupBy("zone_id", "city", "hour_of_day", "weekday")
        .agg(
            F.count(F.lit(1)).alias("total_requests"),
            count_where(status_is(CANCELLED)).alias("total_cancellations"),
            count_where(by == "rider").alias("__rider"),
            count_where(by == "driver").alias("__driver"),
        )
        .select(
            "zone_id", "city", "hour_of_day", "weekday", "total_requests", "total_cancellations",
            round_half_up(100.0 * F.col("total_cancellations") / F.col("total_requests"), 2).alias("cancel_rate_pct"),
            (F.col("__rider") / F.col("total_requests")).alias("rider_cancel_share"),
            (F.col("__driver") / F.col("total_requests")).alias("driver_cancel_share"),
        )
        .orderBy(F.col("cancel_rate_pct").desc(), F.col("zone_id").asc_nulls_last(),
                 F.col("city").asc_nulls_last(), "hour_of_day", "weekday")
    )


def cancellation_slots(trips: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Requests and cancellations per zone, city, hour of day and weekday, from trip status alone."""
    t = trips_once(
        trips, ["zone_id", "city", F.hour("request_time").alias("hour_of_day"),
                weekday_sunday0("request_time").alias("weekday"), "status"],
        deduplicated=deduplicated,
    )
    return (
        t.groupBy("zone_id", "city", "hour_of_day", "weekday")
        .agg(F.count(F.lit(1)).alias("total_requests"),
             count_where(status_is(CANCELLED)).alias("total_cancellations"))
        .withColumn("cancel_rate_pct",
                    round_half_up(100.0 * F.col("total_cancellations") / F.col("total_requests"), 2))
    )


def worst_cancellation_slots(rates: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` slots by cancellation rate; weekday and city are dropped without regrouping."""
    cols = ["zone_id", "hour_of_day", "total_requests", "total_cancellations", "cancel_rate_pct"]
    return (
        rates.orderBy(F.col("cancel_rate_pct").desc_nulls_last(),
                      *[F.col(c).asc_nulls_last() for c in cols[:4]])
        .limit(k)
        .select(*cols)
    )


# --------------------------------------------------------------------------- outliers


def trip_outliers(trips: DataFrame, threshold: float = 3.0, deduplicated: bool = False) -> DataFrame:
    """Completed trips whose fare or duration z-score exceeds ``threshold`` in absolute value.

    The four global moments come from one aggregate and are applied as
    literals, instead of a window over all rows (which would move every row to
    one partition).
    """
    t = trips_once(
        trips, ["duration_min", "distance_km", "fare_amount", "surge_multiplier"],
        where=status_is(COMPLETED), deduplicated=deduplicated,
    )
    m = t.agg(
        F.avg("fare_amount").alias("fm"), F.stddev_samp("fare_amount").alias("fs"),
        F.avg("duration_min").alias("dm"), F.stddev_samp("duration_min").alias("ds"),
    ).first()

    def score(c: str, mean, sd):
        if mean is None or sd is None or sd == 0:
            return F.lit(None).cast("double")
        return (F.col(c) - F.lit(mean)) / F.lit(sd)

    scored = t.select(
        "trip_id", "duration_min", "distance_km", "fare_amount", "surge_multiplier",
        score("fare_amount", m["fm"], m["fs"]).alias("fare_zscore"),
        score("duration_min", m["dm"], m["ds"]).alias("dur_zscore"),
    )
    keep = (F.coalesce(F.abs("fare_zscore") > threshold, F.lit(False))
            | F.coalesce(F.abs("dur_zscore") > threshold, F.lit(False)))
    return scored.where(keep)


def remove_outliers_iqr(df: DataFrame, col: str = "fare_amount", multiplier: float = 3.0,
                        approximate: bool = False, accuracy: int = 100_000,
                        key: tuple[str, ...] = ("trip_id",), deduplicated: bool = False) -> DataFrame:
    """Rows of ``df`` (one per ``key``) whose ``col`` lies within ``multiplier`` IQRs of the quartiles.

    Quartiles interpolate linearly between order statistics. The exact
    aggregate holds the distinct values of ``col``; ``approximate=True`` uses a
    quantile sketch with rank error at most ``n / accuracy``. NULL values are dropped.
    """
    rows = once(df, key, deduplicated)
    x = F.col(col)
    q = (F.percentile_approx(x, [0.25, 0.75], accuracy) if approximate
         else F.percentile(x, F.array(F.lit(0.25), F.lit(0.75))))
    q1, q3 = rows.agg(q.alias("q")).first()["q"] or (None, None)
    if q1 is None:
        return rows.where(F.lit(False))
    iqr = q3 - q1
    return rows.where(x.between(F.lit(q1 - multiplier * iqr), F.lit(q3 + multiplier * iqr)))
