"""Driver, fare, revenue, cancellation, surge and outlier reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.operators import operations as O
from tripmetrics.session import configure
from tripmetrics.sources.tables import Tables


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(configure(spark), data_dir)


def driver_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and city: completed trips, drive minutes, earnings, shift span and utilization."""
    return O.driver_utilization(_tables(spark, data_dir).trips)


def city_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver utilization rolled up per city, busiest first."""
    return O.city_utilization(O.driver_utilization(_tables(spark, data_dir).trips))


def driver_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and city: minutes between first pickup and last dropoff not spent driving."""
    return O.driver_idle_time(_tables(spark, data_dir).trips)


def surge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surges per city, zone and start hour: peak multiplier, total minutes, event count."""
    return O.surge_summary(_tables(spark, data_dir).surge_events)


def surge_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips requested during each surge and their cancellation rate, per zone, city and multiplier."""
    t = _tables(spark, data_dir)
    return O.surge_cancellations(t.surge_events, t.trips)


def fare_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare statistics per zone, city and hour of day, with the exact median."""
    return O.fare_analysis(_tables(spark, data_dir).trips)


def approx_fare_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare statistics per zone, city and hour of day, with an approximate median for large groups."""
    return O.fare_analysis(_tables(spark, data_dir).trips, approximate=True)


def revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed-trip revenue per payment type and city, largest first."""
    return O.revenue_by_payment(_tables(spark, data_dir).trips)


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation rate and rider/driver shares per zone, city, hour of day and weekday."""
    t = _tables(spark, data_dir)
    return O.cancellation_rate(t.trips, t.cancellations)


def worst_cancellation_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty zone, hour and weekday slots with the highest cancellation rate."""
    return O.worst_cancellation_slots(O.cancellation_slots(_tables(spark, data_dir).trips), 20)


def trip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed trips whose fare or duration lies over three standard deviations from the mean."""
    return O.trip_outliers(_tables(spark, data_dir).trips, 3.0)


def remove_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose fare lies within three interquartile ranges of the exact quartiles."""
    return O.remove_outliers_iqr(_tables(spark, data_dir).trips, "fare_amount", 3.0)


def approx_remove_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose fare lies within three interquartile ranges of approximate quartiles."""
    return O.remove_outliers_iqr(_tables(spark, data_dir).trips, "fare_amount", 3.0, approximate=True)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the tables. Rounding goes through a
# decimal, so halves round away from zero on both engines.

_TRIPS = "(SELECT DISTINCT * FROM trips)"


def _r(expr: str, scale: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(28,9)), {scale}) AS DOUBLE)"


_DRIVER_TOTALS = f"""
SELECT driver_id, city, count(*) AS trips_completed, sum(duration_min) AS total_drive_minutes,
       sum(fare_amount) AS total_earnings,
       (epoch_us(max(dropoff_ts)) - epoch_us(min(pickup_ts))) / 60000000.0 AS total_shift_minutes
FROM {_TRIPS} t WHERE status = 'completed' AND driver_id IS NOT NULL GROUP BY ALL
"""

DRIVER_UTILIZATION_SQL = f"""
SELECT driver_id, city, trips_completed, total_drive_minutes, total_earnings,
       {_r('total_earnings / trips_completed', 2)} AS avg_fare_per_trip, total_shift_minutes,
       {_r('CASE WHEN total_shift_minutes <> 0 THEN 100.0 * total_drive_minutes / total_shift_minutes END', 1)}
         AS utilization_pct
FROM ({_DRIVER_TOTALS}) d
"""

CITY_UTILIZATION_SQL = f"""
SELECT city, count(DISTINCT driver_id) AS total_drivers, avg(trips_completed) AS avg_trips_per_driver,
       avg(utilization_pct) AS avg_utilization_pct, avg(total_earnings) AS avg_earnings
FROM ({DRIVER_UTILIZATION_SQL}) u GROUP BY city ORDER BY avg_utilization_pct DESC NULLS LAST
"""

DRIVER_IDLE_TIME_SQL = f"""
SELECT driver_id, city, trips_completed, total_drive_minutes, total_shift_minutes,
       total_shift_minutes - total_drive_minutes AS idle_minutes
FROM ({_DRIVER_TOTALS}) d
"""

SURGE_SUMMARY_SQL = """
SELECT city, zone_id, date_trunc('hour', timezone('UTC', start_time)) AS surge_hour,
       max(multiplier) AS peak_multiplier,
       sum((epoch_us(end_time) - epoch_us(start_time)) / 60000000.0) AS total_surge_minutes,
       count(DISTINCT surge_id) AS surge_events_count
FROM surge_events GROUP BY ALL ORDER BY peak_multiplier DESC
"""

SURGE_CANCELLATIONS_SQL = f"""
SELECT s.zone_id, s.city, s.multiplier AS surge_multiplier, count(*) AS trips_during_surge,
       count(*) FILTER (WHERE t.status = 'cancelled') AS cancellations,
       {_r("100.0 * count(*) FILTER (WHERE t.status = 'cancelled') / count(*)", 2)} AS cancel_rate_pct
FROM surge_events s JOIN {_TRIPS} t
  ON t.zone_id = s.zone_id AND t.request_time BETWEEN s.start_time AND s.end_time
GROUP BY ALL ORDER BY surge_multiplier DESC, cancel_rate_pct DESC
"""

_FARE_GROUPS = f"""
FROM {_TRIPS} t WHERE status = 'completed' AND fare_amount > 0 AND distance_km > 0
GROUP BY zone_id, city, hour_of_day
"""

FARE_ANALYSIS_SQL = f"""
SELECT zone_id, city, CAST(hour(timezone('UTC', request_time)) AS INTEGER) AS hour_of_day,
       {_r('avg(fare_amount)', 2)} AS avg_fare,
       {_r('quantile_cont(fare_amount, 0.5)', 2)} AS median_fare,
       {_r('stddev_samp(fare_amount)', 2)} AS stddev_fare,
       min(fare_amount) AS min_fare, max(fare_amount) AS max_fare,
       {_r('avg(distance_km)', 2)} AS avg_distance_km,
       {_r('avg(fare_amount / distance_km)', 2)} AS avg_fare_per_km,
       avg(surge_multiplier) AS avg_surge_multiplier
{_FARE_GROUPS} ORDER BY avg_fare DESC
"""

REVENUE_BY_PAYMENT_SQL = f"""
SELECT payment_type, city, count(*) AS trips, {_r('sum(fare_amount)', 2)} AS total_revenue,
       {_r('avg(fare_amount)', 2)} AS avg_fare
FROM {_TRIPS} t WHERE status = 'completed' GROUP BY ALL ORDER BY total_revenue DESC NULLS LAST
"""

CANCELLATION_RATE_SQL = f"""
SELECT t.zone_id, t.city, CAST(hour(timezone('UTC', t.request_time)) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(timezone('UTC', t.request_time)) AS INTEGER) AS weekday,
       count(*) AS total_requests,
       count(*) FILTER (WHERE t.status = 'cancelled') AS total_cancellations,
       {_r("100.0 * count(*) FILTER (WHERE t.status = 'cancelled') / count(*)", 2)} AS cancel_rate_pct,
       count(*) FILTER (WHERE c.cancelled_by = 'rider') / count(*) AS rider_cancel_share,
       count(*) FILTER (WHERE c.cancelled_by = 'driver') / count(*) AS driver_cancel_share
FROM {_TRIPS} t LEFT JOIN (SELECT DISTINCT trip_id, cancelled_by FROM cancellations) c ON t.trip_id = c.trip_id
GROUP BY ALL ORDER BY cancel_rate_pct DESC
"""

WORST_CANCELLATION_SLOTS_SQL = f"""
WITH s AS (
  SELECT zone_id, city, CAST(hour(timezone('UTC', request_time)) AS INTEGER) AS hour_of_day,
         CAST(dayofweek(timezone('UTC', request_time)) AS INTEGER) AS weekday,
         count(*) AS total_requests, count(*) FILTER (WHERE status = 'cancelled') AS total_cancellations
  FROM {_TRIPS} t GROUP BY ALL)
SELECT zone_id, hour_of_day, total_requests, total_cancellations,
       {_r('100.0 * total_cancellations / total_requests', 2)} AS cancel_rate_pct
FROM s ORDER BY cancel_rate_pct DESC, zone_id NULLS LAST, hour_of_day, total_requests, total_cancellations
LIMIT 20
"""

TRIP_OUTLIERS_SQL = f"""
WITH c AS (SELECT * FROM {_TRIPS} t WHERE status = 'completed'),
m AS (SELECT avg(fare_amount) AS fm, stddev_samp(fare_amount) AS fs, avg(duration_min) AS dm,
             stddev_samp(duration_min) AS ds FROM c),
z AS (SELECT c.trip_id, c.duration_min, c.distance_km, c.fare_amount, c.surge_multiplier,
             CASE WHEN m.fs <> 0 THEN (c.fare_amount - m.fm) / m.fs END AS fare_zscore,
             CASE WHEN m.ds <> 0 THEN (c.duration_min - m.dm) / m.ds END AS dur_zscore
      FROM c, m)
SELECT * FROM z WHERE abs(fare_zscore) > 3 OR abs(dur_zscore) > 3
"""

REMOVE_OUTLIERS_IQR_SQL = f"""
WITH t AS (SELECT * FROM {_TRIPS} x),
q AS (SELECT quantile_cont(fare_amount, 0.25) AS q1, quantile_cont(fare_amount, 0.75) AS q3 FROM t)
SELECT t.* FROM t, q
WHERE t.fare_amount BETWEEN q.q1 - 3.0 * (q.q3 - q.q1) AND q.q3 + 3.0 * (q.q3 - q.q1)
"""
