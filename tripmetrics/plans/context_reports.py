"""Row preparation, context joins and chart datasets over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.operators import charts as C
from tripmetrics.operators import context as X
from tripmetrics.operators import demand as D
from tripmetrics.operators import prepare as P
from tripmetrics.operators.base import trips_once
from tripmetrics.session import configure, job_folder
from tripmetrics.sources.tables import Tables


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(configure(spark), data_dir)


# --------------------------------------------------------------------------- row preparation

def add_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of each trip's request time."""
    t = trips_once(_tables(spark, data_dir).trips, ["request_time"])
    return P.add_time_features(t).select("trip_id", "hour", "weekday", "is_weekend", "date", "month", "week")


def add_holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each trip requested on a public holiday of the chosen country."""
    tb = _tables(spark, data_dir)
    t = trips_once(tb.trips, [F.to_date("request_time").alias("request_date")])
    return P.add_holiday_flag(t, tb.holidays, "IN", "request_date").select("trip_id", "request_date", "is_holiday")


def add_trip_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wait and ride minutes of each trip from its request, pickup and dropoff times."""
    t = trips_once(_tables(spark, data_dir).trips, ["request_time", "pickup_ts", "dropoff_ts"])
    return P.add_trip_timings(t).select("trip_id", "wait_time_min", "duration_min")


def trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle kilometres between each trip's pickup and dropoff."""
    t = trips_once(_tables(spark, data_dir).trips, ["pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon"])
    return P.trip_distance(t).select("trip_id", "haversine_km")


def hash_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider and driver ids replaced by truncated SHA-256 digests."""
    t = trips_once(_tables(spark, data_dir).trips, ["rider_id", "driver_id"])
    return P.hash_ids(t, ["rider_id", "driver_id"])


def to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone creation times read as UTC instants."""
    return P.to_utc(_tables(spark, data_dir).zones.select("zone_id", "created_at"), "created_at")


# --------------------------------------------------------------------------- context

def weather_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weather reading beside the cell-hour demand of its city and hour."""
    t = _tables(spark, data_dir)
    return X.weather_demand(t.weather, D.hourly_cell_demand(t.trips))


def weather_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty weather-demand rows with demand furthest above normal for their city and hour of day."""
    return X.weather_anomalies(weather_demand(spark, data_dir), 20)


def cell_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pickup cell mapped to the zone recorded on most of its trips."""
    return X.cell_zone_lookup(_tables(spark, data_dir).trips)


def od_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top twenty origin-destination zone pairs by completed trips."""
    t = _tables(spark, data_dir)
    return X.od_flows(t.trips, t.zones, X.cell_zone_lookup(t.trips), 100, 20)


def enrich_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly zone requests with weather readings and a venue-event flag."""
    t = _tables(spark, data_dir)
    base = D.hourly_zone_demand(t.trips).select("hour", "city", "zone_id", "requests")
    return X.enrich_hourly(base, t.weather, t.venue_events).select(
        "hour", "city", "zone_id", "requests", "temp_c", "precip_mm", "wind_kmh", "is_event_hour")


# --------------------------------------------------------------------------- chart datasets

def pickup_density_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded sample of at most 20,000 pickup points for a density map."""
    return C.pickup_density_points(_tables(spark, data_dir).trips, max_points=20_000, seed=42)


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests as a day-name by hour matrix."""
    return C.weekday_hour_matrix(_tables(spark, data_dir).trips)


def pickup_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 30,000 completed trips with pickup coordinates, labelled by hour, for an animated map."""
    return C.pickup_frames(_tables(spark, data_dir).trips, 30_000)


def demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total requests per UTC hour with a weekend flag."""
    return C.demand_series(_tables(spark, data_dir).trips, "h")


def fare_distance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted fare-distance curve; the seeded scatter sample behind it is stored beside it."""
    trips = _tables(spark, data_dir).trips
    folder = job_folder(spark, "fare-distance")
    C.fare_distance_sample(trips, n=10_000, seed=42).write.mode("overwrite").parquet(f"{folder}/scatter_sample")
    curve = C.fare_distance_fit(trips)
    curve.write.mode("overwrite").parquet(f"{folder}/curve")
    return spark.read.parquet(f"{folder}/curve").orderBy("point")


def fare_distance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded scatter sample (at most 10,000 fit rows, seed 42) drawn behind the fare-distance line."""
    return C.fare_distance_sample(_tables(spark, data_dir).trips, n=10_000, seed=42).select(
        "trip_id", "distance_km", "fare_amount")


def trip_distribution_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of completed-trip distance and duration."""
    return C.trip_distribution_histograms(_tables(spark, data_dir).trips)


def weekday_weekend_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean requests per hour of day on weekdays against weekend days."""
    return C.weekday_weekend_demand(_tables(spark, data_dir).trips)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the tables.

_TRIPS = "(SELECT DISTINCT * FROM trips)"
_UTC = "timezone('UTC', {c})"


def _r(expr: str, scale: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(28,9)), {scale}) AS DOUBLE)"


ADD_TIME_FEATURES_SQL = f"""
SELECT trip_id, CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS weekday,
       CAST(CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend, CAST(ts AS DATE) AS date,
       CAST(month(ts) AS INTEGER) AS month, CAST(weekofyear(ts) AS INTEGER) AS week
FROM (SELECT DISTINCT trip_id, {_UTC.format(c='request_time')} AS ts FROM trips) t
"""

ADD_HOLIDAY_FLAG_SQL = f"""
SELECT t.trip_id, t.request_date,
       CAST(CASE WHEN h.date IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_holiday
FROM (SELECT DISTINCT trip_id, CAST({_UTC.format(c='request_time')} AS DATE) AS request_date FROM trips) t
LEFT JOIN (SELECT DISTINCT date FROM holidays WHERE country = 'IN') h ON t.request_date = h.date
"""

ADD_TRIP_TIMINGS_SQL = f"""
SELECT trip_id, (epoch_us(pickup_ts) - epoch_us(request_time)) / 60000000.0 AS wait_time_min,
       (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 60000000.0 AS duration_min
FROM {_TRIPS} t
"""

TRIP_DISTANCE_SQL = f"""
WITH a AS (
  SELECT trip_id, radians(pickup_lat) AS p1, radians(dropoff_lat) AS p2,
         pow(sin((radians(dropoff_lat) - radians(pickup_lat)) / 2), 2)
         + cos(radians(pickup_lat)) * cos(radians(dropoff_lat))
           * pow(sin((radians(dropoff_lon) - radians(pickup_lon)) / 2), 2) AS a
  FROM {_TRIPS} t)
SELECT trip_id, 2 * 6371.0 * asin(sqrt(CASE WHEN a > 1.0 THEN 1.0 ELSE a END)) AS haversine_km FROM a
"""

HASH_IDS_SQL = f"""
SELECT trip_id, substring(sha256(rider_id), 1, 16) AS rider_id, substring(sha256(driver_id), 1, 16) AS driver_id
FROM {_TRIPS} t
"""

TO_UTC_SQL = "SELECT zone_id, created_at FROM zones"

_CELL_HOURS = f"""
SELECT date_trunc('hour', {_UTC.format(c='request_time')}) AS hour, city, zone_id, h3_pickup,
       count(*) AS requests, avg(surge_multiplier) AS avg_surge
FROM {_TRIPS} t GROUP BY ALL
"""

WEATHER_DEMAND_SQL = f"""
SELECT w.city, date_trunc('hour', {_UTC.format(c='w.time')}) AS hour, w.temp_c, w.precip_mm, w.wind_kmh,
       w.weather_desc, coalesce(d.requests, 0) AS demand, coalesce(d.avg_surge, 1.0) AS avg_surge
FROM weather w LEFT JOIN ({_CELL_HOURS}) d
  ON w.city = d.city AND date_trunc('hour', {_UTC.format(c='w.time')}) = d.hour
ORDER BY w.time
"""

WEATHER_ANOMALIES_SQL = f"""
WITH r AS ({WEATHER_DEMAND_SQL}),
s AS (SELECT city, hour(hour) AS hod, avg(demand) AS m, stddev_samp(demand) AS sd, count(*) AS n,
             min(demand) AS lo, max(demand) AS hi FROM r GROUP BY ALL)
SELECT r.city, r.hour, r.precip_mm, r.weather_desc, r.demand,
       CASE WHEN s.n > 1 AND s.lo <> s.hi THEN (r.demand - s.m) / s.sd END AS demand_zscore
FROM r JOIN s ON r.city = s.city AND hour(r.hour) = s.hod
ORDER BY demand_zscore DESC NULLS LAST, city, hour, precip_mm NULLS LAST, weather_desc NULLS LAST, demand
LIMIT 20
"""

CELL_ZONE_LOOKUP_SQL = f"""
WITH c AS (SELECT h3_pickup, zone_id, count(*) AS pickups FROM {_TRIPS} t
           WHERE h3_pickup IS NOT NULL AND zone_id IS NOT NULL GROUP BY ALL)
SELECT h3_pickup AS h3_cell, zone_id, pickups FROM (
  SELECT *, row_number() OVER (PARTITION BY h3_pickup ORDER BY pickups DESC, zone_id) AS rn FROM c) x
WHERE rn = 1
"""

OD_FLOWS_SQL = f"""
WITH cz AS ({CELL_ZONE_LOOKUP_SQL})
SELECT o.name AS origin_zone, d.name AS destination_zone, count(*) AS trips,
       {_r('avg(t.distance_km)', 2)} AS avg_km, {_r('avg(t.fare_amount)', 2)} AS avg_fare
FROM {_TRIPS} t JOIN zones o ON t.zone_id = o.zone_id JOIN cz ON t.h3_dropoff = cz.h3_cell
JOIN zones d ON cz.zone_id = d.zone_id
WHERE t.status = 'completed'
GROUP BY ALL HAVING count(*) > 100 ORDER BY trips DESC, origin_zone, destination_zone LIMIT 20
"""

ENRICH_HOURLY_SQL = f"""
WITH b AS (SELECT date_trunc('hour', {_UTC.format(c='request_time')}) AS hour, city, zone_id,
                  count(*) AS requests FROM {_TRIPS} t GROUP BY ALL),
w AS (SELECT city, date_trunc('hour', {_UTC.format(c='time')}) AS hour, avg(temp_c) AS temp_c,
             avg(precip_mm) AS precip_mm, avg(wind_kmh) AS wind_kmh FROM weather GROUP BY ALL)
SELECT b.hour, b.city, b.zone_id, b.requests, w.temp_c, w.precip_mm, w.wind_kmh,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM venue_events e WHERE e.zone_id = b.zone_id
                                AND {_UTC.format(c='e.start_time')} < b.hour + INTERVAL 1 HOUR
                                AND {_UTC.format(c='e.end_time')} > b.hour) THEN 1 ELSE 0 END AS INTEGER)
         AS is_event_hour
FROM b LEFT JOIN w ON b.city = w.city AND b.hour = w.hour
"""

PICKUP_DENSITY_POINTS_SQL = f"""
SELECT trip_id, pickup_lat, pickup_lon FROM {_TRIPS} t
WHERE pickup_lat IS NOT NULL AND pickup_lon IS NOT NULL
ORDER BY md5('42:' || trip_id), trip_id LIMIT 20000
"""

WEEKDAY_HOUR_MATRIX_SQL = f"""
SELECT dayname(ts) AS day_name,
       {", ".join(f"nullif(count(*) FILTER (WHERE hour(ts) = {h}), 0) AS hour_{h}" for h in range(24))}
FROM (SELECT DISTINCT trip_id, {_UTC.format(c='request_time')} AS ts FROM trips) t
GROUP BY dayname(ts), isodow(ts) ORDER BY isodow(ts)
"""

PICKUP_FRAMES_SQL = f"""
SELECT trip_id, pickup_lat, pickup_lon, strftime({_UTC.format(c='request_time')}, '%H:00') AS hour_label,
       surge_multiplier
FROM {_TRIPS} t WHERE status = 'completed' AND pickup_lat IS NOT NULL AND pickup_lon IS NOT NULL
ORDER BY request_time, trip_id LIMIT 30000
"""

DEMAND_SERIES_SQL = f"""
SELECT date_trunc('hour', {_UTC.format(c='request_time')}) AS hour, count(*) AS demand,
       isodow(date_trunc('hour', {_UTC.format(c='request_time')})) >= 6 AS is_weekend
FROM {_TRIPS} t GROUP BY ALL ORDER BY hour
"""

FARE_DISTANCE_FIT_SQL = f"""
WITH f AS (SELECT regr_slope(fare_amount, distance_km) AS slope, regr_intercept(fare_amount, distance_km)
                  AS intercept, regr_r2(fare_amount, distance_km) AS r2, min(distance_km) AS lo,
                  max(distance_km) AS hi
           FROM {_TRIPS} t WHERE status = 'completed' AND fare_amount IS NOT NULL AND distance_km IS NOT NULL
             AND distance_km < 50)
SELECT CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 99.0 AS distance_km,
       intercept + slope * (lo + i * (hi - lo) / 99.0) AS fitted_fare, slope, intercept, r2
FROM f, range(100) r(i) WHERE lo IS NOT NULL ORDER BY point
"""

FARE_DISTANCE_SAMPLE_SQL = f"""
SELECT trip_id, distance_km, fare_amount FROM {_TRIPS} t
WHERE status = 'completed' AND fare_amount IS NOT NULL AND distance_km IS NOT NULL AND distance_km < 50
ORDER BY md5('42:' || trip_id), trip_id LIMIT 10000
"""

TRIP_DISTRIBUTION_HISTOGRAMS_SQL = f"""
WITH c AS (SELECT * FROM {_TRIPS} t WHERE status = 'completed')
SELECT measure, bin_start, count(*) AS trips FROM (
  SELECT 'distance_km' AS measure, CAST(floor(distance_km) AS DOUBLE) AS bin_start FROM c
  UNION ALL
  SELECT 'duration_min', CAST(5 * floor(duration_min / 5) AS DOUBLE) FROM c) x
WHERE bin_start IS NOT NULL GROUP BY ALL ORDER BY measure, bin_start
"""

WEEKDAY_WEEKEND_DEMAND_SQL = f"""
WITH t AS (SELECT DISTINCT trip_id, {_UTC.format(c='request_time')} AS ts FROM trips),
cal AS (SELECT CASE WHEN isodow(d) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type, count(*) AS days
        FROM (SELECT unnest(generate_series(min(CAST(ts AS DATE)), max(CAST(ts AS DATE)), INTERVAL 1 DAY)) AS d
              FROM t) g GROUP BY ALL),
r AS (SELECT CASE WHEN isodow(ts) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
             CAST(hour(ts) AS INTEGER) AS hour_of_day, count(*) AS requests FROM t GROUP BY ALL)
SELECT cal.day_type, CAST(h.hour_of_day AS INTEGER) AS hour_of_day, coalesce(r.requests, 0) AS requests, cal.days,
       coalesce(r.requests, 0) / cal.days AS avg_requests
FROM cal, range(24) h(hour_of_day)
LEFT JOIN r ON r.day_type = cal.day_type AND r.hour_of_day = h.hour_of_day
ORDER BY day_type, hour_of_day
"""
