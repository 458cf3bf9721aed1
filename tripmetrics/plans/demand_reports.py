"""Demand, supply and shortage reports over a folder of tables.

Each function takes a session and the folder holding the tables and returns the
report as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.operators import demand as D
from tripmetrics.operators import supply as S
from tripmetrics.session import configure
from tripmetrics.sources.tables import Tables

# Reference instant for the "recent" rankings (the day after the data ends).
REPORT_AS_OF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(configure(spark), data_dir)


def hourly_cell_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests by outcome with mean surge, fare, duration and distance per UTC hour, city, zone and pickup cell."""
    return D.hourly_cell_demand(_tables(spark, data_dir).trips)


def hourly_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active and available drivers per UTC hour, city and zone from the status log."""
    return D.hourly_supply(_tables(spark, data_dir).drivers)


def supply_with_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active and available drivers per UTC hour, city and zone, each report counted until the driver's next."""
    return S.supply_with_carry_forward(_tables(spark, data_dir).drivers)


def hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, completed trips, cancellations, mean surge and completed fare per UTC hour, city and zone."""
    return D.hourly_zone_demand(_tables(spark, data_dir).trips)


def hourly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per UTC hour and zone, busiest zone first within each hour."""
    return D.hourly_requests(_tables(spark, data_dir).trips)


def compute_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand, completed and cancelled trips and mean surge per hour, pickup cell and city (NULL keys dropped)."""
    return D.compute_demand(_tables(spark, data_dir).trips, "h", "h3_pickup")


def compute_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and available drivers per hour, zone and city from online and on-trip reports (NULL keys dropped)."""
    return D.compute_supply(_tables(spark, data_dir).drivers, "zone_id", "h")


def dropoff_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per hour, dropoff cell and city: where trips end."""
    return D.dropoff_hotspots(_tables(spark, data_dir).trips)


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per weekday, hour of day and city, ranked within weekday and city."""
    return D.peak_hours(_tables(spark, data_dir).trips)


def peak_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per weekday (0 = Sunday), hour of day and city."""
    return D.peak_hour_totals(_tables(spark, data_dir).trips)


def holiday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily requests and mean surge per city, labelled holiday or regular."""
    return D.holiday_demand(_tables(spark, data_dir).trips)


def surge_alert_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, city and zone groups whose mean surge reaches 1.2."""
    return D.surge_alert_hours(_tables(spark, data_dir).trips, 1.2)


def zone_request_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly requests per zone standardized within the zone."""
    return D.zone_request_zscore(_tables(spark, data_dir).trips).select(
        "zone_id", "hour", "requests", "requests_zscore")


def demand_supply_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-hour demand against the zone's available drivers, with gap and ratio."""
    t = _tables(spark, data_dir)
    return D.demand_supply_gap(D.hourly_cell_demand(t.trips), D.hourly_supply(t.drivers))


def worst_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cell-hours with the highest demand-to-supply ratio among those with supply."""
    return D.worst_shortages(demand_supply_gap(spark, data_dir), 10)


def zone_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """``compute_gap`` at zone level: the shortage pipeline's base table."""
    t = _tables(spark, data_dir)
    return D.compute_gap(D.compute_demand(t.trips, "h", "zone_id"), D.compute_supply(t.drivers, "zone_id", "h"))


def compute_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_gap(spark, data_dir).select(
        "hour", "zone_id", "city", "demand", "completed", "cancelled", "avg_surge", "available_drivers",
        "gap", "ratio", "gap_zscore", "is_significant_shortage")


def peak_gap_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone's worst hour by gap, or gap 0 for zones without demand."""
    return D.peak_gap_by_zone(zone_gap(spark, data_dir), _tables(spark, data_dir).zones)


def gap_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone gap rows with a text hour label, for map frames."""
    return D.gap_frames(zone_gap(spark, data_dir))


def top_gap_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames for the animated shortage map: each zone's five worst hours."""
    return D.top_gap_hours(zone_gap(spark, data_dir), 5)


def top_demand_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones ranked by requests within their city over the 30 days before the report instant."""
    t = _tables(spark, data_dir)
    return D.top_demand_zones(t.trips, t.zones, REPORT_AS_OF, 30)


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five zones with most completed pickups in the 7 days before the report instant."""
    t = _tables(spark, data_dir)
    return D.top_pickup_zones(t.trips, t.zones, REPORT_AS_OF, 7, 5)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the tables; they state what each report
# returns and serve as its test. Times are compared as UTC wall-clock values.

_TRIPS = "(SELECT DISTINCT * FROM trips)"
_HOUR = "date_trunc('hour', timezone('UTC', {c}))"

HOURLY_CELL_DEMAND_SQL = f"""
SELECT {_HOUR.format(c='request_time')} AS hour, city, zone_id, h3_pickup AS h3_index,
       count(*) AS requests,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'no_driver') AS no_driver,
       avg(surge_multiplier) AS avg_surge,
       avg(fare_amount) FILTER (WHERE status = 'completed') AS avg_fare,
       avg(duration_min) FILTER (WHERE status = 'completed') AS avg_duration,
       avg(distance_km) FILTER (WHERE status = 'completed') AS avg_distance
FROM {_TRIPS} t GROUP BY ALL
"""

HOURLY_SUPPLY_SQL = f"""
SELECT {_HOUR.format(c='driver_status_ts')} AS hour, city, zone_id,
       count(DISTINCT driver_id) FILTER (WHERE current_status IN ('online', 'on_trip')) AS active_drivers,
       count(DISTINCT driver_id) FILTER (WHERE current_status = 'online') AS available_drivers
FROM drivers GROUP BY ALL
"""

SUPPLY_WITH_CARRY_FORWARD_SQL = """
WITH log AS (SELECT DISTINCT driver_id, timezone('UTC', driver_status_ts) AS since, current_status, city, zone_id FROM drivers),
held AS (SELECT *, coalesce(lead(since) OVER (PARTITION BY driver_id ORDER BY since),
                            (SELECT date_trunc('hour', max(since)) + INTERVAL 1 HOUR FROM log)) AS until FROM log),
hours AS (SELECT *, unnest(generate_series(date_trunc('hour', since), until - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour
          FROM held)
SELECT hour, city, zone_id,
       count(DISTINCT driver_id) FILTER (WHERE current_status IN ('online', 'on_trip')) AS active_drivers,
       count(DISTINCT driver_id) FILTER (WHERE current_status = 'online') AS available_drivers
FROM hours GROUP BY ALL
"""

HOURLY_ZONE_DEMAND_SQL = f"""
SELECT {_HOUR.format(c='request_time')} AS hour, city, zone_id,
       count(*) AS requests,
       count(*) FILTER (WHERE status = 'completed') AS completed_trips,
       count(*) FILTER (WHERE status = 'cancelled') AS cancellations,
       avg(surge_multiplier) AS avg_surge,
       avg(fare_amount) FILTER (WHERE status = 'completed') AS avg_fare
FROM {_TRIPS} t GROUP BY ALL
"""

HOURLY_REQUESTS_SQL = f"""
SELECT {_HOUR.format(c='request_time')} AS hour, zone_id, count(*) AS requests
FROM {_TRIPS} t GROUP BY ALL ORDER BY hour, requests DESC, zone_id NULLS LAST
"""

COMPUTE_DEMAND_SQL = f"""
SELECT {_HOUR.format(c='request_time')} AS hour, h3_pickup, city,
       count(*) AS demand,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       avg(surge_multiplier) AS avg_surge
FROM {_TRIPS} t WHERE h3_pickup IS NOT NULL AND city IS NOT NULL GROUP BY ALL
"""

DROPOFF_HOTSPOTS_SQL = COMPUTE_DEMAND_SQL.replace("h3_pickup", "h3_dropoff")

COMPUTE_SUPPLY_SQL = f"""
SELECT {_HOUR.format(c='driver_status_ts')} AS hour, zone_id, city,
       count(DISTINCT driver_id) AS active_drivers,
       count(DISTINCT driver_id) FILTER (WHERE current_status = 'online') AS available_drivers
FROM drivers
WHERE current_status IN ('online', 'on_trip') AND zone_id IS NOT NULL AND city IS NOT NULL
GROUP BY ALL
"""

PEAK_HOUR_TOTALS_SQL = f"""
SELECT CAST(dayofweek(timezone('UTC', request_time)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', request_time)) AS INTEGER) AS hour_of_day, city,
       count(*) AS total_requests
FROM {_TRIPS} t GROUP BY ALL ORDER BY weekday, total_requests DESC
"""

PEAK_HOURS_SQL = f"""
SELECT *, CAST(rank() OVER (PARTITION BY weekday, city ORDER BY total_requests DESC) AS INTEGER) AS demand_rank
FROM ({PEAK_HOUR_TOTALS_SQL}) p ORDER BY weekday, total_requests DESC
"""

HOLIDAY_DEMAND_SQL = f"""
SELECT CAST(timezone('UTC', request_time) AS DATE) AS request_date, city,
       count(*) AS total_requests, avg(surge_multiplier) AS avg_surge,
       CASE WHEN CAST(timezone('UTC', request_time) AS DATE) IN
            (DATE '2024-01-01', DATE '2024-01-26', DATE '2024-08-15', DATE '2024-10-02', DATE '2024-10-24',
             DATE '2024-12-25') THEN 'holiday' ELSE 'regular' END AS day_type
FROM {_TRIPS} t GROUP BY ALL ORDER BY request_date
"""

SURGE_ALERT_HOURS_SQL = f"""
SELECT {_HOUR.format(c='request_time')} AS hour, city, zone_id, count(*) AS requests,
       avg(surge_multiplier) AS avg_surge
FROM {_TRIPS} t GROUP BY ALL HAVING avg(surge_multiplier) >= 1.2
"""

ZONE_REQUEST_ZSCORE_SQL = f"""
WITH c AS (SELECT zone_id, {_HOUR.format(c='request_time')} AS hour, count(*) AS requests
           FROM {_TRIPS} t GROUP BY ALL),
s AS (SELECT zone_id, avg(requests) AS m, stddev_samp(requests) AS sd, count(*) AS n,
             min(requests) AS lo, max(requests) AS hi FROM c GROUP BY zone_id)
SELECT c.zone_id, c.hour, c.requests,
       CASE WHEN s.n > 1 AND s.lo = s.hi THEN 0.0 WHEN s.n > 1 THEN (c.requests - s.m) / s.sd END
         AS requests_zscore
FROM c JOIN s ON c.zone_id IS NOT DISTINCT FROM s.zone_id
"""

DEMAND_SUPPLY_GAP_SQL = f"""
WITH d AS (SELECT {_HOUR.format(c='request_time')} AS hour, city, zone_id, h3_pickup AS h3_index,
                  count(*) AS demand FROM {_TRIPS} t GROUP BY ALL),
s AS (SELECT {_HOUR.format(c='driver_status_ts')} AS hour, city, zone_id,
             count(DISTINCT driver_id) FILTER (WHERE current_status = 'online') AS available
      FROM drivers GROUP BY ALL)
SELECT d.hour, d.city, d.zone_id, d.h3_index, d.demand,
       coalesce(s.available, 0) AS supply, d.demand - coalesce(s.available, 0) AS gap,
       CASE WHEN coalesce(s.available, 0) = 0 THEN NULL ELSE d.demand / s.available END AS demand_supply_ratio
FROM d LEFT JOIN s ON d.hour = s.hour AND d.city = s.city AND d.zone_id = s.zone_id
"""

WORST_SHORTAGES_SQL = f"""
SELECT * FROM ({DEMAND_SUPPLY_GAP_SQL}) g WHERE supply > 0
ORDER BY demand_supply_ratio DESC, hour, city NULLS LAST, zone_id NULLS LAST, h3_index NULLS LAST LIMIT 10
"""

_ZONE_GAP_SQL = f"""
WITH d AS (SELECT {_HOUR.format(c='request_time')} AS hour, zone_id, city, count(*) AS demand,
                  count(*) FILTER (WHERE status = 'completed') AS completed,
                  count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
                  avg(surge_multiplier) AS avg_surge
           FROM {_TRIPS} t WHERE zone_id IS NOT NULL AND city IS NOT NULL GROUP BY ALL),
s AS (SELECT {_HOUR.format(c='driver_status_ts')} AS hour, zone_id, city,
             count(DISTINCT driver_id) FILTER (WHERE current_status = 'online') AS available
      FROM drivers WHERE current_status IN ('online', 'on_trip') AND zone_id IS NOT NULL AND city IS NOT NULL
      GROUP BY ALL),
g AS (SELECT d.*, coalesce(s.available, 0) AS available_drivers, d.demand - coalesce(s.available, 0) AS gap,
             CASE WHEN coalesce(s.available, 0) = 0 THEN NULL ELSE d.demand / s.available END AS ratio
      FROM d LEFT JOIN s ON d.hour = s.hour AND d.zone_id = s.zone_id AND d.city = s.city),
z AS (SELECT zone_id, avg(gap) AS m, stddev_samp(gap) AS sd, count(*) AS n, min(gap) AS lo, max(gap) AS hi
      FROM g GROUP BY zone_id),
gz AS (SELECT g.*, CASE WHEN z.n > 1 AND z.lo = z.hi THEN 0.0 WHEN z.n > 1 THEN (g.gap - z.m) / z.sd END
              AS gap_zscore FROM g JOIN z USING (zone_id))
"""

COMPUTE_GAP_SQL = _ZONE_GAP_SQL + """
SELECT hour, zone_id, city, demand, completed, cancelled, avg_surge, available_drivers, gap, ratio, gap_zscore,
       CAST(CASE WHEN coalesce(ratio > 1.5, false) OR coalesce(gap_zscore > 1.5, false) THEN 1 ELSE 0 END
            AS INTEGER) AS is_significant_shortage
FROM gz
"""

PEAK_GAP_BY_ZONE_SQL = _ZONE_GAP_SQL + """,
best AS (SELECT * FROM (SELECT gz.*, row_number() OVER (PARTITION BY zone_id ORDER BY gap DESC, hour, city) AS rn
                        FROM gz) x WHERE rn = 1)
SELECT z.zone_id, z.name AS zone_name, b.hour, b.city, b.demand, b.available_drivers,
       coalesce(b.gap, 0) AS gap, b.ratio, b.gap_zscore
FROM zones z LEFT JOIN best b ON z.zone_id = b.zone_id
"""

GAP_FRAMES_SQL = _ZONE_GAP_SQL + """
SELECT zone_id, strftime(hour, '%Y-%m-%d %H:00') AS hour_str, city, demand, available_drivers, gap, ratio,
       gap_zscore FROM gz
"""

TOP_GAP_HOURS_SQL = _ZONE_GAP_SQL + """
SELECT zone_id, CAST(gap_rank AS INTEGER) AS gap_rank, strftime(hour, '%Y-%m-%d %H:00') AS hour_str, city, demand,
       available_drivers, gap, ratio
FROM (SELECT gz.*, row_number() OVER (PARTITION BY zone_id ORDER BY gap DESC, hour, city) AS gap_rank FROM gz) x
WHERE gap_rank <= 5
"""

TOP_DEMAND_ZONES_SQL = f"""
WITH c AS (SELECT {_HOUR.format(c='request_time')} AS hour, city, zone_id, h3_pickup, count(*) AS requests,
                  avg(fare_amount) FILTER (WHERE status = 'completed') AS avg_fare,
                  avg(surge_multiplier) AS avg_surge
           FROM {_TRIPS} t GROUP BY ALL),
r AS (SELECT c.zone_id, c.city, z.name AS zone_name, sum(c.requests) AS total_requests,
             avg(c.avg_fare) AS avg_fare, avg(c.avg_surge) AS avg_surge
      FROM c JOIN zones z ON c.zone_id = z.zone_id
      WHERE c.hour >= TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 30 DAY GROUP BY ALL)
SELECT zone_id, city, zone_name, CAST(total_requests AS BIGINT) AS total_requests,
       CAST(rank() OVER (PARTITION BY city ORDER BY total_requests DESC) AS INTEGER) AS demand_rank,
       avg_fare, avg_surge
FROM r ORDER BY total_requests DESC
"""

TOP_PICKUP_ZONES_SQL = f"""
SELECT t.zone_id, z.name AS zone_name, t.city, count(*) AS pickups
FROM {_TRIPS} t JOIN zones z ON t.zone_id = z.zone_id
WHERE t.status = 'completed' AND timezone('UTC', t.request_time) >= TIMESTAMP '2024-03-25 00:00:00'
GROUP BY ALL ORDER BY pickups DESC, zone_id NULLS LAST, city NULLS LAST, zone_name NULLS LAST LIMIT 5
"""
