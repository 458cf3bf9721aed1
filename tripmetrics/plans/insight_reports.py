"""Trip preparation and reports on the causes of demand, surge and cancellations, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.operators import insights as I
from tripmetrics.plans.forecast_jobs import ZONE_SERIES_SQL
from tripmetrics.session import configure, job_folder
from tripmetrics.sources.tables import Tables


def clean_and_enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all trips with one spelling of their texts, their weather and events, by month of request."""
    tb = Tables(configure(spark), data_dir)
    folder = f"{job_folder(spark, 'prepared')}/trips"
    # Rebalancing gives every month files of a good size, however many trips it has.
    (I.clean_and_enrich_trips(tb.trips, tb.zones, tb.weather, tb.venue_events)
     .withColumn("month", F.date_format("request_time", "yyyy-MM")).hint("rebalance", "month").write.partitionBy("month").parquet(folder))
    return spark.read.parquet(folder).select("trip_id", "request_time", "status", "payment_type", "city", "zone_id",
                                             "temp_c", "precip_mm", "wind_kmh", "is_event_hour")


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who cancels, when and why, with waiting time, promised arrival and surge."""
    tb = Tables(configure(spark), data_dir)
    return I.cancellation_reasons(tb.cancellations, tb.trips)


def demand_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each zone's hourly requests change on weekends, holidays, in rain and during events."""
    tb = Tables(configure(spark), data_dir)
    return I.demand_uplift(tb.trips, tb.zones, tb.weather, tb.venue_events, tb.holidays)


def surge_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether surge prices run when requests exceed online drivers, per zone and hour of day."""
    tb = Tables(configure(spark), data_dir)
    return I.surge_timing(tb.trips, tb.drivers, tb.surge_events)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the tables.

_PLAIN = r"lower(trim(regexp_replace({c}, '\s+', ' ', 'g')))"
_CODE = "nullif(translate(" + _PLAIN + ", ' -', '__'), '')"
_EVENT = """CAST(EXISTS (SELECT 1 FROM venue_events e WHERE e.zone_id = {row}.zone_id
  AND timezone('UTC', e.start_time) < {row}.hour + INTERVAL 1 HOUR AND timezone('UTC', e.end_time) > {row}.hour) AS INTEGER)"""

CLEAN_AND_ENRICH_TRIPS_SQL = f"""
WITH t AS (SELECT DISTINCT t.trip_id, t.request_time, date_trunc('hour', timezone('UTC', t.request_time)) AS hour,
                  {_CODE.format(c='t.status')} AS status, {_CODE.format(c='t.payment_type')} AS payment_type, t.zone_id,
                  coalesce((SELECT min(z.city) FROM zones z WHERE {_PLAIN.format(c='z.city')} = {_PLAIN.format(c='t.city')}),
                           (SELECT z.city FROM zones z WHERE z.zone_id = t.zone_id)) AS city FROM trips t),
w AS (SELECT {_PLAIN.format(c='city')} AS city, date_trunc('hour', timezone('UTC', time)) AS hour, avg(temp_c) AS temp_c,
             avg(precip_mm) AS precip_mm, avg(wind_kmh) AS wind_kmh FROM weather GROUP BY ALL)
SELECT t.trip_id, timezone('UTC', t.request_time) AS request_time, t.status, t.payment_type, t.city, t.zone_id, w.temp_c,
       w.precip_mm, w.wind_kmh, {_EVENT.format(row='t')} AS is_event_hour
FROM t LEFT JOIN w ON w.city = {_PLAIN.format(c='t.city')} AND w.hour = t.hour
"""

CANCELLATION_REASONS_SQL = r"""
WITH c AS (SELECT DISTINCT trip_id, lower(regexp_replace(cancelled_by, '^\s+|\s+$', '', 'g')) AS cancelled_by,
                  replace(lower(regexp_replace(cancel_reason, '^\s+|\s+$', '', 'g')), ' ', '_') AS reason,
                  CAST(hour(timezone('UTC', cancel_time)) AS INTEGER) AS hour_of_day, wait_time_sec, eta_at_request FROM cancellations),
g AS (SELECT cancelled_by, CASE WHEN reason IN ('wait_too_long', 'price', 'wrong_pickup', 'changed_mind', 'driver_unavailable')
                                  OR reason IS NULL THEN reason ELSE 'other' END AS cancel_reason, hour_of_day,
             count(*) AS cancellations, avg(wait_time_sec) AS avg_wait_sec, avg(eta_at_request) AS avg_eta_sec,
             avg(surge_multiplier) AS avg_surge
      FROM c LEFT JOIN (SELECT DISTINCT trip_id, surge_multiplier FROM trips) t USING (trip_id) GROUP BY ALL)
SELECT cancelled_by, cancel_reason, hour_of_day, cancellations,
       100.0 * cancellations / sum(cancellations) OVER (PARTITION BY hour_of_day) AS share_pct, avg_wait_sec, avg_eta_sec, avg_surge
FROM g
"""

DEMAND_UPLIFT_SQL = ZONE_SERIES_SQL + f""",
w AS (SELECT city, date_trunc('hour', timezone('UTC', time)) AS hour, avg(precip_mm) AS mm FROM weather GROUP BY ALL),
f AS (SELECT s.zone_id, s.demand, isodow(s.hour) >= 6 AS weekend, w.mm > 5 AS rain, {_EVENT.format(row='s')} = 1 AS event,
             CAST(s.hour AS DATE) IN (SELECT date FROM holidays WHERE country = 'IN') AS holiday
      FROM s LEFT JOIN zones z ON z.zone_id = s.zone_id LEFT JOIN w ON w.city = z.city AND w.hour = s.hour),
u AS (SELECT zone_id, demand, 'weekend' AS factor, weekend AS holds FROM f UNION ALL SELECT zone_id, demand, 'rain', rain FROM f
      UNION ALL SELECT zone_id, demand, 'event', event FROM f UNION ALL SELECT zone_id, demand, 'holiday', holiday FROM f)
SELECT zone_id, factor, count(*) FILTER (holds) AS hours_with, count(*) FILTER (NOT holds) AS hours_without,
       avg(demand) FILTER (holds) AS avg_with, avg(demand) FILTER (NOT holds) AS avg_without,
       100.0 * (avg_with / nullif(avg_without, 0) - 1) AS uplift_pct
FROM u GROUP BY ALL
"""

SURGE_TIMING_SQL = """
WITH d AS (SELECT zone_id, date_trunc('hour', timezone('UTC', request_time)) AS hour, count(DISTINCT trip_id) AS n
           FROM trips WHERE zone_id IS NOT NULL GROUP BY ALL),
s AS (SELECT zone_id, date_trunc('hour', timezone('UTC', driver_status_ts)) AS hour, count(DISTINCT driver_id) AS n
      FROM drivers WHERE current_status = 'online' GROUP BY ALL),
g AS (SELECT d.zone_id, CAST(hour(d.hour) AS INTEGER) AS hour_of_day, d.n - coalesce(s.n, 0) AS gap,
             EXISTS (SELECT 1 FROM surge_events e WHERE e.zone_id = d.zone_id AND e.end_time >= e.start_time
                     AND timezone('UTC', e.start_time) < d.hour + INTERVAL 1 HOUR AND timezone('UTC', e.end_time) > d.hour) AS surge
      FROM d LEFT JOIN s ON s.zone_id = d.zone_id AND s.hour = d.hour)
SELECT zone_id, hour_of_day, count(*) AS hours, count_if(gap > 0) AS shortage_hours, count_if(surge) AS surge_hours,
       count_if(gap > 0 AND surge) AS both_hours, avg(gap) FILTER (surge) AS avg_gap_surge, avg(gap) FILTER (NOT surge) AS avg_gap_other
FROM g GROUP BY ALL
"""
