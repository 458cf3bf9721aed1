"""Streaming jobs over a folder of tables: each table's files are read as a stream.

Each job processes every file available now and returns the maintained result
read from its stored tables. Calling a job's ``run_*`` function again with the
same store resumes from the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.functions.columns import round_half_up
from tripmetrics.operators import demand as D
from tripmetrics.session import configure, job_folder
from tripmetrics.sources.schemas import DRIVER_COLUMNS, TRIP_COLUMNS
from tripmetrics.streaming import incremental as I

SURGE_ALERT_THRESHOLD = 1.2


def _store(spark: SparkSession, job: str) -> I.StreamStore:
    return I.StreamStore(job_folder(configure(spark), job))


# --------------------------------------------------------------------------- runners (resumable)

def run_trip_ingest(spark, store: I.StreamStore, source_dir: str, file_glob: str = "trips.parquet",
                    max_files_per_batch: int | None = None, rollup: bool = False, alerts: bool = False,
                    cancellation_parts: bool = False) -> None:
    """Ingest trip files into the trips table; optionally keep the hourly zone rollup, surge alerts
    and the per-day cancellation parts."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        dates = I.ingest_trips(batch, store)
        if cancellation_parts:
            I.refresh_cancellation_parts(batch.sparkSession, store, dates)

        def write_alerts(before: DataFrame | None, after: DataFrame) -> None:
            # A replayed batch replaces its own alerts.
            (I.surge_crossings(before, after, SURGE_ALERT_THRESHOLD)
             .select("hour", "city", "zone_id", "requests", "avg_surge")
             .write.mode("overwrite").parquet(f"{store.table('surge_alerts')}/batch_id={batch_id}"))

        if rollup or alerts:
            I.refresh_zone_demand(batch.sparkSession, store, dates, write_alerts if alerts else None)

    I.run_stream(spark, "trips", source_dir, file_glob, store.checkpoint("trips"), on_batch, max_files_per_batch)


def run_driver_ingest(spark, store: I.StreamStore, source_dir: str, file_glob: str = "drivers.parquet",
                      max_files_per_batch: int | None = None, rollup: bool = False) -> None:
    """Ingest driver status files into the drivers table; optionally keep the hourly supply rollup."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        I.ingest_drivers(batch, store)
        if rollup:
            days = I.partition_values(batch.select(F.to_date("driver_status_ts").alias("d")), "d")
            I.refresh_supply(batch.sparkSession, store, days)
        batch.unpersist()

    I.run_stream(spark, "drivers", source_dir, file_glob, store.checkpoint("drivers"), on_batch, max_files_per_batch)


def run_cancellation_ingest(spark, store: I.StreamStore, source_dir: str, file_glob: str = "cancellations.parquet",
                            max_files_per_batch: int | None = None, rollup: bool = False) -> None:
    """Ingest cancellation files; optionally refresh the cancellation parts of their trips' request dates."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        I.ingest_cancellations(batch, store)
        if rollup:
            I.refresh_cancellation_parts(batch.sparkSession, store,
                                         I.request_dates_of(batch.sparkSession, store, batch))
        batch.unpersist()

    I.run_stream(spark, "cancellations", source_dir, file_glob, store.checkpoint("cancellations"), on_batch,
                 max_files_per_batch)


# --------------------------------------------------------------------------- results

def stored_trips(spark, store: I.StreamStore) -> DataFrame:
    return spark.read.parquet(store.table("trips")).select(*TRIP_COLUMNS, "request_date")


def stored_drivers(spark, store: I.StreamStore) -> DataFrame:
    return spark.read.parquet(store.table("drivers")).select(*DRIVER_COLUMNS, "month")


def zone_demand_result(spark, store: I.StreamStore) -> DataFrame:
    return spark.read.parquet(store.table("hourly_zone_demand")).select(
        "hour", "city", "zone_id", "requests", "completed_trips", "cancellations", "avg_surge", "avg_fare")


def supply_result(spark, store: I.StreamStore) -> DataFrame:
    return spark.read.parquet(store.table("hourly_supply")).select(
        "hour", "city", "zone_id", "active_drivers", "available_drivers")


def gap_result(spark, store: I.StreamStore) -> DataFrame:
    demand = zone_demand_result(spark, store)
    supply = I.read_stored(spark, store.table("hourly_supply"))
    if supply is None:
        supply = spark.createDataFrame([], "hour timestamp, city string, zone_id string, available_drivers bigint")
    return D.demand_supply_gap(demand, supply)


def cancellation_result(spark, store: I.StreamStore) -> DataFrame:
    """The cancellation-rate report from the maintained per-day parts."""
    parts = spark.read.parquet(store.table("cancellation_parts"))
    keys = ["zone_id", "city", "hour_of_day", "weekday"]
    sums = parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("requests", "cancelled", "rider", "driver")])
    return (
        sums.select(
            *keys, F.col("requests").alias("total_requests"), F.col("cancelled").alias("total_cancellations"),
            round_half_up(100.0 * F.col("cancelled") / F.col("requests"), 2).alias("cancel_rate_pct"),
            (F.col("rider") / F.col("requests")).alias("rider_cancel_share"),
            (F.col("driver") / F.col("requests")).alias("driver_cancel_share"))
        .orderBy(F.col("cancel_rate_pct").desc(), F.col("zone_id").asc_nulls_last(),
                 F.col("city").asc_nulls_last(), "hour_of_day", "weekday")
    )


def surge_alert_result(spark, store: I.StreamStore) -> DataFrame:
    return zone_demand_result(spark, store).where(F.col("avg_surge") >= SURGE_ALERT_THRESHOLD).select(
        "hour", "city", "zone_id", "requests", "avg_surge")


# --------------------------------------------------------------------------- jobs over a folder of tables

def stream_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trip files as a stream into the trips table, dropping copies across batches."""
    store = _store(spark, "stream-trip-ingest")
    run_trip_ingest(spark, store, data_dir)
    return stored_trips(spark, store)


def stream_driver_status_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest status reports as a stream into the drivers table, dropping copies."""
    store = _store(spark, "stream-driver-ingest")
    run_driver_ingest(spark, store, data_dir)
    return stored_drivers(spark, store)


def stream_hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly zone demand maintained from the trip stream, late rows included."""
    store = _store(spark, "stream-zone-demand")
    run_trip_ingest(spark, store, data_dir, rollup=True)
    return zone_demand_result(spark, store)


def stream_hourly_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly supply maintained from the driver status stream, late rows included."""
    store = _store(spark, "stream-supply")
    run_driver_ingest(spark, store, data_dir, rollup=True)
    return supply_result(spark, store)


def stream_demand_supply_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand-supply gap per zone from the trip and status streams."""
    store = _store(spark, "stream-gap")
    run_trip_ingest(spark, store, data_dir, rollup=True)
    run_driver_ingest(spark, store, data_dir, rollup=True)
    return gap_result(spark, store)


def stream_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation rate maintained from the trip and cancellation streams."""
    store = _store(spark, "stream-cancellations")
    run_cancellation_ingest(spark, store, data_dir, rollup=True)
    run_trip_ingest(spark, store, data_dir, cancellation_parts=True)
    return cancellation_result(spark, store)


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-hours whose mean surge reaches 1.2, with an alert sink for newly crossing groups."""
    store = _store(spark, "stream-surge-alerts")
    run_trip_ingest(spark, store, data_dir, alerts=True)
    return surge_alert_result(spark, store)


# --------------------------------------------------------------------------- reference SQL

STREAM_DEMAND_SUPPLY_GAP_SQL = """
WITH d AS (SELECT date_trunc('hour', timezone('UTC', request_time)) AS hour, city, zone_id, count(*) AS demand
           FROM (SELECT DISTINCT * FROM trips) t GROUP BY ALL),
s AS (SELECT date_trunc('hour', timezone('UTC', driver_status_ts)) AS hour, city, zone_id,
             count(DISTINCT driver_id) FILTER (WHERE current_status = 'online') AS available
      FROM drivers GROUP BY ALL)
SELECT d.hour, d.city, d.zone_id, d.demand, coalesce(s.available, 0) AS supply,
       d.demand - coalesce(s.available, 0) AS gap,
       CASE WHEN coalesce(s.available, 0) = 0 THEN NULL ELSE d.demand / s.available END AS demand_supply_ratio
FROM d LEFT JOIN s ON d.hour = s.hour AND d.city = s.city AND d.zone_id = s.zone_id
"""

STREAM_TRIP_INGEST_SQL = """
SELECT DISTINCT *, CAST(timezone('UTC', request_time) AS DATE) AS request_date FROM trips
"""

STREAM_DRIVER_STATUS_INGEST_SQL = """
SELECT DISTINCT *, strftime(timezone('UTC', driver_status_ts), '%Y-%m') AS month FROM drivers
"""
