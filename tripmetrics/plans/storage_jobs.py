"""Jobs that store tables: loads, rollups, exports, scheduled forecasts, backtests and quality reports.

Each job writes under a new folder of the shared checkpoint root (the
``spark.checkpoint.dir`` setting) and returns what it stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.functions.columns import month_label
from tripmetrics.operators import demand as D
from tripmetrics.operators import forecast as FC
from tripmetrics.operators import operations as O
from tripmetrics.operators import quality as Q
from tripmetrics.session import configure, job_folder, stored_once
from tripmetrics.sources import loaders as L
from tripmetrics.sources.tables import Tables, table_path


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(configure(spark), data_dir)


# --------------------------------------------------------------------------- loads

def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw trips, collapse copies and store them by request month."""
    configure(spark)
    return L.load_trips(spark, table_path(data_dir, "trips"), f"{job_folder(spark, 'trips')}/table")


def load_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the driver status log, collapse copies and store it by month."""
    configure(spark)
    return L.load_drivers(spark, table_path(data_dir, "drivers"), f"{job_folder(spark, 'drivers')}/table")


def load_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cancellation records and store one per trip."""
    configure(spark)
    return L.load_cancellations(spark, table_path(data_dir, "cancellations"),
                                f"{job_folder(spark, 'cancellations')}/table")


def load_context_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store zones, surges, weather, venue events and holidays unchanged."""
    configure(spark)
    sources = {name: table_path(data_dir, name) for name in L.CONTEXT_TABLES}
    return L.load_context_tables(spark, sources, job_folder(spark, "context"))


# --------------------------------------------------------------------------- rollups and exports

def materialize_rollups(trips: DataFrame, drivers: DataFrame, folder: str) -> DataFrame:
    """Store the hourly cell demand and hourly supply rollups by month under ``folder``.

    Dynamic partition overwrite replaces only the months present in the input.
    Returns ``(rollup, month, row_count)`` of what is stored.
    """
    spark = trips.sparkSession
    rollups = {"hourly_demand": D.hourly_cell_demand(trips), "hourly_supply": D.hourly_supply(drivers)}
    out = None
    for name, df in rollups.items():
        L.write_monthly(df.withColumn("month", month_label("hour")), f"{folder}/{name}", ["zone_id", "hour"])
        counts = spark.read.parquet(f"{folder}/{name}").groupBy("month").agg(
            F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("rollup"), "month", "row_count")
        out = counts if out is None else out.unionByName(counts)
    return out


def materialize_hourly_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the hourly demand and supply rollups by month."""
    t = _tables(spark, data_dir)
    return materialize_rollups(t.trips, t.drivers, job_folder(spark, "rollups"))


def daily_forecasts(series: DataFrame, folder: str, horizon: int = 24) -> DataFrame:
    """Baseline forecasts of every series, stored by ``run_date`` (the day after the last series hour).

    A rerun for the same run date replaces that partition only. Returns the stored run.
    """
    spark = series.sparkSession
    fc = FC.forecast_baselines(series, ["zone_id"], horizon)
    last = series.agg(F.max("hour")).first()[0]
    run_date = (F.to_date(F.lit(last)) + F.expr("INTERVAL 1 DAY")).cast("date")
    out = fc.withColumn("run_date", run_date)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date")
     .parquet(folder))
    stored = spark.read.parquet(folder)
    return stored.where(F.col("run_date") == run_date).select("run_date", "zone_id", "model", "step", "hour", "yhat")


def daily_zone_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled baseline forecasts of every zone, stored by run date."""
    series = FC.zone_hour_series(_tables(spark, data_dir).trips)
    return daily_forecasts(series, f"{job_folder(spark, 'forecasts')}/table")


def backtest_summary(series: DataFrame, folder: str, n_splits: int = 5, horizon: int = 24) -> DataFrame:
    """Backtest naive, rolling-mean and Holt-Winters forecasts; store per-fold metrics and a summary."""
    spark = series.sparkSession
    folds = FC.backtest(series, ["zone_id"], ("naive", "rolling_avg", "ets"), n_splits, horizon)
    folds.write.mode("overwrite").parquet(f"{folder}/fold_metrics")
    stored = spark.read.parquet(f"{folder}/fold_metrics")
    summary = stored.groupBy("zone_id", "model").agg(F.count(F.lit(1)).cast("int").alias("folds")).join(
        FC.summarize_metrics(stored, ["zone_id", "model"]), ["zone_id", "model"])
    summary.write.mode("overwrite").parquet(f"{folder}/summary")
    return spark.read.parquet(f"{folder}/summary").select(
        "zone_id", "model", "folds", "mae_mean", "mae_std", "rmse_mean", "rmse_std", "mape_mean", "mape_std")


def backtest_all_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest all baseline forecasters for every zone and store per-fold and summary metrics."""
    series = FC.zone_hour_series(_tables(spark, data_dir).trips).cache()
    return backtest_summary(series, job_folder(spark, "backtest"))


def export_summaries(exports: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each export as a folder of CSV files with a header; returns ``(export_name, row_count)``.

    Timestamps are written as UTC ISO text and NULL as an empty field. A rerun
    overwrites each folder completely.
    """
    spark = next(iter(exports.values())).sparkSession
    out = None
    for name, df in exports.items():
        (df.write.mode("overwrite").option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss'Z'")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{folder}/{name}"))
        n = spark.read.option("header", True).csv(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
        n = n.select(F.lit(name).alias("export_name"), "row_count")
        out = n if out is None else out.unionByName(n)
    return out


def export_dashboard_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five dashboard exports as CSV folders with headers."""
    t = _tables(spark, data_dir)
    folder = job_folder(spark, "exports")
    series = FC.zone_hour_series(t.trips)
    exports = {
        "zone_demand": D.hourly_zone_demand(t.trips),
        "driver_utilization": O.driver_utilization(t.trips),
        "cancellations": O.cancellation_rate(t.trips, t.cancellations),
        "surge": O.surge_summary(t.surge_events),
        "forecasts": daily_forecasts(series, f"{folder}/forecast_store"),
    }
    return export_summaries(exports, folder)


# --------------------------------------------------------------------------- quality

def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows breaking each declared table rule and store the report."""
    t = _tables(spark, data_dir)
    names = ["zones", "trips", "drivers", "cancellations", "surge_events", "weather", "venue_events"]
    report = Q.check_constraints({n: getattr(t, n) for n in names})
    path = f"{job_folder(spark, 'quality')}/report"
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trips into a clean table and a quarantine tagged with broken rules."""
    t = _tables(spark, data_dir)
    folder = job_folder(spark, "quarantine")
    tagged = stored_once(Q.trip_violations(t.trips, t.zones))
    bad = F.size("reasons") > 0
    tagged.where(~bad).drop("reasons").write.mode("overwrite").parquet(f"{folder}/clean")
    tagged.where(bad).select("trip_id", "reasons").write.mode("overwrite").parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


# --------------------------------------------------------------------------- shortage map

def shortage_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone peak gap with zone geometry, and the per-hour gap frames, both stored for the map."""
    t = _tables(spark, data_dir)
    folder = job_folder(spark, "shortage-map")
    gap = D.compute_gap(D.compute_demand(t.trips, "h", "zone_id"), D.compute_supply(t.drivers, "zone_id", "h"))
    gap = stored_once(gap)
    D.gap_frames(gap).write.mode("overwrite").parquet(f"{folder}/frames")
    peaks = D.peak_gap_by_zone(gap, t.zones).join(t.zones.select("zone_id", "geom"), "zone_id", "left")
    peaks.select("zone_id", "zone_name", "geom", "hour", "city", "demand", "available_drivers", "gap", "ratio") \
        .write.mode("overwrite").parquet(f"{folder}/peaks")
    return spark.read.parquet(f"{folder}/peaks")
