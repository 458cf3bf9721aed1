"""Jobs without a SQL statement, checked against the operators they combine or by round trips."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tripmetrics.operators import forecast as FC
from tripmetrics.plans import demand_reports as R
from tripmetrics.plans import forecast_jobs as J
from tripmetrics.plans import storage_jobs as S
from tripmetrics.sources import loaders as L


def same(a, b, digits: int = 9) -> bool:
    def rounded(df):
        return df.select(*[F.round(c, digits).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])

    a, b = rounded(a), rounded(b.select(*a.columns))
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_baselines_are_the_three_forecasters(spark, small_dir):
    both = J.forecast_baselines(spark, small_dir)
    parts = (J.forecast_naive(spark, small_dir).unionByName(J.forecast_rolling(spark, small_dir))
             .unionByName(J.forecast_ets(spark, small_dir)))
    assert same(both, parts)


def test_backtest_store_agrees_with_cv_summary(spark, small_dir):
    store = S.backtest_all_zones(spark, small_dir).where(F.col("model") != "ets")
    summary = J.summarize_metrics(spark, small_dir)
    assert same(store.drop("folds"), summary)
    assert {r.folds for r in store.select("folds").distinct().collect()} == {5}
    ets = S.backtest_all_zones(spark, small_dir).where(F.col("model") == "ets")
    assert ets.where(F.col("folds") > 5).count() == 0


def test_daily_forecasts_rerun_replaces_only_their_run_date(spark, small_dir, scratch_dir):
    series = FC.zone_hour_series(spark.read.parquet(f"{small_dir}/trips.parquet")).cache()
    folder = os.path.join(scratch_dir, "forecasts")
    stored_first = S.daily_forecasts(series, folder)
    first = spark.createDataFrame(stored_first.collect(), stored_first.schema)  # keep it past the rerun
    assert {r.run_date for r in first.select("run_date").distinct().collect()} == {dt.date(2024, 4, 1)}
    earlier = series.where(F.col("hour") < dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc))
    S.daily_forecasts(earlier, folder)
    second = S.daily_forecasts(series, folder)
    stored = spark.read.parquet(folder)
    assert {r.run_date for r in stored.select("run_date").distinct().collect()} == {
        dt.date(2024, 4, 1), dt.date(2024, 3, 1)}
    assert same(first, second)


def test_loaders_round_trip(spark, data_dir, scratch_dir):
    drivers = spark.read.parquet(f"{data_dir}/drivers.parquet")
    stored = L.load_drivers(spark, f"{data_dir}/drivers.parquet", os.path.join(scratch_dir, "drivers"))
    assert same(stored.drop("month"), drivers.distinct())
    assert stored.where(F.col("month") != F.date_format("driver_status_ts", "yyyy-MM")).count() == 0
    cancels = L.load_cancellations(spark, f"{data_dir}/cancellations.parquet", os.path.join(scratch_dir, "c"))
    assert cancels.count() == cancels.select("trip_id").distinct().count()
    written = {r.table_name: r.rows_written for r in L.load_context_tables(
        spark, {n: f"{data_dir}/{n}.parquet" for n in L.CONTEXT_TABLES}, os.path.join(scratch_dir, "ctx")).collect()}
    for name in L.CONTEXT_TABLES:
        assert written[name] == spark.read.parquet(f"{data_dir}/{name}.parquet").count()


def test_csv_sources_read_with_the_declared_schema(spark, data_dir, scratch_dir):
    trips = spark.read.parquet(f"{data_dir}/trips.parquet").limit(200)
    csv = os.path.join(scratch_dir, "trips_csv")
    trips.write.option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(csv)
    stored = L.load_trips(spark, csv, os.path.join(scratch_dir, "t"), fmt="csv")
    assert same(stored.select(*trips.columns), trips.distinct(), digits=6)


def test_shortage_map_is_peak_gap_with_geometry(spark, data_dir):
    got = S.shortage_map(spark, data_dir)
    want = R.peak_gap_by_zone(spark, data_dir).drop("gap_zscore").join(
        spark.read.parquet(f"{data_dir}/zones.parquet").select("zone_id", "geom"), "zone_id")
    assert same(got, want.select(*got.columns))
