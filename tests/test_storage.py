"""Stored tables: loads, reruns, upserts, rollups, exports and data-quality rules on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from tripmetrics.operators import quality as Q
from tripmetrics.plans import storage_jobs as S
from tripmetrics.sources import loaders as L
from tripmetrics.sources.schemas import CANCELLATIONS, TRIPS, ZONES

UTC = dt.timezone.utc


def trip(trip_id, when, status="completed", zone="Z1", city="Alpha", fare=10.0, surge=1.0, **kw):
    """A made-up trip row; unspecified columns are NULL."""
    row = {f.name: None for f in TRIPS.fields}
    row.update(trip_id=trip_id, request_time=when, status=status, zone_id=zone, city=city, fare_amount=fare,
               surge_multiplier=surge, rider_id="r" * 64, **kw)
    return tuple(row[f.name] for f in TRIPS.fields)


@pytest.fixture()
def small_trips(spark):
    rows = [
        trip("t1", dt.datetime(2024, 1, 31, 23, 30, tzinfo=UTC)),
        trip("t1", dt.datetime(2024, 1, 31, 23, 30, tzinfo=UTC)),  # a repeated delivery
        trip("t2", dt.datetime(2024, 2, 1, 0, 5, tzinfo=UTC), status="Completed", zone="NOPE"),
        trip("t3", dt.datetime(2024, 2, 3, 8, 0, tzinfo=UTC), status="cancelled", zone=None, fare=None),
        trip("t4" + "x" * 40, dt.datetime(2024, 3, 1, 9, 0, tzinfo=UTC), payment_type="card"),
    ]
    return spark.createDataFrame(rows, TRIPS)


@pytest.fixture()
def small_zones(spark):
    return spark.createDataFrame([("Z1", "Zone One", "Alpha", None, None, None, None, None)], ZONES)


def test_load_trips_collapses_copies_and_reruns_only_touched_months(spark, small_trips, scratch_dir):
    src = os.path.join(scratch_dir, "raw")
    small_trips.drop("surge_multiplier").write.parquet(src)
    table = os.path.join(scratch_dir, "trips")
    stored = L.load_trips(spark, src, table)
    assert stored.count() == 4
    assert stored.select("surge_multiplier").distinct().collect()[0][0] == 1.0  # absent column defaults
    row = stored.where("trip_id = 't1'").first()
    assert (row.request_hour, row.request_weekday, row.month) == (23, 3, "2024-01")
    # A rerun with only February input replaces February and leaves January and March.
    feb = os.path.join(scratch_dir, "raw-feb")
    small_trips.where(F.col("trip_id") == "t3").write.parquet(feb)
    again = L.load_trips(spark, feb, table)
    months = {r.month: r["count"] for r in again.groupBy("month").count().collect()}
    assert months == {"2024-01": 1, "2024-02": 1, "2024-03": 1}


def test_upsert_replaces_and_adds_and_is_repeat_safe(spark, small_trips, scratch_dir):
    table = os.path.join(scratch_dir, "trips")
    L.write_monthly(L.conform_trips(small_trips.where(F.col("trip_id") != "t3")), table, ["zone_id"])
    batch = small_trips.where(F.col("trip_id").isin("t1", "t3")).withColumn("fare_amount", F.lit(99.0))
    first = L.merge_trip_batch_into(spark, table, batch).checkpoint(eager=True)
    second = L.merge_trip_batch_into(spark, table, batch)
    assert first.count() == 4
    fares = {r.trip_id: r.fare_amount for r in second.collect()}
    assert fares["t1"] == 99.0 and fares["t3"] == 99.0 and fares["t2"] == 10.0
    assert first.exceptAll(second).count() == 0


def test_upsert_moves_trips_between_months(spark, small_trips, scratch_dir):
    table = os.path.join(scratch_dir, "trips")
    L.write_monthly(L.conform_trips(small_trips), table, ["zone_id"])
    # t1 was January's only trip; t2 loses its request time.
    moved = small_trips.where(F.col("trip_id").isin("t1", "t2")).withColumn(
        "request_time", F.when(F.col("trip_id") == "t1", F.lit(dt.datetime(2024, 2, 1, 0, 30, tzinfo=UTC))))
    L.merge_trip_batch_into(spark, table, moved)
    months = {r.trip_id[:2]: r.month for r in L.merge_trip_batch_into(spark, table, moved).collect()}
    assert months == {"t1": "2024-02", "t2": None, "t3": "2024-02", "t4": "2024-03"}
    back = L.merge_trip_batch_into(spark, table, small_trips)
    assert sorted((r.trip_id[:2], r.month) for r in back.collect()) == [
        ("t1", "2024-01"), ("t2", "2024-02"), ("t3", "2024-02"), ("t4", "2024-03")]


def test_quality_rules_count_each_violation(spark, small_trips, small_zones):
    report = {(r.table_name, r.rule, r.column_name): r.violations
              for r in Q.check_constraints({"trips": small_trips, "zones": small_zones}).collect()}
    assert report[("trips", "allowed_values", "status")] == 1
    assert report[("trips", "primary_key", "trip_id")] == 1
    assert report[("trips", "max_length", "trip_id")] == 1
    assert report[("trips", "foreign_key", "zone_id")] == 1
    assert report[("trips", "not_null", "request_time")] == 0
    assert report[("zones", "primary_key", "zone_id")] == 0


def test_quality_rules_scan_each_table_once(spark, small_trips, small_zones, scratch_dir):
    cancelled = spark.createDataFrame([(trip_id, None, by, None, None, None) for trip_id, by in
                                       [("t3", "rider"), ("t9", "nobody"), ("t9", "rider"), (None, None)]], CANCELLATIONS)
    tables = {}
    for name, rows in (("trips", small_trips), ("zones", small_zones), ("cancellations", cancelled)):
        rows.write.parquet(os.path.join(scratch_dir, name))
        tables[name] = spark.read.parquet(os.path.join(scratch_dir, name))
    report = Q.check_constraints(tables)
    counts = {(r.table_name, r.rule, r.column_name): r.violations for r in report.collect()}
    assert counts["cancellations", "foreign_key", "trip_id"] == 2
    assert counts["cancellations", "primary_key", "trip_id"] == 1
    assert counts["cancellations", "not_null", "cancel_time"] == 4
    assert counts["cancellations", "allowed_values", "cancelled_by"] == 1
    # Trips are read once for their own rules and once for the ids that cancellations refer to.
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[", plan)) == len(tables) + 1


def test_quarantine_covers_each_trip_once(spark, small_trips, small_zones):
    clean, bad = Q.quarantine_trips(small_trips, small_zones)
    reasons = {r.trip_id: r.reasons for r in bad.collect()}
    assert reasons["t2"] == ["bad_status", "unknown_zone"]
    assert reasons["t4" + "x" * 40] == ["too_long"]
    assert sorted(r.trip_id for r in clean.collect()) == ["t1", "t3"]


def test_rollups_rerun_replaces_only_touched_months(spark, data_dir, scratch_dir):
    trips = spark.read.parquet(f"{data_dir}/trips.parquet")
    drivers = spark.read.parquet(f"{data_dir}/drivers.parquet")
    folder = os.path.join(scratch_dir, "rollups")
    full = {(r.rollup, r.month): r.row_count for r in S.materialize_rollups(trips, drivers, folder).collect()}
    march = trips.where(F.month("request_time") == 3)
    again = {(r.rollup, r.month): r.row_count
             for r in S.materialize_rollups(march, drivers.where(F.month("driver_status_ts") == 3), folder).collect()}
    assert again == full


def test_exports_write_headers_and_counts(spark, data_dir, scratch_dir):
    trips = spark.read.parquet(f"{data_dir}/trips.parquet")
    from tripmetrics.operators import demand as D

    out = {r.export_name: r.row_count for r in S.export_summaries(
        {"zone_demand": D.hourly_zone_demand(trips)}, scratch_dir).collect()}
    assert out["zone_demand"] == D.hourly_zone_demand(trips).count()
    first_file = sorted(f for f in os.listdir(os.path.join(scratch_dir, "zone_demand")) if f.endswith(".csv"))[0]
    with open(os.path.join(scratch_dir, "zone_demand", first_file)) as fh:
        assert fh.readline().strip().startswith("hour,city,zone_id,requests")


def test_csv_columns_are_found_by_name(spark, small_dir, scratch_dir):
    """Another column order and an absent column load the same values as Parquet."""
    from tripmetrics.sources.loaders import read_raw

    trips = spark.read.parquet(f"{small_dir}/trips.parquet")
    columns = [c for c in reversed(trips.columns) if c != "surge_multiplier"]
    (trips.select(*columns).write.option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{scratch_dir}/trips.csv"))
    loaded = read_raw(spark, "trips", f"{scratch_dir}/trips.csv", "csv")
    same = ["trip_id", "status", "city", "request_time", "fare_amount"]
    assert loaded.select(same).exceptAll(trips.select(same)).count() == 0
    assert {r[0] for r in loaded.select("surge_multiplier").distinct().collect()} == {1.0}


def test_exports_keep_outer_spaces(spark, scratch_dir):
    from tripmetrics.plans.storage_jobs import export_summaries

    rows = spark.createDataFrame([(" Norvale ", 1), ("Norvale", 2)], "city string, n int")
    export_summaries({"cities": rows}, scratch_dir)
    back = spark.read.option("header", True).csv(f"{scratch_dir}/cities")
    assert {r["city"] for r in back.collect()} == {" Norvale ", "Norvale"}
