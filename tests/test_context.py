"""Row preparation, context joins and chart datasets against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tripmetrics.plans import context_reports as R

CASES = [
    ("add_time_features", R.add_time_features, R.ADD_TIME_FEATURES_SQL, False),
    ("add_holiday_flag", R.add_holiday_flag, R.ADD_HOLIDAY_FLAG_SQL, False),
    ("add_trip_timings", R.add_trip_timings, R.ADD_TRIP_TIMINGS_SQL, False),
    ("trip_distance", R.trip_distance, R.TRIP_DISTANCE_SQL, False),
    ("hash_ids", R.hash_ids, R.HASH_IDS_SQL, False),
    ("to_utc", R.to_utc, R.TO_UTC_SQL, False),
    ("weather_demand", R.weather_demand, R.WEATHER_DEMAND_SQL, False),
    ("weather_anomalies", R.weather_anomalies, R.WEATHER_ANOMALIES_SQL, True),
    ("cell_zone_lookup", R.cell_zone_lookup, R.CELL_ZONE_LOOKUP_SQL, False),
    ("od_flows", R.od_flows, R.OD_FLOWS_SQL, True),
    ("enrich_hourly", R.enrich_hourly, R.ENRICH_HOURLY_SQL, False),
    ("pickup_density_points", R.pickup_density_points, R.PICKUP_DENSITY_POINTS_SQL, False),
    ("weekday_hour_matrix", R.weekday_hour_matrix, R.WEEKDAY_HOUR_MATRIX_SQL, True),
    ("pickup_frames", R.pickup_frames, R.PICKUP_FRAMES_SQL, True),
    ("demand_series", R.demand_series, R.DEMAND_SERIES_SQL, True),
    ("fare_distance_fit", R.fare_distance_fit, R.FARE_DISTANCE_FIT_SQL, True),
    ("fare_distance_sample", R.fare_distance_sample, R.FARE_DISTANCE_SAMPLE_SQL, False),
    ("trip_distribution_histograms", R.trip_distribution_histograms, R.TRIP_DISTRIBUTION_HISTOGRAMS_SQL, True),
    ("weekday_weekend_demand", R.weekday_weekend_demand, R.WEEKDAY_WEEKEND_DEMAND_SQL, True),
]


@pytest.mark.parametrize("name,report,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, data_dir, name, report, sql, ordered):
    n = assert_same(report(spark, data_dir), duck, sql, ordered=ordered, digits=8)
    assert n >= 0


def test_matrix_cells_sum_to_trips(spark, data_dir):
    m = R.weekday_hour_matrix(spark, data_dir)
    total = m.select(sum(F.coalesce(F.col(f"hour_{h}"), F.lit(0)) for h in range(24)).alias("s")).agg(
        F.sum("s")).first()[0]
    trips = spark.read.parquet(f"{data_dir}/trips.parquet").select("trip_id").distinct().count()
    assert total == trips


def test_density_sample_ignores_partitioning(spark, data_dir):
    from tripmetrics.operators.charts import pickup_density_points

    trips = spark.read.parquet(f"{data_dir}/trips.parquet")
    a = pickup_density_points(trips, max_points=500, seed=7).select("trip_id")
    b = pickup_density_points(trips.repartition(13), max_points=500, seed=7).select("trip_id")
    assert a.count() == 500 and a.exceptAll(b).count() == 0
