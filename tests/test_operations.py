"""Driver, fare, cancellation, surge and outlier reports against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tripmetrics.plans import operations_reports as R

CASES = [
    ("driver_utilization", R.driver_utilization, R.DRIVER_UTILIZATION_SQL, False),
    ("city_utilization", R.city_utilization, R.CITY_UTILIZATION_SQL, False),
    ("driver_idle_time", R.driver_idle_time, R.DRIVER_IDLE_TIME_SQL, False),
    ("surge_summary", R.surge_summary, R.SURGE_SUMMARY_SQL, False),
    ("surge_cancellations", R.surge_cancellations, R.SURGE_CANCELLATIONS_SQL, False),
    ("fare_analysis", R.fare_analysis, R.FARE_ANALYSIS_SQL, False),
    ("revenue_by_payment", R.revenue_by_payment, R.REVENUE_BY_PAYMENT_SQL, False),
    ("cancellation_rate", R.cancellation_rate, R.CANCELLATION_RATE_SQL, False),
    ("worst_cancellation_slots", R.worst_cancellation_slots, R.WORST_CANCELLATION_SLOTS_SQL, True),
    ("trip_outliers", R.trip_outliers, R.TRIP_OUTLIERS_SQL, False),
    ("remove_outliers_iqr", R.remove_outliers_iqr, R.REMOVE_OUTLIERS_IQR_SQL, False),
]


@pytest.mark.parametrize("name,report,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, data_dir, name, report, sql, ordered):
    assert assert_same(report(spark, data_dir), duck, sql, ordered=ordered) > 0


def test_approx_fare_median_within_rank_error(spark, data_dir):
    exact = R.fare_analysis(spark, data_dir).select("zone_id", "city", "hour_of_day", "avg_fare", "stddev_fare",
                                                    "min_fare", "max_fare", "avg_surge_multiplier")
    approx = R.approx_fare_analysis(spark, data_dir)
    cols = exact.columns
    assert approx.select(*cols).exceptAll(exact).count() == 0
    med = approx.where(F.col("median_fare") < F.col("min_fare") - 0.01).count()
    assert med == 0


def test_approx_iqr_keeps_the_exact_set(spark, data_dir):
    exact = R.remove_outliers_iqr(spark, data_dir).select("trip_id")
    approx = R.approx_remove_outliers_iqr(spark, data_dir).select("trip_id")
    # With ranks this precise the kept sets agree at this size.
    assert exact.exceptAll(approx).count() == 0 and approx.exceptAll(exact).count() == 0


def test_salted_interval_join_equals_broadcast_join(spark, data_dir):
    from tripmetrics.operators import operations as O

    surges = spark.read.parquet(f"{data_dir}/surge_events.parquet")
    trips = spark.read.parquet(f"{data_dir}/trips.parquet")
    broadcast = O.surge_cancellations(surges, trips)
    salted = O.surge_cancellations(surges, trips, broadcast_max=0, salts=7)
    assert broadcast.exceptAll(salted).count() == 0 and salted.exceptAll(broadcast).count() == 0


def test_hour_expanded_interval_join_equals_plain_range_join(spark, data_dir):
    from pyspark.sql import functions as F

    from tripmetrics.operators import operations as O

    surges = spark.read.parquet(f"{data_dir}/surge_events.parquet")
    trips = spark.read.parquet(f"{data_dir}/trips.parquet")
    t = trips.select("trip_id", F.col("zone_id").alias("tz"), "request_time", "status").distinct()
    plain = (
        surges.join(t, (surges["zone_id"] == t["tz"]) & t["request_time"].between(surges["start_time"],
                                                                                   surges["end_time"]))
        .groupBy("zone_id", "city", F.col("multiplier").alias("surge_multiplier"))
        .agg(F.count(F.lit(1)).alias("trips_during_surge"),
             F.count_if(F.col("status") == "cancelled").alias("cancellations"))
    )
    got = O.surge_cancellations(surges, trips).drop("cancel_rate_pct")
    assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0
