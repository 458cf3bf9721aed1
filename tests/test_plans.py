"""Physical-plan properties that matter on large inputs, and invariants of the reports."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripmetrics.operators import demand as D
from tripmetrics.operators import operations as O
from tripmetrics.sources.schemas import TRIPS


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_collapse_before_the_shuffle_and_filters_reach_the_scan(spark, data_dir):
    trips = spark.read.parquet(f"{data_dir}/trips.parquet")
    plan = plan_text(O.driver_utilization(trips))
    first_exchange = plan.rfind("Exchange")
    assert "HashAggregate" in plan[first_exchange:], "a partial aggregate should sit below the first exchange"
    assert "PushedFilters: [IsNotNull(status), IsNotNull(driver_id), EqualTo(status,completed)" in plan \
        or "EqualTo(status,completed)" in plan
    assert "ReadSchema: struct<trip_id:string,pickup_ts:timestamp,dropoff_ts:timestamp" in plan


def test_no_python_in_sql_style_reports(spark, data_dir):
    trips = spark.read.parquet(f"{data_dir}/trips.parquet")
    drivers = spark.read.parquet(f"{data_dir}/drivers.parquet")
    gap = D.compute_gap(D.compute_demand(trips, "h", "zone_id"), D.compute_supply(drivers))
    for df in (gap, O.cancellation_rate(trips, spark.read.parquet(f"{data_dir}/cancellations.parquet")),
               D.hourly_cell_demand(trips)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_no_unpartitioned_window_over_trips(spark, data_dir):
    trips = spark.read.parquet(f"{data_dir}/trips.parquet")
    plan = plan_text(O.trip_outliers(trips))
    assert "Window" not in plan and "SinglePartition" not in plan


def test_repartitioning_changes_nothing(spark, data_dir):
    trips = spark.read.parquet(f"{data_dir}/trips.parquet")
    def rounded(df):
        # Sums of doubles depend on the order of addition; compare to 9 decimals.
        return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])

    a = rounded(D.hourly_cell_demand(trips))
    b = rounded(D.hourly_cell_demand(trips.repartition(13, "city")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


STATUSES = ["completed", "cancelled", "no_driver", "Completed", " completed", None]
ZONES = ["Z1", "Z2", None]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 72 * 60), st.sampled_from(STATUSES),
                          st.sampled_from(ZONES), st.one_of(st.none(), st.floats(1.0, 3.0))),
                min_size=1, max_size=40))
def test_status_counts_never_exceed_requests_and_copies_count_once(spark, rows):
    """Made-up trips with repeated ids (copies of the same row), odd statuses and NULL keys."""
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    by_id = {}
    for tid, minute, status, zone, surge in rows:
        by_id.setdefault(tid, (minute, status, zone, surge))
    data = []
    for tid, minute, status, zone, surge in rows:
        minute, status, zone, surge = by_id[tid]
        rec = {f.name: None for f in TRIPS.fields}
        rec.update(trip_id=f"t{tid}", request_time=base + dt.timedelta(minutes=minute), status=status,
                   zone_id=zone, city="Alpha", rider_id="r", surge_multiplier=surge)
        data.append(tuple(rec[f.name] for f in TRIPS.fields))
    trips = spark.createDataFrame(data, TRIPS)
    out = D.hourly_cell_demand(trips).agg(
        F.sum("requests").alias("r"), F.sum(F.col("completed") + F.col("cancelled") + F.col("no_driver")).alias("s"),
    ).first()
    assert out["r"] == len(by_id)
    assert out["s"] <= out["r"]


def test_month_filters_prune_stored_partitions(spark, data_dir, scratch_dir):
    import os

    from tripmetrics.sources import loaders as L

    stored = L.load_trips(spark, f"{data_dir}/trips.parquet", os.path.join(scratch_dir, "trips"))
    feb = stored.where((F.col("month") == "2024-02") & (F.col("zone_id") == "NRV-AIRPORT"))
    plan = plan_text(feb)
    assert "PartitionFilters: [isnotnull(month" in plan and "2024-02" in plan
    assert "PushedFilters: [IsNotNull(zone_id), EqualTo(zone_id,NRV-AIRPORT)]" in plan
    months = {r.month for r in feb.select("month").distinct().collect()}
    assert months <= {"2024-02"}
