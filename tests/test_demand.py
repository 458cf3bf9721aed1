"""Demand, supply and shortage reports against their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tripmetrics.plans import demand_reports as R

CASES = [
    ("hourly_cell_demand", R.hourly_cell_demand, R.HOURLY_CELL_DEMAND_SQL, False),
    ("hourly_supply", R.hourly_supply, R.HOURLY_SUPPLY_SQL, False),
    ("supply_with_carry_forward", R.supply_with_carry_forward, R.SUPPLY_WITH_CARRY_FORWARD_SQL, False),
    ("hourly_zone_demand", R.hourly_zone_demand, R.HOURLY_ZONE_DEMAND_SQL, False),
    ("hourly_requests", R.hourly_requests, R.HOURLY_REQUESTS_SQL, True),
    ("compute_demand", R.compute_demand, R.COMPUTE_DEMAND_SQL, False),
    ("dropoff_hotspots", R.dropoff_hotspots, R.DROPOFF_HOTSPOTS_SQL, False),
    ("compute_supply", R.compute_supply, R.COMPUTE_SUPPLY_SQL, False),
    ("peak_hour_totals", R.peak_hour_totals, R.PEAK_HOUR_TOTALS_SQL, False),
    ("peak_hours", R.peak_hours, R.PEAK_HOURS_SQL, False),
    ("holiday_demand", R.holiday_demand, R.HOLIDAY_DEMAND_SQL, False),
    ("surge_alert_hours", R.surge_alert_hours, R.SURGE_ALERT_HOURS_SQL, False),
    ("zone_request_zscore", R.zone_request_zscore, R.ZONE_REQUEST_ZSCORE_SQL, False),
    ("demand_supply_gap", R.demand_supply_gap, R.DEMAND_SUPPLY_GAP_SQL, False),
    ("worst_shortages", R.worst_shortages, R.WORST_SHORTAGES_SQL, True),
    ("compute_gap", R.compute_gap, R.COMPUTE_GAP_SQL, False),
    ("peak_gap_by_zone", R.peak_gap_by_zone, R.PEAK_GAP_BY_ZONE_SQL, False),
    ("gap_frames", R.gap_frames, R.GAP_FRAMES_SQL, False),
    ("top_gap_hours", R.top_gap_hours, R.TOP_GAP_HOURS_SQL, False),
    ("top_demand_zones", R.top_demand_zones, R.TOP_DEMAND_ZONES_SQL, False),
    ("top_pickup_zones", R.top_pickup_zones, R.TOP_PICKUP_ZONES_SQL, True),
]


@pytest.mark.parametrize("name,report,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, data_dir, name, report, sql, ordered):
    assert assert_same(report(spark, data_dir), duck, sql, ordered=ordered) > 0


def test_available_never_exceeds_active(spark, data_dir):
    from pyspark.sql import functions as F

    s = R.hourly_supply(spark, data_dir)
    assert s.where(F.col("available_drivers") > F.col("active_drivers")).count() == 0


def test_cells_roll_up_to_zones(spark, data_dir):
    from pyspark.sql import functions as F

    keys = ["hour", "city", "zone_id"]
    cells = R.hourly_cell_demand(spark, data_dir).groupBy(keys).agg(
        F.sum("requests").alias("requests"), F.sum("completed").alias("completed_trips"))
    zones = R.hourly_zone_demand(spark, data_dir).select(*keys, "requests", "completed_trips")
    assert cells.exceptAll(zones).count() == 0 and zones.exceptAll(cells).count() == 0


def test_zscore_salted_join_back_equals_broadcast(spark, data_dir):
    from pyspark.sql import functions as F

    from tripmetrics.functions.stats import zscore

    rows = R.hourly_zone_demand(spark, data_dir).select("zone_id", "hour", "requests")
    a = zscore(rows, "requests", ["zone_id"], "z")
    b = zscore(rows, "requests", ["zone_id"], "z", broadcast_max=0, salts=5)
    ra = a.select("zone_id", "hour", "requests", F.round("z", 9).alias("z"))
    rb = b.select("zone_id", "hour", "requests", F.round("z", 9).alias("z"))
    assert ra.count() == rows.count() and ra.exceptAll(rb).count() == 0 and rb.exceptAll(ra).count() == 0
