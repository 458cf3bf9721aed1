"""Prepared trips and cause reports against their reference SQL, and the laws they keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tripmetrics.operators import insights as I
from tripmetrics.plans import insight_reports as R
from tripmetrics.sources.tables import Tables

CASES = [
    ("clean_and_enrich_trips", R.clean_and_enrich_trips, R.CLEAN_AND_ENRICH_TRIPS_SQL),
    ("cancellation_reasons", R.cancellation_reasons, R.CANCELLATION_REASONS_SQL),
    ("demand_uplift", R.demand_uplift, R.DEMAND_UPLIFT_SQL),
    ("surge_timing", R.surge_timing, R.SURGE_TIMING_SQL),
]


@pytest.mark.parametrize("name,report,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, data_dir, name, report, sql):
    assert assert_same(report(spark, data_dir), duck, sql) > 0


def test_case_and_white_space_change_nothing(spark, small_dir):
    tb = Tables(spark, small_dir)
    messy = tb.trips.withColumns({c: F.concat(F.lit(" \t"), F.upper(F.replace(F.col(c), F.lit(" "), F.lit("  "))), F.lit(" "))
                                  for c in ("status", "payment_type", "city")})
    a, b = (I.clean_and_enrich_trips(t, tb.zones, tb.weather, tb.venue_events) for t in (tb.trips, messy))
    assert a.count() == b.count() == tb.trips.select("trip_id").distinct().count()
    assert a.exceptAll(b).count() == 0
