"""Streaming ingest and rollups: final results equal the batch reports, across batches and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_same
from tripmetrics.operators import demand as D
from tripmetrics.plans import demand_reports as R
from tripmetrics.plans import operations_reports as OR
from tripmetrics.plans import stream_jobs as J
from tripmetrics.streaming import incremental as I
from tripmetrics.streaming.incremental import StreamStore

CASES = [
    ("stream_trip_ingest", J.stream_trip_ingest, J.STREAM_TRIP_INGEST_SQL),
    ("stream_driver_status_ingest", J.stream_driver_status_ingest, J.STREAM_DRIVER_STATUS_INGEST_SQL),
    ("stream_hourly_zone_demand", J.stream_hourly_zone_demand, R.HOURLY_ZONE_DEMAND_SQL),
    ("stream_hourly_supply", J.stream_hourly_supply, R.HOURLY_SUPPLY_SQL),
    ("stream_demand_supply_gap", J.stream_demand_supply_gap, J.STREAM_DEMAND_SUPPLY_GAP_SQL),
    ("stream_cancellation_rate", J.stream_cancellation_rate, OR.CANCELLATION_RATE_SQL),
    ("stream_surge_alerts", J.stream_surge_alerts, R.SURGE_ALERT_HOURS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_single_pass_matches_reference_sql(spark, duck, data_dir, name, job, sql):
    assert assert_same(job(spark, data_dir), duck, sql) > 0


def split_files(src: str, folder: str, prefix: str, parts: int) -> list[str]:
    """Cut a table file into ``parts`` files in arrival order (copies and late rows stay where they are)."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{prefix}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_batches_and_restart_give_the_batch_result(spark, small_dir, scratch_dir):
    incoming = os.path.join(scratch_dir, "incoming")
    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(incoming)
    os.makedirs(staged)
    files = split_files(os.path.join(small_dir, "trips.parquet"), staged, "trips", 6)
    # The first half arrives, the job stops, then the rest arrives (plus the first file again, re-sent).
    for f in files[:3]:
        os.rename(f, os.path.join(incoming, os.path.basename(f)))
    store = StreamStore(os.path.join(scratch_dir, "store"))
    J.run_trip_ingest(spark, store, incoming, "trips-*.parquet", max_files_per_batch=1, alerts=True)
    mid = J.surge_alert_result(spark, store).count()
    for f in files[3:]:
        os.rename(f, os.path.join(incoming, os.path.basename(f)))
    resent = pq.read_table(os.path.join(incoming, "trips-000.parquet"))
    pq.write_table(resent, os.path.join(incoming, "trips-999.parquet"))
    J.run_trip_ingest(spark, store, incoming, "trips-*.parquet", max_files_per_batch=2, alerts=True)

    trips = spark.read.parquet(os.path.join(small_dir, "trips.parquet"))
    stored = J.stored_trips(spark, store)
    assert stored.count() == trips.select("trip_id").distinct().count()
    want = D.hourly_zone_demand(trips)
    got = J.zone_demand_result(spark, store)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    alerts = spark.read.parquet(store.table("surge_alerts"))
    final = J.surge_alert_result(spark, store)
    assert final.select("hour", "city", "zone_id").exceptAll(
        alerts.select("hour", "city", "zone_id")).count() == 0
    assert mid <= alerts.count()


def test_cancellations_before_or_after_their_trips(spark, small_dir, scratch_dir):
    """Cancellation files arrive in two parts, one before and one after the trips."""
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(staged)
    parts = split_files(os.path.join(small_dir, "cancellations.parquet"), staged, "cancellations", 2)
    os.rename(parts[0], os.path.join(folder, os.path.basename(parts[0])))
    store = StreamStore(os.path.join(scratch_dir, "store"))
    J.run_cancellation_ingest(spark, store, folder, "cancellations-*.parquet", rollup=True)
    for f in split_files(os.path.join(small_dir, "trips.parquet"), folder, "trips", 3):
        assert os.path.exists(f)
    J.run_trip_ingest(spark, store, folder, "trips-*.parquet", max_files_per_batch=1, cancellation_parts=True)
    os.rename(parts[1], os.path.join(folder, os.path.basename(parts[1])))
    J.run_cancellation_ingest(spark, store, folder, "cancellations-*.parquet", rollup=True)

    from tripmetrics.operators import operations as O

    want = O.cancellation_rate(spark.read.parquet(os.path.join(small_dir, "trips.parquet")),
                               spark.read.parquet(os.path.join(small_dir, "cancellations.parquet")))
    got = J.cancellation_result(spark, store)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streams_read_folders_of_part_files(spark, small_dir, scratch_dir):
    whole = spark.read.parquet(f"{small_dir}/drivers.parquet")
    whole.repartition(3).write.parquet(f"{scratch_dir}/drivers.parquet")
    stores = [StreamStore(f"{scratch_dir}/{k}") for k in ("file", "folder")]
    for store, source in zip(stores, (small_dir, scratch_dir)):
        J.run_driver_ingest(spark, store, source)
    a, b = (spark.read.parquet(s.table("drivers")) for s in stores)
    assert a.count() == b.count() > 0 and a.select("driver_id").exceptAll(b.select("driver_id")).count() == 0


def test_absent_stream_input_is_an_error(spark, scratch_dir):
    with pytest.raises(AnalysisException):
        J.run_driver_ingest(spark, StreamStore(f"{scratch_dir}/store"), scratch_dir)


def test_alerts_survive_a_stop_before_the_rollup_is_replaced(spark, small_dir, scratch_dir, monkeypatch):
    store = StreamStore(f"{scratch_dir}/store")
    replace = I.replace_partitions

    def stop(df, path, column):
        raise RuntimeError("stopped")

    monkeypatch.setattr(I, "replace_partitions", stop)
    with pytest.raises(Exception):
        J.run_trip_ingest(spark, store, small_dir, alerts=True)
    monkeypatch.setattr(I, "replace_partitions", replace)
    J.run_trip_ingest(spark, store, small_dir, alerts=True)
    alerts = spark.read.parquet(store.table("surge_alerts"))
    wanted = spark.read.parquet(store.table("hourly_zone_demand")).where(f"avg_surge >= {J.SURGE_ALERT_THRESHOLD}")
    assert alerts.count() == wanted.count() > 0
