"""Incremental ingest and rollups with Structured Streaming.

Rows may arrive hours or days late and must never be dropped, so no watermark
can bound the state. Instead the state lives in stored tables:

* Ingest: each micro-batch collapses its own copies, anti-joins against the
  stored table restricted to the days the batch touches (partition pruning),
  and appends only new rows. Replaying a batch after a failure appends nothing
  twice.
* Rollups: after an ingest, every day the batch touches is recomputed from the
  stored rows and its rollup partition is replaced (dynamic partition
  overwrite). A late row updates its old hour; a replayed batch recomputes the
  same days to the same values.

Progress is saved in the query's checkpoint folder; a restart continues with
the files not yet processed. The cost of a batch grows with the days it
touches, not with the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tripmetrics.functions.columns import month_label
from tripmetrics.operators import demand as D
from tripmetrics.operators.base import once
from tripmetrics.session import stored_once
from tripmetrics.sources.schemas import SCHEMAS
from tripmetrics.sources.tables import NULL_MARKER, csv_schema, load_table, typed_by_name


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or ``None`` before its first row; other read errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def partition_values(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column of a batch (a handful of days or months)."""
    return [r[0] for r in df.select(column).distinct().collect()]


def append_new_rows(batch: DataFrame, table_path: str, key: Sequence[str], partition_col: str) -> list:
    """Append rows of ``batch`` whose key is not stored yet; returns the partition values the batch touches.

    Copies share their key and partition value, so the anti join reads only the
    stored partitions the batch touches.
    """
    spark = batch.sparkSession
    rows = once(batch, tuple(key)).cache()
    touched = partition_values(rows, partition_col)
    stored = read_stored(spark, table_path)
    fresh = rows
    if stored is not None and touched:
        known = stored.where(F.col(partition_col).isin(touched)).select(*key, partition_col)
        fresh = rows.join(known, [*key, partition_col], "left_anti")
    fresh.write.mode("append").partitionBy(partition_col).parquet(table_path)
    rows.unpersist()
    return touched


def replace_partitions(df: DataFrame, table_path: str, partition_col: str) -> None:
    """Replace the partitions present in ``df``; others stay as stored."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(table_path))


def run_stream(spark: SparkSession, name: str, source_dir: str, file_glob: str, checkpoint: str,
               on_batch: Callable[[DataFrame, int], None], max_files_per_batch: int | None = None,
               fmt: str = "parquet") -> None:
    """Read what matches ``file_glob`` in ``source_dir`` as a stream and process all files now available.

    A match may be a file or a folder of part files; without any the read fails,
    since an absent input is not an empty one. Files are taken in arrival order, ``max_files_per_batch`` at a time; the
    call returns when the backlog is done, and a later call resumes from the
    saved progress.
    """
    path = f"{source_dir.rstrip('/')}/{file_glob}"
    found = load_table(spark, name, path, fmt)  # fails if nothing matches
    schema = csv_schema(spark, path) if fmt == "csv" else SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if fmt == "csv":
        reader = reader.option("header", True).option("nullValue", NULL_MARKER)
    # A stream takes a path without a pattern for a folder; as a pattern it may be one file, too.
    pattern = path if set(path) & set("*?[{") else f"{path[:-1]}[{path[-1]}]"
    stream = reader.format(fmt).load(pattern)
    if fmt == "csv":
        stream = typed_by_name(stream, found.schema)
    query = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


@dataclass
class StreamStore:
    """Folders of one streaming deployment: stored tables, rollups, alerts and progress."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


# --------------------------------------------------------------------------- ingest

def with_request_date(trips: DataFrame) -> DataFrame:
    return trips.withColumn("request_date", F.to_date("request_time"))


def ingest_trips(batch: DataFrame, store: StreamStore) -> list:
    """Append new trips (one row per trip_id) to the trips table, by request date."""
    return append_new_rows(with_request_date(batch), store.table("trips"), ["trip_id"], "request_date")


def ingest_drivers(batch: DataFrame, store: StreamStore) -> list:
    """Append new status reports to the drivers table, by month of the report."""
    rows = batch.withColumn("month", month_label("driver_status_ts"))
    return append_new_rows(rows, store.table("drivers"), ["driver_id", "driver_status_ts"], "month")


def ingest_cancellations(batch: DataFrame, store: StreamStore) -> list:
    """Append new cancellation records, by date of the cancellation."""
    rows = batch.withColumn("cancel_date", F.to_date("cancel_time"))
    return append_new_rows(rows, store.table("cancellations"), ["trip_id"], "cancel_date")


# --------------------------------------------------------------------------- rollups

def refresh_zone_demand(spark: SparkSession, store: StreamStore, dates: list,
                        on_change: Callable[[DataFrame | None, DataFrame], None] | None = None) -> None:
    """Recompute hourly zone demand for the given request dates.

    ``on_change(before, after)`` is called before the stored rows are replaced, so a
    batch that stops in between is compared with the same old rows when it is replayed.
    """
    if not dates:
        return
    path = store.table("hourly_zone_demand")
    trips = spark.read.parquet(store.table("trips")).where(F.col("request_date").isin(dates))
    fresh = D.hourly_zone_demand(trips, deduplicated=True).withColumn("request_date", F.to_date("hour"))
    if on_change is not None:
        fresh = stored_once(fresh)
        before = read_stored(spark, path)
        on_change(None if before is None else before.where(F.col("request_date").isin(dates)), fresh)
    replace_partitions(fresh, path, "request_date")


def refresh_supply(spark: SparkSession, store: StreamStore, days: list) -> None:
    """Recompute hourly supply for the given days of status reports (read from their month partitions)."""
    if not days:
        return
    months = sorted({d.strftime("%Y-%m") for d in days})
    drivers = (spark.read.parquet(store.table("drivers")).where(F.col("month").isin(months))
               .where(F.to_date("driver_status_ts").isin(days)))
    replace_partitions(D.hourly_supply(drivers).withColumn("status_date", F.to_date("hour")),
                       store.table("hourly_supply"), "status_date")


def cancellation_parts(trips: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Per request date and slot: requests, cancelled trips and rider/driver cancellation rows.

    ``trips`` and ``cancellations`` hold one row per trip. Summing the parts over
    dates gives the counts of the cancellation-rate report.
    """
    by = F.col("cancelled_by")
    t = trips.select("trip_id", "request_date", "zone_id", "city", F.hour("request_time").alias("hour_of_day"),
                     (F.dayofweek("request_time") - 1).cast("int").alias("weekday"), "status")
    return (
        t.join(cancellations.select("trip_id", "cancelled_by"), "trip_id", "left")
        .groupBy("request_date", "zone_id", "city", "hour_of_day", "weekday")
        .agg(F.count(F.lit(1)).alias("requests"),
             F.count_if(F.coalesce(F.col("status") == "cancelled", F.lit(False))).alias("cancelled"),
             F.count_if(F.coalesce(by == "rider", F.lit(False))).alias("rider"),
             F.count_if(F.coalesce(by == "driver", F.lit(False))).alias("driver"))
    )


def refresh_cancellation_parts(spark: SparkSession, store: StreamStore, dates: list) -> None:
    """Recompute the cancellation parts of the given request dates from the stored trips and cancellations."""
    if not dates:
        return
    trips = read_stored(spark, store.table("trips"))
    if trips is None:
        return
    trips = trips.where(F.col("request_date").isin(dates))
    cancels = read_stored(spark, store.table("cancellations"))
    if cancels is None:
        cancels = spark.createDataFrame([], "trip_id string, cancelled_by string")
    replace_partitions(cancellation_parts(trips, cancels), store.table("cancellation_parts"), "request_date")


def request_dates_of(spark: SparkSession, store: StreamStore, trip_ids: DataFrame) -> list:
    """Request dates of stored trips among ``trip_ids`` (cancellations may arrive before or after their trip)."""
    trips = read_stored(spark, store.table("trips"))
    if trips is None:
        return []
    hits = trips.select("trip_id", "request_date").join(trip_ids.select("trip_id").distinct(), "trip_id", "left_semi")
    return partition_values(hits, "request_date")


def surge_crossings(before: DataFrame | None, after: DataFrame, threshold: float) -> DataFrame:
    """Groups of ``after`` at or above ``threshold`` that were absent or below it in ``before``."""
    keys = ["hour", "city", "zone_id"]
    now = after.where(F.col("avg_surge") >= threshold)
    if before is None:
        return now
    was = before.where(F.col("avg_surge") >= threshold).select(*keys)
    cond = [now[k].eqNullSafe(was[k]) for k in keys]
    return now.join(was, cond, "left_anti")
