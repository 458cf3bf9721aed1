"""Loading raw files into stored tables, and stored-table writers.

Stored tables are Parquet folders. Fact tables are partitioned by calendar
month and written with dynamic partition overwrite, so a rerun replaces only
the months present in its input. Within a month, rows are sorted by zone and
time, which keeps Parquet row-group statistics selective for zone and time
filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.functions.columns import month_label, weekday_sunday0
from tripmetrics.operators.base import once
from tripmetrics.session import stored_once
from tripmetrics.sources.schemas import KEYS, SCHEMAS, TRIP_COLUMNS
from tripmetrics.sources.tables import load_table

CONTEXT_TABLES = ("zones", "surge_events", "weather", "venue_events", "holidays")

# Column defaults applied when a column is missing from the file (not when it holds NULL).
# "now" stands for the load time.
MISSING_COLUMN_DEFAULTS = {
    "trips": {"surge_multiplier": 1.0},
    "surge_events": {"multiplier": 1.0},
    "zones": {"created_at": "now"},
}


def file_columns(spark: SparkSession, path: str, fmt: str = "parquet") -> list[str]:
    """Column names present in the files at ``path`` (Parquet footers or the CSV header)."""
    if fmt == "csv":
        return spark.read.option("header", True).csv(path).columns
    return spark.read.parquet(path).columns


def conform_table(df: DataFrame, name: str, present: Sequence[str]) -> DataFrame:
    """Apply declared defaults to columns absent from the source (``present`` lists those it has).

    Explicit NULLs are kept. Trips also get their derived request columns (see ``conform_trips``).
    """
    for column, value in MISSING_COLUMN_DEFAULTS.get(name, {}).items():
        if column not in present:
            dtype = SCHEMAS[name][column].dataType
            default = F.current_timestamp() if value == "now" else F.lit(value)
            df = df.withColumn(column, default.cast(dtype))
    return df


def read_raw(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Typed read of one table; declared defaults fill columns absent from the files."""
    df = load_table(spark, name, path, fmt)
    if MISSING_COLUMN_DEFAULTS.get(name):
        df = conform_table(df, name, file_columns(spark, path, fmt))
    return df


def write_monthly(df: DataFrame, path: str, sort_cols: Sequence[str] = (), ts_col: str | None = None) -> None:
    """Write ``df`` partitioned by ``month``, replacing only the months it holds.

    ``month`` is taken from ``df`` or, with ``ts_col``, derived as ``YYYY-MM`` of that time column.
    """
    if ts_col is not None:
        df = df.withColumn("month", month_label(ts_col))
    out = df.sortWithinPartitions("month", *sort_cols) if sort_cols else df
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


def conform_trips(trips: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One row per trip with ``request_hour``, ``request_weekday`` (0 = Sunday), ``request_date``, ``month``."""
    ts = F.col("request_time")
    return once(trips.select(*TRIP_COLUMNS), ("trip_id",), deduplicated).withColumns({
        "request_hour": F.hour(ts).cast("smallint"),
        "request_weekday": weekday_sunday0(ts).cast("smallint"),
        "request_date": F.to_date(ts),
        "month": month_label(ts),
    })


def load_trips(spark: SparkSession, source: str, table_path: str, fmt: str = "parquet") -> DataFrame:
    """Read raw trip files, collapse repeated deliveries and store them by request month.

    No row is dropped for bad values and late rows are kept. Returns the stored table.
    """
    write_monthly(conform_trips(read_raw(spark, "trips", source, fmt)), table_path, ["zone_id", "request_time"])
    return spark.read.parquet(table_path)


def load_drivers(spark: SparkSession, source: str, table_path: str, fmt: str = "parquet") -> DataFrame:
    """Read the driver status log, collapse repeated reports and store it by month of the report."""
    drivers = read_raw(spark, "drivers", source, fmt)
    rows = once(drivers, KEYS["drivers"]).withColumn("month", month_label("driver_status_ts"))
    write_monthly(rows, table_path, ["zone_id", "driver_status_ts"])
    return spark.read.parquet(table_path)


def load_cancellations(spark: SparkSession, source: str, table_path: str, fmt: str = "parquet") -> DataFrame:
    """Read cancellation records and store one per trip, unknown or odd trips included."""
    rows = once(read_raw(spark, "cancellations", source, fmt), KEYS["cancellations"])
    rows.write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def load_context_tables(spark: SparkSession, sources: dict[str, str], folder: str,
                        fmt: str = "parquet") -> DataFrame:
    """Store each context table unchanged under ``folder``; returns ``(table_name, rows_written)``."""
    counts = []
    for name in CONTEXT_TABLES:
        read_raw(spark, name, sources[name], fmt).write.mode("overwrite").parquet(f"{folder}/{name}")
        counts.append(spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("rows_written"))
                      .select(F.lit(name).alias("table_name"), "rows_written"))
    stacked = counts[0]
    for c in counts[1:]:
        stacked = stacked.unionByName(c)
    return stacked


def merge_trip_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert: batch trips replace stored trips with the same ``trip_id``; new ones are added.

    Repeated batch rows collapse, so applying a batch twice changes nothing.
    """
    incoming = once(batch.select(*TRIP_COLUMNS), ("trip_id",))
    kept = once(stored.select(*TRIP_COLUMNS), ("trip_id",)).join(incoming.select("trip_id"), "trip_id", "left_anti")
    return kept.unionByName(incoming)


def merge_trip_batch_into(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Apply ``merge_trip_batch`` to a stored month-partitioned trips table, rewriting only touched months.

    Those are the months of the batch's trips and the months in which the same trips are
    stored so far: a corrected request time can move a trip to another month. A month
    that loses its last trip stays as an empty partition. If a run breaks off between
    its writes, applying the batch again completes it.
    """
    stored = spark.read.parquet(table_path)
    incoming = stored_once(conform_trips(batch))
    before = stored.select("trip_id", "month").join(incoming.select("trip_id"), "trip_id", "left_semi").select("month")
    months = {r[0] for r in incoming.select("month").union(before).distinct().collect()}
    in_months = F.coalesce(F.col("month").isin([m for m in months if m is not None]), F.lit(None in months))
    touched = stored.where(in_months).select(*TRIP_COLUMNS)
    merged = conform_trips(merge_trip_batch(touched, incoming.select(*TRIP_COLUMNS)), deduplicated=True)
    # The months being rewritten are also being read: cut the lineage with a reliable checkpoint first.
    merged = stored_once(merged)
    write_monthly(merged, table_path, ["zone_id", "request_time"])
    for month in months - {r[0] for r in merged.select("month").distinct().collect()}:
        folder = f"{table_path}/month={'__HIVE_DEFAULT_PARTITION__' if month is None else month}"
        merged.drop("month").limit(0).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(table_path)
