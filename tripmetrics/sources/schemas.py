"""Declared schemas of the eight tables.

Times are UTC instants (``TimestampType``) except ``zones.created_at``, which
is a wall-clock value without zone. Shift times are kept as ``HH:mm:ss`` text.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS, NTZ = T.StringType(), T.DoubleType(), T.TimestampType(), T.TimestampNTZType()
I, L = T.IntegerType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ZONES = _schema(
    ("zone_id", S), ("name", S), ("city", S), ("geom", S),
    ("centroid_lat", D), ("centroid_lon", D), ("area_km2", D), ("created_at", NTZ),
)

TRIPS = _schema(
    ("trip_id", S), ("request_time", TS), ("pickup_ts", TS), ("dropoff_ts", TS),
    ("pickup_lat", D), ("pickup_lon", D), ("dropoff_lat", D), ("dropoff_lon", D),
    ("rider_id", S), ("driver_id", S), ("distance_km", D), ("duration_min", D),
    ("fare_amount", D), ("payment_type", S), ("surge_multiplier", D), ("status", S),
    ("city", S), ("zone_id", S), ("h3_pickup", S), ("h3_dropoff", S),
)

DRIVERS = _schema(
    ("driver_id", S), ("driver_status_ts", TS), ("current_status", S), ("city", S),
    ("zone_id", S), ("lat", D), ("lon", D), ("shift_start", S), ("shift_end", S),
)

CANCELLATIONS = _schema(
    ("trip_id", S), ("cancel_time", TS), ("cancelled_by", S), ("cancel_reason", S),
    ("wait_time_sec", I), ("eta_at_request", I),
)

SURGE_EVENTS = _schema(
    ("surge_id", L), ("city", S), ("zone_id", S), ("start_time", TS), ("end_time", TS),
    ("multiplier", D),
)

WEATHER = _schema(
    ("city", S), ("time", TS), ("temp_c", D), ("precip_mm", D), ("wind_kmh", D),
    ("weather_desc", S),
)

VENUE_EVENTS = _schema(
    ("event_id", L), ("city", S), ("zone_id", S), ("start_time", TS), ("end_time", TS),
    ("event_type", S), ("attendance_estimate", I), ("event_name", S),
)

HOLIDAYS = _schema(("country", S), ("date", T.DateType()), ("name", S))

SCHEMAS: dict[str, T.StructType] = {
    "zones": ZONES,
    "trips": TRIPS,
    "drivers": DRIVERS,
    "cancellations": CANCELLATIONS,
    "surge_events": SURGE_EVENTS,
    "weather": WEATHER,
    "venue_events": VENUE_EVENTS,
    "holidays": HOLIDAYS,
}

# Columns that identify one logical row. Repeated deliveries share these and are identical.
KEYS: dict[str, list[str]] = {
    "zones": ["zone_id"],
    "trips": ["trip_id"],
    "drivers": ["driver_id", "driver_status_ts"],
    "cancellations": ["trip_id"],
    "surge_events": ["surge_id"],
    "venue_events": ["event_id"],
    "holidays": ["country", "date"],
}

TRIP_COLUMNS = TRIPS.fieldNames()
DRIVER_COLUMNS = DRIVERS.fieldNames()
