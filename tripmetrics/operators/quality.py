"""Data-quality rules of the trip tables: a violation report and a trip quarantine.

The declared rules are not-null columns, text length limits, allowed values,
primary keys and references to zones and trips. A NULL passes every rule
except not-null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.columns import count_where
from tripmetrics.functions.stats import bounded_broadcast
from tripmetrics.operators.base import once

# Columns that must not be NULL.
NOT_NULL = {
    "zones": ["zone_id", "name", "city"],
    "trips": ["trip_id", "request_time", "rider_id", "status"],
    "drivers": ["driver_id", "driver_status_ts", "current_status"],
    "cancellations": ["trip_id", "cancel_time", "cancelled_by"],
    "surge_events": ["surge_id", "city", "start_time", "end_time", "multiplier"],
    "weather": ["city", "time"],
    "venue_events": ["event_id", "city", "start_time", "end_time"],
}

# Longest text allowed per column, in characters.
MAX_LENGTH = {
    "zones": {"zone_id": 20, "name": 100, "city": 50},
    "trips": {"trip_id": 36, "rider_id": 64, "driver_id": 64, "payment_type": 20, "status": 20, "city": 50,
              "zone_id": 20, "h3_pickup": 20, "h3_dropoff": 20},
    "drivers": {"driver_id": 64, "current_status": 20, "city": 50, "zone_id": 20},
    "cancellations": {"trip_id": 36, "cancelled_by": 20, "cancel_reason": 100},
    "surge_events": {"city": 50, "zone_id": 20},
    "weather": {"city": 50, "weather_desc": 50},
    "venue_events": {"city": 50, "zone_id": 20, "event_type": 50, "event_name": 100},
}

# Exact values a column may take.
ALLOWED_VALUES = {
    "trips": {"status": ["completed", "cancelled", "no_driver"]},
    "drivers": {"current_status": ["online", "offline", "on_trip"]},
    "cancellations": {"cancelled_by": ["rider", "driver"]},
}

PRIMARY_KEYS = {
    "zones": ["zone_id"],
    "trips": ["trip_id"],
    "drivers": ["driver_id", "driver_status_ts"],
    "cancellations": ["trip_id"],
    "surge_events": ["surge_id"],
    "weather": ["city", "time"],
    "venue_events": ["event_id"],
}

ZONE_REFERENCES = ["trips", "drivers", "surge_events", "venue_events"]
ZONES_MAX_ROWS = 1_000_000


def _rules(table: str) -> list[tuple[str, str, Column]]:
    """(rule, column, violated) of the rules that one row alone can break."""
    return [*[("not_null", c, F.col(c).isNull()) for c in NOT_NULL[table]],
            *[("max_length", c, F.char_length(c) > n) for c, n in MAX_LENGTH.get(table, {}).items()],
            *[("allowed_values", c, ~F.col(c).isin(values)) for c, values in ALLOWED_VALUES.get(table, {}).items()]]


def _violations(df: DataFrame, table: str, zone_ids: DataFrame | None, trip_ids: DataFrame | None) -> DataFrame:
    """All violations of one table from one scan of it.

    Rows are counted per primary key, and each key carries the violations of its rows.
    ``zone_ids`` (``__zone``) and ``trip_ids`` (``__trip``) hold the distinct ids that may be referred to.
    """
    rules, keys = _rules(table), PRIMARY_KEYS[table]
    if zone_ids is not None and table in ZONE_REFERENCES:
        df = df.join(zone_ids, F.col("zone_id") == F.col("__zone"), "left")
        rules.append(("foreign_key", "zone_id", F.col("zone_id").isNotNull() & F.col("__zone").isNull()))
    broken = [f"__broken{i}" for i in range(len(rules))]
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"),
                                    *[count_where(cond).alias(b) for b, (_, _, cond) in zip(broken, rules)])
    named = [(rule, column, F.sum(b)) for b, (rule, column, _) in zip(broken, rules)]
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    named.append(("primary_key", ",".join(keys), F.sum(F.when(complete, F.col("__rows") - 1))))
    if trip_ids is not None and table == "cancellations":
        # Both sides are already grouped by trip, so the join needs no further shuffle.
        per_key = per_key.join(trip_ids, F.col("trip_id") == F.col("__trip"), "left")
        unknown = F.col("trip_id").isNotNull() & F.col("__trip").isNull()
        named.append(("foreign_key", "trip_id", F.sum(F.when(unknown, F.col("__rows")))))
    report = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                                F.coalesce(total, F.lit(0)).cast("long").alias("violations"))
                       for rule, column, total in named])
    return per_key.agg(report.alias("report")).select(F.lit(table).alias("table_name"), F.inline("report"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, rule, column) with its violation count, zero counts included.

    ``tables`` maps table names to DataFrames; tables that are absent are skipped.
    Each table is scanned once, apart from the ids that others refer to: zone ids are
    broadcast after a size check, trip ids joined by a shuffle.
    """
    zone_ids = trip_ids = None
    if "zones" in tables and any(n in tables for n in ZONE_REFERENCES):
        zone_ids = bounded_broadcast(tables["zones"].select(F.col("zone_id").alias("__zone"))
                                     .where(F.col("__zone").isNotNull()).distinct(), ZONES_MAX_ROWS)
    if "trips" in tables and "cancellations" in tables:
        trip_ids = tables["trips"].select(F.col("trip_id").alias("__trip")).where(F.col("__trip").isNotNull()).distinct()
    return reduce(DataFrame.unionByName, [_violations(tables[n], n, zone_ids, trip_ids) for n in NOT_NULL if n in tables])


def trip_violations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct trips with ``reasons``: the sorted names of the trip rules each breaks (empty if none)."""
    t = once(trips, ("trip_id",))
    zone_ids = bounded_broadcast(zones.select(F.col("zone_id").alias("__zone")).where(F.col("__zone").isNotNull())
                                 .distinct(), ZONES_MAX_ROWS)
    joined = t.join(zone_ids, F.col("zone_id") == F.col("__zone"), "left")
    limits = MAX_LENGTH["trips"]
    too_long = reduce(lambda a, b: a | b, [F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in limits.items()])
    checks = {
        "bad_status": F.coalesce(~F.col("status").isin(ALLOWED_VALUES["trips"]["status"]), F.lit(False)),
        "unknown_zone": F.col("zone_id").isNotNull() & F.col("__zone").isNull(),
        "too_long": too_long,
        "missing_required": reduce(lambda a, b: a | b, [F.col(c).isNull() for c in NOT_NULL["trips"]]),
    }
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])))
    return joined.withColumn("reasons", reasons).drop("__zone")


def quarantine_trips(trips: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): every distinct trip lands in exactly one; quarantine rows carry ``reasons``."""
    tagged = trip_violations(trips, zones)
    bad = F.size("reasons") > 0
    return tagged.where(~bad).drop("reasons"), tagged.where(bad).select("trip_id", "reasons")
