"""Row selection shared by the trip operators.

Trip rows may be delivered more than once; copies share a ``trip_id`` and are
identical. Every operator counts a trip once. Operators project and filter
first and collapse copies afterwards, so the collapsing shuffle (keyed by the
evenly spread ``trip_id``) moves only the columns and rows the operator needs.
A caller holding an already collapsed table (``load_trips`` output) passes
``deduplicated=True`` and skips that shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPLETED, CANCELLED, NO_DRIVER = "completed", "cancelled", "no_driver"
ONLINE, ON_TRIP = "online", "on_trip"


def once(df: DataFrame, key: Sequence[str] = ("trip_id",), deduplicated: bool = False) -> DataFrame:
    """One row per logical row of a projection that includes the table's ``key``.

    Copies are identical in every column, so ``distinct`` over the projection
    keeps exactly one row per key. It plans as a hash aggregate whose map-side
    partial aggregate collapses copies before the shuffle, so even a group of
    copies holding a large share of all rows reaches the shuffle as at most one
    row per input partition. (``dropDuplicates(key)`` would need ``first`` over
    text columns, a sort-based aggregate.) ``key`` documents which columns
    identify a row.
    """
    return df if deduplicated else df.distinct()


def trips_once(
    trips: DataFrame,
    columns: Sequence[str | Column],
    where: Column | None = None,
    deduplicated: bool = False,
) -> DataFrame:
    """Project ``columns`` (plus ``trip_id``) of the trips matching ``where``, one row per trip."""
    cols = [F.col("trip_id")] + [
        F.col(c) if isinstance(c, str) else c for c in columns if not (isinstance(c, str) and c == "trip_id")
    ]
    df = trips if where is None else trips.where(where)
    return once(df.select(*cols), ("trip_id",), deduplicated)


def status_is(value: str) -> Column:
    """Exact status match: case and spaces matter, NULL never matches."""
    return F.col("status") == F.lit(value)
