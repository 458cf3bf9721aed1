"""Places of rows in one global order, counted without gathering the rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.session import stored_once

# An id made by Spark holds the partition's number above this many bits and the row's place in it below.
PLACE_BITS = 33


def numbered(rows: DataFrame, order: Sequence[str | Column], name: str = "place") -> DataFrame:
    """Add ``name``: each row's place, from 0 without gaps, when all rows are sorted by ``order``.

    Rows are sorted into ranges once. A row's place is its place in its range plus the
    rows of the ranges before, so only one count per range is ever brought together.
    ``rows`` is read twice and should be stored. Rows equal in ``order`` lie side by side
    in any order; an empty table stays empty; a column called ``name`` gives way.
    """
    given = [c for c in rows.columns if c != name]
    ranged = stored_once(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .select(*given, F.monotonically_increasing_id().alias("__id")))
    part = F.shiftright("__id", PLACE_BITS)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(part.alias("__part")).agg(F.count("*").alias("__rows")).select(
        "__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"))
    place = F.col("__before") + F.col("__id").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return ranged.join(F.broadcast(starts), part == F.col("__part")).select(*given, place.alias(name))
