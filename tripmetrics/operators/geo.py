"""Which polygon holds a point: a spatial join of points with areas, through a grid.

Areas are GeoJSON polygons: rings of [longitude, latitude] points joined by straight
lines, the first one the outline, the others holes. The grid is laid over the areas
once. A cell knows which areas cover it whole and, for those whose border crosses
it, the few edges that decide about its points, so a point is matched with one cell
and never with all areas.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.stats import join_on_keys, small_enough
from tripmetrics.operators.base import trips_once

GEOMETRY = "type string, coordinates array<array<array<double>>>"

# The grid takes the finest of these cell sizes (2 to the minus n degrees) that needs no
# more cells than this for all areas together. Powers of two make cell borders exact.
CELL_SIZES = range(0, 13)
MAX_CELLS = 20_000
HOT_CELL_SALTS = 32


def _edges(ring: Column) -> Column:
    """The edges of a ring, each from its lower end (``x1, y1``) to its upper one."""
    def edge(a: Column, b: Column) -> Column:
        up = a[1] <= b[1]
        return F.struct(F.when(up, a[0]).otherwise(b[0]).alias("x1"), F.when(up, a[1]).otherwise(b[1]).alias("y1"),
                        F.when(up, b[0]).otherwise(a[0]).alias("x2"), F.when(up, b[1]).otherwise(a[1]).alias("y2"))

    n = F.size(ring) - 1
    return F.zip_with(F.slice(ring, F.lit(1), n), F.slice(ring, F.lit(2), n), edge)


def _is_ring(ring: Column) -> Column:
    numbers = F.forall(ring, lambda p: F.get(p, F.lit(0)).isNotNull() & F.get(p, F.lit(1)).isNotNull())
    return (F.size(ring) >= 4) & numbers & (F.get(ring, F.lit(0)) == F.element_at(ring, -1))


def ring_holds(ring: Column, x: Column, y: Column) -> Column:
    """Whether a point lies inside a ring of edges: a ray to the right crosses it an odd number of times."""
    crossed = F.filter(ring, lambda e: (e["y1"] <= y) & (y < e["y2"])
                       & (x < e["x1"] + (y - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])))
    return F.size(crossed) % 2 == 1


def polygon_holds(rings: Column, x: Column, y: Column) -> Column:
    """Whether a point lies inside the first ring and inside none of the others."""
    holes = F.slice(rings, F.lit(2), F.greatest(F.size(rings) - 1, F.lit(0)))
    return ring_holds(F.get(rings, F.lit(0)), x, y) & ~F.exists(holes, lambda hole: ring_holds(hole, x, y))


def polygons(areas: DataFrame, key: str, geometry: str = "geom") -> DataFrame:
    """``area`` (the key) and ``rings`` of edges of every readable polygon, with its bounds."""
    shape = F.from_json(geometry, GEOMETRY)
    points = F.flatten(F.col("shape.coordinates"))
    along = {"x": F.transform(points, lambda p: p[0]), "y": F.transform(points, lambda p: p[1])}
    return (areas.select(F.col(key).alias("area"), shape.alias("shape"))
            .where((F.col("shape.type") == "Polygon") & (F.size("shape.coordinates") > 0)
                   & F.forall("shape.coordinates", _is_ring))
            .select("area", F.transform("shape.coordinates", _edges).alias("rings"),
                    *[F.array_min(v).alias(f"min_{axis}") for axis, v in along.items()],
                    *[F.array_max(v).alias(f"max_{axis}") for axis, v in along.items()]))


def _cell(value: Column, size: float) -> Column:
    return F.when(~F.isnan(value), F.floor(value / F.lit(size)).cast("long"))


def cell_size(shapes: DataFrame) -> float:
    """The finest cell size that keeps the grid over the bounds of all polygons within ``MAX_CELLS``."""
    def cells(size: float) -> Column:
        spans = [_cell(F.col(f"max_{a}"), size) - _cell(F.col(f"min_{a}"), size) + 1 for a in "xy"]
        return F.sum(reduce(lambda m, n: m * n, [s.cast("double") for s in spans]))

    needed = shapes.agg(*[cells(2.0 ** -n) for n in CELL_SIZES]).first()
    fitting = [n for n, total in zip(CELL_SIZES, needed) if total is not None and total <= MAX_CELLS]
    return 2.0 ** -max(fitting, default=0)


def area_grid(shapes: DataFrame, size: float) -> DataFrame:
    """One row per grid cell that an area reaches into: ``cell_x``, ``cell_y`` and its ``areas``.

    ``areas`` holds each area's key and the edges that points of the cell need: those at the
    cell's height that don't lie wholly to its left. Areas that cover the whole cell have no rings.
    """
    spans = [F.explode(F.sequence(_cell(F.col(f"min_{a}"), size), _cell(F.col(f"max_{a}"), size))) for a in "xy"]
    cells = (shapes.withColumn("cell_x", spans[0])
             .select("area", "rings", "cell_x", spans[1].alias("cell_y")))
    left, low = F.col("cell_x") * F.lit(size), F.col("cell_y") * F.lit(size)
    right, high = left + F.lit(size), low + F.lit(size)
    useful = F.transform("rings", lambda ring: F.filter(
        ring, lambda e: (e["y1"] < high) & (e["y2"] > low) & (F.greatest(e["x1"], e["x2"]) >= left)))
    crossed = F.exists("near", lambda ring: F.exists(ring, lambda e: F.least(e["x1"], e["x2"]) <= right))
    sloped = F.transform("near", lambda ring: F.filter(ring, lambda e: e["y1"] < e["y2"]))  # no ray crosses level ones
    inside = polygon_holds(F.col("near"), left + F.lit(size / 2), low + F.lit(size / 2))
    return (cells.withColumn("near", useful)
            .withColumns({"crossed": crossed, "near": sloped}).where(F.col("crossed") | inside)
            .groupBy("cell_x", "cell_y")
            .agg(F.collect_list(F.struct("area", F.when(F.col("crossed"), F.col("near")).alias("rings"))).alias("areas")))


def locate(points: DataFrame, areas: DataFrame, x: str, y: str, key: str, prefer: str | None = None,
           geometry: str = "geom", out: str = "located", max_broadcast: int | None = None) -> DataFrame:
    """Add ``out``: the ``key`` of the area whose polygon holds the point (``x``, ``y``), else NULL.

    Of several areas, the one named in the column ``prefer`` wins, else the lowest key. A missing
    coordinate lies nowhere, and a geometry that is no readable polygon holds nothing. The grid goes
    to every task if it has at most ``max_broadcast`` cells; otherwise points are joined with it by
    cell, and the points of a busy cell are spread over several tasks.
    """
    shapes = polygons(areas, key, geometry)
    size = cell_size(shapes)
    grid, small = small_enough(area_grid(shapes, size), *([] if max_broadcast is None else [max_broadcast]))
    placed = points.withColumns({"cell_x": _cell(F.col(x), size), "cell_y": _cell(F.col(y), size)})
    joined = join_on_keys(placed, F.broadcast(grid) if small else grid, ["cell_x", "cell_y"],
                          salts=0 if small else HOT_CELL_SALTS)
    holding = F.transform(F.filter("areas", lambda a: a["rings"].isNull() | polygon_holds(a["rings"], F.col(x), F.col(y))),
                          lambda a: a["area"])
    lowest = F.array_min("__holding")
    chosen = lowest if prefer is None else F.when(F.array_contains("__holding", F.col(prefer)), F.col(prefer)).otherwise(lowest)
    return (joined.withColumn("__holding", holding).withColumn(out, chosen)
            .drop("cell_x", "cell_y", "areas", "__holding"))


def locate_pickup_zones(trips: DataFrame, zones: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Each trip's recorded pickup zone beside the one whose polygon holds its pickup point.

    ``zone_agrees`` is NULL where either is missing. Where zones overlap, the recorded one counts.
    """
    points = trips_once(trips, ["zone_id", "pickup_lon", "pickup_lat"], deduplicated=deduplicated)
    located = locate(points, zones, "pickup_lon", "pickup_lat", "zone_id", prefer="zone_id", out="located_zone_id")
    return located.select("trip_id", "zone_id", "located_zone_id",
                          (F.col("zone_id") == F.col("located_zone_id")).alias("zone_agrees"))
