"""Where trips start on the map, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.operators import geo
from tripmetrics.session import configure
from tripmetrics.sources.tables import Tables


def locate_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every trip's recorded pickup zone against the zone whose polygon holds its pickup point."""
    tb = Tables(configure(spark), data_dir)
    return geo.locate_pickup_zones(tb.trips, tb.zones)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the tables.

LOCATE_PICKUP_ZONES_SQL = """
WITH t AS (SELECT DISTINCT trip_id, zone_id, pickup_lon AS x, pickup_lat AS y FROM trips),
rings AS (SELECT zone_id AS zone, unnest(rings) AS ring, generate_subscripts(rings, 1) AS nr
          FROM (SELECT zone_id, TRY_CAST(json_extract(geom, '$.coordinates') AS DOUBLE[][][]) AS rings FROM zones
                WHERE json_valid(geom) AND json_extract_string(geom, '$.type') = 'Polygon')),
edges AS (SELECT zone, nr, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings),
crossings AS (SELECT t.trip_id, zone, nr, count(*) AS n FROM t JOIN edges
                ON (a[2] > y) <> (b[2] > y) AND x < a[1] + (y - a[2]) * (b[1] - a[1]) / (b[2] - a[2]) GROUP BY ALL),
holding AS (SELECT trip_id, zone FROM crossings GROUP BY ALL
            HAVING count_if(nr = 1 AND n % 2 = 1) = 1 AND count_if(nr > 1 AND n % 2 = 1) = 0),
located AS (SELECT t.trip_id, t.zone_id, coalesce(max(zone) FILTER (zone = t.zone_id), min(zone)) AS located_zone_id
            FROM t LEFT JOIN holding h ON h.trip_id = t.trip_id GROUP BY ALL)
SELECT *, zone_id = located_zone_id AS zone_agrees FROM located
"""
