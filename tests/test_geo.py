"""The spatial join against a plain test of every point with every polygon."""

from __future__ import annotations

import json
import math
import random

import pytest

from tests.compare import assert_same
from tripmetrics.operators import geo
from tripmetrics.plans import spatial_reports as R


def star(x, y, inner, outer, points, rnd):
    ring = []
    for k in range(2 * points):
        r = (outer if k % 2 else inner) * rnd.uniform(0.8, 1.2)
        ring.append([x + r * math.cos(math.pi * k / points), y + r * math.sin(math.pi * k / points)])
    return [*ring, ring[0]]


def square(x, y, half):
    return [[x - half, y - half], [x + half, y - half], [x + half, y + half], [x - half, y + half], [x - half, y - half]]


def ring_holds(ring, x, y):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


@pytest.fixture(scope="module")
def areas():
    rnd = random.Random(5)
    found = {f"star{i}": [star(rnd.uniform(-1, 1), rnd.uniform(-1, 1), 0.05, 0.3, 9, rnd)] for i in range(12)}
    found["ring"] = [square(0.2, 0.2, 0.9), star(0.2, 0.2, 0.2, 0.5, 7, rnd), square(-0.4, 0.3, 0.2)]
    found["wide"] = [square(0, 0, 40)]
    found["twin"] = [square(0, 0, 40)]
    return found


@pytest.fixture(scope="module")
def points():
    rnd = random.Random(6)
    names = ["ring", "wide", "twin", "star3", "unknown", None]
    near = [(i, rnd.uniform(-1.5, 1.5), rnd.uniform(-1.5, 1.5), rnd.choice(names)) for i in range(3000)]
    return near + [(5000, 39.9, -39.9, None), (5001, 41.0, 0.0, "wide"), (5002, None, 0.0, "wide"),
                   (5003, 0.0, None, None), (5004, float("nan"), 0.0, None)]


def geojson(rings):
    return json.dumps({"type": "Polygon", "coordinates": rings})


BROKEN = [("a1", None), ("a2", ""), ("a3", "no polygon"), ("a4", '{"type":"Polygon"}'),
          ("a5", '{"type":"Point","coordinates":[0,0]}'), ("a6", geojson([])),
          ("a7", geojson([square(0, 0, 40)[:-1]])), ("a8", '{"type":"Polygon","coordinates":[[[0,0],[1,null],[1,1],[0,0]]]}')]


@pytest.mark.parametrize("max_broadcast", [None, 0], ids=["broadcast", "shuffled"])
def test_equals_testing_every_polygon(spark, areas, points, max_broadcast):
    table = spark.createDataFrame([*((k, geojson(v)) for k, v in areas.items()), *BROKEN], "name string, geom string")
    rows = spark.createDataFrame(points, "id long, x double, y double, own string")
    got = {r["id"]: r["located"] for r in
           geo.locate(rows, table, "x", "y", "name", prefer="own", max_broadcast=max_broadcast).collect()}
    assert len(got) == len(points)
    for i, x, y, own in points:
        held = [] if x is None or y is None else [
            name for name, (outline, *holes) in areas.items()
            if ring_holds(outline, x, y) and not any(ring_holds(h, x, y) for h in holes)]
        assert got[i] == (own if own in held else min(held, default=None)), i
    assert len(set(got.values())) > 10


def test_turned_and_reversed_rings_change_nothing(spark, areas, points):
    rows = spark.createDataFrame(points, "id long, x double, y double, own string")
    turned = {k: [[*r[3:-1], *r[:4]][::-1] for r in v] for k, v in areas.items()}
    results = [{tuple(r) for r in geo.locate(rows.dropna(), spark.createDataFrame(
        [(k, geojson(v)) for k, v in a.items()], "name string, geom string"), "x", "y", "name").collect()}
        for a in (areas, turned)]
    assert results[0] == results[1]


def test_no_areas_and_no_points(spark):
    none = spark.createDataFrame([], "name string, geom string")
    rows = spark.createDataFrame([(1, 0.5, 0.5)], "id long, x double, y double")
    assert [r["located"] for r in geo.locate(rows, none, "x", "y", "name").collect()] == [None]
    assert geo.locate(rows.limit(0), none, "x", "y", "name").collect() == []


def test_matches_reference_sql(spark, duck, data_dir):
    assert assert_same(R.locate_pickup_zones(spark, data_dir), duck, R.LOCATE_PICKUP_ZONES_SQL) > 0


def test_points_never_meet_all_areas(spark, data_dir):
    plan = R.locate_pickup_zones(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
