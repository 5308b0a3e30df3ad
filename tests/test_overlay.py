"""Shared ground and distances to tract edges, on shapes small enough to work out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from tractlens.functions.geo import EARTH_RADIUS_M
from tractlens.operators.overlay import shared_area_m2
from tractlens.plans import edge_risk, tract_years


def box(x0, y0, x1, y1):
    corners = (x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)
    return [[float(x), float(y)] for x, y in corners]


def box_area(x0, y0, x1, y1):
    return EARTH_RADIUS_M**2 * math.radians(x1 - x0) * (math.sin(math.radians(y1)) - math.sin(math.radians(y0)))


def test_area_counts_ground_once_and_leaves_holes_out():
    whole = [[box(0, 40, 2, 41)]]
    assert shared_area_m2(whole) == pytest.approx(box_area(0, 40, 2, 41), rel=1e-12)
    assert shared_area_m2([[box(0, 40, 1.5, 41)], [box(1, 40, 2, 41)]]) == pytest.approx(shared_area_m2(whole))
    holed = [[box(0, 40, 2, 41), box(0.5, 40.2, 1, 40.7)[::-1]]]
    hole = box_area(0.5, 40.2, 1, 40.7)
    assert shared_area_m2(holed) == pytest.approx(shared_area_m2(whole) - hole)
    assert shared_area_m2(whole, holed, [[box(0, 40, 1, 42)]]) == pytest.approx(box_area(0, 40, 1, 41) - hole)
    assert shared_area_m2(whole, [[box(2, 40, 3, 41)]]) == pytest.approx(0, abs=1e-3)
    assert shared_area_m2(whole, []) == shared_area_m2(whole, [None]) == shared_area_m2([[[]]]) == 0


def test_crossing_edges_and_extra_vertices():
    up, down = [[0, 0], [2, 0], [1, 2]], [[0, 1.5], [1, -0.5], [2, 1.5]]
    shared = shared_area_m2([[up]], [[down]])
    halves = [[[box(0, -1, 1, 2)]], [[box(1, -1, 2, 2)]]]
    assert sum(shared_area_m2([[up]], [[down]], half) for half in halves) == pytest.approx(shared, rel=1e-9)
    steps = 400
    middles = [2 * (i + 0.5) / steps for i in range(steps)]
    cells = sum(max(0, 2 * abs(x - 1) - 0.5) < y < min(1.5, 2 - 2 * abs(x - 1)) for x in middles for y in middles)
    assert shared == pytest.approx(cells * (2 / steps) ** 2 * math.radians(1) ** 2 * EARTH_RADIUS_M**2, rel=5e-3)
    finer = [[0, 0], [0.5, 0], [2, 0], [1.5, 1], [1, 2]][::-1]
    assert shared_area_m2([[finer]], [[down]]) == pytest.approx(shared, rel=1e-9)


def test_crosswalk_keeps_tracts_without_partner(spark):
    rings = "key string, rings array<array<array<double>>>"
    old = spark.createDataFrame([("a", [box(0, 40, 2, 41)]), ("gone", [box(9, 9, 9.01, 9.01)])], rings)
    new = spark.createDataFrame([
        ("left", [box(0, 40, 0.5, 41)]), ("right", [box(0.5, 40, 1, 41)]), ("right", [box(1, 40, 2, 41)]),
        ("beside", [box(2, 40, 3, 41)]), ("blank", None)], rings)
    found = {(r.geoid10, r.geoid): r for r in tract_years.crosswalk_of(old, new).collect()}
    assert set(found) == {("a", "left"), ("a", "right"), ("gone", None), (None, "beside"), (None, "blank")}
    assert found["a", "left"].share_2010 == pytest.approx(0.25)
    assert found["a", "right"].share_2010 == pytest.approx(0.75)
    assert found["a", "right"].share_2020 == pytest.approx(1)
    assert found["a", "left"].area_km2 == pytest.approx(box_area(0, 40, 0.5, 41) / 1e6)
    assert found["gone", None].area_km2 is None


def test_tracts_cover_each_other_whole(spark, odd):
    rows = tract_years.tract_crosswalk(spark, odd, write=False)
    for key, share in (("geoid10", "share_2010"), ("geoid", "share_2020")):
        sums = rows.where(F.col(share).isNotNull()).groupBy(key).agg(F.sum(share).alias("all")).collect()
        assert sums and all(r["all"] < 1 + 1e-6 for r in sums)


def metres(lon1, lat1, lon2, lat2):
    lon1, lat1, lon2, lat2 = map(math.radians, (lon1, lat1, lon2, lat2))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h))


def test_distance_to_the_nearest_ring(spark):
    tracts = {"north": [[[0.0, 60.0], [3.0, 61.0], [2.0, 64.0], [0.5, 63.0]], box(1, 62, 1.2, 62.1)], "dot": [[[5.0, 5.0]]]}
    points = [("north", 1.5, 61.5), ("north", 1.3, 62.05), ("north", 0.0, 60.0), ("north", 2.9, 61.0), ("dot", 5.0, 6.0)]
    found = {(r.lon, r.lat): r.edge_m for r in edge_risk.edge_distances(
        spark.createDataFrame(points + points[:1], "tract_geoid string, lon double, lat double"),
        spark.createDataFrame(list(tracts.items()), "geoid string, rings array<array<array<double>>>")).collect()}
    assert len(found) == len(points)
    for tract, lon, lat in points:
        walk = min(metres(lon, lat, a[0] + t / 5000 * (b[0] - a[0]), a[1] + t / 5000 * (b[1] - a[1]))
                   for ring in tracts[tract] for a, b in zip(ring, ring[1:] + ring[:1]) for t in range(5001))
        assert found[lon, lat] == pytest.approx(walk, rel=1e-5, abs=1e-6)
