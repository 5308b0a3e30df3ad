"""Point-in-polygon join: hand cases, brute force on random and real layers."""

import os
import random
from fractions import Fraction

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tractlens.operators.spatial import PolygonIndex
from tractlens.sources.layers import read_layer

LAYER_SCHEMA = "layer string, feature_key string, part_id int, rings array<array<array<double>>>"


def square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def brute_contains(rings, px, py):
    """Independent reference: winding-free even-odd test with explicit edges."""
    def ring_state(ring):
        inside = False
        on = False
        for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
            cross = (px - ax) * (by - ay) - (bx - ax) * (py - ay)
            if (min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by)
                    and cross == 0):
                on = True
            if (ay > py) != (by > py):
                x_at = ax + (bx - ax) * (py - ay) / (by - ay)
                if px < x_at:
                    inside = not inside
        return inside, on

    inside, on = ring_state(rings[0])
    if not (inside or on):
        return False
    for hole in rings[1:]:
        h_in, h_on = ring_state(hole)
        if h_in and not h_on:
            return False
    return True


def as_float(rings):
    return [[[float(x), float(y)] for x, y in ring] for ring in rings]


def located(spark, layer_rows, points):
    rows = [(layer, key, part, as_float(rings)) for layer, key, part, rings in layer_rows]
    layer = spark.createDataFrame(rows, LAYER_SCHEMA)
    pts = spark.createDataFrame(points, "lon double, lat double")
    index = PolygonIndex(layer)
    return {(r["px"], r["py"], r["feature_key"]) for r in index.locate(pts).collect()}


def test_hole_concave_notch_vertex_ray_and_shared_edge(spark):
    outer = square(0, 0, 10, 10)
    hole = [[4, 4], [4, 6], [6, 6], [6, 4], [4, 4]]
    l_shape = [[10, 0], [20, 0], [20, 5], [15, 5], [15, 10], [10, 10], [10, 0]]
    layer = [
        ("t", "A", 0, [outer, hole]),
        ("t", "H", 0, [hole]),
        ("t", "L", 0, [l_shape]),
    ]
    points = [
        (5.0, 5.0),     # inside the hole: only the filling tract H
        (4.0, 5.0),     # on the hole's edge: in A (not strictly inside the hole) and in H
        (17.0, 8.0),    # in the bounding box of L but in its notch
        (1.0, 5.0),     # left of the hole, its ray crosses the hole twice: in A
        (12.0, 5.0),    # ray through the notch vertex (15, 5) counts once: inside L
        (10.0, 3.0),    # on the edge shared by A and L: two rows
        (25.0, 5.0),    # outside everything
    ]
    got = located(spark, layer, points)
    assert (5.0, 5.0, "H") in got and (5.0, 5.0, "A") not in got
    assert {(4.0, 5.0, "A"), (4.0, 5.0, "H")} <= got
    assert not any(p[:2] == (17.0, 8.0) for p in got)
    assert (1.0, 5.0, "A") in got
    assert (12.0, 5.0, "L") in got
    assert {(10.0, 3.0, "A"), (10.0, 3.0, "L")} <= got
    assert not any(p[:2] == (25.0, 5.0) for p in got)


def test_two_parts_of_one_feature_give_one_row(spark):
    layer = [("t", "X", 0, [square(0, 0, 2, 2)]), ("t", "X", 1, [square(2, 0, 4, 2)])]
    got = located(spark, layer, [(2.0, 1.0), (1.0, 1.0)])
    assert got == {(2.0, 1.0, "X"), (1.0, 1.0, "X")}


def test_large_and_small_parts_share_one_index(spark):
    layer = [("s", "BIG", 0, [square(-170, -60, 170, 70)]),
             ("t", "SMALL", 0, [square(10.0, 10.0, 10.01, 10.01)])]
    got = located(spark, layer, [(10.005, 10.005), (-100.0, 40.0)])
    assert got == {(10.005, 10.005, "BIG"), (10.005, 10.005, "SMALL"), (-100.0, 40.0, "BIG")}


coords = st.integers(min_value=-40, max_value=40).map(lambda v: v / 4)


@settings(max_examples=15, deadline=None)
@given(polys=st.lists(st.lists(st.tuples(coords, coords), min_size=3, max_size=7),
                      min_size=1, max_size=4),
       points=st.lists(st.tuples(coords, coords), min_size=1, max_size=25))
def test_random_polygons_match_brute_force(spark, polys, points):
    layer = []
    for k, pts in enumerate(polys):
        ring = [list(p) for p in pts] + [list(pts[0])]
        layer.append(("t", f"P{k}", 0, [ring]))
    got = located(spark, layer, points)
    expected = {(float(px), float(py), key)
                for px, py in points for _, key, _, rings in layer
                if brute_contains(rings, px, py)}
    assert got == expected


def test_real_tract_layer_matches_brute_force(spark, sf0001):
    layer = read_layer(spark, sf0001, "tract2020")
    parts = [(r["feature_key"], r["rings"]) for r in layer.collect()]
    locs = (spark.read.parquet(os.path.join(sf0001, "reference_locs.parquet"))
            .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select(F.col("longitude").alias("lon"), F.col("latitude").alias("lat")))
    pts = [(r["lon"], r["lat"]) for r in locs.distinct().collect()]
    index = PolygonIndex(layer)
    got = {(r["px"], r["py"], r["feature_key"]) for r in index.locate(locs).collect()}
    expected = set()
    for px, py in pts:
        if not (-180 <= px <= 180 and -90 <= py <= 90):
            continue
        for key, rings in parts:
            xs = [v[0] for v in rings[0]]
            ys = [v[1] for v in rings[0]]
            if min(xs) <= px <= max(xs) and min(ys) <= py <= max(ys) and brute_contains(rings, px, py):
                expected.add((px, py, key))
    assert got == expected


def exact_contains(rings, px, py):
    """The containment rule in exact arithmetic."""
    return brute_contains([[[Fraction(x), Fraction(y)] for x, y in ring] for ring in rings],
                          Fraction(px), Fraction(py))


def city(rng, width, n=12):
    """Tracts ``width`` wide that tile a square: jagged shared borders, one hole, one tract in it."""
    step = width / 16
    corner = {(i, j): (10 + i * width + step * rng.randrange(5), 40 + j * width + step * rng.randrange(5))
              for i in range(n + 1) for j in range(n + 1)}
    middle = {}
    for (i, j), (x, y) in corner.items():
        for near in ((i + 1, j), (i, j + 1)):
            if near in corner:
                middle[(i, j), near] = ((x + corner[near][0]) / 2, (y + corner[near][1]) / 2 + step * rng.randrange(3))
    tracts = []
    for i in range(n):
        for j in range(n):
            around = [(i, j), (i + 1, j), (i + 1, j + 1), (i, j + 1), (i, j)]
            ring = [p for a, b in zip(around, around[1:])
                    for p in (corner[a], middle[min((a, b), (b, a), key=lambda k: k not in middle)])]
            tracts.append(("t", f"{i:02}{j:02}", 0, [ring]))
    x, y = 10 + 1.5 * width, 40 + 1.5 * width
    hole = [(x, y), (x + step, y), (x + step, y + step), (x, y + step)]
    tracts[n + 1] = ("t", "0101", 0, [*tracts[n + 1][3], hole])
    return [*tracts, ("t", "hole", 0, [hole])]


@pytest.mark.parametrize("width", [2.0 ** -7, 1.0])  # about 0.01 degrees, and counties
def test_leaves_hold_few_edges_and_agree_with_exact_arithmetic(spark, width):
    rng = random.Random(7)
    tracts = city(rng, width)
    vertices = [p for _, _, _, rings in tracts[::12] for ring in rings for p in ring]
    points = vertices + [(10 + width * rng.randrange(1600) / 128, 40 + width * rng.randrange(1600) / 128)
                         for _ in range(250)]
    layer = spark.createDataFrame([(a, b, c, as_float(rings)) for a, b, c, rings in tracts], LAYER_SCHEMA)
    index = PolygonIndex(layer)
    assert 0 < index.most_edges <= 6  # as many as meet in a vertex
    found = {(r.px, r.py, r.feature_key) for r in index.locate(
        spark.createDataFrame(points, "lon double, lat double")).collect()}
    assert found == {(x, y, key) for x, y in points for _, key, _, rings in tracts if exact_contains(rings, x, y)}


def test_a_point_in_a_city_meets_few_tracts(spark):
    layer = spark.createDataFrame([(a, b, c, as_float(r)) for a, b, c, r in city(random.Random(1), 2.0 ** -7, 20)],
                                  LAYER_SCHEMA)
    per_cell = PolygonIndex(layer).leaves.where("not interior").groupBy("size", "cx", "cy").count()
    assert per_cell.agg(F.max("count")).first()[0] <= 8


def test_shuffled_join_gives_the_same(spark, sf0001):
    layer = read_layer(spark, sf0001, "tribal")
    locs = spark.read.parquet(os.path.join(sf0001, "reference_locs.parquet"))
    shuffled = PolygonIndex(layer, broadcast_max_edges=0).locate(locs, "longitude", "latitude")
    assert not PolygonIndex(layer, broadcast_max_edges=0).broadcastable
    assert set(shuffled.collect()) == set(PolygonIndex(layer).locate(locs, "longitude", "latitude").collect())


def test_plan_is_an_equi_join_without_python(spark, sf0001):
    layer = read_layer(spark, sf0001, "tract2020")
    locs = spark.read.parquet(os.path.join(sf0001, "reference_locs.parquet"))
    plan = PolygonIndex(layer).locate(locs, "longitude", "latitude")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
