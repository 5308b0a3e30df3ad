"""Hand cases for the spherical measures and distribution statistics."""

import math

import pytest
from pyspark.sql import functions as F

from tractlens.functions.geo import centroid_from_sums, great_circle_m, unit_vector
from tractlens.operators.groups import centroid_spread
from tractlens.operators.stats import six_numbers


def _distance(spark, rows):
    df = spark.createDataFrame(rows, "lon1 double, lat1 double, lon2 double, lat2 double")
    return [r[0] for r in df.select(great_circle_m("lon1", "lat1", "lon2", "lat2")).collect()]


def test_one_degree_on_the_equator(spark):
    (d,) = _distance(spark, [(0.0, 0.0, 1.0, 0.0)])
    assert d == pytest.approx(111195.101, abs=1e-3)


def test_distance_across_the_antimeridian_and_symmetry(spark):
    a, b = _distance(spark, [(179.5, 0.0, -179.5, 0.0), (-179.5, 0.0, 179.5, 0.0)])
    assert a == pytest.approx(111195.101, abs=1e-3)
    assert a == pytest.approx(b, rel=1e-12)


def test_missing_point_gives_null_not_half_the_globe(spark):
    out = _distance(spark, [(None, 0.0, 1.0, 0.0), (0.0, 0.0, 1.0, None), (0.0, 0.0, 0.0, 0.0)])
    assert out[0] is None and out[1] is None
    assert out[2] == 0.0


def _centroid(spark, points):
    df = spark.createDataFrame([("g", lon, lat) for lon, lat in points],
                               "g string, lon double, lat double")
    return centroid_spread(df, ["g"], "lon", "lat").first()


def test_spherical_centroid(spark):
    row = _centroid(spark, [(0.0, 60.0), (90.0, 60.0)])
    assert row["lon"] == pytest.approx(45.0, abs=1e-9)
    assert row["lat"] == pytest.approx(67.792346, abs=1e-6)
    assert row["n_pts"] == 2


def test_centroid_across_the_antimeridian(spark):
    row = _centroid(spark, [(179.5, 0.0), (-179.5, 0.0)])
    assert abs(row["lon"]) == pytest.approx(180.0, abs=1e-9)
    assert row["spread_m"] == pytest.approx(111195.101, abs=1e-3)


def test_duplicates_count_twice_in_centroid_once_in_spread(spark):
    row = _centroid(spark, [(0.0, 0.0), (0.0, 0.0), (3.0, 0.0)])
    expected = math.degrees(math.atan2(math.sin(math.radians(3)), 2 + math.cos(math.radians(3))))
    assert row["lon"] == pytest.approx(expected, abs=1e-12)
    assert row["n_pts"] == 3
    assert row["spread_m"] == pytest.approx(3 * 6371010 * math.pi / 180, rel=1e-9)


def test_single_point_spread_is_zero_and_opposite_points_have_no_centroid(spark):
    assert _centroid(spark, [(10.0, 10.0)])["spread_m"] == 0.0
    row = _centroid(spark, [(0.0, 0.0), (180.0, 0.0)])
    assert row["lon"] is None and row["lat"] is None


def test_unit_vector_round_trip(spark):
    df = spark.createDataFrame([(-120.5, 35.25)], "lon double, lat double")
    x, y, z = unit_vector("lon", "lat")
    lon, lat = centroid_from_sums(x, y, z)
    row = df.select(lon.alias("lon"), lat.alias("lat")).first()
    assert row["lon"] == pytest.approx(-120.5) and row["lat"] == pytest.approx(35.25)


def test_quantiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0, 10.0, None)], "v double")
    row = df.agg(*six_numbers("v")).first()
    assert (row["q1"], row["median"], row["q3"]) == (1.75, 2.5, 4.75)
    assert row["min"] == 1.0 and row["max"] == 10.0 and row["mean"] == 4.0


def test_haversine_matches_python(spark):
    pts = [(-73.9, 40.7, -118.2, 34.05), (144.75, 13.45, -170.7, -14.3)]
    got = _distance(spark, pts)
    for (lon1, lat1, lon2, lat2), d in zip(pts, got):
        p1, p2 = math.radians(lat1), math.radians(lat2)
        h = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
        assert d == pytest.approx(2 * 6371010 * math.asin(math.sqrt(h)), rel=1e-12)


def test_unreadable_coordinate_text_is_null(spark):
    from tractlens.functions.geo import parse_coordinate
    df = spark.createDataFrame([(" 12.5 ",), ("",), ("abc",), (None,), ("NaN",)], "t string")
    out = [r[0] for r in df.select(parse_coordinate("t")).collect()]
    assert out == [12.5, None, None, None, None]


def test_strict_aggregate_is_null_when_any_value_missing(spark):
    from tractlens.operators.stats import strict
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 2.0)], "g string, v double")
    out = {r["g"]: r["m"] for r in df.groupBy("g").agg(strict(F.min("v"), "v").alias("m")).collect()}
    assert out == {"a": None, "b": 2.0}
