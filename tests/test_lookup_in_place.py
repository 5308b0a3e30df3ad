"""Broadcast polygon leaves are met by every row where it is, without moving the rows.

All rows are made up for the test.
"""

import re

from tractlens.operators.skew import join_spread
from tractlens.operators.spatial import PolygonIndex
from tractlens.plans.workspace import Workspace


def test_rows_keep_their_place_and_find_what_distinct_points_find(spark, sf001):
    ws = Workspace(spark, sf001)
    odd = [(1, 0.0, 0.0), (2, None, 40.0), (3, -80.0, None), (4, float("nan"), 40.0), (5, -999.0, 40.0), (5, -999.0, 40.0)]
    rows = ws.locs.select("location_id", "longitude", "latitude").union(spark.createDataFrame(odd, "a long, b double, c double"))
    index = ws.index("tract2020", "tribal")
    got = index.attach(rows, {"tract2020": "tracts", "tribal": "areas"}, "longitude", "latitude")
    keys = ws.point_keys(rows, "longitude", "latitude", ("tract2020", "tribal"))
    expected = join_spread(rows, keys, {"longitude": "px", "latitude": "py"}).selectExpr(
        "location_id", "longitude", "latitude", "coalesce(tract2020_keys, array())", "coalesce(tribal_keys, array())")
    assert sorted(map(str, got.collect())) == sorted(
        str(row) for row in expected.toDF(*got.columns).collect())
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "Exchange hashpartitioning(longitude" not in plan


def test_layers_too_large_to_broadcast_give_the_same_tracts(spark, sf001):
    ws, other = Workspace(spark, sf001), Workspace(spark, sf001)
    other._indexes[("tract2020",)] = PolygonIndex(ws.layer("tract2020"), broadcast_max_edges=0)
    found, shuffled = (w.with_tract(w.normalized(), "lon", "lat") for w in (ws, other))
    assert found.columns == shuffled.columns
    assert found.exceptAll(shuffled).isEmpty() and shuffled.exceptAll(found).isEmpty()


def test_comparison_deals_locations_by_id_alone(spark, sf001):
    compared = Workspace(spark, sf001).comparison(materialize=False)
    dealt = re.findall(r"hashpartitioning\((.*?), \d+\)", compared._jdf.queryExecution().executedPlan().toString())
    dealt = {re.sub(r"#\d+L?", "", keys) for keys in dealt}
    assert "id" in dealt and "id, geocoder" not in dealt
    assert not any("lon" in keys or "px" in keys for keys in dealt)
