"""End-to-end hand cases on a tiny world written as input tables.

The world (all of it made up for this test): four square "states" on a
plane of lon/lat degrees, tracts with a hole filled by another tract, a
tract of two parts, two overlapping tribal diamonds, and a dozen locations
placed on the cases the rules single out.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tractlens.plans import comparison, locations, reports, strategies
from tractlens.plans.workspace import Workspace
from tractlens.sources.tables import SCHEMAS


def sq(x0, y0, x1, y1):
    return [[float(x0), float(y0)], [float(x1), float(y0)], [float(x1), float(y1)],
            [float(x0), float(y1)], [float(x0), float(y0)]]


def diamond(cx, cy, r):
    return [[cx - r, cy], [cx, cy - r], [cx + r, cy], [cx, cy + r], [cx - r, cy]]


def loc(i, state, lat, lon):
    text = f"{i} Test Way, Sample City, {state} 0000{i}"
    return (i, text, f"{i} Test Way", "Sample City", state, f"0000{i}", state, lat, lon)


LOCATIONS = [
    loc(1, "CO", 5.0, 1.0),      # plain urban location
    loc(2, "CO", 2.0, 2.0),      # inside two overlapping tribal areas
    loc(3, "CO", 6.5, 6.5),      # inside the hole of one tract, filled by another
    loc(4, "WY", 5.0, 10.0),     # on the CO/WY border and on a shared tract edge
    loc(5, "CO", 5.0, 15.0),     # lies in WY: fails the state check
    loc(6, "GU", 1.5, 31.5),     # territory and tribal
    loc(7, None, 5.0, 15.0),     # no declared state, point inside WY
    loc(8, "CO", None, 3.0),     # no latitude: left out of the comparison
    loc(9, "CO", 5.0, 70.0),     # in no state at all
    loc(11, "CO", 5.0, None),    # latitude only
    loc(12, "GU", 5.0, 35.0),    # on the line between two parts of one tract
]

POSTGIS = [
    ("1", 1, 0.0, 5.0001, 1.0001),
    ("1", 1, 0.0, 5.0001, 1.0001),     # exact copy: counts once
    ("2", 1, 3.0, 2.0001, 2.0001),
    ("2", 1, 4.0, 2.0002, 2.0002),     # same key, other content: quarantined
    ("5", 1, 15.0, 5.0, 15.0002),
    ("999", 1, 0.0, 1.0, 1.0),         # names no location
]
DEGAUSS = [
    ("1", 1, 0.5, "zip", 9.0, 9.0),
    ("1", 2, 0.9, "range", 5.0002, 1.0002),
    ("3", 1, 0.7, None, 6.5, 6.5),
    ("4", 1, 0.8, "street", 5.0, 10.5),
]
NOMINATIM = [
    ("1", 1, 11, "5.0003", "1.0003"),
    ("1", 2, 12, "5.5", " 1.5 "),
    ("3", 1, 31, "", ""),
    ("3", 2, 32, None, "abc"),
    ("4", 1, 41, "", "10.5"),
    ("6", 1, 61, "1.5", "31.5"),
]


@pytest.fixture(scope="module")
def world(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def write(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(root, f"{name}.parquet"))

    write("reference_locs", LOCATIONS)
    write("postgis_gc", POSTGIS)
    write("degauss_gc", DEGAUSS)
    nom = [(k, r, p, la, lo, None, None, None, None, None) for k, r, p, la, lo in NOMINATIM]
    write("nominatim_gc", nom)
    write("state_bounds", [("CO", "Colorado", "08", 0, [sq(0, 0, 10, 10)]),
                           ("WY", "Wyoming", "56", 0, [sq(10, 0, 20, 10)]),
                           ("GU", "Guam", "66", 0, [sq(30, 0, 40, 10)]),
                           ("UM", "Minor Outlying Islands", "74", 0, [sq(50, 0, 60, 10)])])
    write("tracts_2020", [("08001000100", 0, [sq(0, 0, 5, 10)]),
                          ("08001000200", 0, [sq(5, 0, 10, 10), sq(6, 6, 7, 7)]),
                          ("08001000300", 0, [sq(6, 6, 7, 7)]),
                          ("56001000100", 0, [sq(10, 0, 20, 10)]),
                          ("66001000100", 0, [sq(30, 0, 35, 10)]),
                          ("66001000100", 1, [sq(35, 0, 40, 10)])])
    write("tracts_2010", [("08001000100", 0, [sq(0, 0, 10, 10)]),
                          ("56001000100", 0, [sq(10, 0, 20, 10)]),
                          ("66001000100", 0, [sq(30, 0, 40, 10)])])
    write("ruca_codes", [("Tract FIPS code", "Primary code"), ("08001000100", "2"),
                         ("56001000100", "99"), ("56001000100", "99")])
    write("tribal_areas", [(1, "One", 0, [diamond(2.0, 2.0, 1.0)]),
                           (2, "Two", 0, [diamond(2.5, 2.0, 1.0)]),
                           (3, "Three", 0, [sq(31, 1, 32, 2)])])
    write("geocode_responses", [])
    return root


def by(rows, *keys):
    if len(keys) == 1:
        return {r[keys[0]]: r for r in rows}
    return {tuple(r[k] for k in keys): r for r in rows}


def test_point_in_tract_fans_out_on_shared_edges_only(spark, world):
    rows = locations.point_in_tract(spark, world).collect()
    got = sorted((r["location_id"], r["tract_geoid"]) for r in rows)
    assert (3, "08001000300") in got and (3, "08001000200") not in got
    assert [t for i, t in got if i == 4] == ["08001000200", "56001000100"]
    assert [t for i, t in got if i == 12] == ["66001000100"]
    assert [t for i, t in got if i in (8, 9, 11)] == [None, None, None]
    assert len(got) == len(LOCATIONS) + 1


def test_state_check(spark, world):
    out = by(locations.state_qc(spark, world).collect(), "location_id")
    assert 8 not in out
    assert (out[1]["qc_fail"], out[4]["qc_fail"], out[4]["state_spatial"]) == (False, False, "CO")
    assert out[5]["qc_fail"] is True and out[9]["qc_fail"] is True and out[11]["qc_fail"] is True
    assert out[7]["qc_fail"] is None and out[7]["state_spatial"] == "WY"


def test_classes(spark, world):
    cls = by(locations.classify_locations(spark, world, write=False).collect(), "location_id")
    assert cls[1]["ruca"] == "2" and cls[1]["ruca_urban"] == "urban"
    assert cls[5]["ruca"] == "99" and cls[5]["ruca_urban"] == "nonurban"
    assert cls[6]["state_territory"] == "territory" and cls[6]["tribal"] == "tribal"
    assert cls[7]["state_territory"] == "territory"
    assert cls[9]["ruca"] is None
    tribal = by(locations.tribal_flag(spark, world).collect(), "location_id")
    assert (tribal[2]["tribal"], tribal[2]["n_areas"]) == ("tribal", 2)
    assert (tribal[8]["tribal"], tribal[8]["n_areas"]) == ("nontribal", 0)
    lc = by(locations.location_class(spark, world).collect(), "location_id")
    assert lc[1]["loc_class"] == "urban nontribal"
    assert lc[2]["loc_class"] == "tribal"
    assert lc[5]["loc_class"] == "nonurban nontribal"
    assert lc[6]["loc_class"] == "territory"
    assert lc[12]["loc_class"] == "territory"


def test_comparison_rows_placeholders_and_quarantine(spark, world):
    rows = comparison.build_comparison(spark, world, write=False).collect()
    assert len(rows) == 33
    keyed = {}
    for r in rows:
        keyed.setdefault((r["id"], r["geocoder"]), []).append(r)
    assert {r["result_count"] for r in keyed[("1", "degauss")]} == {2}
    (ph,) = keyed[("2", "postgis")]
    assert ph["result_id"] is None and ph["failure"] is True and ph["result_count"] == 1
    (p1,) = keyed[("1", "postgis")]
    assert p1["gc_tract_correct"] is True and p1["postgis_rating"] == 0.0
    assert p1["location_source_value"] == p1["location_source_value"].upper()
    assert p1["gc_diff_m"] == pytest.approx(15.72, abs=0.05)
    assert {r["id"] for r in rows} == {"1", "2", "3", "4", "5", "6", "7", "9", "11"}.union({"12"})
    bad = keyed[("3", "nominatim")]
    assert len(bad) == 2 and all(r["failure"] and r["gc_diff_m"] is None for r in bad)
    (d4,) = keyed[("4", "degauss")]
    assert d4["tract_geoid_true"] == "08001000200" and d4["tract_geoid"] == "56001000100"
    assert d4["gc_tract_correct"] is False


def test_screened_comparison_censors_after_numbering(spark, world):
    rows = comparison.build_screened_comparison(spark, world, write=False).collect()
    ids = {r["id"] for r in rows}
    assert ids == {"1", "2", "3", "4", "6", "12"}
    (d1,) = [r for r in rows if (r["id"], r["geocoder"]) == ("1", "degauss")]
    assert (d1["result_id"], d1["result_count"], d1["degauss_precision"]) == (2, 1, "range")
    (d3,) = [r for r in rows if (r["id"], r["geocoder"]) == ("3", "degauss")]
    assert d3["result_id"] is None and d3["failure"] is True


def test_match_rate_counts_all_failed_groups_as_none(spark, world):
    out = by(reports.match_rate(spark, world).collect(), "geocoder")
    nom = out["nominatim"]
    # ids 1 (two points), 6 (one) have coordinates; 3 and 4 returned rows without any
    assert (nom["single"], nom["multiple"]) == (1, 1)
    assert nom["none"] == nom["n_locations"] - 2


def test_locations_per_state_keeps_empty_states(spark, world):
    out = by(locations.locations_per_state(spark, world).collect(), "stusps")
    assert out["UM"]["n_locations"] == 0
    assert out["CO"]["n_locations"] == 4   # 1, 2, 3 and 4 (on the border)
    assert out["WY"]["n_locations"] == 1   # 4 declared WY
    cross = by(reports.state_class_crosstab(spark, world).collect(), "stusps")
    assert cross["UM"]["total"] == 0
    assert cross["GU"]["territory"] == 2


def test_best_tier_and_strategies(spark, world):
    best = strategies.build_best_tier(spark, world, write=False).collect()
    one = [r for r in best if r["id"] == "1"]
    assert [(r["geocoder"], r["tier"]) for r in one] == [("postgis", 1)]
    unresolved = [r for r in best if r["id"] == "2"]
    assert len(unresolved) == 3 and all(r["tier"] == 999 for r in unresolved)
    assert all(r["gc_tract_correct"] is None for r in unresolved)
    outcome = by(strategies.strategy_outcome(spark, world).collect(), "strategy")
    for r in outcome.values():
        assert r["identified"] + r["misclassified"] + r["unverifiable"] + r["missing"] \
            == r["n_locations"] == 6
        assert r["pct_identified"] + r["pct_misclassified"] + r["pct_unverifiable"] \
            + r["pct_missing"] == pytest.approx(100.0)


def test_spread_gate_rejects_exactly_the_limit(spark, world):
    ws = Workspace(spark, world)
    screened = ws.comparison(screened=True)
    from tractlens.plans.strategies import spread_gated
    kept = spread_gated(ws, screened, "nominatim", max_m=1e9).collect()
    spreads = {r["id"]: r["spread_m"] for r in kept}
    limit = spreads["1"]
    assert limit > 0
    again = {r["id"] for r in spread_gated(ws, screened, "nominatim", max_m=limit).collect()}
    assert "1" not in again and "6" in again


def test_locations_per_tract_zero_filled(spark, world):
    out = {r["tract_geoid"]: (r["n_locations"], r["n_checked"])
           for r in locations.locations_per_tract(spark, world).collect()}
    assert out == {"08001000100": (2, 2), "08001000200": (1, 1), "08001000300": (1, 1),
                   "56001000100": (3, 1), "66001000100": (2, 2)}


def test_geocoder_disagreement_matches_brute_force(spark, sf001):
    import math
    got = {r["id"]: r for r in reports.geocoder_disagreement(spark, sf001).collect()}
    rows = (Workspace(spark, sf001).comparison()
            .where((F.col("input_qc_fail") == F.lit(False)) & (F.col("result_count") == 1)
                   & F.col("lat_gc").isNotNull() & F.col("long_gc").isNotNull())
            .select("id", "geocoder", "lat_gc", "long_gc", "tract_geoid").collect())
    groups = {}
    for r in rows:
        groups.setdefault(r["id"], []).append(r)

    def dist(a, b):
        p1, p2 = math.radians(a["lat_gc"]), math.radians(b["lat_gc"])
        h = (math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2)
             * math.sin(math.radians(b["long_gc"] - a["long_gc"]) / 2) ** 2)
        return 2 * 6371010 * math.asin(math.sqrt(min(1.0, h)))

    expected = {i: g for i, g in groups.items() if len({r["geocoder"] for r in g}) >= 2}
    assert set(got) == set(expected)
    for i, g in expected.items():
        spread = max(dist(a, b) for a in g for b in g)
        tracts = {r["tract_geoid"] for r in g if r["tract_geoid"] is not None}
        assert got[i]["spread_m"] == pytest.approx(spread, rel=1e-9, abs=1e-6)
        assert got[i]["n_tracts"] == len(tracts)
        assert got[i]["tracts_agree"] == (len(tracts) == 1)


def test_consensus_clusters_match_union_find(spark, sf001):
    import math
    got = strategies.candidate_consensus_clusters(spark, sf001, d_m=100.0).collect()
    rows = (Workspace(spark, sf001).comparison(screened=True)
            .where(F.col("lat_gc").isNotNull() & F.col("long_gc").isNotNull())
            .select("id", "geocoder", "result_id", "lat_gc", "long_gc").collect())
    groups = {}
    for r in rows:
        groups.setdefault(r["id"], []).append(r)

    def dist(a, b):
        p1, p2 = math.radians(a["lat_gc"]), math.radians(b["lat_gc"])
        h = (math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2)
             * math.sin(math.radians(b["long_gc"] - a["long_gc"]) / 2) ** 2)
        return 2 * 6371010 * math.asin(math.sqrt(min(1.0, h)))

    expected = {}
    for i, pts in groups.items():
        parent = list(range(len(pts)))

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x
        for a in range(len(pts)):
            for b in range(a + 1, len(pts)):
                if dist(pts[a], pts[b]) <= 100.0:
                    parent[find(a)] = find(b)
        comps = {}
        for a in range(len(pts)):
            comps.setdefault(find(a), []).append(pts[a])
        ordered = sorted(comps.values(), key=lambda c: (-len(c), min((p["geocoder"], p["result_id"])
                                                                    for p in c)))
        for no, comp in enumerate(ordered, start=1):
            expected[(i, no)] = (len(comp), len({p["geocoder"] for p in comp}))
    assert {(r["id"], r["cluster_no"]): (r["n_pts"], r["n_geocoders"]) for r in got} == expected


def test_rebuild_resumes_after_a_stop(spark, world):
    from tractlens.plans import rebuild
    from tractlens.sources.stages import run_for, stage_done, write_stage
    from tractlens.plans.workspace import Workspace as W
    import uuid
    run_id = f"resume-check-{uuid.uuid4().hex[:8]}"
    stored = run_for(world, run_id)
    # A stop after the first stage: only the class table was committed.
    write_stage(W(spark, world).classes, "loc_class", stored)
    assert stage_done(spark, "loc_class", stored)
    assert not stage_done(spark, "comparison", stored)
    counts = {r["table_name"]: r["row_count"]
              for r in rebuild.rebuild_analytic_datasets(spark, world, run_id=run_id).collect()}
    assert counts["loc_class"] == len(LOCATIONS)
    assert counts["comparison"] == 33
    assert all(stage_done(spark, t, stored) for t in rebuild.STAGE_TABLES)
    again = {r["table_name"]: r["row_count"]
             for r in rebuild.rebuild_analytic_datasets(spark, world, run_id=run_id).collect()}
    assert again == counts


def test_results_ignore_partitioning(spark, world):
    from tractlens.plans.workspace import Workspace as W
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("2", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            cmp = W(spark, world).comparison(materialize=False)
            results.append(sorted(map(tuple, cmp.collect()), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
