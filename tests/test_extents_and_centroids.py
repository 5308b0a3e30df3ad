"""Region extents, best centroids, tract tables and approximate reports against plain loops."""

import math
from collections import defaultdict

import pytest

from tractlens.plans import locations, reports, strategies


def test_region_extent(spark, odd):
    boxes = defaultdict(set)
    regions = {str(r.location_id): r.region for r in locations.region_of_location(spark, odd).collect()}
    for r in spark.read.parquet(f"{odd}/reference_locs.parquet").distinct().collect():
        if r.latitude is not None and r.longitude is not None:
            boxes[regions[str(r.location_id)]].add((r.longitude, r.latitude))
    got = {r.region: (r.min_lon, r.min_lat, r.max_lon, r.max_lat)
           for r in locations.region_extent(spark, odd).collect()}
    assert got == {region: (*map(min, zip(*points)), *map(max, zip(*points))) for region, points in boxes.items()}


def test_best_centroid_is_the_mean_direction_of_the_best_candidates(spark, odd):
    points = defaultdict(list)
    for r in strategies.build_best_tier(spark, odd, write=False).collect():
        if 1 <= r.tier <= 4 and r.lat_gc is not None and r.long_gc is not None:
            points[r.id].append((math.radians(r.long_gc), math.radians(r.lat_gc)))
    got = {r.id: r for r in strategies.build_best_centroid(spark, odd, write=False).collect()}
    assert got.keys() == points.keys() and got
    for key, place in points.items():
        x = sum(math.cos(b) * math.cos(a) for a, b in set(place))
        y = sum(math.cos(b) * math.sin(a) for a, b in set(place))
        z = sum(math.sin(b) for _, b in set(place))
        if len(set(place)) == len(place):
            assert got[key].long_gc == pytest.approx(math.degrees(math.atan2(y, x)), abs=1e-7)
            assert got[key].lat_gc == pytest.approx(math.degrees(math.atan2(z, math.hypot(x, y))), abs=1e-7)


def test_approximate_counts_are_close(spark, odd):
    keys, rows = defaultdict(set), reports.approx_distinct_addresses(spark, odd).collect()
    for r in spark.read.parquet(f"{odd}/reference_locs.parquet").collect():
        if r.location_source_value is not None:
            keys[r.state_abbr].add(" ".join(r.location_source_value.upper().split()))
    assert rows and all(abs(r.approx_distinct - len(keys[r.state_abbr])) <= 1 + 0.05 * len(keys[r.state_abbr])
                        for r in rows)
