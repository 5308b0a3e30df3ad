"""Error views, class changes and retry attempts against plain loops over the rows."""

import json
import os
from collections import Counter, defaultdict
from statistics import fmean, median

import pytest

from tractlens.functions.labels import location_class
from tractlens.plans import comparison, distributions, reports
from tractlens.plans.workspace import Workspace


def location_means(rows):
    """Per geocoder and location: the rows' count, their points and the mean error."""
    groups = defaultdict(list)
    for row in rows:
        groups[row.geocoder, row.id].append(row)
    for (geocoder, _), found in groups.items():
        errors = [r.gc_diff_m for r in found if r.gc_diff_m is not None]
        points = sum(r.lat_gc is not None for r in found)
        yield geocoder, len(found), points, fmean(errors) if errors else None


def test_error_profile_covers_all_views(spark, odd):
    screened = Workspace(spark, odd).comparison(screened=True).collect()
    values, counts = defaultdict(list), Counter()
    for geocoder, _, points, error in location_means(screened):
        values["overall", geocoder, None].append(error)
        counts[geocoder, min(points, 2)] += 1
    for geocoder, n, _, error in location_means(Workspace(spark, odd).comparison().collect()):
        values["location", geocoder, "Single" if n == 1 else "Multiple"].append(error)
    for row in screened:
        values["class", row.geocoder, row.loc_class].append(row.gc_diff_m)
    bands = comparison.confidence_band(spark, odd).collect()
    held = Counter((r.band, r.id) for r in bands)
    for row in bands:
        if held[row.band, row.id] == 1:
            values["band", row.geocoder, row.band].append(row.gc_diff_m)
    values = {key: [v for v in found if v is not None] for key, found in values.items()}
    found = {(r.view, r.geocoder, r.grp): r for r in distributions.error_profile(spark, odd).collect()}
    assert found.keys() == {key for key, errors in values.items() if errors or key[0] == "overall"}
    for key, row in found.items():
        errors = values[key]
        assert row.n == len(errors)
        assert (row.min_m, row.median, row.mean_m, row.max_m) == pytest.approx(
            (min(errors), median(errors), fmean(errors), max(errors)))
        spread = 1.5 * (row.q3 - row.q1)
        assert row.n_outliers == sum(not row.q1 - spread <= e <= row.q3 + spread for e in errors)
        expected = tuple(counts[row.geocoder, n] for n in (1, 2, 0)) if row.view == "overall" else (None,) * 3
        assert (row.single, row.multiple, row.none) == expected


def test_class_changes_equal_classes_of_moved_locations(spark, odd, tmp_path):
    """Locations moved to their geocoded points have the geocoded classes."""
    rows = [r for r in Workspace(spark, odd).comparison().collect()
            if r.input_qc_fail is False and r.result_count == 1 and not r.failure]
    for name in ("tracts_2010", "tribal_areas", "ruca_codes"):
        os.symlink(f"{odd}/{name}.parquet", tmp_path / f"{name}.parquet")
    template = spark.read.parquet(f"{odd}/reference_locs.parquet")
    moved = spark.createDataFrame(
        [(i, "PR" if r.loc_class == "territory" else "OH", r.lat_gc, r.long_gc) for i, r in enumerate(rows)],
        "location_id long, state_abbr string, latitude double, longitude double")
    (template.limit(0).unionByName(moved, allowMissingColumns=True)
     .write.parquet(str(tmp_path / "reference_locs.parquet")))
    classes = dict(Workspace(spark, str(tmp_path)).classes.select(
        "location_id", location_class("state_territory", "tribal", "ruca_urban")).collect())
    expected = Counter((r.geocoder, r.loc_class, classes[i]) for i, r in enumerate(rows))
    totals = Counter((r.geocoder, r.loc_class) for r in rows)
    found = reports.location_class_confusion(spark, odd).collect()
    assert {(r.geocoder, r.true_class, r.geocoded_class): r.n for r in found} == expected
    assert any(r.true_class != r.geocoded_class for r in found)
    assert all(r.pct == pytest.approx(100 * r.n / totals[r.geocoder, r.true_class]) for r in found)


def is_array(body):
    try:
        return isinstance(json.loads(body), list)
    except (TypeError, ValueError):
        return False
