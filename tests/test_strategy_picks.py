"""Strategy picks and comparison counts against plain loops over the comparison rows."""

import math
from collections import Counter, defaultdict

import pytest

from tractlens.plans import comparison, strategies
from tractlens.plans.workspace import Workspace


@pytest.fixture(scope="module")
def screened(spark, odd):
    return Workspace(spark, odd).comparison(screened=True).collect()


@pytest.fixture(scope="module")
def compared(spark, odd):
    return Workspace(spark, odd).comparison().collect()


def expected_tier(row, cutoff, nominatim=True):
    """Lower is trusted more; None where no rule fits."""
    if row.geocoder == "postgis" and row.postgis_rating is not None:
        return 1 if row.postgis_rating == 0 else 3 if row.postgis_rating <= cutoff else None
    if row.geocoder == "degauss":
        return {"range": 2, "street": 5}.get(row.degauss_precision)
    return 4 if row.geocoder == "nominatim" and nominatim else None


def expected_picks(rows, cutoff, nominatim):
    picks = {}
    for row in rows:
        tier = expected_tier(row, cutoff, nominatim)
        if row.result_count == 1 and row.tract_geoid is not None and tier is not None:
            picks[row.id] = min(picks.get(row.id, (99,)), (tier, row.geocoder, row.tract_geoid))
    return picks


def expected_centroids(rows):
    points = defaultdict(list)
    for row in rows:
        if row.lat_gc is not None and row.long_gc is not None:
            lat, lon = math.radians(row.lat_gc), math.radians(row.long_gc)
            points[row.id].append((math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)))
    centres = {}
    for key, found in points.items():
        x, y, z = (math.fsum(p[i] for p in found) for i in range(3))
        centres[key] = (len(found), math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x)))
    return centres


@pytest.mark.parametrize("query, cutoff, nominatim", [
    (strategies.strategy_best_available, 20, True), (strategies.strategy_best_of_two, 10, False)])
def test_best_tier_in_a_tract_is_picked(spark, odd, screened, query, cutoff, nominatim):
    found = query(spark, odd).collect()
    assert len(found) == len({r.id for r in found}) > 0
    assert {r.id: (r.tier, r.geocoder, r.tract_geoid) for r in found} == expected_picks(screened, cutoff, nominatim)


@pytest.mark.parametrize("query, cutoff, single", [
    (strategies.strategy_centroid, 10, False), (strategies.strategy_centroid_singletons, 20, True)])
def test_centroids_of_trusted_candidates(spark, odd, screened, query, cutoff, single):
    rows = [r for r in screened if (expected_tier(r, cutoff) or 99) <= 4 and (r.result_count == 1 or not single)]
    expected = expected_centroids(rows)
    found = {r.id: (r.n_pts, r.lat_gc, r.long_gc) for r in query(spark, odd).collect()}
    assert found.keys() == expected.keys() and found
    for key, values in found.items():
        assert values == pytest.approx(expected[key], abs=1e-7)


def test_single_provider_keeps_all_its_candidates_in_tracts(spark, odd, screened):
    found = strategies.strategy_single_provider(spark, odd).collect()
    assert Counter((r.id, r.result_id, r.tract_geoid) for r in found) == Counter(
        (r.id, r.result_id, r.tract_geoid) for r in screened if r.geocoder == "postgis" and r.tract_geoid is not None)


def test_shares_per_tier_and_calls(spark, odd, screened):
    truth = {r.id: r.tract_geoid_true for r in screened}
    for name, cutoff, nominatim in (("A", 20, True), ("A2", 10, False)):
        picks = expected_picks(screened, cutoff, nominatim)
        right = Counter(tier for key, (tier, _, tract) in picks.items() if truth[key] == tract)
        total = Counter(tier for tier, *_ in picks.values())
        found = [r for r in strategies.strategy_by_tier(spark, odd).collect() if r.strategy == name]
        assert {r.tier: r.n for r in found} == total
        assert {r.tier: r.pct_identified for r in found} == pytest.approx(
            {tier: 100 * right[tier] / n for tier, n in total.items()})
    calls = {r.strategy: r.calls_per_100 for r in strategies.strategy_cost(spark, odd).collect()}
    assert calls == {"A": None, "A2": pytest.approx(200 - 100 * total[1] / len(truth)),
                     "B": 300, "B2": 300, "C1": 100, "C2": 100}


def test_counts_of_the_comparison(spark, odd, compared):
    flags = Counter(dict((r.id, r.input_qc_fail) for r in compared).values())
    assert tuple(comparison.qc_counts(spark, odd).first()) == (flags[True], flags[False], flags[None])
    assert tuple(comparison.distinct_location_count(spark, odd).first()) == (
        len({r.id for r in compared}), len(compared),
        sum(r.lat_gc is not None and r.long_gc is not None for r in compared),
        sum(r.result_id is None for r in compared))
    classes = Counter(dict((r.id, r.loc_class) for r in compared if r.input_qc_fail is False).values())
    assert {r.loc_class: r.n_locations for r in comparison.class_counts(spark, odd).collect()} == classes


def test_outcomes_at_every_rating_cutoff(spark, odd, screened):
    truth = {r.id: r.tract_geoid_true for r in screened}
    found = {r.cutoff: r for r in strategies.rating_cutoff_sweep(spark, odd).collect()}
    assert sorted(found) == list(range(101))
    for cutoff, row in found.items():
        picks = expected_picks(screened, cutoff, False)
        outcomes = Counter(None if truth[key] is None else truth[key] == tract for key, (*_, tract) in picks.items())
        assert (row.identified, row.misclassified, row.unverifiable) == (outcomes[True], outcomes[False], outcomes[None])
        assert row.missing == row.n_locations - len(picks) == len(truth) - len(picks)
