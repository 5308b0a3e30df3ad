"""Jobs that follow an evaluation: what to send, whom to trust, which links to doubt; against plain loops."""

import json
import math
from collections import Counter, defaultdict

import pytest

from tractlens.plans import displaced, edge_risk, links, next_run, significance, strategies
from tractlens.plans.workspace import Workspace
from tractlens.sources.tables import CANDIDATE_TABLES, read_table


def clean(text):
    """The text in ASCII capitals with single spaces; none if blank."""
    words = " ".join((text or "").split())
    return "".join(c.upper() if c.isascii() else c for c in words) or None


def is_array(body):
    try:
        return isinstance(json.loads(body), list)
    except (TypeError, ValueError):
        return False


def test_next_run_sends_each_open_query_once(spark, odd):
    locs = read_table(spark, odd, "reference_locs").collect()
    replies = read_table(spark, odd, "geocode_responses").distinct().collect()
    sent = Counter((r.geocoder, r.request_key) for r in replies)
    settled = {(r.geocoder, r.request_key) for r in replies if r.status == 200 and is_array(r.body)}
    for geocoder, table in CANDIDATE_TABLES.items():
        settled |= {(geocoder, r.location_id) for r in read_table(spark, odd, table).collect()}
    asked = defaultdict(list)
    for r in locs:
        for geocoder in CANDIDATE_TABLES:
            fields = [r.address_1, r.city, r.state, r.zip] if geocoder == "nominatim" else [r.location_source_value]
            query = tuple(map(clean, fields))
            if any(query):
                asked[geocoder, query].append(r.location_id)
    expected = {
        (geocoder, min(ids), len(ids), sum(sent[geocoder, str(i)] for i in ids))
        for (geocoder, _), ids in asked.items() if not any((geocoder, str(i)) in settled for i in ids)}
    found = next_run.next_geocoding_run(spark, odd).collect()
    assert {tuple(r) for r in found} == expected
    assert len(found) == len(expected) > 0


def test_causes_add_up_to_the_failed_checks(spark, odd):
    ws = Workspace(spark, odd)
    cities = {r.location_id: r.city for r in ws.locs.collect()}
    points = {(r.px, r.py): r.state_keys for r in ws.point_keys(ws.normalized(), "lon", "lat", ("state",)).collect()}
    states = defaultdict(set)
    for r in ws.normalized().collect():
        states[r.location_id] |= set(points.get((r.lon, r.lat), ()))
    failed, town, declared, spatial = Counter(), Counter(), Counter(), Counter()
    for r in ws.state_check.collect():
        city = cities[r.location_id]
        city = city if city is None else clean(city) or ""
        town[r.state_abbr, city] += 1
        if r.qc_fail:
            key = r.state_abbr, city, r.state_spatial
            failed[key] += 1
            declared[key] += r.state_abbr in states[str(r.location_id)]
            spatial[key] += r.state_spatial in states[str(r.location_id)]
    rows = displaced.quality_check_causes(spark, odd).collect()
    assert len(rows) == len(failed) > 0
    for r in rows:
        key = r.state_abbr, r.city, r.state_spatial
        assert (r.n_failed, r.n_locations) == (failed[key], town[key[:2]])
        assert (r.n_in_declared, r.n_in_spatial) == (declared[key], spatial[key])
        assert r.pct_failed == pytest.approx(100 * failed[key] / town[key[:2]])


def test_differences_are_judged_by_address(spark, odd):
    ws = Workspace(spark, odd)
    screened = ws.comparison(screened=True)
    address = {r.id: clean(r.location_source_value) or ("alone", r.id) for r in screened.collect()}
    right = defaultdict(set)
    for r in strategies.all_picks(ws, screened).collect():
        if r.tract_geoid is not None and r.tract_geoid == r.tract_geoid_true:
            right[r.strategy].add(r.id)
    rows = significance.strategy_difference_test(spark, odd).collect()
    assert len(rows) == 15
    for r in rows:
        a, b = right[r.strategy_a], right[r.strategy_b]
        mean, n = (len(a - b) - len(b - a)) / len(address), len(address)
        totals = defaultdict(float)
        for i, group in address.items():
            totals[group] += (i in a) - (i in b) - mean
        g = len(totals)
        error = 100 / n * math.sqrt(sum(t * t for t in totals.values()) * g / (g - 1))
        assert r.strategy_a < r.strategy_b
        assert (r.n_locations, r.n_groups, r.only_a, r.only_b) == (n, g, len(a - b), len(b - a))
        assert (r.diff_pct, r.se_pct) == (pytest.approx(100 * mean), pytest.approx(error))
        assert (r.low_pct, r.high_pct) == pytest.approx((100 * mean - 1.96 * error, 100 * mean + 1.96 * error))


def test_no_interval_without_two_addresses(spark):
    flags = ", ".join(f"{s} boolean" for s in strategies.STRATEGIES)
    rows = [("x", "1", *[True] * 6), ("x", "2", *[False] * 6)]
    for n in (0, 2):
        found = significance.compare_pairs(spark.createDataFrame(rows[:n], f"address string, id string, {flags}")).collect()
        assert len(found) == 15 and all(r.n_locations == n and r.se_pct is None for r in found)


def test_risk_counts_larger_errors_of_the_tier(spark, odd):
    linked = links.link_addresses_to_tracts(spark, odd, write=False).where("tract_geoid is not null").collect()
    ws = Workspace(spark, odd)
    passed = {r.location_id for r in ws.state_check.where("qc_fail = false").collect()}
    truth = {r.location_id: (r.longitude, r.latitude) for r in ws.locs.collect() if r.location_id in passed}
    errors = defaultdict(list)
    for r in linked:
        if r.location_id in truth:
            (x0, y0), (x1, y1) = (map(math.radians, p) for p in (truth[r.location_id], (r.lon, r.lat)))
            h = math.sin((y1 - y0) / 2) ** 2 + math.cos(y0) * math.cos(y1) * math.sin((x1 - x0) / 2) ** 2
            errors[r.tier].append(2 * 6_371_010 * math.asin(math.sqrt(h)))
    found = edge_risk.tract_edge_risk(spark, odd).collect()
    assert sorted((r.location_id, r.tier, r.tract_geoid) for r in found) == sorted(
        (r.location_id, r.tier, r.tract_geoid) for r in linked)
    for r in found:
        known = errors[r.tier]
        assert r.n_errors == len(known)
        share = 100 * sum(e > r.edge_m for e in known) / len(known) if known else None
        assert r.pct_beyond_edge == pytest.approx(share)
