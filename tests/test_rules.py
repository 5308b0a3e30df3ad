"""Hand cases for the labelling rules: tiers, classes, territory, region, bands."""

from tractlens.functions.labels import (
    best_tier_label,
    confidence_band,
    location_class,
    report_region,
    territory_flag,
    tier,
)
from tractlens.operators.reshape import figures


def _tiers(spark, rows, rules):
    df = spark.createDataFrame(
        rows, "geocoder string, postgis_rating double, degauss_precision string, "
              "gc_tract_correct boolean")
    return [r[0] for r in df.select(tier(rules)).collect()]


def test_rating_cut_offs_of_a_and_a2(spark):
    rows = [("postgis", r, None, True) for r in (0.0, 10.0, 11.0, 20.0, 21.0)]
    assert _tiers(spark, rows, "A") == [1, 3, 3, 3, 999]
    assert _tiers(spark, rows, "A2") == [1, 3, 999, 999, 999]


def test_rule_sets_differ_on_nominatim_street_and_tier_six(spark):
    rows = [("nominatim", None, None, True), ("degauss", None, "street", True),
            ("degauss", None, "range", True), ("postgis", 50.0, None, True),
            ("postgis", None, None, True), ("degauss", None, None, True),
            ("degauss", None, "zip", True)]
    assert _tiers(spark, rows, "A") == [4, 5, 2, 999, 999, 999, 999]
    assert _tiers(spark, rows, "A2") == [999, 5, 2, 999, 999, 999, 999]
    assert _tiers(spark, rows, "B") == [4, 5, 2, 6, 999, 999, 999]


def test_best_rules_put_missing_verdict_first(spark):
    rows = [("postgis", 0.0, None, None), ("postgis", 0.0, None, False)]
    assert _tiers(spark, rows, "best") == [999, 1]


def test_best_tier_labels(spark):
    df = spark.createDataFrame([(1,), (2,), (5,), (999,)], "tier int")
    labels = [r[0] for r in df.select(best_tier_label("tier")).collect()]
    assert labels == ['1 - Postgis Rating = 0', '2 - Degauss Precision = "range"',
                      '5 - Degauss Precision = "street"', '999 - None']


def test_class_precedence(spark):
    rows = [("territory", "tribal", "urban"), ("state or DC", "tribal", "urban"),
            ("state or DC", "nontribal", "urban"), ("state or DC", "nontribal", "nonurban"),
            ("state or DC", "nontribal", None)]
    df = spark.createDataFrame(rows, "state_territory string, tribal string, ruca_urban string")
    out = [r[0] for r in df.select(location_class()).collect()]
    assert out == ["territory", "tribal", "urban nontribal", "nonurban nontribal", None]


def test_territory_is_declared_code_only(spark):
    df = spark.createDataFrame([("WA",), (" wa",), ("DC",), ("PR",), (None,), ("GU",)],
                               "state_abbr string")
    out = [r[0] for r in df.select(territory_flag()).collect()]
    assert out == ["state or DC", "territory", "state or DC", "territory", "territory",
                   "territory"]


def test_region_from_tract_prefix(spark):
    ids = ["72001000100", "78001000100", "02001000100", "15001000100", "60001000100",
           "66001000100", "69001000100", "06001000100", None]
    df = spark.createDataFrame([(i,) for i in ids], "tract_geoid string")
    out = [r[0] for r in df.select(report_region()).collect()]
    assert out == ["Puerto Rico & USVI", "Puerto Rico & USVI", "Alaska", "Hawaii",
                   "American Samoa", "Guam & Northern Marianas", "Guam & Northern Marianas",
                   "Continental US", "Continental US"]


def test_confidence_bands_have_no_stray_spaces(spark):
    rows = [("degauss", "range", None), ("degauss", None, None), ("postgis", None, 0.0),
            ("postgis", None, 20.0), ("postgis", None, 20.5), ("postgis", None, None),
            ("nominatim", None, None)]
    df = spark.createDataFrame(rows, "geocoder string, degauss_precision string, "
                                     "postgis_rating double")
    out = [r[0] for r in df.select(confidence_band()).collect()]
    assert out == ["degauss range", "degauss", "postgis - Rating = 0",
                   "postgis - Rating ∈ (0,20]", "postgis - Rating > 20", "postgis", "nominatim"]
    assert all(o == o.strip() and "  " not in o for o in out)


def test_address_key_ignores_case_and_spacing_only(spark):
    from tractlens.functions.labels import address_key
    # Made-up addresses for the test.
    df = spark.createDataFrame([("  12  Calle  Señorial,\tPonce ",), ("12 CALLE SEñORIAL, PONCE",)],
                               "location_source_value string")
    out = [r[0] for r in df.select(address_key()).collect()]
    assert out == ["12 CALLE SEñORIAL, PONCE", "12 CALLE SEñORIAL, PONCE"]


def test_figures_of_a_report(spark):
    report = spark.createDataFrame([("postgis", 1, "label", 2, None), (None, None, "x", 3, 0.5)],
                                   "geocoder string, tier int, rank string, n long, share double")
    found = {tuple(r) for r in figures(report, "s", "tier").collect()}
    assert found == {("s", "postgis", "1", "n", 2.0), ("s", "postgis", "1", "share", None),
                     ("s", None, None, "n", 3.0), ("s", None, None, "share", 0.5)}
