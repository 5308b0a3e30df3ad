"""Linking, learned tier orders, the retry comparison and the report, against plain loops."""

import os
import shutil
from collections import defaultdict
from statistics import fmean, median

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tractlens.plans import comparison, evaluation, links, reports, strategies, validation
from tractlens.plans.workspace import Workspace
from tractlens.sources.tables import read_table


def test_learned_order_never_sees_its_own_fold(spark, odd):
    rows = Workspace(spark, odd).comparison(screened=True).withColumn(
        "band", comparison.band_expr("geocoder", "degauss_precision", "postgis_rating")).collect()
    usable = [r for r in rows if r.result_count == 1 and r.tract_geoid is not None and r.gc_diff_m is not None]
    found = {r.fold: r for r in validation.cross_validated_tier_order(spark, odd).collect()}
    assert sorted(found) == sorted({int(r.id) % 5 for r in rows})
    for fold, result in found.items():
        errors = defaultdict(list)
        for r in usable:
            if int(r.id) % 5 != fold:
                errors[r.band].append(r.gc_diff_m)
        order = sorted(errors, key=lambda band: (fmean(errors[band]), band))
        assert result.band_order == order
        picks = {}
        for r in usable:
            if int(r.id) % 5 == fold and r.band in order:
                picks[r.id] = min(picks.get(r.id, (99,)), (order.index(r.band), r.tract_geoid, r.tract_geoid_true))
        right = sum(a == b for _, a, b in picks.values())
        unknown = sum(b is None for _, _, b in picks.values())
        n = len({r.id for r in rows if int(r.id) % 5 == fold})
        assert (result.n_locations, result.identified, result.unverifiable) == (n, right, unknown)
        assert (result.misclassified, result.missing) == (len(picks) - right - unknown, n - len(picks))
        assert result.pct_identified == pytest.approx(100 * right / n)


def test_report_holds_the_figures_of_its_sections(spark, odd):
    found = {tuple(r)[:4]: r.value for r in evaluation.evaluation_report(spark, odd).collect()}

    def expect(section, rows, group=None):
        for row in rows:
            row = row.asDict()
            geocoder = row.pop("geocoder", None)
            key = row.pop(group) if group else None
            for name, value in row.items():
                if not isinstance(value, str):
                    assert found.pop((section, geocoder, key and str(key), name)) == pytest.approx(value), (section, name)

    expect("qc_counts", comparison.qc_counts(spark, odd).collect())
    expect("class_counts", comparison.class_counts(spark, odd).collect(), "loc_class")
    expect("state_class_crosstab", reports.state_class_crosstab(spark, odd).collect(), "stusps")
    expect("class_scorecard", reports.class_scorecard(spark, odd).collect(), "loc_class")
    checked = comparison.build_comparison(spark, odd).where("not input_qc_fail").cache()
    summary = comparison.per_location(checked).cache()
    expect("match_rate", reports.match_rates(summary).collect())
    expect("spatial_accuracy", reports.accuracy(summary).collect(), "multiplicity")
    expect("tract_concordance", reports.concordance(summary).collect())
    expect("match_type_summary", reports.match_types(reports.degauss_matches(checked)).collect(), "precision")
    expect("match_score_summary", reports.match_scores(checked.where("geocoder = 'postgis'")).collect())

    tiers = defaultdict(dict)
    for r in strategies.build_best_tier(spark, odd).collect():
        tiers[r.id][r.geocoder] = r
    rows = [by_geocoder[min(by_geocoder)] for by_geocoder in tiers.values()]
    for section, tier, group in [("best_overall", None, rows)] + [
            ("tier_performance", str(t), [r for r in rows if r.tier == t]) for t in {r.tier for r in rows}]:
        errors = [r.gc_diff_m for r in group if r.gc_diff_m is not None]
        assert found.pop((section, None, tier, "n")) == len(group)
        assert found.pop((section, None, tier, "median_error_m")) == pytest.approx(median(errors) if errors else None)
        assert found.pop((section, None, tier, "pct_concordant")) == pytest.approx(
            100 * sum(r.gc_tract_correct is True for r in group) / len(group))
    assert not found
