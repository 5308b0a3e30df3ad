"""Reports against DuckDB SQL stated over the comparison table Spark built."""

import math
import os
import tempfile

import duckdb
import pytest

from tractlens.plans import distributions, reports, strategies
from tractlens.plans.workspace import Workspace

CASES = {
    "match_rate": (reports.match_rate, reports.MATCH_RATE_FROM_COMPARISON_SQL),
    "match_type_summary": (reports.match_type_summary, reports.MATCH_TYPE_FROM_COMPARISON_SQL),
    "match_score_summary": (reports.match_score_summary,
                            reports.MATCH_SCORE_FROM_COMPARISON_SQL),
    "spatial_accuracy": (reports.spatial_accuracy, reports.SPATIAL_ACCURACY_FROM_COMPARISON_SQL),
    "class_scorecard": (reports.class_scorecard, reports.CLASS_SCORECARD_FROM_COMPARISON_SQL),
    "error_summary": (reports.error_summary, reports.ERROR_SUMMARY_FROM_SCREENED_SQL),
    "multiplicity_error": (reports.multiplicity_error,
                           reports.MULTIPLICITY_ERROR_FROM_SCREENED_SQL),
    "tract_error_hotspots": (reports.tract_error_hotspots,
                             reports.TRACT_HOTSPOTS_FROM_COMPARISON_SQL),
    "tier_performance": (lambda s, d: strategies.tier_performance(s, d).drop("rank"),
                         strategies.TIER_PERFORMANCE_FROM_COMPARISON_SQL),
    "tract_concordance": (reports.tract_concordance, reports.TRACT_CONCORDANCE_FROM_COMPARISON_SQL),
    "region_scorecard": (reports.region_scorecard, reports.REGION_SCORECARD_FROM_COMPARISON_SQL),
    "confidence_ranking": (reports.confidence_ranking, reports.CONFIDENCE_RANKING_FROM_SCREENED_SQL),
    "largest_errors_top_k": (reports.largest_errors_top_k, reports.LARGEST_ERRORS_FROM_COMPARISON_SQL),
    "misses_by_class": (reports.misses_by_class, reports.MISSES_BY_CLASS_FROM_COMPARISON_SQL),
    "state_geocoder_scorecard": (reports.state_geocoder_scorecard,
                                 reports.STATE_SCORECARD_FROM_COMPARISON_SQL),
    "provider_tract_agreement": (reports.provider_tract_agreement,
                                 reports.TRACT_AGREEMENT_FROM_COMPARISON_SQL),
    "error_trend": (distributions.error_trend, distributions.ERROR_TREND_FROM_SCREENED_SQL),
    "error_regression": (distributions.error_regression,
                         distributions.ERROR_REGRESSION_FROM_SCREENED_SQL),
    "score_error_r2": (distributions.score_error_r2, distributions.SCORE_ERROR_R2_FROM_SCREENED_SQL),
}


@pytest.fixture(scope="module")
def duck(spark, odd):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ws = Workspace(spark, odd)
    ws.comparison().write.parquet(os.path.join(root, "comparison"))
    ws.comparison(screened=True).write.parquet(os.path.join(root, "screened"))
    con = duckdb.connect()
    for name in ("comparison", "screened"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}/*.parquet')")
    con.execute(f"CREATE VIEW reference_locs AS SELECT * FROM read_parquet('{odd}/reference_locs.parquet')")
    return con


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, odd, duck, name):
    fn, sql = CASES[name]
    got = fn(spark, odd).toPandas()
    expected = duck.execute(sql).fetchdf()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns)
    key = [c for c in cols if got[c].dtype == object]

    def rows(df):
        recs = [tuple(norm(x) for x in r) for r in df[cols].itertuples(index=False)]
        return sorted(recs, key=lambda r: tuple(str(r[cols.index(k)]) for k in key)
                      + tuple(str(x) for x in r))
    left, right = rows(got), rows(expected)
    assert len(left) == len(right)
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(
                    x, y, rel_tol=1e-9, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
