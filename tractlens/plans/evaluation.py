"""The main evaluation report: every table of it in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.operators.reshape import figures
from tractlens.plans import reports
from tractlens.plans.comparison import count_checks, count_classes, per_location
from tractlens.plans.strategies import best_tier_from, tier_measures
from tractlens.plans.workspace import Workspace
from tractlens.sources.stages import read_stage, reuse, run_for, stored, write_stage
from tractlens.sources.tables import GEOCODERS

SINGLETON_COLUMNS = ["id", "geocoder", "loc_class", "input_qc_fail", "result_count", "lat_gc", "postgis_rating",
                     "degauss_precision", "gc_diff_m", "gc_tract_correct"]


def report_figures(ws: Workspace) -> DataFrame:
    """All sections as one long table.

    The comparison is read four times, whatever the number of sections: for a
    summary per location, for locations with a single result, and for the
    scores of two geocoders.  Each section groups one of these smaller tables.
    """
    cmp = ws.comparison()
    summary = stored(per_location(cmp).select(
        "geocoder", "id", "n_points", "all_failed", "mean_error_m", "share_correct", "multiplicity", "input_qc_fail",
        "loc_class"), "report_locations")
    # Every location has a row for each geocoder; those of one are enough to count locations.
    places = summary.where(F.col("geocoder") == GEOCODERS[0])
    checked_rows = cmp.where(F.col("input_qc_fail") == F.lit(False))
    singles = stored(checked_rows.where("result_count = 1").select(SINGLETON_COLUMNS), "report_singles")
    matches = stored(reports.degauss_matches(checked_rows), "report_matches")
    ratings = stored(checked_rows.where("geocoder = 'postgis'").select("postgis_rating"), "report_ratings")

    checked = summary.where(F.col("input_qc_fail") == F.lit(False))
    best = best_tier_from(singles, SINGLETON_COLUMNS)
    # Only unresolved rows tie; the first geocoder's stands for the location.
    one_each = best.groupBy("id").agg(F.min_by(F.struct("tier", "rank", "gc_diff_m", "gc_tract_correct"), "geocoder")
                                      .alias("best")).select("id", "best.*")
    sections = [
        figures(count_checks(places), "qc_counts"),
        figures(count_classes(places), "class_counts", "loc_class"),
        figures(reports.state_classes(ws, places), "state_class_crosstab", "stusps"),
        figures(reports.scorecard(singles, "loc_class"), "class_scorecard", "loc_class"),
        figures(reports.match_rates(checked), "match_rate"),
        figures(reports.match_types(matches), "match_type_summary", "precision"),
        figures(reports.match_scores(ratings), "match_score_summary"),
        figures(reports.accuracy(checked), "spatial_accuracy", "multiplicity"),
        figures(reports.concordance(checked), "tract_concordance"),
        figures(tier_measures(one_each, ["tier", "rank"]), "tier_performance", "tier"),
        figures(tier_measures(one_each, []), "best_overall"),
    ]
    # Sections are small; finding each by itself keeps plans small too.
    return reduce(DataFrame.unionByName, [reuse(section) for section in sections])


def evaluation_report(spark: SparkSession, data_dir: str, write: bool = True, run_id: str | None = None) -> DataFrame:
    """Every figure of the report, without locations that fail the state check."""
    out = report_figures(Workspace(spark, data_dir))
    if write:
        run_id = run_for(data_dir, run_id)
        write_stage(out, "evaluation_report", run_id)
        return read_stage(spark, "evaluation_report", run_id)
    return out
