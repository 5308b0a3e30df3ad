"""The comparison table and its first-level summaries.

``build_comparison`` crosses every location with a known latitude with each
geocoder's candidates, or a placeholder row for a miss, and adds the error in
metres, the tract verdict and the result count.  Quality-check failures are
kept and flagged.  ``build_screened_comparison`` drops QC failures and treats
ZIP-level or unrated DeGAUSS matches as misses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.functions.labels import confidence_band as band_expr
from tractlens.functions.labels import multiplicity
from tractlens.plans.workspace import Workspace
from tractlens.sources.stages import read_stage, run_for, write_stage


def build_comparison(spark: SparkSession, data_dir: str, write: bool = True,
                     run_id: str | None = None) -> DataFrame:
    """The central comparison table (location x geocoder x result).

    Candidate keys repeated with different content are quarantined before
    the tract join (see ``duplicate_candidate_keys``).  With ``write`` the
    quarantined keys and the table are written as stage tables, and the
    table is read back.
    """
    ws = Workspace(spark, data_dir)
    out = ws.comparison()
    if write:
        run_id = run_for(data_dir, run_id)
        write_stage(ws.quarantined_candidates(), "candidate_key_quarantine", run_id)
        write_stage(out, "comparison", run_id)
        return read_stage(spark, "comparison", run_id)
    return out


def build_screened_comparison(spark: SparkSession, data_dir: str, write: bool = True,
                              run_id: str | None = None) -> DataFrame:
    """Comparison without QC failures, with zip/unrated DeGAUSS matches as misses.

    Censored DeGAUSS rows are removed after result ids were given, so ids keep
    their gaps; a location left with no DeGAUSS row gets a placeholder and
    result counts count what remains.
    """
    out = Workspace(spark, data_dir).comparison(screened=True)
    if write:
        run_id = run_for(data_dir, run_id)
        write_stage(out, "screened_comparison", run_id)
        return read_stage(spark, "screened_comparison", run_id)
    return out


def per_location(cmp: DataFrame) -> DataFrame:
    """Per geocoder and location: counts, mean error, share of right tracts.

    The comparison is already partitioned by ``(id, geocoder)`` for its
    result-count window, so this grouping adds no exchange.
    """
    return (cmp.groupBy("geocoder", "id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("lat_gc").alias("n_points"),
        F.bool_and("failure").alias("all_failed"),
        F.avg("gc_diff_m").alias("mean_error_m"),
        F.avg(F.col("gc_tract_correct").cast("double")).alias("share_correct"),
        F.first("input_qc_fail").alias("input_qc_fail"),
        F.first("loc_class").alias("loc_class"),
        F.first("tract_geoid_true").alias("tract_geoid_true"))
        .withColumn("multiplicity", multiplicity("n_rows")))


PER_LOCATION_COLUMNS = ["geocoder", "id", "n_rows", "n_points", "multiplicity", "all_failed",
                        "mean_error_m", "share_correct", "input_qc_fail", "loc_class"]


def per_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per (geocoder, location) summary most reports start from."""
    return per_location(Workspace(spark, data_dir).comparison()).select(*PER_LOCATION_COLUMNS)


def distinct_location_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations, rows, rows with a point and placeholders of the comparison."""
    cmp = Workspace(spark, data_dir).comparison()
    return cmp.agg(F.count_distinct("id").alias("n_locations"),
                   F.count(F.lit(1)).alias("n_rows"),
                   F.count_if(~F.col("failure")).alias("n_with_point"),
                   F.count_if(F.col("result_id").isNull()).alias("n_placeholders"))


def qc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations excluded, included and unknown under the state check."""
    return count_checks(Workspace(spark, data_dir).comparison())


def count_checks(rows: DataFrame) -> DataFrame:
    per_id = rows.select("id", "input_qc_fail").distinct()
    flag = F.col("input_qc_fail")
    return per_id.agg(F.count_if(flag).alias("excluded"),
                      F.count_if(~flag).alias("included"),
                      F.count_if(flag.isNull()).alias("unknown"))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """QC-passing locations per class, the NULL class included."""
    return count_classes(Workspace(spark, data_dir).comparison())


def count_classes(rows: DataFrame) -> DataFrame:
    per_id = (rows.where(F.col("input_qc_fail") == F.lit(False))
              .select("id", "loc_class").distinct())
    return per_id.groupBy("loc_class").agg(F.count(F.lit(1)).alias("n_locations"))


def confidence_bands(cmp: DataFrame) -> DataFrame:
    return (cmp.where(F.col("gc_diff_m").isNotNull())
            .select("id", "geocoder", "result_id", "gc_diff_m",
                    band_expr("geocoder", "degauss_precision", "postgis_rating").alias("band")))


def confidence_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """One confidence label across providers for each screened candidate."""
    return confidence_bands(Workspace(spark, data_dir).comparison(screened=True))
