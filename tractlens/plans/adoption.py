"""Should the retried results be adopted?  Each geocoder before and after the retry run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.operators.quantiles import aggregate_with_quantiles
from tractlens.operators.stats import pct
from tractlens.plans.comparison import per_location
from tractlens.plans.retry import ingest_replies, reply_log
from tractlens.plans.workspace import CANDIDATE_COLUMNS, Workspace
from tractlens.sources.stages import reuse

LOCATION_COLUMNS = ["id", "lat_input", "long_input", "input_qc_fail", "loc_class", "tract_geoid_true"]
SUMMARY_COLUMNS = ["geocoder", "id", "n_points", "all_failed", "mean_error_m", "share_correct"]


def unique_keys(candidates: DataFrame) -> DataFrame:
    """Distinct candidates without those whose key has several."""
    return (candidates.groupBy("geocoder", "location_id", "result_id")
            .agg(F.min(F.struct(*CANDIDATE_COLUMNS)).alias("low"), F.max(F.struct(*CANDIDATE_COLUMNS)).alias("high"))
            .where(F.col("low").eqNullSafe(F.col("high"))).select("low.*"))


def summarise(ws: Workspace, locs: DataFrame, candidates: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """What each geocoder achieves per location with the given candidates."""
    return per_location(ws.compare(locs, unique_keys(candidates), candidates, only)).select(SUMMARY_COLUMNS)


def update_summary(ws: Workspace, locs: DataFrame, before: DataFrame, retried: DataFrame) -> DataFrame:
    """``before`` with the locations and geocoders that have retried candidates computed anew."""
    changed = retried.select("geocoder", F.col("location_id").alias("id")).distinct()
    return (before.join(changed, ["geocoder", "id"], "left_anti")
            .unionByName(summarise(ws, locs, retried, only=changed)))


def retry_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rate and accuracy per geocoder for the original and the merged candidates.

    Only what the retry run changed is compared again.
    """
    ws = Workspace(spark, data_dir)
    locs = reuse(ws.location_profile.where(F.col("input_qc_fail") == F.lit(False)).select(LOCATION_COLUMNS))
    retried = reuse(ingest_replies(reply_log(spark, data_dir)).select(CANDIDATE_COLUMNS).distinct())
    before = reuse(summarise(ws, locs, ws.normalized().select(CANDIDATE_COLUMNS)))
    return adoption_figures(before, reuse(update_summary(ws, locs, before, retried)))


def adoption_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    rows = before.withColumn("candidate_set", F.lit("original")).unionByName(
        after.withColumn("candidate_set", F.lit("merged")))
    n = F.count("*")
    correct = F.count_if(F.col("share_correct") == 1)
    return aggregate_with_quantiles(
        rows, ["geocoder", "candidate_set"],
        [n.alias("n_locations"), F.count_if(F.col("n_points") == 1).alias("single"),
         F.count_if(F.col("n_points") > 1).alias("multiple"), F.count_if(F.col("all_failed")).alias("none"),
         correct.alias("n_correct"), pct(correct, n).alias("pct_correct")],
        {"median_error_m": ("mean_error_m", 0.5)},
        ["geocoder", "candidate_set", "n_locations", "single", "multiple", "none", "median_error_m", "n_correct",
         "pct_correct"])
