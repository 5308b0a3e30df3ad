"""Does trusting geocodes in an order learned from data work on unseen locations?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.functions.labels import confidence_band
from tractlens.operators.stats import pct
from tractlens.plans.workspace import Workspace

FOLDS = 5


def band_orders(candidates: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``fold, band_order``: bands by their mean error in the other folds.

    Sums per fold and band are found in one pass; all else works on these few
    rows.  A fold's own errors are never part of its sums.
    """
    sums = (candidates.groupBy("fold", "band").agg(F.sum("gc_diff_m").alias("total"), F.count("*").alias("n"))
            .withColumnRenamed("fold", "seen"))
    left_out = candidates.sparkSession.range(folds).select(F.col("id").cast("int").alias("fold"))
    means = (sums.join(F.broadcast(left_out), F.col("fold") != F.col("seen")).groupBy("fold", "band")
             .agg((F.sum("total") / F.sum("n")).alias("mean")))
    ordered = F.array_sort(F.collect_list(F.struct("mean", "band")))
    return means.groupBy("fold").agg(F.transform(ordered, lambda x: x["band"]).alias("band_order"))


def validate_order(screened: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Outcome on each fold of accepting candidates in the order of the other folds."""
    fold = F.pmod(F.col("id").cast("long"), F.lit(folds)).cast("int").alias("fold")
    rows = screened.select("id", fold, "geocoder", "result_count", "tract_geoid", "tract_geoid_true", "gc_diff_m",
                           confidence_band().alias("band"))
    candidates = rows.where("result_count = 1 and tract_geoid is not null and gc_diff_m is not null")
    orders = F.broadcast(band_orders(candidates, folds))  # one row per fold
    # A band belongs to one geocoder, of which a location has one such candidate.
    place = F.array_position("band_order", F.col("band"))
    truth = F.col("tract_geoid_true")
    outcome = (F.when(truth.isNull(), "unverifiable").when(F.col("tract_geoid") == truth, "identified")
               .otherwise("misclassified"))
    picks = (candidates.join(orders, "fold").where(place > 0).groupBy("fold", "id")
             .agg(F.min_by(outcome, place).alias("outcome")))
    buckets = ["identified", "misclassified", "unverifiable"]
    counts = picks.groupBy("fold").agg(*[F.count_if(F.col("outcome") == b).alias(b) for b in buckets])
    out = (rows.groupBy("fold").agg(F.count_distinct("id").alias("n_locations"))
           .join(counts, "fold", "left").join(orders, "fold", "left").fillna(0, buckets))
    return out.select(
        "fold", F.coalesce("band_order", F.array().cast("array<string>")).alias("band_order"), "n_locations",
        *buckets, F.expr("n_locations - identified - misclassified - unverifiable").alias("missing"),
        *[pct(F.col(b), F.col("n_locations")).alias(f"pct_{b}") for b in buckets[:2]])


def cross_validated_tier_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold test of ordering confidence bands by their mean error."""
    return validate_order(Workspace(spark, data_dir).comparison(screened=True))
