"""Combination strategies: tiers, best geocode, centroids and the backtest.

The backtest compares six ways of turning several geocoders' answers into
one tract per location:

* A  -- the singleton candidate of the best tier among those in a tract;
* A2 -- as A with PostGIS and DeGAUSS only and a rating cut-off of 10;
* B  -- the spherical centroid of every tier 1-4 candidate, multiples included;
* B2 -- as B on singletons, with A's tiers;
* C1 -- one geocoder alone (PostGIS by default);
* C2 -- the centroid of one geocoder's candidates when they lie close together.

Every strategy reads the same screened comparison, which the workspace
checkpoints once; ``compare_strategies`` derives all six pick tables from
that copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractlens.functions.labels import UNRESOLVED_TIER, best_tier_label, tier as tier_expr
from tractlens.operators.groups import centroid_spread, consensus_clusters
from tractlens.operators.quantiles import aggregate_with_quantiles
from tractlens.operators.stats import pct
from tractlens.plans.workspace import COMPARISON_COLUMNS, Workspace
from tractlens.sources.stages import read_stage, run_for, write_stage

RULE_SETS = ("best", "A", "A2", "B")
STRATEGIES = ("A", "A2", "B", "B2", "C1", "C2")
PICK_COLUMNS = ["id", "geocoder", "tier", "lat_gc", "long_gc", "tract_geoid",
                "tract_geoid_true", "gc_tract_correct"]
CENTROID_COLUMNS = ["id", "n_pts", "spread_m", "lat_gc", "long_gc", "tract_geoid",
                    "tract_geoid_true", "gc_tract_correct"]


# ---- tiers ----------------------------------------------------------------
def tiers(cmp: DataFrame, rules=RULE_SETS) -> DataFrame:
    frames = [cmp.select("id", "geocoder", "result_id", F.lit(r).alias("rules"),
                         tier_expr(r).alias("tier")) for r in rules]
    return reduce(DataFrame.unionByName, frames)


def assign_tiers(spark: SparkSession, data_dir: str, rules: str = "best") -> DataFrame:
    """Tier of each comparison row under one rule set ('best', 'A', 'A2', 'B').

    One row per comparison row, labelled with the rule set; ``tiers`` stacks
    several rule sets when a report needs them side by side.
    """
    cmp = Workspace(spark, data_dir).comparison()
    return tiers(cmp, (rules,))


# ---- best geocode -------------------------------------------------------------
def best_tier_from(cmp: DataFrame, columns: list[str] = COMPARISON_COLUMNS) -> DataFrame:
    rows = cmp.where((F.col("input_qc_fail") == F.lit(False)) & (F.col("result_count") == 1))
    rows = rows.withColumn("tier", tier_expr("best"))
    # A location has at most one singleton row per geocoder, so the window
    # over ``id`` holds at most three rows.
    rows = rows.withColumn("__best", F.min("tier").over(Window.partitionBy("id")))
    kept = rows.where(F.col("tier") == F.col("__best")).drop("__best")
    kept = kept.withColumn("gc_tract_correct",
                           F.when(F.col("tier") != UNRESOLVED_TIER, F.col("gc_tract_correct")))
    return kept.withColumn("rank", best_tier_label("tier")).select(*columns, "rank", "tier")


def build_best_tier(spark: SparkSession, data_dir: str, write: bool = True,
                    run_id: str | None = None) -> DataFrame:
    """Per location, the singleton candidates of its best tier (ties kept)."""
    out = best_tier_from(Workspace(spark, data_dir).comparison())
    if write:
        run_id = run_for(data_dir, run_id)
        write_stage(out, "best_tier", run_id)
        return read_stage(spark, "best_tier", run_id)
    return out


def best_centroid_from(ws: Workspace, best: DataFrame) -> DataFrame:
    rows = best.where(F.col("tier").between(1, 4)
                      & F.col("lat_gc").isNotNull() & F.col("long_gc").isNotNull())
    groups = centroid_spread(rows, ["id", "tract_geoid_true"], "long_gc", "lat_gc",
                             [F.array_sort(F.collect_list("rank")).alias("ranks")])
    groups = groups.withColumnsRenamed({"lon": "long_gc", "lat": "lat_gc", "spread_m": "spread"})
    located = ws.with_tract(groups, "long_gc", "lat_gc")
    return located.select(
        "id", "tract_geoid_true", "spread", "n_pts", "ranks", "lat_gc", "long_gc",
        "tract_geoid",
        (F.col("tract_geoid_true") == F.col("tract_geoid")).alias("gc_tract_correct"))


def build_best_centroid(spark: SparkSession, data_dir: str, write: bool = True,
                        run_id: str | None = None) -> DataFrame:
    """Centroid, spread and new tract of each location's tier 1-4 best candidates."""
    ws = Workspace(spark, data_dir)
    out = best_centroid_from(ws, best_tier_from(ws.comparison()))
    if write:
        run_id = run_for(data_dir, run_id)
        write_stage(out, "best_centroid", run_id)
        return read_stage(spark, "best_centroid", run_id)
    return out


def tier_measures(rows: DataFrame, keys: list[str]) -> DataFrame:
    n = F.count(F.lit(1))
    return aggregate_with_quantiles(
        rows, keys,
        [n.alias("n"), pct(F.count_if(F.col("gc_tract_correct")), n).alias("pct_concordant")],
        {"median_error_m": ("gc_diff_m", 0.5)},
        [*keys, "n", "median_error_m", "pct_concordant"])


def tier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per best tier: rows, median error, share in the true tract (NULL counts)."""
    best = best_tier_from(Workspace(spark, data_dir).comparison())
    return tier_measures(best, ["tier", "rank"])


def best_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tier measures over the whole best-tier table, tied rows included."""
    best = best_tier_from(Workspace(spark, data_dir).comparison())
    return tier_measures(best, [])


def candidate_centroid_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and geocoder: centroid and spread of its candidate points."""
    cmp = Workspace(spark, data_dir).comparison()
    rows = cmp.where(F.col("lat_gc").isNotNull() & F.col("long_gc").isNotNull())
    return centroid_spread(rows, ["id", "geocoder"], "long_gc", "lat_gc").select(
        "id", "geocoder", "n_pts", "spread_m", "lat", "lon")


# ---- strategies ---------------------------------------------------------------
def best_available(screened: DataFrame, rules: str = "A") -> DataFrame:
    """Strategies A and A2: lowest-tier singleton that lies in a tract.

    Singleton status is decided before the tract filter.  Tiers belong to one
    geocoder each and a singleton is one row, so one row per id remains.
    """
    rows = screened.where((F.col("result_count") == 1) & F.col("tract_geoid").isNotNull())
    rows = rows.withColumn("tier", tier_expr(rules)).where(F.col("tier") != UNRESOLVED_TIER)
    pick = F.row_number().over(Window.partitionBy("id").orderBy("tier", "geocoder"))
    return rows.withColumn("__pick", pick).where(F.col("__pick") == 1).select(*PICK_COLUMNS)


def centroid_pick(ws: Workspace, rows: DataFrame) -> DataFrame:
    """Centroid of each id's rows, its tract, and the verdict."""
    groups = centroid_spread(rows, ["id"], "long_gc", "lat_gc",
                             [F.first("tract_geoid_true").alias("tract_geoid_true")])
    groups = groups.withColumnsRenamed({"lon": "long_gc", "lat": "lat_gc"})
    located = ws.with_tract(groups, "long_gc", "lat_gc")
    return located.withColumn(
        "gc_tract_correct", F.col("tract_geoid_true") == F.col("tract_geoid")
    ).select(*CENTROID_COLUMNS)


def _with_point(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("lat_gc").isNotNull() & F.col("long_gc").isNotNull())


def centroid_of_tiers(ws: Workspace, screened: DataFrame, rules: str,
                      singletons_only: bool) -> DataFrame:
    """Strategies B and B2: centroid of all tier 1-4 candidates of an id."""
    rows = _with_point(screened)
    if singletons_only:
        rows = rows.where(F.col("result_count") == 1)
    rows = rows.withColumn("tier", tier_expr(rules)).where(F.col("tier").between(1, 4))
    return centroid_pick(ws, rows)


def single_provider(screened: DataFrame, provider: str = "postgis") -> DataFrame:
    """Strategy C1: one geocoder's candidates that lie in a tract, at any rating."""
    rows = screened.where((F.col("geocoder") == provider) & F.col("tract_geoid").isNotNull())
    return rows.select("id", "result_id", "lat_gc", "long_gc", "tract_geoid",
                       "tract_geoid_true", "gc_tract_correct")


def spread_gated(ws: Workspace, screened: DataFrame, provider: str = "degauss",
                 max_m: float = 100.0) -> DataFrame:
    """Strategy C2: one geocoder's centroid when its spread is below ``max_m``."""
    rows = _with_point(screened.where(F.col("geocoder") == provider))
    groups = centroid_spread(rows, ["id"], "long_gc", "lat_gc",
                             [F.first("tract_geoid_true").alias("tract_geoid_true")])
    groups = groups.where(F.col("spread_m") < F.lit(max_m))
    groups = groups.withColumnsRenamed({"lon": "long_gc", "lat": "lat_gc"})
    located = ws.with_tract(groups, "long_gc", "lat_gc")
    return located.withColumn(
        "gc_tract_correct", F.col("tract_geoid_true") == F.col("tract_geoid")
    ).select(*CENTROID_COLUMNS)


def strategy_best_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strategy A."""
    return best_available(Workspace(spark, data_dir).comparison(screened=True), "A")


def strategy_best_of_two(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strategy A2: no Nominatim, PostGIS rating cut-off 10; unresolved ids absent."""
    return best_available(Workspace(spark, data_dir).comparison(screened=True), "A2")


def strategy_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strategy B."""
    ws = Workspace(spark, data_dir)
    return centroid_of_tiers(ws, ws.comparison(screened=True), "B", singletons_only=False)


def strategy_centroid_singletons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strategy B2."""
    ws = Workspace(spark, data_dir)
    return centroid_of_tiers(ws, ws.comparison(screened=True), "A", singletons_only=True)


def strategy_single_provider(spark: SparkSession, data_dir: str,
                             provider: str = "postgis") -> DataFrame:
    """Strategy C1."""
    return single_provider(Workspace(spark, data_dir).comparison(screened=True), provider)


def strategy_spread_gated(spark: SparkSession, data_dir: str, provider: str = "degauss",
                          max_m: float = 100.0) -> DataFrame:
    """Strategy C2."""
    ws = Workspace(spark, data_dir)
    return spread_gated(ws, ws.comparison(screened=True), provider, max_m)


def _tiered_picks(screened: DataFrame) -> DataFrame:
    return (best_available(screened, "A").withColumn("strategy", F.lit("A"))
            .unionByName(best_available(screened, "A2").withColumn("strategy", F.lit("A2"))))


def strategy_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tiered strategy and tier: picks and the share right or wrong."""
    picks = _tiered_picks(Workspace(spark, data_dir).comparison(screened=True))
    n = F.count(F.lit(1))
    verdict = F.col("gc_tract_correct")
    return picks.groupBy("strategy", "tier").agg(
        n.alias("n"),
        pct(F.count_if(verdict), n).alias("pct_identified"),
        pct(F.count_if(~verdict), n).alias("pct_misclassified"))


def all_picks(ws: Workspace, screened: DataFrame) -> DataFrame:
    """(strategy, id, tract_geoid, tract_geoid_true, tier) of every strategy."""
    cols = ["id", "tract_geoid", "tract_geoid_true"]
    null_tier = F.lit(None).cast("int").alias("tier")
    frames = [
        best_available(screened, "A").select(*cols, "tier").withColumn("strategy", F.lit("A")),
        best_available(screened, "A2").select(*cols, "tier").withColumn("strategy", F.lit("A2")),
        centroid_of_tiers(ws, screened, "B", False).select(*cols, null_tier)
        .withColumn("strategy", F.lit("B")),
        centroid_of_tiers(ws, screened, "A", True).select(*cols, null_tier)
        .withColumn("strategy", F.lit("B2")),
        single_provider(screened).select(*cols, null_tier).withColumn("strategy", F.lit("C1")),
        spread_gated(ws, screened).select(*cols, null_tier).withColumn("strategy", F.lit("C2")),
    ]
    return reduce(DataFrame.unionByName, frames)


def outcomes(ws: Workspace, screened: DataFrame, n_ids: int | None = None) -> DataFrame:
    """Identified / misclassified / unverifiable / missing counts per strategy.

    Picks are reduced per (strategy, id) to three flags; ids without a pick
    are the missing ones, so no join against the id list is needed.  The
    result also carries ``tier1`` (picks at tier 1) for the cost model.
    """
    if n_ids is None:
        n_ids = screened.select("id").distinct().count()
    picks = all_picks(ws, screened)
    has_tract = F.col("tract_geoid").isNotNull()
    truth = F.col("tract_geoid_true")
    per_id = picks.groupBy("strategy", "id").agg(
        F.bool_or(F.coalesce(F.col("tract_geoid") == truth, F.lit(False))).alias("hit"),
        F.bool_or(has_tract & truth.isNotNull() & (F.col("tract_geoid") != truth)).alias("miss"),
        F.bool_or(has_tract & truth.isNull()).alias("unver"),
        F.bool_or(F.coalesce(F.col("tier") == 1, F.lit(False))).alias("tier1"))
    counts = per_id.groupBy("strategy").agg(
        F.count_if(F.col("hit")).alias("identified"),
        F.count_if(~F.col("hit") & F.col("miss")).alias("misclassified"),
        F.count_if(~F.col("hit") & ~F.col("miss") & F.col("unver")).alias("unverifiable"),
        F.count_if(F.col("tier1")).alias("tier1"))
    names = ws.spark.createDataFrame([(s,) for s in STRATEGIES], "strategy string")
    out = names.join(counts, "strategy", "left").withColumns({
        c: F.coalesce(F.col(c), F.lit(0)).cast("long")
        for c in ("identified", "misclassified", "unverifiable", "tier1")})
    out = out.withColumn("n_locations", F.lit(n_ids).cast("long")).withColumn(
        "missing", F.col("n_locations") - F.col("identified") - F.col("misclassified")
        - F.col("unverifiable"))
    return out.select(
        "strategy", "n_locations", "identified", "misclassified", "unverifiable", "missing",
        *[pct(F.col(c), F.col("n_locations")).alias(f"pct_{c}")
          for c in ("identified", "misclassified", "unverifiable", "missing")], "tier1")


def calls_per_100(strategy=None, tier1=None, n_locations=None) -> F.Column:
    """Geocoder calls per 100 locations.

    A2 charges one call when the pick is tier 1 and two otherwise, an id
    without a pick two; B and B2 always call three geocoders, C1 and C2 one;
    A has no cost model (NULL).  Defaults are the columns of ``outcomes``.
    """
    strategy = F.col("strategy") if strategy is None else strategy
    tier1 = F.col("tier1") if tier1 is None else tier1
    n_locations = F.col("n_locations") if n_locations is None else n_locations
    a2 = F.try_divide(F.lit(100.0) * (F.lit(2.0) * n_locations - tier1), n_locations.cast("double"))
    return (F.when(strategy == "A2", a2)
            .when(strategy.isin("B", "B2"), F.lit(300.0))
            .when(strategy.isin("C1", "C2"), F.lit(100.0))
            .otherwise(F.lit(None).cast("double")))


def strategy_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each strategy, the share of locations in each outcome bucket."""
    ws = Workspace(spark, data_dir)
    return outcomes(ws, ws.comparison(screened=True)).drop("tier1")


def rating_cutoff_sweep(spark: SparkSession, data_dir: str, highest: int = 100) -> DataFrame:
    """Outcome of the two-geocoder strategy at every PostGIS rating cut-off.

    Raising the cut-off changes a location's pick at most once: when its one
    PostGIS result is accepted.  Both picks and that cut-off are found in one
    pass, and the counts of all cut-offs are running sums of the changes.
    """
    screened = Workspace(spark, data_dir).comparison(screened=True)
    truth = F.col("tract_geoid_true")
    bucket = (F.when(truth.isNull(), "unverifiable").when(F.col("tract_geoid") == truth, "identified")
              .otherwise("misclassified"))
    rows = screened.where((F.col("result_count") == 1) & F.col("tract_geoid").isNotNull())

    def pick(cutoff: int) -> Column:
        tier = tier_expr("A2", cutoff=float(cutoff))
        return F.min(F.when(tier != UNRESOLVED_TIER, F.struct(
            tier.alias("tier"), "geocoder", bucket.alias("bucket"), "postgis_rating")))

    picks = rows.groupBy("id").agg(pick(-1).alias("before"), pick(highest).alias("after"))
    accepted = F.when(F.col("after.tier") == 3, F.ceil(F.greatest("after.postgis_rating", F.lit(0.0))))
    accepted = F.coalesce(accepted, F.lit(0)).cast("int")

    def change(cutoff: Column, state: str, n: int) -> Column:
        return F.struct(cutoff.alias("cutoff"), F.col(f"{state}.bucket").alias("bucket"), F.lit(n).alias("n"))

    changes = picks.select(F.inline(F.array(
        change(F.lit(0), "before", 1), change(accepted, "before", -1), change(accepted, "after", 1))))
    buckets = ["identified", "misclassified", "unverifiable"]
    steps = changes.groupBy("cutoff").agg(*[
        F.sum(F.when(F.col("bucket") == b, F.col("n")).otherwise(0)).alias(b) for b in buckets])
    # One row per cut-off.
    so_far = Window.orderBy("cutoff")
    total = F.lit(screened.select("id").distinct().count()).cast("long")
    out = (spark.range(highest + 1).select(F.col("id").cast("int").alias("cutoff"))
           .join(steps, "cutoff", "left")
           .select("cutoff", total.alias("n_locations"),
                   *[F.coalesce(F.sum(b).over(so_far), F.lit(0)).alias(b) for b in buckets])
           .withColumn("missing", F.expr("n_locations - identified - misclassified - unverifiable")))
    return out.withColumns({f"pct_{b}": pct(F.col(b), F.col("n_locations"))
                            for b in ("identified", "misclassified", "missing")})


def strategy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoder calls each strategy spends per 100 locations."""
    ws = Workspace(spark, data_dir)
    screened = ws.comparison(screened=True)
    n_ids = screened.select("id").distinct().count()
    tier1 = best_available(screened, "A2").where(F.col("tier") == 1).count()
    names = spark.createDataFrame([(s,) for s in STRATEGIES], "strategy string")
    return names.select("strategy", calls_per_100(
        F.col("strategy"), F.lit(tier1), F.lit(n_ids)).alias("calls_per_100"))


def compare_strategies(spark: SparkSession, data_dir: str, write: bool = True,
                       run_id: str | None = None) -> DataFrame:
    """Cost and outcome of all six strategies from one materialized comparison."""
    ws = Workspace(spark, data_dir)
    screened = ws.comparison(screened=True)
    out = outcomes(ws, screened).select(
        "strategy", calls_per_100().alias("calls_per_100"), "n_locations", "pct_identified",
        "pct_misclassified", "pct_unverifiable", "pct_missing")
    if write:
        run_id = run_for(data_dir, run_id)
        write_stage(out, "strategy_comparison", run_id)
        return read_stage(spark, "strategy_comparison", run_id)
    return out


# ---- consensus clusters ---------------------------------------------------------
def candidate_consensus_clusters(spark: SparkSession, data_dir: str,
                                 d_m: float = 100.0) -> DataFrame:
    """Chains of each location's candidates within ``d_m`` metres, all geocoders.

    Clusters are numbered by size (largest first), ties broken by their least
    (geocoder, result_id) member; each gets its centroid and that point's tract.
    """
    ws = Workspace(spark, data_dir)
    rows = _with_point(ws.comparison(screened=True))
    members = consensus_clusters(rows.select("id", "geocoder", "result_id", "long_gc", "lat_gc"),
                                 "id", "long_gc", "lat_gc", d_m, ["geocoder", "result_id"])
    groups = centroid_spread(members, ["id", "cluster"], "long_gc", "lat_gc", [
        F.count_distinct("geocoder").cast("int").alias("n_geocoders"),
        F.min(F.struct("geocoder", "result_id")).alias("__least")])
    order = Window.partitionBy("id").orderBy(F.col("n_pts").desc(), F.col("__least"))
    numbered = groups.withColumn("cluster_no", F.row_number().over(order).cast("int"))
    located = ws.with_tract(numbered, "lon", "lat")
    truth = rows.select("id", "tract_geoid_true").distinct()
    return located.join(truth, "id", "left").select(
        "id", "cluster_no", "n_pts", "n_geocoders", "lat", "lon", "tract_geoid",
        "tract_geoid_true")


# Reference SQL (DuckDB) stated over the comparison table (view
# ``comparison``): the best-tier table's per-tier measures.
TIER_PERFORMANCE_FROM_COMPARISON_SQL = """
WITH s AS (
  SELECT *, CASE
      WHEN gc_tract_correct IS NULL THEN 999
      WHEN geocoder = 'postgis' AND postgis_rating = 0 THEN 1
      WHEN geocoder = 'degauss' AND degauss_precision = 'range' THEN 2
      WHEN geocoder = 'postgis' AND postgis_rating <= 20 THEN 3
      WHEN geocoder = 'nominatim' THEN 4
      WHEN geocoder = 'degauss' AND degauss_precision = 'street' THEN 5
      ELSE 999 END AS tier
  FROM comparison WHERE input_qc_fail = false AND result_count = 1
), b AS (SELECT *, min(tier) OVER (PARTITION BY id) AS best FROM s)
SELECT tier, count(*) AS n, quantile_cont(gc_diff_m, 0.5) AS median_error_m,
       100.0 * count(*) FILTER (WHERE gc_tract_correct AND tier <> 999) / count(*)
         AS pct_concordant
FROM b WHERE tier = best GROUP BY tier
"""
