"""Evaluation reports: match rates, match types, errors and tract agreement.

Most reports start from the per-location summary of the comparison.  Results
stay numeric; counts and percentages are separate columns.  Three different
concordance denominators are used on purpose:

* ``tract_concordance`` -- locations with at least one verdict;
* ``class_scorecard``   -- singleton rows with a verdict;
* ``tier_performance``  -- all rows (a missing verdict stays in).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractlens.functions.labels import address_key, location_class, report_region
from tractlens.operators.quantiles import aggregate_with_quantiles
from tractlens.operators.stats import approx_quantiles, pct, strict
from tractlens.plans.comparison import confidence_bands, per_location
from tractlens.plans.workspace import Workspace
from tractlens.sources.crosswalk import ruca_definitions
from tractlens.sources.tables import GEOCODERS


def quartiles(value: str) -> dict[str, tuple[str, float]]:
    """Exact q1, median and q3 of one column, for ``aggregate_with_quantiles``."""
    return {"q1": (value, 0.25), "median": (value, 0.5), "q3": (value, 0.75)}


CLASS_COLUMNS = {"territory": "territory", "tribal": "tribal",
                 "urban nontribal": "urban_nontribal",
                 "nonurban nontribal": "nonurban_nontribal"}


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per geocoder: locations with one, several or no returned coordinates."""
    return match_rates(per_location(Workspace(spark, data_dir).comparison()))


def match_rates(summary: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    out = summary.groupBy("geocoder").agg(
        n.alias("n_locations"),
        F.count_if(F.col("n_points") == 1).alias("single"),
        F.count_if(F.col("n_points") > 1).alias("multiple"),
        F.count_if(F.col("all_failed")).alias("none"))
    return out.withColumns({f"pct_{k}": pct(F.col(k), F.col("n_locations"))
                            for k in ("single", "multiple", "none")})


def match_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """DeGAUSS precisions over distinct (id, precision, score) triples."""
    return match_types(degauss_matches(Workspace(spark, data_dir).comparison()))


def degauss_matches(cmp: DataFrame) -> DataFrame:
    return (cmp.where(F.col("geocoder") == "degauss")
            .select("id", "degauss_precision", "degauss_score").distinct())


def match_types(triples: DataFrame) -> DataFrame:
    score = F.col("degauss_score")
    labelled = triples.withColumn("precision", F.coalesce("degauss_precision", F.lit("Missing")))
    out = aggregate_with_quantiles(
        labelled, ["precision"],
        [F.count(F.lit(1)).alias("n"),
         F.count(score).alias("__scored"),
         strict(F.min(score), score).alias("min_score"),
         strict(F.avg(score), score).alias("mean_score"),
         strict(F.max(score), score).alias("max_score")],
        {"__median": ("degauss_score", 0.5)})
    out = out.withColumn("median_score",
                         F.when(F.col("__scored") == F.col("n"), F.col("__median")))
    # The grouped result has one row per precision value: a handful of rows.
    total = F.sum("n").over(Window.partitionBy())
    return out.withColumn("pct", pct(F.col("n"), total)).select(
        "precision", "n", "pct", "min_score", "mean_score", "median_score", "max_score")


def match_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """PostGIS rating distribution with missing and above-100 counts."""
    cmp = Workspace(spark, data_dir).comparison()
    return match_scores(cmp.where(F.col("geocoder") == "postgis"))


def match_scores(rows: DataFrame) -> DataFrame:
    rating = F.col("postgis_rating")
    return aggregate_with_quantiles(
        rows, [],
        [F.min(rating).alias("min"), F.avg(rating).alias("mean"), F.max(rating).alias("max"),
         F.count(F.lit(1)).alias("n_rows"),
         F.count_if(rating.isNull()).alias("n_missing"),
         pct(F.count_if(rating.isNull()), F.count(F.lit(1))).alias("pct_missing"),
         F.count_if(rating > 100).alias("n_over_100")],
        quartiles("postgis_rating"),
        ["min", "q1", "mean", "median", "q3", "max", "n_rows", "n_missing", "pct_missing",
         "n_over_100"])


def spatial_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-location mean error, summarised by geocoder and multiplicity."""
    return accuracy(per_location(Workspace(spark, data_dir).comparison()))


def accuracy(summary: DataFrame) -> DataFrame:
    err = F.col("mean_error_m")
    return aggregate_with_quantiles(
        summary, ["geocoder", "multiplicity"],
        [F.count(F.lit(1)).alias("n_locations"), F.count_if(err.isNull()).alias("n_missing"),
         F.min(err).alias("min"), F.avg(err).alias("mean"), F.max(err).alias("max")],
        quartiles("mean_error_m"),
        ["geocoder", "multiplicity", "n_locations", "n_missing", "min", "q1", "mean", "median",
         "q3", "max"])


def tract_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the candidate tract is the true tract, singles and multiples."""
    return concordance(per_location(Workspace(spark, data_dir).comparison()))


def concordance(summary: DataFrame) -> DataFrame:
    share = F.col("share_correct")
    single = F.col("multiplicity") == "Single"
    multi = F.col("multiplicity") == "Multiple"
    out = summary.where(share.isNotNull()).groupBy("geocoder").agg(
        F.count_if(single).alias("single_n"),
        F.count_if(single & (share == 1)).alias("single_correct"),
        F.count_if(multi).alias("multiple_n"),
        F.count_if(multi & (share == 1)).alias("all_correct"),
        F.count_if(multi & (share > 0)).alias("any_correct"))
    return out.select(
        "geocoder", "single_n", "single_correct",
        pct(F.col("single_correct"), F.col("single_n")).alias("pct_single_correct"),
        "multiple_n", "all_correct",
        pct(F.col("all_correct"), F.col("multiple_n")).alias("pct_all_correct"),
        "any_correct",
        pct(F.col("any_correct"), F.col("multiple_n")).alias("pct_any_correct"))


def scorecard(rows: DataFrame, group: str) -> DataFrame:
    n = F.count(F.lit(1))
    verdict = F.col("gc_tract_correct")
    range_street = F.col("degauss_precision").isin("range", "street")
    return aggregate_with_quantiles(
        rows, ["geocoder", group],
        [n.alias("n"),
         pct(F.count("lat_gc"), n).alias("match_rate"),
         F.when(F.col("geocoder") == "degauss", pct(F.count_if(range_street), n))
         .alias("pct_range_street"),
         F.avg("postgis_rating").alias("mean_rating"),
         pct(F.count_if(verdict), F.count(verdict)).alias("pct_concordant")],
        {"median_error_m": ("gc_diff_m", 0.5)},
        ["geocoder", group, "n", "match_rate", "pct_range_street", "mean_rating",
         "median_error_m", "pct_concordant"])


def _singletons(ws: Workspace) -> DataFrame:
    cmp = ws.comparison()
    return cmp.where((F.col("input_qc_fail") == F.lit(False)) & (F.col("result_count") == 1))


def class_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Singleton scorecard by geocoder and location class."""
    return scorecard(_singletons(Workspace(spark, data_dir)), "loc_class")


def region_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Singleton scorecard by geocoder and report region of the true tract."""
    rows = _singletons(Workspace(spark, data_dir)).withColumn(
        "region", report_region("tract_geoid_true"))
    return scorecard(rows, "region")


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per geocoder and class: per-location mean error and result counts (screened)."""
    cmp = Workspace(spark, data_dir).comparison(screened=True)
    per_id = per_location(cmp)
    err = F.col("mean_error_m")
    pts = F.col("n_points")
    return aggregate_with_quantiles(
        per_id, ["geocoder", "loc_class"],
        [F.count_if(pts == 1).alias("single"), F.count_if(pts > 1).alias("multiple"),
         F.count_if(pts == 0).alias("none"),
         F.min(err).alias("min_error_m"), F.avg(err).alias("mean_error_m"),
         F.max(err).alias("max_error_m")],
        {"median_error_m": ("mean_error_m", 0.5)},
        ["geocoder", "loc_class", "single", "multiple", "none", "min_error_m", "mean_error_m",
         "median_error_m", "max_error_m"])


def multiplicity_error(spark: SparkSession, data_dir: str,
                       provider: str = "nominatim") -> DataFrame:
    """Error of single against multiple results of one geocoder, per candidate."""
    cmp = Workspace(spark, data_dir).comparison(screened=True)
    rows = cmp.where((F.col("geocoder") == provider) & F.col("gc_diff_m").isNotNull())
    rows = rows.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy("id")))
    err = F.col("gc_diff_m")
    rows = rows.withColumn("multiplicity", F.when(F.col("__n") == 1, F.lit("Single"))
                           .otherwise(F.lit("Multiple")))
    return aggregate_with_quantiles(
        rows, ["multiplicity"],
        [F.count(F.lit(1)).alias("n_rows"), F.min(err).alias("min_error_m"),
         F.avg(err).alias("mean_error_m"), F.max(err).alias("max_error_m")],
        {"median_error_m": ("gc_diff_m", 0.5)},
        ["multiplicity", "n_rows", "min_error_m", "mean_error_m", "median_error_m",
         "max_error_m"])


def confidence_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence bands ranked by the median error of their single results."""
    bands = confidence_bands(Workspace(spark, data_dir).comparison(screened=True))
    once = bands.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy("band", "id")))
    err = F.col("gc_diff_m")
    per_band = aggregate_with_quantiles(
        once.where(F.col("__n") == 1), ["band"],
        [F.count(F.lit(1)).alias("n"), F.min(err).alias("min_error_m"),
         F.avg(err).alias("mean_error_m"), F.max(err).alias("max_error_m")],
        {"median_error_m": ("gc_diff_m", 0.5)},
        ["band", "n", "min_error_m", "mean_error_m", "median_error_m", "max_error_m"])
    # One row per band: a small, bounded table.
    rank = F.rank().over(Window.orderBy("median_error_m")).cast("int")
    return per_band.withColumn("rank_by_median", rank)


def top_k_per_group(rows: DataFrame, group: str, value: str, k: int,
                    salt_buckets: int = 64, salt_key: str = "id") -> DataFrame:
    """Rows whose value ranks in the top k of their group, ties kept.

    rank = 1 + rows of the group with a strictly larger value.  A row in the
    global top k is also in the top k of any subset, so ranks are first taken
    within hash buckets of ``salt_key`` (spreading a large group over many
    tasks), and the exact rank only over the few survivors.
    """
    salted = rows.withColumn("__salt", F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salt_buckets)))
    local = Window.partitionBy(group, "__salt").orderBy(F.col(value).desc())
    survivors = salted.withColumn("__r", F.rank().over(local)).where(F.col("__r") <= k)
    final = Window.partitionBy(group).orderBy(F.col(value).desc())
    return (survivors.withColumn("rank_in_group", F.rank().over(final).cast("int"))
            .where(F.col("rank_in_group") <= k).drop("__salt", "__r"))


def largest_errors_top_k(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """The k candidates farthest from the truth per geocoder, ties kept."""
    cmp = Workspace(spark, data_dir).comparison()
    rows = cmp.where((F.col("input_qc_fail") == F.lit(False)) & F.col("gc_diff_m").isNotNull())
    top = top_k_per_group(rows, "geocoder", "gc_diff_m", k)
    return top.select("id", "geocoder", "result_id", "location_source_value", "gc_diff_m",
                      F.col("rank_in_group").alias("rank_in_geocoder"))


def misses_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-result rate of each geocoder by location class."""
    summary = per_location(Workspace(spark, data_dir).comparison())
    rows = summary.where(F.col("input_qc_fail") == F.lit(False))
    out = rows.groupBy("geocoder", "loc_class").agg(
        F.count(F.lit(1)).alias("n_locations"),
        F.count_if(F.col("all_failed")).alias("n_missed"))
    return out.withColumn("pct_missed", pct(F.col("n_missed"), F.col("n_locations")))


def location_class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a geocoder's single result lies in another location class than the truth.

    The geocoded point is classified like a true point; the declared state
    stays, so territories stay territories.
    """
    ws = Workspace(spark, data_dir)
    points = (_singletons(ws).where(~F.col("failure"))
              .groupBy("geocoder", "loc_class", "long_gc", "lat_gc").agg(F.count(F.lit(1)).alias("n")))
    keys = ws.point_keys(points, "long_gc", "lat_gc", ("tract2010", "tribal"))
    same_point = (F.col("long_gc") == F.col("px")) & (F.col("lat_gc") == F.col("py"))
    placed = points.join(keys, same_point, "left").select(
        "geocoder", F.col("loc_class").alias("true_class"), "n",
        F.get("tract2010_keys", F.lit(0)).alias("geoid10"),
        F.when(F.size("tribal_keys") > 0, F.lit("tribal")).alias("tribal"))
    coded = (placed.join(ws.crosswalk_side, "geoid10", "left")
             .join(F.broadcast(ruca_definitions(spark)), "ruca", "left"))
    out = coded.groupBy(
        "geocoder", "true_class",
        location_class("true_class", "tribal", "ruca_urban").alias("geocoded_class"),
    ).agg(F.sum("n").alias("n"))
    # One row per geocoder and pair of classes.
    total = F.sum("n").over(Window.partitionBy("geocoder", "true_class"))
    return out.withColumn("pct", pct(F.col("n"), total))


def state_geocoder_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared state and geocoder: match rate, typical error, agreement."""
    ws = Workspace(spark, data_dir)
    summary = per_location(ws.comparison()).where(F.col("input_qc_fail") == F.lit(False))
    states = ws.prepared.select("id", "state_abbr")
    rows = summary.join(states, "id", "left")
    n = F.count(F.lit(1))
    return aggregate_with_quantiles(
        rows, ["state_abbr", "geocoder"],
        [n.alias("n_locations"),
         pct(F.count_if(F.col("n_points") >= 1), n).alias("pct_matched"),
         (F.lit(100.0) * F.avg("share_correct")).alias("pct_concordant")],
        {"median_error_m": ("mean_error_m", 0.5)},
        ["state_abbr", "geocoder", "n_locations", "pct_matched", "median_error_m",
         "pct_concordant"])


def state_class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """QC-passing locations by containing state and class, zero-filled."""
    ws = Workspace(spark, data_dir)
    return state_classes(ws, ws.comparison())


def state_classes(ws: Workspace, rows: DataFrame) -> DataFrame:
    """``rows`` name the locations, each at least once, with class and state check."""
    per_id = (rows.where(F.col("input_qc_fail") == F.lit(False))
              .select("id", "loc_class").distinct())
    keys = ws.state_check.select(F.col("location_id").cast("string").alias("id"), "state_keys")
    placed = per_id.join(keys, "id").select("id", "loc_class",
                                            F.explode("state_keys").alias("stusps"))
    counts = (placed.where(F.col("loc_class").isNotNull())
              .groupBy("stusps").pivot("loc_class", list(CLASS_COLUMNS))
              .agg(F.count_distinct("id")))
    for label, column in CLASS_COLUMNS.items():
        counts = counts.withColumnRenamed(label, column)
    states = ws.table("state_bounds").select("stusps", "name").distinct()
    out = states.join(counts, "stusps", "left")
    filled = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in CLASS_COLUMNS.values()}
    out = out.withColumns(filled)
    total = sum((F.col(c) for c in CLASS_COLUMNS.values()), F.lit(0).cast("long"))
    return out.withColumn("total", total).select(
        "stusps", "name", *CLASS_COLUMNS.values(), "total")


def tract_error_hotspots(spark: SparkSession, data_dir: str,
                         min_locations: int = 10) -> DataFrame:
    """True tracts where a geocoder most often lands in another tract."""
    cmp = Workspace(spark, data_dir).comparison()
    rows = cmp.where((F.col("input_qc_fail") == F.lit(False))
                     & F.col("tract_geoid_true").isNotNull())
    verdict = F.col("gc_tract_correct")
    out = aggregate_with_quantiles(
        rows, ["tract_geoid_true", "geocoder"],
        [F.count_distinct("id").alias("n_locations"), F.count(verdict).alias("n_verdicts"),
         F.count_if(~verdict).alias("n_wrong")],
        {"median_error_m": ("gc_diff_m", 0.5)})
    return (out.where(F.col("n_locations") >= min_locations)
            .withColumn("pct_wrong", pct(F.col("n_wrong"), F.col("n_verdicts")))
            .select("tract_geoid_true", "geocoder", "n_locations", "n_verdicts", "n_wrong",
                    "pct_wrong", "median_error_m"))


def provider_tract_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two geocoders agree on a tract, and how often that is right.

    One row per location carries each geocoder's singleton tract (a pivot by
    grouping on ``id``); the three pairs are then counted in one pass and
    unpivoted, so no self-join is needed.
    """
    cmp = Workspace(spark, data_dir).comparison()
    rows = cmp.where((F.col("input_qc_fail") == F.lit(False)) & (F.col("result_count") == 1)
                     & F.col("tract_geoid").isNotNull())
    per_id = rows.groupBy("id").agg(
        F.first("tract_geoid_true").alias("truth"),
        *[F.first(F.when(F.col("geocoder") == g, F.col("tract_geoid")), ignorenulls=True).alias(g)
          for g in GEOCODERS])
    pairs = [(a, b) for i, a in enumerate(sorted(GEOCODERS)) for b in sorted(GEOCODERS)[i + 1:]]
    aggs = []
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        agree = both & (F.col(a) == F.col(b))
        split = both & (F.col(a) != F.col(b))
        one_right = F.coalesce((F.col(a) == F.col("truth")) | (F.col(b) == F.col("truth")),
                               F.lit(False))
        aggs += [F.count_if(both).alias(f"{a}|{b}|n"),
                 F.count_if(agree).alias(f"{a}|{b}|agree"),
                 F.count_if(agree & F.coalesce(F.col(a) == F.col("truth"), F.lit(False)))
                 .alias(f"{a}|{b}|agree_correct"),
                 F.count_if(split & one_right).alias(f"{a}|{b}|split")]
    totals = per_id.agg(*aggs)
    stacked = ", ".join(
        f"'{a}', '{b}', `{a}|{b}|n`, `{a}|{b}|agree`, `{a}|{b}|agree_correct`, `{a}|{b}|split`"
        for a, b in pairs)
    out = totals.selectExpr(
        f"stack({len(pairs)}, {stacked}) as (geocoder_a, geocoder_b, n_locations, n_agree, "
        "n_agree_correct, n_split_one_correct)")
    return out.withColumn("pct_agree", pct(F.col("n_agree"), F.col("n_locations")))


def shared_address_profile(spark: SparkSession, data_dir: str,
                           min_locations: int = 20) -> DataFrame:
    """Addresses shared by many locations (shelters) and how they geocode.

    All groupings are hash aggregations with map-side combining, so one
    address held by a third of all locations does not land in one task.
    Locations without an address share none and are left out.
    """
    ws = Workspace(spark, data_dir)
    locs = ws.locs.select(F.col("location_id").cast("string").alias("id"),
                          address_key("location_source_value").alias("address_key"),
                          "latitude", "longitude")
    point = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                   F.struct("latitude", "longitude"))
    per_key = locs.groupBy("address_key").agg(
        F.count(F.lit(1)).alias("n_locations"),
        F.count_distinct(point).alias("n_points"))
    shared = per_key.where(F.col("address_key").isNotNull() & (F.col("n_locations") >= min_locations))
    cmp = ws.comparison().select("id", "geocoder", "gc_tract_correct", "tract_geoid_true")
    keyed = cmp.join(locs.select("id", "address_key"), "id")
    verdict = F.col("gc_tract_correct")
    aggs = [F.count_distinct("tract_geoid_true").alias("n_true_tracts")]
    for g in GEOCODERS:
        mine = F.when(F.col("geocoder") == g, verdict)
        aggs.append(pct(F.count_if(mine), F.count(mine)).alias(f"pct_correct_{g}"))
    per_cmp = keyed.groupBy("address_key").agg(*aggs)
    out = shared.join(per_cmp, "address_key", "left")
    return out.select("address_key", "n_locations", "n_points",
                      F.coalesce("n_true_tracts", F.lit(0)).cast("long").alias("n_true_tracts"),
                      *[f"pct_correct_{g}" for g in GEOCODERS])


def approx_distinct_addresses(spark: SparkSession, data_dir: str,
                              rsd: float = 0.01) -> DataFrame:
    """Approximate distinct address keys per declared state (HyperLogLog++)."""
    locs = Workspace(spark, data_dir).locs
    return locs.groupBy("state_abbr").agg(
        F.count(F.lit(1)).alias("n_locations"),
        F.approx_count_distinct(address_key("location_source_value"), rsd)
        .alias("approx_distinct"))


QUANTILE_PROBS = [0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_error_quantiles(spark: SparkSession, data_dir: str,
                           probs=tuple(QUANTILE_PROBS), accuracy: int = 10_000) -> DataFrame:
    """Approximate error quantiles per geocoder (rank error at most n/accuracy)."""
    cmp = Workspace(spark, data_dir).comparison()
    rows = cmp.where(F.col("gc_diff_m").isNotNull())
    out = rows.groupBy("geocoder").agg(
        F.count(F.lit(1)).alias("n"),
        approx_quantiles("gc_diff_m", list(probs), accuracy).alias("__values"))
    qs = F.array(*[F.lit(float(p)) for p in probs])
    return (out.select("geocoder", "n", F.arrays_zip(qs.alias("q"), F.col("__values").alias("value"))
                       .alias("__z"))
            .select("geocoder", F.explode("__z").alias("__p"), "n")
            .select("geocoder", F.col("__p.q").alias("q"), "n", F.col("__p.value").alias("value")))


def geocoder_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart the geocoders' single answers are, per location.

    Input: QC-passing comparison rows with result_count 1 and a point.  One
    row per location answered by at least two geocoders: ``n_geocoders``,
    ``spread_m`` (largest great-circle distance between their points),
    ``n_tracts`` (distinct candidate tracts, NULL tracts not counted) and
    ``tracts_agree`` (exactly one such tract), with the true tract for
    checking.  Needs no truth to compute, so it can flag doubtful locations
    in production data.
    """
    from tractlens.operators.groups import centroid_spread
    cmp = Workspace(spark, data_dir).comparison()
    rows = cmp.where((F.col("input_qc_fail") == F.lit(False)) & (F.col("result_count") == 1)
                     & F.col("lat_gc").isNotNull() & F.col("long_gc").isNotNull())
    groups = centroid_spread(rows, ["id"], "long_gc", "lat_gc", [
        F.count_distinct("geocoder").alias("n_geocoders"),
        F.count_distinct("tract_geoid").alias("n_tracts"),
        F.first("tract_geoid_true").alias("tract_geoid_true")])
    return (groups.where(F.col("n_geocoders") >= 2)
            .select("id", "n_geocoders", "spread_m", "n_tracts",
                    (F.col("n_tracts") == 1).alias("tracts_agree"), "tract_geoid_true"))


# Reference SQL (DuckDB) for reports, stated over the comparison table
# (view ``comparison``) and the screened comparison (view ``screened``);
# ``quantile_cont`` interpolates as the reports do.
PER_LOCATION_SQL = """
SELECT geocoder, id, count(*) AS n_rows, count(lat_gc) AS n_points,
       CASE WHEN count(*) = 1 THEN 'Single' ELSE 'Multiple' END AS multiplicity,
       bool_and(failure) AS all_failed, avg(gc_diff_m) AS mean_error_m,
       avg(CAST(gc_tract_correct AS DOUBLE)) AS share_correct,
       any_value(input_qc_fail) AS input_qc_fail, any_value(loc_class) AS loc_class
FROM {table} GROUP BY geocoder, id
"""

MATCH_RATE_FROM_COMPARISON_SQL = f"""
WITH p AS ({PER_LOCATION_SQL.format(table="comparison")})
SELECT geocoder, count(*) AS n_locations,
       count(*) FILTER (WHERE n_points = 1) AS single,
       count(*) FILTER (WHERE n_points > 1) AS multiple,
       count(*) FILTER (WHERE all_failed) AS none,
       100.0 * count(*) FILTER (WHERE n_points = 1) / count(*) AS pct_single,
       100.0 * count(*) FILTER (WHERE n_points > 1) / count(*) AS pct_multiple,
       100.0 * count(*) FILTER (WHERE all_failed) / count(*) AS pct_none
FROM p GROUP BY geocoder
"""

MATCH_TYPE_FROM_COMPARISON_SQL = """
WITH t AS (SELECT DISTINCT id, degauss_precision, degauss_score FROM comparison
           WHERE geocoder = 'degauss'),
g AS (
  SELECT coalesce(degauss_precision, 'Missing') AS precision, count(*) AS n,
         count(degauss_score) AS scored, min(degauss_score) AS mn, avg(degauss_score) AS av,
         quantile_cont(degauss_score, 0.5) AS md, max(degauss_score) AS mx
  FROM t GROUP BY 1)
SELECT precision, n, 100.0 * n / sum(n) OVER () AS pct,
       CASE WHEN scored = n THEN mn END AS min_score,
       CASE WHEN scored = n THEN av END AS mean_score,
       CASE WHEN scored = n THEN md END AS median_score,
       CASE WHEN scored = n THEN mx END AS max_score
FROM g
"""

MATCH_SCORE_FROM_COMPARISON_SQL = """
SELECT min(postgis_rating) AS min, quantile_cont(postgis_rating, 0.25) AS q1,
       avg(postgis_rating) AS mean, quantile_cont(postgis_rating, 0.5) AS median,
       quantile_cont(postgis_rating, 0.75) AS q3, max(postgis_rating) AS max,
       count(*) AS n_rows, count(*) FILTER (WHERE postgis_rating IS NULL) AS n_missing,
       100.0 * count(*) FILTER (WHERE postgis_rating IS NULL) / count(*) AS pct_missing,
       count(*) FILTER (WHERE postgis_rating > 100) AS n_over_100
FROM comparison WHERE geocoder = 'postgis'
"""

SPATIAL_ACCURACY_FROM_COMPARISON_SQL = f"""
WITH p AS ({PER_LOCATION_SQL.format(table="comparison")})
SELECT geocoder, multiplicity, count(*) AS n_locations,
       count(*) FILTER (WHERE mean_error_m IS NULL) AS n_missing,
       min(mean_error_m) AS min, quantile_cont(mean_error_m, 0.25) AS q1,
       avg(mean_error_m) AS mean, quantile_cont(mean_error_m, 0.5) AS median,
       quantile_cont(mean_error_m, 0.75) AS q3, max(mean_error_m) AS max
FROM p GROUP BY geocoder, multiplicity
"""

CLASS_SCORECARD_FROM_COMPARISON_SQL = """
SELECT geocoder, loc_class, count(*) AS n, 100.0 * count(lat_gc) / count(*) AS match_rate,
       CASE WHEN geocoder = 'degauss' THEN 100.0 * count(*) FILTER
            (WHERE degauss_precision IN ('range', 'street')) / count(*) END AS pct_range_street,
       avg(postgis_rating) AS mean_rating, quantile_cont(gc_diff_m, 0.5) AS median_error_m,
       100.0 * count(*) FILTER (WHERE gc_tract_correct) / nullif(count(gc_tract_correct), 0)
         AS pct_concordant
FROM comparison WHERE input_qc_fail = false AND result_count = 1
GROUP BY geocoder, loc_class
"""

ERROR_SUMMARY_FROM_SCREENED_SQL = f"""
WITH p AS ({PER_LOCATION_SQL.format(table="screened")})
SELECT geocoder, loc_class, count(*) FILTER (WHERE n_points = 1) AS single,
       count(*) FILTER (WHERE n_points > 1) AS multiple,
       count(*) FILTER (WHERE n_points = 0) AS none,
       min(mean_error_m) AS min_error_m, avg(mean_error_m) AS mean_error_m,
       quantile_cont(mean_error_m, 0.5) AS median_error_m, max(mean_error_m) AS max_error_m
FROM p GROUP BY geocoder, loc_class
"""

MULTIPLICITY_ERROR_FROM_SCREENED_SQL = """
WITH r AS (SELECT *, count(*) OVER (PARTITION BY id) AS k FROM screened
           WHERE geocoder = 'nominatim' AND gc_diff_m IS NOT NULL)
SELECT CASE WHEN k = 1 THEN 'Single' ELSE 'Multiple' END AS multiplicity, count(*) AS n_rows,
       min(gc_diff_m) AS min_error_m, avg(gc_diff_m) AS mean_error_m,
       quantile_cont(gc_diff_m, 0.5) AS median_error_m, max(gc_diff_m) AS max_error_m
FROM r GROUP BY 1
"""

TRACT_HOTSPOTS_FROM_COMPARISON_SQL = """
SELECT tract_geoid_true, geocoder, count(DISTINCT id) AS n_locations,
       count(gc_tract_correct) AS n_verdicts,
       count(*) FILTER (WHERE NOT gc_tract_correct) AS n_wrong,
       100.0 * count(*) FILTER (WHERE NOT gc_tract_correct) / nullif(count(gc_tract_correct), 0)
         AS pct_wrong,
       quantile_cont(gc_diff_m, 0.5) AS median_error_m
FROM comparison WHERE input_qc_fail = false AND tract_geoid_true IS NOT NULL
GROUP BY tract_geoid_true, geocoder HAVING count(DISTINCT id) >= 10
"""

TRACT_CONCORDANCE_FROM_COMPARISON_SQL = f"""
WITH p AS ({PER_LOCATION_SQL.format(table="comparison")}),
c AS (
  SELECT geocoder, count(*) FILTER (WHERE multiplicity = 'Single') AS single_n,
         count(*) FILTER (WHERE multiplicity = 'Single' AND share_correct = 1) AS single_correct,
         count(*) FILTER (WHERE multiplicity = 'Multiple') AS multiple_n,
         count(*) FILTER (WHERE multiplicity = 'Multiple' AND share_correct = 1) AS all_correct,
         count(*) FILTER (WHERE multiplicity = 'Multiple' AND share_correct > 0) AS any_correct
  FROM p WHERE share_correct IS NOT NULL GROUP BY geocoder)
SELECT *, 100.0 * single_correct / nullif(single_n, 0) AS pct_single_correct,
       100.0 * all_correct / nullif(multiple_n, 0) AS pct_all_correct,
       100.0 * any_correct / nullif(multiple_n, 0) AS pct_any_correct
FROM c
"""

REGION_SCORECARD_FROM_COMPARISON_SQL = """
WITH r AS (SELECT *, left(tract_geoid_true, 2) AS state FROM comparison
           WHERE input_qc_fail = false AND result_count = 1)
SELECT geocoder,
       CASE WHEN state IN ('72', '78') THEN 'Puerto Rico & USVI' WHEN state = '02' THEN 'Alaska'
            WHEN state = '15' THEN 'Hawaii' WHEN state = '60' THEN 'American Samoa'
            WHEN state IN ('66', '69') THEN 'Guam & Northern Marianas' ELSE 'Continental US' END AS region,
       count(*) AS n, 100.0 * count(lat_gc) / count(*) AS match_rate,
       CASE WHEN geocoder = 'degauss' THEN 100.0 * count(*) FILTER
            (WHERE degauss_precision IN ('range', 'street')) / count(*) END AS pct_range_street,
       avg(postgis_rating) AS mean_rating, quantile_cont(gc_diff_m, 0.5) AS median_error_m,
       100.0 * count(*) FILTER (WHERE gc_tract_correct) / nullif(count(gc_tract_correct), 0)
         AS pct_concordant
FROM r GROUP BY 1, 2
"""

CONFIDENCE_RANKING_FROM_SCREENED_SQL = """
WITH b AS (
  SELECT id, gc_diff_m,
         CASE geocoder
           WHEN 'postgis' THEN CASE WHEN postgis_rating IS NULL THEN 'postgis'
                                    WHEN postgis_rating = 0 THEN 'postgis - Rating = 0'
                                    WHEN postgis_rating <= 20 THEN 'postgis - Rating ∈ (0,20]'
                                    ELSE 'postgis - Rating > 20' END
           WHEN 'degauss' THEN trim(concat('degauss ', degauss_precision))
           ELSE geocoder END AS band
  FROM screened WHERE gc_diff_m IS NOT NULL),
s AS (SELECT band, any_value(gc_diff_m) AS e FROM b GROUP BY band, id HAVING count(*) = 1),
g AS (SELECT band, count(*) AS n, min(e) AS min_error_m, avg(e) AS mean_error_m,
             quantile_cont(e, 0.5) AS median_error_m, max(e) AS max_error_m FROM s GROUP BY band)
SELECT *, rank() OVER (ORDER BY median_error_m) AS rank_by_median FROM g
"""

LARGEST_ERRORS_FROM_COMPARISON_SQL = """
SELECT id, geocoder, result_id, location_source_value, gc_diff_m,
       rank() OVER (PARTITION BY geocoder ORDER BY gc_diff_m DESC) AS rank_in_geocoder
FROM comparison WHERE input_qc_fail = false AND gc_diff_m IS NOT NULL
QUALIFY rank_in_geocoder <= 6
"""

MISSES_BY_CLASS_FROM_COMPARISON_SQL = f"""
WITH p AS ({PER_LOCATION_SQL.format(table="comparison")})
SELECT geocoder, loc_class, count(*) AS n_locations, count(*) FILTER (WHERE all_failed) AS n_missed,
       100.0 * count(*) FILTER (WHERE all_failed) / count(*) AS pct_missed
FROM p WHERE input_qc_fail = false GROUP BY geocoder, loc_class
"""

STATE_SCORECARD_FROM_COMPARISON_SQL = f"""
WITH p AS ({PER_LOCATION_SQL.format(table="comparison")}),
s AS (SELECT DISTINCT location_id AS id, state_abbr FROM reference_locs)
SELECT state_abbr, geocoder, count(*) AS n_locations,
       100.0 * count(*) FILTER (WHERE n_points >= 1) / count(*) AS pct_matched,
       quantile_cont(mean_error_m, 0.5) AS median_error_m, 100.0 * avg(share_correct) AS pct_concordant
FROM p LEFT JOIN s ON p.id = CAST(s.id AS VARCHAR) WHERE input_qc_fail = false GROUP BY ALL
"""

TRACT_AGREEMENT_FROM_COMPARISON_SQL = """
WITH r AS (SELECT * FROM comparison
           WHERE input_qc_fail = false AND result_count = 1 AND tract_geoid IS NOT NULL),
p AS (SELECT a.geocoder AS geocoder_a, b.geocoder AS geocoder_b, a.tract_geoid = b.tract_geoid AS agree,
             coalesce(a.tract_geoid = a.tract_geoid_true OR b.tract_geoid = a.tract_geoid_true, false) AS hit
      FROM r a JOIN r b ON a.id = b.id AND a.geocoder < b.geocoder)
SELECT geocoder_a, geocoder_b, count(*) AS n_locations, count(*) FILTER (WHERE agree) AS n_agree,
       count(*) FILTER (WHERE agree AND hit) AS n_agree_correct,
       count(*) FILTER (WHERE NOT agree AND hit) AS n_split_one_correct,
       100.0 * count(*) FILTER (WHERE agree) / count(*) AS pct_agree
FROM p GROUP BY ALL
"""
