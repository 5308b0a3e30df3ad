"""The numbers behind the study's plots, as aggregations.

Box plots, the rating density, the error-versus-rating trend and the
error-on-score regressions are computed as tables instead of being drawn.
Axis limits are explicit filters (off by default) so they never silently
change the statistics.
"""

from __future__ import annotations

import math
from functools import reduce

from numpy.polynomial.hermite_e import herme2poly
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractlens.functions.labels import multiplicity
from tractlens.operators.quantiles import aggregate_with_quantiles, grouped_quantiles
from tractlens.plans.comparison import confidence_bands, per_location
from tractlens.plans.workspace import Workspace
from tractlens.sources.stages import broadcast_if_small, stored

DENSITY_POINTS = 512
#: Powers kept of a kernel's series, and how many bandwidths a kernel reaches.
KERNEL_TERMS, KERNEL_REACH = 12, 9


def box_stats(rows: DataFrame, value: str, keys: list[str], log10: bool = False,
              limits: tuple[float, float] | None = None,
              measures: dict[str, Column] | None = None) -> DataFrame:
    """Quartiles, whiskers (last value within 1.5 IQR) and outlier counts.

    ``measures`` are further aggregates by name, such as the mean.

    The per-group quartiles are a table of one row per group, joined back
    by key -- broadcast when a count proves it small, so the value rows are
    not shuffled again.
    """
    v, measures = F.col(value), measures or {}
    if log10:
        rows = rows.where(v > 0).withColumn(value, F.log10(v))
    if limits is not None:
        rows = rows.where(F.col(value).between(*limits))
    quart = aggregate_with_quantiles(
        rows, keys, [F.count(F.lit(1)).alias("n"), *[m.alias(name) for name, m in measures.items()]],
        {"q1": (value, 0.25), "median": (value, 0.5), "q3": (value, 0.75)},
        [*keys, "n", "q1", "median", "q3", *measures])
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns({
        "__lo": F.col("q1") - 1.5 * F.col("iqr"), "__hi": F.col("q3") + 1.5 * F.col("iqr")})
    fences = quart.select(*[F.col(k).alias(f"__f_{k}") for k in keys], "__lo", "__hi")
    # Null-safe key match: a NULL group key is a group of its own.
    cond = [F.col(k).eqNullSafe(F.col(f"__f_{k}")) for k in keys]
    tagged = rows.join(broadcast_if_small(fences), cond, "inner")
    x = F.col(value)
    whiskers = tagged.groupBy(*keys).agg(
        F.min(F.when(x >= F.col("__lo"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("__hi"), x)).alias("upper_whisker"),
        F.count_if((x < F.col("__lo")) | (x > F.col("__hi"))).alias("n_outliers"))
    whiskers = whiskers.select(*[F.col(k).alias(f"__w_{k}") for k in keys],
                               "lower_whisker", "upper_whisker", "n_outliers")
    cond2 = [F.col(k).eqNullSafe(F.col(f"__w_{k}")) for k in keys]
    return quart.join(whiskers, cond2, "left").select(
        *keys, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers", *measures)


def error_box_stats(spark: SparkSession, data_dir: str, log10: bool = False,
                    limits: tuple[float, float] | None = None) -> DataFrame:
    """Error box-plot numbers per geocoder and single/multiple results."""
    cmp = Workspace(spark, data_dir).comparison()
    rows = (cmp.where(F.col("gc_diff_m").isNotNull())
            .select("geocoder", multiplicity("result_count").alias("multiplicity"), "gc_diff_m"))
    return box_stats(rows, "gc_diff_m", ["geocoder", "multiplicity"], log10, limits)


def error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each geocoder's errors in four views: overall, by class, by confidence, by multiplicity.

    'overall' takes the mean error of each location and also counts locations
    with a single, several or no points; 'class' takes every candidate; 'band'
    those that are alone in their confidence band; 'location' the locations'
    mean errors with quality-check failures included.  Quartiles and whiskers
    take several passes, so the errors of all views are written once.
    """
    ws = Workspace(spark, data_dir)
    screened = ws.comparison(screened=True)
    locations = per_location(screened)
    alone = F.count(F.lit(1)).over(Window.partitionBy("band", "id")) == 1
    bands = confidence_bands(screened).withColumn("alone", alone).where("alone")
    views = [("overall", locations, F.lit(None).cast("string"), "mean_error_m"),
             ("class", screened, F.col("loc_class"), "gc_diff_m"),
             ("band", bands, F.col("band"), "gc_diff_m"),
             ("location", per_location(ws.comparison()), F.col("multiplicity"), "mean_error_m")]
    errors = stored(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        rows.select(F.lit(view).alias("view"), "geocoder", group.alias("grp"), F.col(value).alias("error_m"),
                    *(["n_points"] if view == "overall" else []))
        for view, rows, group, value in views]).where("error_m is not null or view = 'overall'"), "error_views")
    error, points = F.col("error_m"), F.col("n_points")
    boxes = box_stats(errors.where("error_m is not null"), "error_m", ["view", "geocoder", "grp"], measures={
        "min_m": F.min(error), "mean_m": F.avg(error), "max_m": F.max(error)})
    counts = errors.where("view = 'overall'").groupBy("view", "geocoder").agg(
        F.count_if(points == 1).alias("single"), F.count_if(points > 1).alias("multiple"),
        F.count_if(points == 0).alias("none"))
    none = F.lit(0).cast("long")
    return (boxes.join(counts, ["view", "geocoder"], "full")
            .withColumns({"n": F.coalesce("n", none), "n_outliers": F.coalesce("n_outliers", none)})
            .select("view", "geocoder", "grp", "n", "min_m", "q1", "median", "mean_m", "q3", "max_m",
                    "lower_whisker", "upper_whisker", "n_outliers", "single", "multiple", "none"))


def _scalars(df: DataFrame, *aggs) -> dict:
    row = df.agg(*aggs).first()
    return row.asDict() if row is not None else {}


def binned_kernel_sums(values: DataFrame, value: str, low: float, h: float,
                       x0: float, step: float, n_points: int) -> DataFrame:
    """``grid_index, total``: sum of the Gaussian kernels of all values at grid points.

    Values are gathered in bins of half a bandwidth.  With t and u the distances
    of a grid point and of a value from the centre of the value's bin, in
    bandwidths, the kernel is exp(-t^2 / 2) times the sum of He_k(t) u^k / k!
    (Hermite polynomials).  A bin thus needs only the sums of the powers of u;
    after ``KERNEL_TERMS`` powers the rest is below 1e-9 of the kernel's peak.
    A bin reaches the grid points within ``KERNEL_REACH`` bandwidths, beyond
    which kernels are below 1e-17, so the rows made depend on the grid and on
    the range in bandwidths but not on how many values there are.
    """
    v = F.col(value)
    number = F.floor((v - low) / (h / 2))
    centre = F.lit(low) + (F.col("bin") + 0.5) * (h / 2)
    bins = (values.select(number.alias("bin"), v.alias("v"))
            .withColumn("u", (F.col("v") - centre) / h)
            .groupBy("bin").agg(*[F.sum(F.pow("u", F.lit(k))).alias(f"m{k}") for k in range(KERNEL_TERMS)]))
    hermite = [herme2poly([0] * k + [1]) / math.factorial(k) for k in range(KERNEL_TERMS)]
    powers = [reduce(Column.__add__, [F.col(f"m{k}") * float(hermite[k][j])
                                      for k in range(j, KERNEL_TERMS, 2)]) for j in range(KERNEL_TERMS)]
    first = F.greatest(F.lit(0), F.ceil((centre - KERNEL_REACH * h - x0) / step))
    last = F.least(F.lit(n_points - 1), F.floor((centre + KERNEL_REACH * h - x0) / step))
    reached = (bins.select(centre.alias("centre"), first.alias("first"), last.alias("last"),
                           *[c.alias(f"c{j}") for j, c in enumerate(powers)])
               .where("first <= last").withColumn("k", F.explode(F.sequence("first", "last")))
               .withColumn("t", (F.lit(x0) + F.col("k") * step - F.col("centre")) / h))
    series = reduce(lambda total, j: total * F.col("t") + F.col(f"c{j}"),
                    reversed(range(KERNEL_TERMS - 1)), F.col(f"c{KERNEL_TERMS - 1}"))
    return (reached.groupBy((F.col("k") + 1).cast("int").alias("grid_index"))
            .agg(F.sum(series * F.exp(-F.col("t") * F.col("t") / 2)).alias("total")))


def kernel_density(values: DataFrame, value: str, n_points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density on an even grid (Silverman's rule bandwidth).

    h = 0.9 * min(sd, IQR / 1.34) * n^(-1/5), falling back to sd and then 1;
    the grid runs from min - 3h to max + 3h.  Equals the sum over all values to
    within 1e-7 (see ``binned_kernel_sums``).
    """
    spark = values.sparkSession
    v = F.col(value)
    present = values.where(v.isNotNull())
    s = _scalars(present, F.count(v).alias("n"), F.stddev_samp(v).alias("sd"),
                 F.min(v).alias("lo"), F.max(v).alias("hi"))
    q = grouped_quantiles(present, [], value, [0.25, 0.75], ["q1", "q3"]).first()
    s["q"] = [q["q1"], q["q3"]] if q is not None else None
    grid = spark.range(1, n_points + 1).select(F.col("id").cast("int").alias("grid_index"))
    n = s.get("n") or 0
    if n == 0:
        return grid.select("grid_index", F.lit(None).cast("double").alias("x"),
                           F.lit(None).cast("double").alias("density"))
    sd = s["sd"] if s["sd"] is not None and not math.isnan(s["sd"]) else 0.0
    iqr = (s["q"][1] - s["q"][0]) if s["q"] else 0.0
    spread = min(sd, iqr / 1.34)
    if spread <= 0:
        spread = sd if sd > 0 else 1.0
    h = 0.9 * spread * n ** (-0.2)
    x0 = s["lo"] - 3 * h
    step = (s["hi"] + 3 * h - x0) / (n_points - 1)
    sums = binned_kernel_sums(present, value, s["lo"], h, x0, step, n_points)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    return (grid.join(sums, "grid_index", "left")
            .select("grid_index",
                    (F.lit(x0) + (F.col("grid_index") - 1) * F.lit(step)).alias("x"),
                    (F.greatest(F.coalesce("total", F.lit(0.0)), F.lit(0.0)) * F.lit(norm)).alias("density")))


def rating_density(spark: SparkSession, data_dir: str,
                   n_points: int = DENSITY_POINTS) -> DataFrame:
    """Kernel density of the PostGIS rating (QC failures included)."""
    cmp = Workspace(spark, data_dir).comparison()
    rows = cmp.where((F.col("geocoder") == "postgis") & F.col("postgis_rating").isNotNull())
    return kernel_density(rows.select("postgis_rating"), "postgis_rating", n_points)


def binned_trend(rows: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Mean and standard error of y in equal-width bins of x.

    Bins split [min x, max x], closed on the left, the maximum in the last
    bin; all x equal gives one bin.
    """
    s = _scalars(rows, F.min(x).alias("lo"), F.max(x).alias("hi"))
    lo, hi = s.get("lo"), s.get("hi")
    empty = rows.sparkSession.createDataFrame(
        [], "bin int, x_low double, x_high double, n bigint, mean_y double, se_y double")
    if lo is None:
        return empty
    width = (hi - lo) / bins if hi > lo else 0.0
    if width > 0:
        b = F.least(F.floor((F.col(x) - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    else:
        b = F.lit(1)
    yv = F.col(y)
    out = rows.withColumn("bin", b).groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg(yv).alias("mean_y"),
        F.stddev_samp(yv).alias("__sd"))
    x_low = F.lit(lo) + (F.col("bin") - 1) * F.lit(width)
    x_high = F.lit(lo) + F.col("bin") * F.lit(width) if width > 0 else F.lit(hi)
    return out.select("bin", x_low.alias("x_low"), x_high.alias("x_high"), "n", "mean_y",
                      F.when(F.col("n") > 1, F.col("__sd") / F.sqrt(F.col("n"))).alias("se_y"))


def error_trend(spark: SparkSession, data_dir: str, bins: int = 20,
                log: bool = False) -> DataFrame:
    """Distance error against PostGIS rating in equal-width bins (screened)."""
    cmp = Workspace(spark, data_dir).comparison(screened=True)
    rows = cmp.where((F.col("geocoder") == "postgis") & F.col("postgis_rating").isNotNull()
                     & F.col("gc_diff_m").isNotNull())
    if log:
        rows = rows.where(F.col("gc_diff_m") > 0).withColumn("__y", F.log10("gc_diff_m"))
    else:
        rows = rows.withColumn("__y", F.col("gc_diff_m"))
    return binned_trend(rows.select("postgis_rating", "__y"), "postgis_rating", "__y", bins)


def _line(rows: DataFrame, mode: str) -> DataFrame:
    x, y = F.col("degauss_score"), F.col("__y")
    fit = rows.groupBy(F.col("degauss_precision").alias("precision")).agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"), F.var_pop(x).alias("__vx"))
    constant = F.col("__vx") == 0
    return (fit.where(F.col("n") >= 2).select(
        F.lit(mode).alias("mode"), "precision", "n",
        F.when(~constant, F.col("slope")).alias("slope"),
        F.when(~constant, F.col("intercept")).alias("intercept")))


def error_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of error on DeGAUSS score per precision, raw and log10."""
    cmp = Workspace(spark, data_dir).comparison(screened=True)
    rows = cmp.where((F.col("geocoder") == "degauss") & F.col("degauss_score").isNotNull()
                     & F.col("gc_diff_m").isNotNull())
    raw = rows.where(F.col("gc_diff_m") <= 1000).withColumn("__y", F.col("gc_diff_m"))
    logged = rows.where(F.col("gc_diff_m") > 0).withColumn("__y", F.log10("gc_diff_m"))
    return _line(raw, "raw").unionByName(_line(logged, "log"))


def score_error_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared correlation of DeGAUSS score and log10 error, range and street pooled."""
    cmp = Workspace(spark, data_dir).comparison(screened=True)
    rows = cmp.where((F.col("geocoder") == "degauss")
                     & F.col("degauss_precision").isin("range", "street")
                     & F.col("degauss_score").isNotNull() & (F.col("gc_diff_m") > 0))
    x, y = F.col("degauss_score"), F.log10("gc_diff_m")
    out = rows.agg(F.count(F.lit(1)).alias("n"), F.corr(x, y).alias("__r"),
                   F.var_pop(x).alias("__vx"), F.var_pop(y).alias("__vy"))
    ok = (F.col("n") >= 2) & (F.col("__vx") > 0) & (F.col("__vy") > 0)
    return out.select("n", F.when(ok, F.pow(F.col("__r"), 2)).alias("r2"))


# Reference SQL (DuckDB) over the screened comparison (view ``screened``).
ERROR_TREND_FROM_SCREENED_SQL = """
WITH r AS (SELECT postgis_rating AS x, gc_diff_m AS y FROM screened
           WHERE geocoder = 'postgis' AND postgis_rating IS NOT NULL AND gc_diff_m IS NOT NULL),
e AS (SELECT min(x) AS lo, (max(x) - min(x)) / 20 AS width, max(x) AS hi FROM r),
b AS (SELECT CASE WHEN width > 0 THEN least(floor((x - lo) / width) + 1, 20) ELSE 1 END AS bin, y,
             lo, width, hi FROM r, e)
SELECT CAST(bin AS INT) AS bin, any_value(lo + (bin - 1) * width) AS x_low,
       any_value(CASE WHEN width > 0 THEN lo + bin * width ELSE hi END) AS x_high, count(*) AS n,
       avg(y) AS mean_y, stddev_samp(y) / sqrt(count(*)) AS se_y
FROM b GROUP BY bin
"""

ERROR_REGRESSION_FROM_SCREENED_SQL = """
WITH r AS (SELECT * FROM screened
           WHERE geocoder = 'degauss' AND degauss_score IS NOT NULL AND gc_diff_m IS NOT NULL),
m AS (SELECT 'raw' AS mode, degauss_precision AS precision, degauss_score AS x, gc_diff_m AS y
      FROM r WHERE gc_diff_m <= 1000
      UNION ALL SELECT 'log', degauss_precision, degauss_score, log10(gc_diff_m) FROM r WHERE gc_diff_m > 0)
SELECT mode, precision, count(*) AS n,
       CASE WHEN max(x) > min(x) THEN covar_pop(x, y) / var_pop(x) END AS slope,
       CASE WHEN max(x) > min(x) THEN avg(y) - avg(x) * covar_pop(x, y) / var_pop(x) END AS intercept
FROM m GROUP BY mode, precision HAVING count(*) >= 2
"""

SCORE_ERROR_R2_FROM_SCREENED_SQL = """
WITH r AS (SELECT degauss_score AS x, log10(gc_diff_m) AS y FROM screened
           WHERE geocoder = 'degauss' AND degauss_precision IN ('range', 'street') AND gc_diff_m > 0
             AND degauss_score IS NOT NULL)
SELECT count(*) AS n, CASE WHEN max(x) > min(x) AND max(y) > min(y)
                           THEN covar_pop(x, y) ** 2 / (var_pop(x) * var_pop(y)) END AS r2
FROM r
"""
