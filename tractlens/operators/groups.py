"""Per-group geometry: spherical centroid, spread and distance-linked clusters.

Groups here are the candidates of one location (optionally of one geocoder):
their size is bounded by the providers' reply limits, not by the data
volume, because the location id is unique.  Centroids come from plain sums
of unit vectors (partial aggregation, no list needed).  Spread and clusters
need the points themselves: only the group's *distinct* points are
collected, so repeated coordinates never grow the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.functions.geo import centroid_from_sums, great_circle_sql, unit_vector


def _dist_sql(a: str, b: str) -> str:
    return great_circle_sql(f"{a}.lon", f"{a}.lat", f"{b}.lon", f"{b}.lat")


def spread_sql(points: str) -> str:
    """Largest great-circle distance between two points of an array; 0 for one."""
    return (f"coalesce(array_max(transform({points}, a -> "
            f"array_max(transform({points}, b -> {_dist_sql('a', 'b')})))), 0d)")


def centroid_spread(rows: DataFrame, keys: list[str], lon: str, lat: str,
                    extra_aggs: list | None = None) -> DataFrame:
    """Per group: ``n_pts``, ``spread_m`` and centroid ``lon``/``lat``.

    Rows must have non-NULL coordinates.  Duplicate points count twice in
    the centroid (as the sum of unit vectors) and once in the spread.
    """
    x, y, z = unit_vector(lon, lat)
    aggs = [F.count(F.lit(1)).alias("n_pts"),
            F.sum(x).alias("__sx"), F.sum(y).alias("__sy"), F.sum(z).alias("__sz"),
            F.collect_set(F.struct(F.col(lon).alias("lon"), F.col(lat).alias("lat")))
            .alias("__pts")]
    grouped = rows.groupBy(*keys).agg(*aggs, *(extra_aggs or []))
    c_lon, c_lat = centroid_from_sums("__sx", "__sy", "__sz")
    return (grouped.withColumns({"spread_m": F.expr(spread_sql("__pts")),
                                 "lon": c_lon, "lat": c_lat})
            .drop("__sx", "__sy", "__sz", "__pts"))


def cluster_labels_sql(points: str, d_m: float) -> str:
    """Connected-component label of every point under links of length <= d_m.

    The link matrix is computed once (n^2 distances); min-label propagation
    over it then runs n rounds of cheap lookups, after which every point
    carries the smallest index of its component.  Groups are one location's
    candidates, so n is small.
    """
    n = f"size({points})"
    link = great_circle_sql(f"{points}[i].lon", f"{points}[i].lat",
                            f"{points}[j].lon", f"{points}[j].lat")
    adjacency = (f"transform(sequence(0, {n} - 1), i -> transform(sequence(0, {n} - 1), "
                 f"j -> {link} <= {d_m!r}))")
    step = ("transform(sequence(0, size(s.adj) - 1), i -> array_min(filter("
            "transform(sequence(0, size(s.adj) - 1), j -> if(s.adj[i][j], s.lab[j], null)), "
            "v -> v is not null)))")
    rounds = (f"aggregate(sequence(1, {n}), named_struct('adj', {adjacency}, "
              f"'lab', sequence(0, {n} - 1)), (s, k) -> named_struct('adj', s.adj, 'lab', {step}))")
    return f"{rounds}.lab"


def consensus_clusters(rows: DataFrame, key: str, lon: str, lat: str, d_m: float,
                       member_cols: list[str]) -> DataFrame:
    """Split each group's points into chains of points at most ``d_m`` apart.

    Returns one row per input row with a ``cluster`` label (the smallest
    member index of its component within the group).
    """
    member = F.struct(*[F.col(c) for c in member_cols],
                      F.col(lon).alias("lon"), F.col(lat).alias("lat"))
    grouped = rows.groupBy(key).agg(F.array_sort(F.collect_list(member)).alias("__pts"))
    labelled = grouped.withColumn("__lab", F.expr(cluster_labels_sql("__pts", d_m)))
    zipped = labelled.select(key, F.explode(F.arrays_zip(F.col("__pts").alias("p"),
                                                         F.col("__lab").alias("cluster")))
                             .alias("__m"))
    return zipped.select(key, *[F.col(f"__m.p.{c}").alias(c) for c in member_cols],
                         F.col("__m.p.lon").alias(lon), F.col("__m.p.lat").alias(lat),
                         F.col("__m.cluster").alias("cluster"))
