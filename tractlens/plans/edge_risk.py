"""How likely geocoding error has put a linked address in the wrong tract.

A point far inside its tract is safe; one near the border is as unsafe as errors
of that size are common in its tier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractlens.functions.geo import EARTH_RADIUS_M, great_circle_m
from tractlens.operators.skew import join_spread
from tractlens.operators.stats import pct
from tractlens.plans.links import link_addresses_to_tracts
from tractlens.plans.workspace import Workspace
from tractlens.sources.stages import read_stage, reuse, run_for, write_stage

EDGES = """flatten(transform(rings, ring -> transform(ring, (p, i) -> struct(
    radians(p[0]) AS x, radians(p[1]) AS y,
    radians(ring[(i + 1) % size(ring)][0] - p[0]) AS dx, radians(ring[(i + 1) % size(ring)][1] - p[1]) AS dy))))"""

# How far along an edge the point lies, on a plane that touches the globe there.
ALONG = """greatest(0d, least(1d, coalesce(try_divide(
    (px - e.x) * e.dx * pow(cos(py), 2) + (py - e.y) * e.dy, pow(e.dx * cos(py), 2) + pow(e.dy, 2)), 0d)))"""
PLANE = f"""transform(edges, e -> aggregate(array({ALONG}), 0d, (_, t) ->
    pow((px - e.x - t * e.dx) * cos(py), 2) + pow(py - e.y - t * e.dy, 2)))"""

# Newton's method on the haversine of the distance, from the place found on the plane.
SLOPE = """(sin(e.y + t * e.dy - py) * e.dy / 2 + cos(py) * (
    cos(e.y + t * e.dy) * sin(e.x + t * e.dx - px) * e.dx / 2
    - sin(e.y + t * e.dy) * e.dy * pow(sin((e.x + t * e.dx - px) / 2), 2)))"""
BEND = "((pow(e.dy, 2) + cos(py) * cos(e.y + t * e.dy) * pow(e.dx, 2)) / 2)"
NEAREST = f"""aggregate(sequence(1, 4), {ALONG}, (t, _) ->
    greatest(0d, least(1d, t - coalesce(try_divide({SLOPE}, {BEND}), 0d))))"""
HAVERSINE = f"""array_min(transform(filter(edges, (e, i) -> plane[i] <= 4 * array_min(plane)), e ->
    aggregate(array({NEAREST}), 0d, (_, t) -> pow(sin((e.y + t * e.dy - py) / 2), 2)
        + cos(py) * cos(e.y + t * e.dy) * pow(sin((e.x + t * e.dx - px) / 2), 2))))"""


def edge_distances(points: DataFrame, tracts: DataFrame) -> DataFrame:
    """``lon, lat, edge_m``: from each different point to the nearest ring of its tract.

    ``points`` has ``tract_geoid, lon, lat``.  Only edges that are nearest on a
    plane, or up to twice as far, are measured on the globe.
    """
    edges = tracts.select(F.col("geoid").alias("tract_geoid"), F.expr(EDGES).alias("edges"))
    near = (points.select("tract_geoid", "lon", "lat").distinct().join(edges, "tract_geoid")
            .withColumns({"px": F.radians("lon"), "py": F.radians("lat")}).withColumn("plane", F.expr(PLANE)))
    return near.select("lon", "lat", F.expr(HAVERSINE).alias("h")).groupBy("lon", "lat").agg(
        (2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.min("h")))).alias("edge_m"))


def errors_beyond(edges: DataFrame, errors: DataFrame) -> DataFrame:
    """``tier, edge_m, n_errors, n_beyond``: for each different ``tier, edge_m``, the tier's errors larger than it.

    Errors and edges are sorted together over all tasks; a task counts within
    its own range and adds what the ranges above it hold.
    """
    marks = (edges.select("tier", F.col("edge_m").alias("m"), F.lit(0).alias("n"))
             .union(errors.select("tier", F.col("error_m").alias("m"), F.lit(1).alias("n")))
             .groupBy("tier", "m").agg(F.sum("n").alias("n")))
    marks = reuse(marks.repartitionByRange("tier", "m").withColumn("range", F.spark_partition_id()))
    tier = Window.partitionBy("tier")  # a row for each range
    ranges = marks.groupBy("tier", "range").agg(F.sum("n").alias("held")).select(
        "tier", "range", F.sum("held").over(tier).alias("n_errors"),
        (F.sum("held").over(tier) - F.sum("held").over(tier.orderBy("range"))).alias("above"))
    larger = Window.partitionBy("tier", "range").orderBy(F.desc("m")).rowsBetween(Window.unboundedPreceding, -1)
    return (marks.withColumn("larger", F.coalesce(F.sum("n").over(larger), F.lit(0)))
            .join(F.broadcast(ranges), ["tier", "range"])
            .select("tier", F.col("m").alias("edge_m"), "n_errors", (F.col("larger") + F.col("above")).alias("n_beyond")))


def tract_edge_risk(spark: SparkSession, data_dir: str, write: bool = True, run_id: str | None = None) -> DataFrame:
    """Per linked address: metres to the edge of its tract and the share of its tier's errors that are larger.

    Errors come from addresses with a known point that passes the state check.
    """
    ws = Workspace(spark, data_dir)
    links = reuse(link_addresses_to_tracts(spark, data_dir, write=False).where("tract_geoid is not null")
                  .select("location_id", "tier", "tract_geoid", "lon", "lat"))
    placed = reuse(join_spread(links, edge_distances(links, ws.table("tracts_2020")), {"lon": "lon", "lat": "lat"}))
    truth = (ws.locs.select("location_id", "longitude", "latitude")
             .join(ws.state_check.where("not qc_fail").select("location_id"), "location_id", "left_semi"))
    errors = links.join(truth, "location_id").select(
        "tier", great_circle_m("lon", "lat", "longitude", "latitude").alias("error_m")).where("error_m is not null")
    out = join_spread(placed, errors_beyond(placed, errors), {"tier": "tier", "edge_m": "edge_m"}).select(
        "location_id", "tier", "tract_geoid", "edge_m", "n_errors",
        pct(F.col("n_beyond"), F.col("n_errors")).alias("pct_beyond_edge"))
    if write:
        run_id = run_for(data_dir, run_id)
        write_stage(out, "tract_edge_risk", run_id)
        return read_stage(spark, "tract_edge_risk", run_id)
    return out
