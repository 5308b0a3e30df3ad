"""Boundary layers: 2020 and 2010 census tracts, states, tribal areas.

Each layer is stored one row per polygon part with its rings as
``array<array<array<double>>>`` (rings, vertices, ``[lon, lat]``; the first
ring is the outer one, later rings are holes).  ``read_layer`` maps any of
them to one common shape ``(layer, feature_key, part_id, rings)`` so a single
point-in-polygon operator serves all four.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.sources.tables import read_table

# layer name -> (input table, key column)
LAYERS = {
    "tract2020": ("tracts_2020", "geoid"),
    "tract2010": ("tracts_2010", "geoid10"),
    "state": ("state_bounds", "stusps"),
    "tribal": ("tribal_areas", "area_id"),
}


def read_layer(spark: SparkSession, data_dir: str, layer: str) -> DataFrame:
    table, key = LAYERS[layer]
    return (read_table(spark, data_dir, table)
            .select(F.lit(layer).alias("layer"),
                    F.col(key).cast("string").alias("feature_key"),
                    "part_id", "rings"))


def read_layers(spark: SparkSession, data_dir: str, layers) -> DataFrame:
    return reduce(DataFrame.unionByName, [read_layer(spark, data_dir, name) for name in layers])


def describe_parts(layer: DataFrame) -> DataFrame:
    """Per part: ring and vertex counts, outer-ring bounding box, closure."""
    outer = F.get("rings", F.lit(0))
    xs = F.transform(outer, lambda v: v[0])
    ys = F.transform(outer, lambda v: v[1])
    closed = F.forall("rings", lambda r: (F.size(r) > 0) & (r[0] == F.element_at(r, -1)))
    return layer.select(
        "layer", "feature_key", "part_id",
        F.size("rings").cast("int").alias("n_rings"),
        F.aggregate("rings", F.lit(0), lambda acc, r: acc + F.size(r)).cast("int").alias("n_vertices"),
        F.array_min(xs).alias("min_lon"), F.array_min(ys).alias("min_lat"),
        F.array_max(xs).alias("max_lon"), F.array_max(ys).alias("max_lat"),
        closed.alias("ring_closed"),
        "rings")


def boundary_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: the four layers as one table of parts with their bounding boxes.

    Parts with an open ring are kept and flagged (``ring_closed`` FALSE).
    The returned table carries the rings too, so it can be written as the
    layer table that point lookups read.
    """
    return describe_parts(read_layers(spark, data_dir, list(LAYERS)))


def load_boundary_layers(spark: SparkSession, data_dir: str, write: bool = True,
                         run_id: str | None = None) -> DataFrame:
    """Query: the layer summary (one row per part) without the ring arrays.

    With ``write`` the full layer table, rings included, is written as the
    ``boundary_layers`` stage table that later point lookups can read.
    """
    layers = boundary_layers(spark, data_dir)
    if write:
        from tractlens.sources.stages import read_stage, run_for, write_stage
        run_id = run_for(data_dir, run_id)
        write_stage(layers, "boundary_layers", run_id)
        layers = read_stage(spark, "boundary_layers", run_id)
    return layers.drop("rings")


def states_without_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: states and territories with a boundary but no 2020 tract."""
    states = read_table(spark, data_dir, "state_bounds").select("statefp", "stusps").distinct()
    prefixes = (read_table(spark, data_dir, "tracts_2020")
                .select(F.substring("geoid", 1, 2).alias("statefp")).distinct())
    return states.join(prefixes, "statefp", "left_anti")


# Reference SQL (DuckDB, input tables as views).
STATES_WITHOUT_TRACTS_SQL = """
SELECT DISTINCT statefp, stusps FROM state_bounds s
WHERE NOT EXISTS (SELECT 1 FROM tracts_2020 t WHERE substr(t.geoid, 1, 2) = s.statefp)
"""

LOAD_BOUNDARY_LAYERS_SQL = """
WITH l AS (
  SELECT 'tract2020' AS layer, geoid AS feature_key, part_id, rings FROM tracts_2020
  UNION ALL SELECT 'tract2010', geoid10, part_id, rings FROM tracts_2010
  UNION ALL SELECT 'state', stusps, part_id, rings FROM state_bounds
  UNION ALL SELECT 'tribal', CAST(area_id AS VARCHAR), part_id, rings FROM tribal_areas
)
SELECT layer, feature_key, part_id,
       CAST(len(rings) AS INTEGER) AS n_rings,
       CAST(len(flatten(rings)) AS INTEGER) AS n_vertices,
       list_min([v[1] FOR v IN rings[1]]) AS min_lon,
       list_min([v[2] FOR v IN rings[1]]) AS min_lat,
       list_max([v[1] FOR v IN rings[1]]) AS max_lon,
       list_max([v[2] FOR v IN rings[1]]) AS max_lat,
       list_bool_and([len(r) > 0 AND r[1] = r[len(r)] FOR r IN rings]) AS ring_closed
FROM l
"""
