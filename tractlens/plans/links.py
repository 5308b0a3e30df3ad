"""Linking addresses to census tracts when their true points are not known.

This is the job for new addresses: geocoder results alone decide, by the rules
that the evaluation found best.  The location table's own coordinates are never
read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.functions.labels import UNRESOLVED_TIER
from tractlens.functions.labels import tier as tier_expr
from tractlens.plans.retry import merge_retry_candidates
from tractlens.plans.workspace import Workspace
from tractlens.sources.crosswalk import ruca_definitions
from tractlens.sources.stages import read_stage, run_for, write_stage

LINK_COLUMNS = ["location_id", "geocoder", "tier", "lat", "lon", "tract_geoid", "geoid10", "ruca", "ruca_urban",
                "tribal"]
LINK_LAYERS = ("tract2020", "tract2010", "tribal")


def only_candidates(candidates: DataFrame) -> DataFrame:
    """Candidates that are the only usable one of their geocoder for their location.

    Rows with a repeated key, and DeGAUSS matches by ZIP code or of unknown
    precision, are taken out first.  Both counts combine before they shuffle.
    """
    row = F.struct("rating", "precision", "lat", "lon")
    unique = (candidates.groupBy("geocoder", "location_id", "result_id")
              .agg(F.count("*").alias("n"), F.min(row).alias("row")).where("n = 1"))
    usable = unique.where("geocoder <> 'degauss' or row.precision <> 'zip'")
    return (usable.groupBy("geocoder", "location_id").agg(F.count("*").alias("n"), F.min("row").alias("row"))
            .where("n = 1").select("geocoder", "location_id", "row.*"))


def best_links(ws: Workspace, candidates: DataFrame) -> DataFrame:
    """``location_id`` (text) with its most trusted candidate in a tract, and what lies there.

    Candidates are looked up in all layers at once, before one is chosen.
    """
    tiered = only_candidates(candidates).withColumn(
        "tier", tier_expr("A", rating="rating", precision="precision")).where(F.col("tier") < UNRESOLVED_TIER)
    placed = ws.placed(tiered, "lon", "lat", LINK_LAYERS).where(F.size("tract2020_keys") > 0)
    # Tiers belong to one geocoder each, so the lowest is one row.
    best = placed.groupBy("location_id").agg(F.min(F.struct(
        "tier", "geocoder", "lat", "lon", F.col("tract2020_keys")[0].alias("tract_geoid"),
        F.get("tract2010_keys", F.lit(0)).alias("geoid10"),
        F.when(F.size("tribal_keys") > 0, "tribal").otherwise("nontribal").alias("tribal"))).alias("best"))
    return (best.select("location_id", "best.*").join(ws.crosswalk_side, "geoid10", "left")
            .join(F.broadcast(ruca_definitions(ws.spark)), "ruca", "left"))


def link_addresses_to_tracts(spark: SparkSession, data_dir: str, write: bool = True,
                             run_id: str | None = None) -> DataFrame:
    """Final tract, rural-urban code and tribal flag of every address, NULL where no result is good enough."""
    ws = Workspace(spark, data_dir)
    links = best_links(ws, merge_retry_candidates(spark, data_dir, write=False)).withColumnRenamed("location_id", "id")
    addresses = ws.locs.select("location_id", F.col("location_id").cast("string").alias("id"))
    out = addresses.join(links, "id", "left").select(LINK_COLUMNS)
    if write:
        run_id = run_for(data_dir, run_id)
        write_stage(out, "address_tracts", run_id)
        return read_stage(spark, "address_tracts", run_id)
    return out
