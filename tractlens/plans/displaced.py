"""Why locations fail the state check: a wrong address or a displaced point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractlens.functions.labels import address_key
from tractlens.plans.workspace import Workspace


def candidate_states(ws: Workspace, ids: DataFrame) -> DataFrame:
    """``id, states``: the states in which any candidate of these locations lies."""
    points = ws.normalized().select(F.col("location_id").alias("id"), "lat", "lon").join(ids, "id", "left_semi")
    return (ws.placed(points, "lon", "lat", ("state",))
            .select("id", F.explode("state_keys").alias("state"))
            .groupBy("id").agg(F.collect_set("state").alias("states")))  # no more than there are states


def quality_check_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared state, town and state of the point: failed checks, and with which side the geocoders agree.

    Many failures of one town with the same wrong state point to displaced
    reference points.
    """
    ws = Workspace(spark, data_dir)
    towns = ws.locs.select("location_id", address_key("city").alias("city"))
    checked = (ws.state_check.select("location_id", "state_abbr", "state_spatial", "qc_fail")
               .join(towns, "location_id").withColumn("id", F.col("location_id").cast("string")))
    states = candidate_states(ws, checked.where("qc_fail").select("id"))
    failed = F.coalesce("qc_fail", F.lit(False))

    def agree(state: str):
        return F.count_if(failed & F.array_contains("states", F.col(state)))

    causes = checked.join(states, "id", "left").groupBy("state_abbr", "city", "state_spatial").agg(
        F.count_if(failed).alias("n_failed"), F.count("*").alias("n"),
        agree("state_abbr").alias("n_in_declared"), agree("state_spatial").alias("n_in_spatial"))
    town = Window.partitionBy("state_abbr", "city")  # a row for each state its points lie in
    return (causes.withColumn("n_locations", F.sum("n").over(town)).where("n_failed > 0")
            .select("state_abbr", "city", "state_spatial", "n_failed", "n_locations",
                    (100.0 * F.col("n_failed") / F.col("n_locations")).alias("pct_failed"),
                    "n_in_declared", "n_in_spatial"))
