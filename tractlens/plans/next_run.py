"""What the next geocoding run has to send.

A query that was answered for one of the locations sharing it needs no second
call for the others, so requests are compared by what they ask, not by location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.functions.labels import address_key
from tractlens.plans.retry import reply_log
from tractlens.plans.workspace import Workspace, stack
from tractlens.sources.responses import geocode_requests, with_parsed
from tractlens.sources.stages import read_stage, run_for, write_stage
from tractlens.sources.tables import GEOCODERS

QUERY_FIELDS = ("q", "street", "city", "state", "postalcode")


def request_states(ws: Workspace) -> DataFrame:
    """``geocoder, request_key, settled, n_attempts`` for all that was ever sent or answered.

    An empty reply settles a request too: the geocoder knows no such address.
    """
    known = stack([ws.provider_rows(g).select(
        F.lit(g).alias("geocoder"), F.col("location_id").alias("request_key"),
        F.lit(True).alias("settled"), F.lit(0).alias("attempts")) for g in GEOCODERS])
    sent = with_parsed(reply_log(ws.spark, ws.data_dir)).select(
        "geocoder", "request_key", F.col("usable").alias("settled"), F.lit(1).alias("attempts"))
    return known.union(sent).groupBy("geocoder", "request_key").agg(
        F.bool_or("settled").alias("settled"), F.sum("attempts").alias("n_attempts"))


def open_requests(locs: DataFrame, states: DataFrame) -> DataFrame:
    """The request of the first location of every distinct query that is not settled for any.

    Queries are equal when their fields are, whatever their case and spacing;
    blank fields count as missing.  Queries without any text are left out.
    An address that many locations share is combined before the shuffle.
    """
    requests = geocode_requests(locs)
    fields = {f"key_{name}": F.nullif(address_key(name), F.lit("")) for name in QUERY_FIELDS}
    asked = (requests.withColumns(fields).where(F.coalesce(*fields).isNotNull())
             .join(states, ["geocoder", "request_key"], "left"))
    first = F.struct(F.col("request_key").cast("long").alias("location_id"), *requests.drop("geocoder").columns)
    queries = asked.groupBy("geocoder", *fields).agg(
        F.bool_or(F.coalesce("settled", F.lit(False))).alias("settled"), F.count("*").alias("n_locations"),
        F.coalesce(F.sum("n_attempts"), F.lit(0)).alias("n_attempts"), F.min(first).alias("first"))
    return queries.where("not settled").select("geocoder", "first.*", "n_locations", "n_attempts")


def next_geocoding_run(spark: SparkSession, data_dir: str, write: bool = True,
                       run_id: str | None = None) -> DataFrame:
    """Requests still to send, each distinct query once.

    ``n_attempts`` of 0 marks requests never sent; others were sent without a
    usable reply.  With ``write`` the requests are stored, ready to be sent.
    """
    ws = Workspace(spark, data_dir)
    out = open_requests(ws.locs, request_states(ws))
    if write:
        run_id = run_for(data_dir, run_id)
        write_stage(out, "next_requests", run_id)
        out = read_stage(spark, "next_requests", run_id)
    return out.select("geocoder", "location_id", "n_locations", "n_attempts")
