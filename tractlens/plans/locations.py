"""Location stage: prepared locations, polygon lookups, classes, state check.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame; the
``*_from`` variants take a ``Workspace`` so several reports can share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.functions.labels import location_class as class_expr
from tractlens.functions.labels import report_region, territory_flag as territory_expr
from tractlens.plans.workspace import Workspace
from tractlens.sources.stages import read_stage, run_for, write_stage
from tractlens.sources.tables import read_table


def prepare_locations(spark: SparkSession, data_dir: str, write: bool = True,
                      run_id: str | None = None) -> DataFrame:
    """Locations with a known latitude, under the declared schema.

    ``id`` is the location id as decimal text; ``point_ok`` says whether both
    coordinates are present and inside the lon/lat domain.  Rows with a NULL
    latitude are left out; with ``write`` they go to the quarantine table
    ``unlocatable_locations`` and the prepared table is written too.
    """
    prepared = Workspace(spark, data_dir).prepared
    if write:
        run_id = run_for(data_dir, run_id)
        write_stage(unlocatable_locations(spark, data_dir), "unlocatable_locations", run_id)
        write_stage(prepared, "prepared_locations", run_id)
        return read_stage(spark, "prepared_locations", run_id)
    return prepared


def unlocatable_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of ``prepare_locations``: rows whose latitude is NULL."""
    return read_table(spark, data_dir, "reference_locs").where(F.col("latitude").isNull())


def point_in_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (location, containing 2020 tract); unmatched points keep one NULL row."""
    ws = Workspace(spark, data_dir)
    return ws.located(("tract2020",)).select(
        "location_id", F.explode_outer("tract2020_keys").alias("tract_geoid"))


def state_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does each true point lie in the state its address declares?

    ``state_spatial`` is the containing state (the smallest code if the point
    is on a shared border).  ``qc_fail`` is FALSE when any containing state
    matches the declared code, TRUE when none does or the point is in no
    state, and NULL when no code is declared but the point is in a state.
    """
    return Workspace(spark, data_dir).state_check.drop("state_keys")


def tribal_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations whose true point lies in any tribal area (areas act as a union)."""
    ws = Workspace(spark, data_dir)
    n = F.size("tribal_keys")
    return ws.located(("tribal",)).select(
        "location_id",
        F.when(n > 0, F.lit("tribal")).otherwise(F.lit("nontribal")).alias("tribal"),
        n.cast("int").alias("n_areas"))


def territory_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """'state or DC' or 'territory' from the declared state code alone."""
    locs = read_table(spark, data_dir, "reference_locs")
    return locs.select("location_id", territory_expr("state_abbr").alias("state_territory"))


def classify_locations(spark: SparkSession, data_dir: str, write: bool = True,
                       run_id: str | None = None) -> DataFrame:
    """Location class table: territory status, RUCA code and flag, tribal status.

    RUCA codes belong to 2010 tracts, so the point is looked up in the 2010
    layer here; 2020 tracts are never used for classes.  With ``write`` the
    table is written as the ``loc_class`` stage table and read back.
    """
    classes = Workspace(spark, data_dir).classes
    if write:
        run_id = run_for(data_dir, run_id)
        write_stage(classes, "loc_class", run_id)
        return read_stage(spark, "loc_class", run_id)
    return classes


def location_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single four-way class every report groups by."""
    classes = Workspace(spark, data_dir).classes
    return classes.select("location_id",
                          class_expr("state_territory", "tribal", "ruca_urban").alias("loc_class"))


def region_of_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report region of each location from its true 2020 tract's state prefix."""
    ws = Workspace(spark, data_dir)
    tract = F.when(F.size("tract2020_keys") > 0, F.col("tract2020_keys")[0])
    return (ws.located(("tract2020",)).select("location_id", tract.alias("tract_geoid"))
            .withColumn("region", report_region("tract_geoid")))


def region_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of the true points of each map region."""
    ws = Workspace(spark, data_dir)
    tract = F.when(F.size("tract2020_keys") > 0, F.col("tract2020_keys")[0])
    pts = (ws.located(("tract2020",))
           .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
           .select(report_region(tract).alias("region"), "latitude", "longitude"))
    return pts.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("longitude").alias("min_lon"), F.min("latitude").alias("min_lat"),
        F.max("longitude").alias("max_lon"), F.max("latitude").alias("max_lat"))


def locations_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """QC-passing locations per state; states with none show 0.

    The state side is the small, fixed boundary table, so the count per state
    is computed from the location side and joined onto the distinct states.
    """
    ws = Workspace(spark, data_dir)
    checked = ws.state_check.where(F.col("qc_fail") == F.lit(False))
    per_state = (checked.select("location_id", F.explode("state_keys").alias("stusps"))
                 .groupBy("stusps").agg(F.count_distinct("location_id").alias("n_locations")))
    states = ws.table("state_bounds").select("stusps", "name").distinct()
    return (states.join(per_state, "stusps", "left")
            .select("stusps", "name", F.coalesce("n_locations", F.lit(0)).cast("long")
                    .alias("n_locations")))


# Reference SQL (DuckDB, input tables as views).
TERRITORY_FLAG_SQL = """
SELECT location_id,
       CASE WHEN coalesce(state_abbr IN ('AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA',
            'HI','ID','IL','IN','IA','KS','KY','LA','ME','MD','MA','MI','MN','MS','MO','MT',
            'NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC','SD','TN',
            'TX','UT','VT','VA','WA','WV','WI','WY','DC'), false)
            THEN 'state or DC' ELSE 'territory' END AS state_territory
FROM reference_locs
"""

PREPARE_LOCATIONS_SQL = """
SELECT CAST(location_id AS VARCHAR) AS id, location_source_value, address_1, city, state,
       zip, state_abbr, latitude AS lat_input, longitude AS long_input,
       (longitude IS NOT NULL AND latitude BETWEEN -90 AND 90
        AND longitude BETWEEN -180 AND 180) AS point_ok
FROM reference_locs WHERE latitude IS NOT NULL
"""


def locations_per_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations per 2020 tract, zero-filled: where truth data is thin.

    One row per distinct tract of the layer.  ``n_locations`` counts
    locations whose true point the tract contains (a point on a shared edge
    counts in both tracts); ``n_checked`` those that also pass the state
    check.  Counting happens on the location side; the fixed-size tract list
    is joined last.
    """
    ws = Workspace(spark, data_dir)
    located = ws.located(("tract2020",)).select(
        "location_id", F.explode("tract2020_keys").alias("geoid"))
    checked = ws.state_check.select("location_id", "qc_fail")
    per_tract = (located.join(checked, "location_id", "left")
                 .groupBy("geoid").agg(
                     F.count_distinct("location_id").alias("n_locations"),
                     F.count_distinct(F.when(F.col("qc_fail") == F.lit(False),
                                             F.col("location_id"))).alias("n_checked")))
    tracts = ws.table("tracts_2020").select("geoid").distinct()
    return (tracts.join(per_tract, "geoid", "left")
            .select(F.col("geoid").alias("tract_geoid"),
                    F.coalesce("n_locations", F.lit(0)).cast("long").alias("n_locations"),
                    F.coalesce("n_checked", F.lit(0)).cast("long").alias("n_checked")))
