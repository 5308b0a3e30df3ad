"""Declared input schemas and table loading.

Every input is read under a declared ``StructType`` so that a drifting file
fails loudly instead of silently changing types downstream.  Tables live as
``<data_dir>/<name>.parquet``; column pruning and filter push-down happen in
the Parquet scan because every consumer selects only what it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractlens.sources.stages import read_stage, run_for, write_stage

RINGS = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))

NOMINATIM_ADDRESS = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("house_number", "road", "neighbourhood", "city", "county",
                 "state", "postcode", "country", "country_code")
])

SCHEMAS: dict[str, T.StructType] = {
    "reference_locs": T.StructType([
        T.StructField("location_id", T.LongType()),
        T.StructField("location_source_value", T.StringType()),
        T.StructField("address_1", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("state_abbr", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]),
    "postgis_gc": T.StructType([
        T.StructField("location_id", T.StringType()),
        T.StructField("result_id", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
    ]),
    "degauss_gc": T.StructType([
        T.StructField("location_id", T.StringType()),
        T.StructField("result_id", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("precision", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]),
    "nominatim_gc": T.StructType([
        T.StructField("location_id", T.StringType()),
        T.StructField("result_id", T.IntegerType()),
        T.StructField("place_id", T.LongType()),
        T.StructField("lat", T.StringType()),
        T.StructField("lon", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("class", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("importance", T.DoubleType()),
        T.StructField("address", NOMINATIM_ADDRESS),
    ]),
    "geocode_responses": T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("geocoder", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("request_text", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "tracts_2020": T.StructType([
        T.StructField("geoid", T.StringType()),
        T.StructField("part_id", T.IntegerType()),
        T.StructField("rings", RINGS),
    ]),
    "tracts_2010": T.StructType([
        T.StructField("geoid10", T.StringType()),
        T.StructField("part_id", T.IntegerType()),
        T.StructField("rings", RINGS),
    ]),
    "state_bounds": T.StructType([
        T.StructField("stusps", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("statefp", T.StringType()),
        T.StructField("part_id", T.IntegerType()),
        T.StructField("rings", RINGS),
    ]),
    "tribal_areas": T.StructType([
        T.StructField("area_id", T.IntegerType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("part_id", T.IntegerType()),
        T.StructField("rings", RINGS),
    ]),
    "ruca_codes": T.StructType([
        T.StructField("geoid10", T.StringType()),
        T.StructField("ruca", T.StringType()),
    ]),
}

GEOCODERS = ("postgis", "degauss", "nominatim")
CANDIDATE_TABLES = {"postgis": "postgis_gc", "degauss": "degauss_gc",
                    "nominatim": "nominatim_gc"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files under a schema, columns in the schema's order.

    Fields may be quoted, with inner quotes doubled, and then hold commas and
    line breaks; a backslash is an ordinary character and white space is kept.
    A field that is empty or exactly ``NA`` is missing.  Where lines end in CR LF,
    that pair inside a field is read as LF.  A file is read by one
    task, as only its start tells which line breaks end a record; publish large
    tables as many files in one folder.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    rows = (spark.read.schema(text).option("header", True).option("enforceSchema", False)
            .option("multiLine", True).option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("maxCharsPerColumn", -1).option("mode", "FAILFAST").csv(path))
    present = {f.name: F.when(~F.col(f.name).isin("", "NA"), F.col(f.name)) for f in schema}
    return rows.select([present[f.name].cast(f.dataType).alias(f.name) for f in schema])


def import_locations(spark: SparkSession, path: str, run_id: str | None = None) -> DataFrame:
    """Store the location table published as CSV at ``path`` for the later stages."""
    run_id = run_for(path, run_id)
    write_stage(read_csv(spark, path, SCHEMAS["reference_locs"]), "locations", run_id)
    return read_stage(spark, "locations", run_id)
