"""The tract-to-RUCA crosswalk and the RUCA code definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.sources.tables import read_table

# Rural-urban commuting area (RUCA) primary codes, 2010: code, urban flag and
# the official description.  Codes 1-3 are urban, 4-10 and 99 nonurban.
RUCA_DEFINITIONS = [
    ("1", "urban", "Metropolitan area core: primary flow within an urbanized area (UA)"),
    ("2", "urban", "Metropolitan area high commuting: primary flow 30% or more to a UA"),
    ("3", "urban", "Metropolitan area low commuting: primary flow 10% to 30% to a UA"),
    ("4", "nonurban", "Micropolitan area core: primary flow within an urban cluster of 10,000 to 49,999 (large UC)"),
    ("5", "nonurban", "Micropolitan high commuting: primary flow 30% or more to a large UC"),
    ("6", "nonurban", "Micropolitan low commuting: primary flow 10% to 30% to a large UC"),
    ("7", "nonurban", "Small town core: primary flow within an urban cluster of 2,500 to 9,999 (small UC)"),
    ("8", "nonurban", "Small town high commuting: primary flow 30% or more to a small UC"),
    ("9", "nonurban", "Small town low commuting: primary flow 10% to 30% to a small UC"),
    ("10", "nonurban", "Rural areas: primary flow to a tract outside a UA or UC"),
    ("99", "nonurban", "Not coded: Census tract has zero population and no rural-urban identifier information"),
]


def ruca_definitions(spark: SparkSession) -> DataFrame:
    """The 11-row code table; small and fixed, so always safe to broadcast."""
    return spark.createDataFrame(RUCA_DEFINITIONS, "ruca string, ruca_urban string, ruca_desc string")


def clean_crosswalk(raw: DataFrame, key: str = "geoid10", code: str = "ruca") -> DataFrame:
    """Keep 11-digit tract keys (drops the title row), one row per distinct pair.

    Keys and codes stay text exactly as given: leading zeros kept, no
    trimming, no numeric conversion.
    """
    return (raw.select(F.col(key).alias("geoid10"), F.col(code).alias("ruca"))
            .where(F.col("geoid10").rlike(r"\A[0-9]{11}\z"))
            .distinct())


def load_ruca_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: the tract-to-RUCA crosswalk as clean text pairs."""
    return clean_crosswalk(read_table(spark, data_dir, "ruca_codes"))


def load_crosswalk_csv(spark: SparkSession, path: str, key_column: str,
                       code_column: str) -> DataFrame:
    """Read a crosswalk exported from the spreadsheet as all-text CSV."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return clean_crosswalk(raw, key_column, code_column)


# Reference SQL (DuckDB, input tables as views).
LOAD_RUCA_CROSSWALK_SQL = """
SELECT DISTINCT geoid10, ruca FROM ruca_codes WHERE regexp_full_match(geoid10, '[0-9]{11}')
"""
