"""How census tracts of 2010 and 2020 lie on each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.operators.overlay import shared_ground, with_area
from tractlens.sources.stages import read_stage, reuse, run_for, write_stage
from tractlens.sources.tables import read_table

#: Tracts that share less, in square metres, only touch.
MIN_SHARED_M2 = 1.0


def crosswalk_of(old: DataFrame, new: DataFrame) -> DataFrame:
    """``geoid10, geoid, area_km2, share_2010, share_2020`` from ``key, rings`` of both years.

    Tracts without a partner keep one row.
    """
    old, new = reuse(with_area(old)), reuse(with_area(new))
    shared = reuse(shared_ground(old, new).where(F.col("area_m2") >= MIN_SHARED_M2))
    both = (shared.join(old.select(F.col("key").alias("a"), F.col("area_m2").alias("whole_a")), "a")
            .join(new.select(F.col("key").alias("b"), F.col("area_m2").alias("whole_b")), "b")
            .select(F.col("a").alias("geoid10"), F.col("b").alias("geoid"), (F.col("area_m2") / 1e6).alias("area_km2"),
                    (F.col("area_m2") / F.col("whole_a")).alias("share_2010"),
                    (F.col("area_m2") / F.col("whole_b")).alias("share_2020")))
    for side, end, name in ((old, "a", "geoid10"), (new, "b", "geoid")):
        alone = side.select(F.col("key").alias(end)).join(shared, end, "left_anti")
        both = both.unionByName(alone.select(F.col(end).alias(name)), allowMissingColumns=True)
    return both


def tract_crosswalk(spark: SparkSession, data_dir: str, write: bool = True, run_id: str | None = None) -> DataFrame:
    """Shared area of every 2010 and 2020 tract, to carry area-level data from one year to the other."""
    old = read_table(spark, data_dir, "tracts_2010").select(F.col("geoid10").alias("key"), "rings")
    new = read_table(spark, data_dir, "tracts_2020").select(F.col("geoid").alias("key"), "rings")
    out = crosswalk_of(old, new)
    if write:
        run_id = run_for(data_dir, run_id)
        write_stage(out, "tract_crosswalk", run_id)
        return read_stage(spark, "tract_crosswalk", run_id)
    return out
