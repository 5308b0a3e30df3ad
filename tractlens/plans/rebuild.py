"""Rebuild every stage table from the stored inputs, in order, resumably.

Stages run in order -- location classes, tracts, comparison, best tier,
centroids -- and each later stage reads the table the earlier one wrote, so
lineage is cut at every stage boundary.  Every table is written whole as a
new version under one run id (see ``sources.stages``): readers keep seeing
the previous complete version until a new one is committed, and a run
restarted with the same id skips the stages already committed and resumes
at the first unfinished one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.plans.candidates import census_tracts_from
from tractlens.plans.strategies import best_centroid_from, best_tier_from
from tractlens.plans.workspace import COMPARED_TABLES, Workspace
from tractlens.sources.stages import read_stage, run_for, stage_done, write_stage

STAGE_TABLES = ["loc_class", "reference_census", "candidate_census", "comparison",
                "best_tier", "best_centroid"]


def rebuild(spark: SparkSession, data_dir: str, run_id: str | None = None,
            root: str | None = None) -> tuple[str, dict[str, DataFrame]]:
    """Write all stage tables for ``run_id``; return the id and the tables read back.

    Without a run id the last unfinished run over the same input files goes
    on, or a new one starts.
    """
    ws = Workspace(spark, data_dir)
    if run_id is None:
        inputs, number = ws.inputs_version(*COMPARED_TABLES), 0
        while stage_done(spark, STAGE_TABLES[-1], f"{inputs}-{number}", root):
            number += 1
        run_id = f"{inputs}-{number}"
    else:
        run_id = run_for(data_dir, run_id)
    tables: dict[str, DataFrame] = {}

    def stage(name: str, build) -> DataFrame:
        if not stage_done(spark, name, run_id, root):
            write_stage(build(), name, run_id, root)
        tables[name] = read_stage(spark, name, run_id, root)
        return tables[name]

    stage("loc_class", lambda: ws.classes)
    census = None

    def tracts() -> DataFrame:
        nonlocal census
        if census is None:
            census = census_tracts_from(ws)
        return census

    stage("reference_census", lambda: tracts().where(F.col("kind") == "reference")
          .drop("kind"))
    stage("candidate_census", lambda: tracts().where(F.col("kind") == "candidate")
          .drop("kind"))
    cmp = stage("comparison", lambda: ws.comparison(materialize=False))
    best = stage("best_tier", lambda: best_tier_from(cmp))
    stage("best_centroid", lambda: best_centroid_from(ws, best))
    return run_id, tables


def rebuild_analytic_datasets(spark: SparkSession, data_dir: str,
                              run_id: str | None = None) -> DataFrame:
    """Rebuild the stage tables; one row per table with its row count."""
    _, tables = rebuild(spark, data_dir, run_id)
    counts = [(name, tables[name].count()) for name in STAGE_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
