"""Session settings the library relies on.

``configure`` applies the SQL settings every job here assumes (UTC session
time, adaptive execution with skew-join splitting).  ``local_session`` builds
a local session for trials and tests; on a cluster the session comes from the
platform and only ``configure`` is applied.
"""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs assume; returns the session."""
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and every executor can read and write.

    This is ``spark.checkpoint.dir``.  A purely local session that names none
    gets a fresh temporary folder; any other session must name one, because
    executors on other machines do not see the driver's own disk.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return context.getCheckpointDir()


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  scratch_dir: str | None = None) -> SparkSession:
    """A local session with the UI off.

    ``scratch_dir`` becomes its checkpoint folder; without it the session
    keeps the one its defaults name, or ``shared_folder`` makes one.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tractlens")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("TRACTLENS_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if scratch_dir:
        builder = builder.config("spark.checkpoint.dir", os.path.join(scratch_dir, "checkpoints"))
    for key, value in SQL_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    shared_folder(spark)
    spark.sparkContext.setLogLevel("ERROR")
    return spark
