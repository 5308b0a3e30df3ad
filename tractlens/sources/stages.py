"""Stage tables: versioned writes, whole-table replacement, lineage cuts.

A stage table is written as a new version directory
``<stage_dir>/<table>/version=<run_id>`` in append mode, so nothing earlier is
ever deleted and a reader never sees a half-written table: Spark's output
committer only publishes the version directory when the job commits, and
``read_stage`` picks the newest committed version (one holding ``_SUCCESS``).
Writing the same run id again replaces nothing and is skipped, which makes
reruns after a stop idempotent.

The stage folder is taken from the session: ``tractlens.stage.dir`` when set,
else ``<spark.checkpoint.dir>/stages``.  Both must name shared storage on a
cluster.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.session import shared_folder

STAGE_DIR_KEY = "tractlens.stage.dir"


def stage_dir(spark: SparkSession) -> str:
    configured = spark.conf.get(STAGE_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return shared_folder(spark).rstrip("/") + "/stages"


def files_version(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and modification times of files or folders."""
    digest = hashlib.sha1()
    for path in paths:
        fs, hpath = _fs(spark, path)
        for file in fs.listStatus(hpath):
            digest.update(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}\n".encode())
    return digest.hexdigest()


def listed_files(spark: SparkSession, pattern: str) -> DataFrame:
    """``path, length, modified`` (ms) of the files that ``pattern`` names or whose folder it names."""
    fs, hpath = _fs(spark, pattern)
    if not fs.globStatus(hpath):
        return spark.createDataFrame([], "path string, length long, modified long")
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(pattern)
            .select("path", "length", F.unix_millis("modificationTime").alias("modified")))


def new_run_id() -> str:
    """Sortable run id: UTC time plus a random suffix."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_for(data_dir: str, run_id: str | None) -> str:
    """The run id for one data folder; the same name on another folder is another run."""
    return f"{run_id or new_run_id()}-{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _committed(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(hpath))


def stage_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed version ids of one stage table, oldest first."""
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    versions = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            if _committed(spark, f"{table_dir}/{name}"):
                versions.append(name[len("version="):])
    return sorted(versions)


def write_stage(df: DataFrame, table: str, run_id: str,
                root: str | None = None) -> str:
    """Write ``df`` as version ``run_id`` of stage ``table``; return its path.

    A version that is already committed is left as it is (idempotent rerun).
    An attempt that stopped before its commit left no ``_SUCCESS``; the new
    attempt goes to a fresh sibling directory rather than mixing with it.
    """
    spark = df.sparkSession
    base = (root or stage_dir(spark)).rstrip("/")
    done = committed_path(spark, base, table, run_id)
    if done is not None:
        return done
    path = f"{base}/{table}/version={run_id}"
    if _exists(spark, path):
        path = f"{path}.attempt-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return path


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed_path(spark: SparkSession, base: str, table: str, run_id: str) -> str | None:
    fs, hpath = _fs(spark, f"{base}/{table}")
    if not fs.exists(hpath):
        return None
    prefix = f"version={run_id}"
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name == prefix or name.startswith(prefix + ".attempt-"):
            if _committed(spark, f"{base}/{table}/{name}"):
                return f"{base}/{table}/{name}"
    return None


def stage_done(spark: SparkSession, table: str, run_id: str,
               root: str | None = None) -> bool:
    base = (root or stage_dir(spark)).rstrip("/")
    return committed_path(spark, base, table, run_id) is not None


def read_stage(spark: SparkSession, table: str, run_id: str | None = None,
               root: str | None = None) -> DataFrame:
    """Read one committed version of a stage table (the newest by default)."""
    base = (root or stage_dir(spark)).rstrip("/")
    if run_id is None:
        versions = stage_versions(spark, f"{base}/{table}")
        if not versions:
            raise FileNotFoundError(f"no committed version of stage {table}")
        run_id = versions[-1].split(".attempt-")[0]
    path = committed_path(spark, base, table, run_id)
    if path is None:
        raise FileNotFoundError(f"stage {table} has no committed version {run_id}")
    return spark.read.parquet(path)


def reuse(df: DataFrame) -> DataFrame:
    """Cut lineage of a DataFrame that several later plans read.

    With a checkpoint folder configured the data is checkpointed there
    (reliable: survives executor loss without recomputing the lineage);
    otherwise it is persisted memory-and-disk and recomputed on loss.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.checkpoint.dir", None):
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def stored(df: DataFrame, table: str) -> DataFrame:
    """``df`` written once as a stage table, for later plans that each read some of its columns.

    A checkpoint keeps whole uncompressed rows, so for tables that grow with the
    input this takes far less room than ``reuse``.
    """
    return df.sparkSession.read.parquet(write_stage(df, table, new_run_id()))


BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small; else leave it to a shuffle join.

    The count runs on the (small) side itself, once, before the join is
    planned; above the bound the join falls back to a sort-merge or
    shuffled hash join chosen by the planner.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
