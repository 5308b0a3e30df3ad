"""Structured Streaming over the geocoder reply log.

``stream_replies_to_candidates`` keeps, per request, the candidates of its
latest usable reply while replies arrive, late ones included.  Each
micro-batch is merged into two versioned tables with ``foreachBatch``: the
chosen reply per request (its fetch time and log id, so a late, older reply
can never replace a newer one, even when the newer one was empty) and the
candidate rows of those replies.  The version written for a batch is named
by the batch id, so a batch replayed after a restart finds its version
already committed (or rewrites it identically): no reply is lost or applied
twice.  Unreadable status-200 bodies go to a quarantine table per batch.

``stream_request_outcomes`` counts reply outcomes per geocoder and hour of
fetch.  Copies of a log line are dropped by log id, and the counts are a
streaming aggregation whose state lives in the checkpoint; every batch
writes the complete (small) result as a new version.

Both jobs take their checkpoint and table folder from the session's stage
folder (``tractlens.stage.dir`` or ``spark.checkpoint.dir``), which must be
shared storage on a cluster.  They go on from there while files are only added
to the log; once a file has changed or gone, they read the whole log anew.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.plans.retry import INGEST_COLUMNS, latest_usable, quarantined_replies
from tractlens.sources.responses import candidate_rows
from tractlens.sources.stages import (
    committed_path,
    listed_files,
    new_run_id,
    read_stage,
    stage_dir,
    stage_versions,
    write_stage,
)
from tractlens.sources.tables import SCHEMAS

REPLY_FILE_GLOB = "geocode_responses*.parquet"
KEYS = ["geocoder", "location_id"]
STATE_COLUMNS = ["geocoder", "location_id", "fetched_at", "response_id"]
LOG_FILE_SCHEMA = "start string, path string, length long, modified long"


def _job_root(spark: SparkSession, job: str, source_dir: str) -> str:
    """The folder of the job's checkpoint and tables for the log as it is now.

    The file source knows files by name only: it skips a replaced file and
    keeps the rows of a deleted one.  The files of the log are therefore noted
    with size and modification time, and a new folder is begun when one of
    those noted is no longer there unchanged.
    """
    source_dir = source_dir.rstrip("/")
    digest = hashlib.sha1(source_dir.encode()).hexdigest()[:12]
    base = f"{stage_dir(spark)}/streams/{job}-{digest}"
    files = set(map(tuple, listed_files(spark, f"{source_dir}/{REPLY_FILE_GLOB}").collect()))
    noted, start = set(), None
    if stage_versions(spark, f"{base}/log_files"):
        rows = read_stage(spark, "log_files", root=base).collect()
        noted, start = {tuple(r)[1:] for r in rows}, rows[0]["start"]
    if start is None or noted - files:
        start = new_run_id()
    if files and files != noted:
        write_stage(spark.createDataFrame([(start, *file) for file in files], LOG_FILE_SCHEMA),
                    "log_files", new_run_id(), base)
    return f"{base}/{start}"


def reply_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The reply log as a file stream.

    The log may be files beside the other tables or folders of part files.
    Files count however old they are when they are added.  All files that wait
    make one batch unless ``files_per_batch`` limits them: every batch merges
    into the tables and state of all earlier ones, so the cost of many small
    batches grows with the square of the log.
    """
    reader = spark.readStream.schema(SCHEMAS["geocode_responses"]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source_dir.rstrip('/')}/{REPLY_FILE_GLOB}")


def _batch_version(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _previous(spark: SparkSession, root: str, table: str, batch_id: int,
              empty_schema: str) -> DataFrame:
    """The newest committed version written by an earlier batch, or empty."""
    earlier = [v for v in stage_versions(spark, f"{root}/{table}")
               if v.split(".attempt-")[0] < _batch_version(batch_id)]
    if not earlier:
        return spark.createDataFrame([], empty_schema)
    path = committed_path(spark, root, table, earlier[-1].split(".attempt-")[0])
    return spark.read.parquet(path)


STATE_SCHEMA = "geocoder string, location_id string, fetched_at timestamp, response_id bigint"
CANDIDATE_SCHEMA = ("location_id string, geocoder string, result_id int, rating double, "
                    "score double, precision string, place_id bigint, lat double, lon double, "
                    "fetched_at timestamp")


def merge_reply_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Merge one micro-batch of replies into the chosen-reply and candidate tables."""
    spark = batch.sparkSession
    version = _batch_version(batch_id)
    write_stage(quarantined_replies(batch), "reply_quarantine", version, root)
    state = _previous(spark, root, "reply_state", batch_id, STATE_SCHEMA)
    cands = _previous(spark, root, "candidates", batch_id, CANDIDATE_SCHEMA)
    best = latest_usable(batch).withColumnRenamed("request_key", "location_id")
    prev = state.select(*KEYS, F.struct("fetched_at", "response_id").alias("__prev"))
    newer = (best.join(prev, KEYS, "left")
             .where(F.col("__prev").isNull()
                    | (F.struct("fetched_at", "response_id") > F.col("__prev")))
             .drop("__prev"))
    newer_keys = newer.select(*KEYS)
    new_state = (state.join(newer_keys, KEYS, "left_anti")
                 .unionByName(newer.select(*STATE_COLUMNS)))
    new_rows = candidate_rows(newer, key="location_id").select(*INGEST_COLUMNS)
    new_cands = cands.join(newer_keys, KEYS, "left_anti").unionByName(new_rows)
    # Candidates first, then the state: a replay after a stop between the two
    # recomputes both from the previous versions and skips what is committed.
    write_stage(new_cands, "candidates", version, root)
    write_stage(new_state, "reply_state", version, root)


def stream_replies_to_candidates(spark: SparkSession, source_dir: str,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Run the reply stream to the end of the available log; return the candidates."""
    root = _job_root(spark, "reply_candidates", source_dir)
    query = (reply_stream(spark, source_dir, files_per_batch).writeStream
             .foreachBatch(lambda df, bid: merge_reply_batch(df, bid, root))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    _job_root(spark, "reply_candidates", source_dir)  # notes files added meanwhile
    versions = stage_versions(spark, f"{root}/candidates")
    if not versions:
        return spark.createDataFrame([], CANDIDATE_SCHEMA)
    path = committed_path(spark, root, "candidates", versions[-1].split(".attempt-")[0])
    return spark.read.parquet(path).select(*INGEST_COLUMNS)


def hour_start(ts="fetched_at"):
    """Start of the UTC hour of a timestamp, independent of the session zone."""
    seconds = F.unix_seconds(F.col(ts))
    return F.timestamp_seconds(F.floor(seconds / 3600) * 3600)


def outcome_counts(replies: DataFrame) -> DataFrame:
    """Reply outcomes per geocoder and hour (works on a batch or a stream)."""
    from tractlens.sources.responses import with_parsed
    parsed = with_parsed(replies)
    status = F.col("status")
    return parsed.groupBy("geocoder", hour_start().alias("hour_start")).agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_if(status == 200).alias("ok"),
        F.count_if(status == 429).alias("rate_limited"),
        F.count_if(status.between(500, 599)).alias("server_error"),
        F.count_if(status.isNull()).alias("timeout"),
        F.count_if(F.col("usable")).alias("usable"),
        F.count_if(F.col("usable") & (F.size("parsed") > 0)).alias("with_results"))


def stream_request_outcomes(spark: SparkSession, source_dir: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Run the outcome counts over the available log; return the final table."""
    root = _job_root(spark, "request_outcomes", source_dir)
    counts = outcome_counts(reply_stream(spark, source_dir, files_per_batch)
                            .dropDuplicates(["response_id"]))

    def publish(df: DataFrame, batch_id: int) -> None:
        version = _batch_version(batch_id)
        if committed_path(spark, root, "outcomes", version):
            # written before a stop; the batch must still run to save its counts
            df.write.format("noop").mode("overwrite").save()
        write_stage(df, "outcomes", version, root)

    query = (counts.writeStream.outputMode("complete")
             .foreachBatch(publish)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    _job_root(spark, "request_outcomes", source_dir)  # notes files added meanwhile
    versions = stage_versions(spark, f"{root}/outcomes")
    if not versions:
        return outcome_counts(spark.createDataFrame([], SCHEMAS["geocode_responses"]))
    path = committed_path(spark, root, "outcomes", versions[-1].split(".attempt-")[0])
    return spark.read.parquet(path)


def stream_responses_to_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: candidates of the latest usable reply per request, via the stream."""
    return stream_replies_to_candidates(spark, data_dir)


def streaming_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: reply outcomes per geocoder and hour, via the stream."""
    return stream_request_outcomes(spark, data_dir)


# Reference SQL (DuckDB, input tables as views): the final outcome counts.
STREAMING_REQUEST_OUTCOMES_SQL = """
WITH log AS (SELECT DISTINCT * FROM geocode_responses),
r AS (
  SELECT *, status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false)
            AS usable
  FROM log
)
SELECT geocoder, time_bucket(INTERVAL 1 HOUR, fetched_at) AS hour_start,
       count(*) AS replies,
       count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status = 429) AS rate_limited,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_error,
       count(*) FILTER (WHERE status IS NULL) AS timeout,
       count(*) FILTER (WHERE usable) AS usable,
       count(*) FILTER (WHERE CASE WHEN usable THEN json_array_length(body) > 0 END)
         AS with_results
FROM r GROUP BY ALL
"""
