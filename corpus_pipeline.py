"""Prepare a document table for training: filter, deduplicate, clean and mix.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before kept and returns a table that is written before the next step reads it,
so a failure repeats one step at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm.decontaminate import find_passages
from tractlens.llm.jaccard_join import group_similar
from tractlens.llm.line_dedup import drop_shared_lines, update_index
from tractlens.llm.line_quality import ACCEPTED, fit_quality, score_quality
from tractlens.llm.source_mix import measure, mix_sources, training_order
from tractlens.session import shared_folder
from tractlens.sources.stages import broadcast_if_small


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose lines look bad to a model fitted on the labels."""
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, model).where(F.col("score") >= ACCEPTED).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep lines that documents share only in the first; drop documents left empty by that."""
    cleaned = drop_shared_lines(docs, update_index(None, added=docs))
    emptied = (F.col("n_dropped") > 0) & ~F.rlike("text", F.lit(r"[^\x20\x09-\x0D]"))
    return (cleaned.where(~emptied)
            .withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares most of its 5-word shingles.

    Documents without an id cannot be told apart and all stay.
    """
    later = group_similar(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(broadcast_if_small(later.checkpoint()), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where("not contaminated").select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights; in training order."""
    return training_order(mix_sources(measure(docs)))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_by_weight),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
