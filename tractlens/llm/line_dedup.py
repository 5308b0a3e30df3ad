"""Drop lines that repeat across documents, so that it can be undone.

An index remembers which documents hold each line (exact reference counts)
and, for every shard of lines, a cuckoo filter of those that two or more
documents share.  Documents can be added to and removed from the index; the
filters follow.  A line of a document first asks the filter of its shard, and
only lines that pass are looked up in the exact table.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm.batches import document_id, in_slices, map_batches, utf8
from tractlens.llm.cuckoo import CuckooFilter
from tractlens.llm.skew import join_skewed
from tractlens.session import shared_folder

MIN_CHARS = 10
SHARDS = 64
#: Tasks that share the lines of one shard.
SPREAD = 8


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A 128-bit hash of the line without outer white space and letter case.

    Lines of fewer than ``min_chars`` code points have no key.
    """
    line = line.strip().lower()  # for bytes, both treat ASCII only
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def hashes(keys: pa.Array) -> np.ndarray:
    """The first 64 bits of each key."""
    joined = b"".join(keys.to_pylist())
    return np.frombuffer(joined, np.uint64)[::2]


class LineIndex(NamedTuple):
    """``references(key, doc, refs)`` and ``filters(shard, tables)``."""

    references: DataFrame
    filters: DataFrame
    min_chars: int


def document_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``key, doc`` for every different line of every row of ``docs``."""
    def run(batches):
        for batch in in_slices(batches, "text"):
            keys, owners = [], []
            for doc, text in zip(batch.column("doc").to_pylist(), utf8(batch.column("text"))):
                own = {line_key(line, min_chars) for line in text.split(b"\n")} - {None}
                keys += own
                owners += [doc] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(owners, pa.int64())],
                                             ["key", "doc"])

    return docs.select(document_id().alias("doc"), "text").mapInArrow(run, "key binary, doc long")


def shared_lines(references: DataFrame) -> DataFrame:
    """``key, n_docs, first_doc`` of lines that two or more documents hold."""
    return (
        references.groupBy("key").agg(F.count("*").alias("n_docs"), F.min("doc").alias("first_doc"))
        .where("n_docs > 1")
    )


def shard_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SHARDS)).cast("int")


def update_index(index: LineIndex | None, added: DataFrame | None = None,
                 removed: DataFrame | None = None, min_chars: int = MIN_CHARS) -> LineIndex:
    """The index after adding and removing documents; None starts a new one.

    Remove a document with the text that it was added with.  Adding a set of
    documents and removing it again leaves the results of ``drop_shared_lines``
    as they were.
    """
    changes = [document_lines(docs, index.min_chars if index else min_chars).withColumn("refs", F.lit(sign))
               for docs, sign in ((added, 1), (removed, -1)) if docs is not None]
    spark = changes[0].sparkSession
    shared_folder(spark)
    rows = changes[0] if len(changes) == 1 else changes[0].union(changes[1])
    if index:
        rows = rows.union(index.references)
    references = (rows.groupBy("key", "doc").agg(F.sum("refs").alias("refs")).where("refs > 0")
                  .checkpoint())
    now = shared_lines(references).select("key")
    if index:
        before = shared_lines(index.references).select("key")
        steps = (now.join(before, "key", "left_anti").withColumn("step", F.lit(1))
                 .union(before.join(now, "key", "left_anti").withColumn("step", F.lit(-1))))
        steps = steps.withColumn("shard", shard_of(F.col("key"))).unionByName(index.filters, True)
    else:
        steps = now.select("key", F.lit(1).alias("step"), shard_of(F.col("key")).alias("shard"),
                           F.lit(None).cast("array<binary>").alias("tables"))
    filters = (
        steps.repartition(SHARDS, "shard").sortWithinPartitions("shard", F.col("tables").isNull())
        .select("shard", "tables", "key", "step").mapInArrow(_update_filters, "shard int, tables array<binary>")
    )
    return LineIndex(references, filters.checkpoint(), index.min_chars if index else min_chars)


def _by_shard(batches):
    """Cut sorted batches where the shard changes; yield shard and rows."""
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1), len(shards)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield int(shards[start]), batch.slice(start, end - start)


def _stored_filter(rows: pa.RecordBatch) -> tuple[CuckooFilter | None, pa.RecordBatch]:
    """The filter in the first row, if it holds one, and the rows of lines."""
    tables = rows.column("tables")[0].as_py()
    if tables is None:
        return None, rows
    n = rows.num_rows - rows.column("tables").null_count
    return CuckooFilter(tables), rows.slice(n)


def _update_filters(batches):
    current, held = None, None

    def done():
        return pa.RecordBatch.from_arrays(
            [pa.array([current], pa.int32()), pa.array([held.to_bytes()], pa.list_(pa.binary()))],
            ["shard", "tables"])

    for shard, rows in _by_shard(batches):
        if shard != current:
            if held:
                yield done()
            current, held = shard, CuckooFilter()
        stored, rows = _stored_filter(rows)
        held = stored or held
        if rows.num_rows:
            keys, steps = hashes(rows.column("key")), rows.column("step").to_numpy()
            held.add(keys[steps > 0])
            held.remove(keys[steps < 0])
    if held:
        yield done()


def _passing(batches):
    """Lines that the filter ahead of them in the same shard lets through."""
    current, held = None, CuckooFilter()
    for shard, rows in _by_shard(batches):
        if shard != current:
            current, held = shard, CuckooFilter()
        stored, rows = _stored_filter(rows)
        held = stored or held
        if rows.num_rows:
            found = pa.array(held.contains(hashes(rows.column("key"))))
            yield rows.select(["key", "doc"]).filter(found)


def drop_shared_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Take lines out of every document that an earlier document also holds.

    Lines are compared without outer white space and ASCII letter case; those
    of fewer than the index's ``min_chars`` characters always stay.  A line
    that several indexed documents hold stays only in the one with the
    smallest ``doc_id``, there in all its places.  ``text`` gets the remaining
    lines; ``n_lines`` and ``n_dropped`` are added.  A null or empty text is
    one empty line.  Rows with the same id count as one document, rows
    without id as one that comes last.
    """
    part = F.pmod(F.xxhash64("doc"), F.lit(SPREAD)).cast("int")
    lines = (document_lines(docs, index.min_chars)
             .select("key", "doc", shard_of(F.col("key")).alias("shard"), part.alias("part"),
                     F.lit(None).cast("array<binary>").alias("tables")))
    filters = index.filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    maybe = (
        lines.unionByName(filters, True).repartition("shard", "part")
        .sortWithinPartitions("part", "shard", F.col("tables").isNull())
        .select("key", "doc", F.expr(f"part * {SHARDS} + shard").alias("shard"), "tables")
        .mapInArrow(_passing, "key binary, doc long").checkpoint()
    )
    repeated = join_skewed(maybe, shared_lines(index.references), "key", "n_docs").where("doc <> first_doc")
    drops = repeated.groupBy("doc").agg(F.collect_set("key").alias("dropped_keys"))
    names = docs.drop("n_lines", "n_dropped").columns
    joined = (docs.drop("dropped_keys").withColumn("_doc", document_id())
              .join(drops.withColumnRenamed("doc", "_doc"), "_doc", "left"))

    min_chars = index.min_chars

    def clean(batch):
        out = {"text": [], "n_lines": [], "n_dropped": []}
        for text, keys in zip(utf8(batch.column("text")), batch.column("dropped_keys").to_pylist()):
            lines = kept = text.split(b"\n")
            if keys:
                keys = set(keys)
                kept = [line for line in lines if line_key(line, min_chars) not in keys]
            out["text"].append(b"\n".join(kept).decode())
            out["n_lines"].append(len(lines))
            out["n_dropped"].append(len(lines) - len(kept))
        return out

    added = ["n_lines", "n_dropped"]
    return map_batches(joined, clean, "text string, n_lines long, n_dropped long", names).select(*names, *added)


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document, with a digest of what stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = drop_shared_lines(docs, update_index(None, added=docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
