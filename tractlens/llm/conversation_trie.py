"""A trie of conversations: which ones begin with the same turns, and what that saves.

Every different sequence of first turns is a node.  Conversations that share a
node need its text only once, in training batches as in a cache of prefixes.

A node is known by a digest of its turns.  Most conversations share only a few
turns and then go on alone, so digests are first counted in a count-min sketch
of bounded size.  Its counts are never too low: an estimate of one proves that
a node has a single conversation.  Such nodes are complete where they are.
Only nodes that may be shared are shuffled and grouped exactly.  If the sketch
is too small for the corpus, more nodes are grouped and the result is the same.

What a node saves needs no walk through the trie.  A conversation repeats an
earlier one down to some depth, which is one number; each node adds up what its
conversations repeat below it.

Turns are ordered by ``turn`` (null first), then by role and a digest of the
text.  Null roles and texts are empty.  Turns without ``conv_id`` belong to no
conversation and are left out.  Repeated rows are repeated turns.  Without
conversations there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tractlens.llm.skew import join_skewed
from tractlens.session import shared_folder

#: Digests of prefixes are polynomials in a fixed base modulo this prime.
PRIME = 2**127 - 1
BASE = int.from_bytes(hashlib.sha256(b"prefix").digest()) % PRIME
ROOT = bytes(16)

#: The sketch has this many rows of counters, each at most ``MAX_WIDTH`` bytes long.
SKETCH_ROWS = 3
MAX_WIDTH = 1 << 23
SKETCH_PART = 1 << 16

CHAIN = ("block int, conv_id long, depth long, parent binary, node binary, chars long, before long, "
         "last boolean")

NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                "ends_sha256"]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _map_rows(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], ddl: str) -> DataFrame:
    """Rows that ``work`` makes from the Arrow batches of each partition."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def run(batches):
        rows = work(batches)
        while part := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)],
                                             schema=schema)

    return df.mapInArrow(run, ddl)


def _extend(state: int, other: int, turns: int) -> int:
    """The digest of one run of turns followed by another of so many turns."""
    return (state * pow(BASE, turns, PRIME) + other) % PRIME


def chain_turns(turns: DataFrame) -> DataFrame:
    """Each turn with the digest of its conversation up to there.

    Turns are sorted over all tasks, so a conversation of any length is dealt
    to several; what a task's first conversation had before is added after.
    ``before`` counts the characters of earlier turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256))

    def chain(batches):
        block, current, held = TaskContext.get().partitionId(), None, None
        for conv_id, _, _, digest, chars in _rows(batches):
            if held:
                yield *held, conv_id != current
            if conv_id != current:
                current, depth, state, before = conv_id, 0, 0, 0
            parent, depth = state, depth + 1
            state = (state * BASE + int.from_bytes(digest)) % PRIME
            held = block, conv_id, depth, parent.to_bytes(16), state.to_bytes(16), chars, before
            before += chars
        if held:
            yield *held, True

    shared_folder(turns.sparkSession)
    ordered = (
        turns.where("conv_id is not null")
        .select("conv_id", "turn", role.alias("role"), said.alias("said"), F.length(text).cast("long").alias("chars"))
        .repartitionByRange("conv_id", "turn", "role", "said")
        .sortWithinPartitions("conv_id", "turn", "role", "said")
    )
    return _join_blocks(_map_rows(ordered, chain, CHAIN).checkpoint())


def _join_blocks(local: DataFrame) -> DataFrame:
    """Continue conversations that lie in several blocks; there is one row of ends per block."""
    end = F.struct("conv_id", "depth", "node", (F.col("before") + F.col("chars")).alias("chars"))
    ends = local.groupBy("block").agg(F.min("conv_id").alias("first"), F.max(end).alias("end")).orderBy("block")
    carried, cut, previous = {}, {}, None
    for row in ends.collect():
        conv_id, depth, node, chars = row["end"]
        state = int.from_bytes(node)
        if previous and previous[1] == row["first"]:
            carried[row["block"]] = previous[1:]
            cut[previous[0]] = previous[1], previous[5]
        total = depth, state, chars
        if previous and previous[1] == conv_id:
            total = previous[2] + depth, _extend(previous[3], state, depth), previous[4] + chars
        previous = row["block"], conv_id, *total, depth
    if not carried:
        return local

    def join(batches):
        for block, conv_id, depth, parent, node, chars, before, last in _rows(batches):
            last = last and cut.get(block) != (conv_id, depth)
            if block in carried and carried[block][0] == conv_id:
                _, turns, state, earlier, _ = carried[block]
                parent = _extend(state, int.from_bytes(parent), depth - 1).to_bytes(16)
                node = _extend(state, int.from_bytes(node), depth).to_bytes(16)
                depth, before = depth + turns, before + earlier
            yield block, conv_id, depth, parent, node, chars, before, last

    return _map_rows(local, join, CHAIN)


def _cells(digests: pa.Array, width: int) -> np.ndarray:
    """Where each digest is counted: one counter in each row of the sketch."""
    words = np.frombuffer(b"".join(digests.to_pylist()), ">u4").reshape(-1, 4)[:, 1:1 + SKETCH_ROWS]
    return words % width + np.arange(SKETCH_ROWS) * width


def sketch_nodes(chained: DataFrame, width: int) -> np.ndarray:
    """Count-min sketch of all nodes; counters stop at 2, as only one and more matter."""
    def count(batches):
        counters = np.zeros(SKETCH_ROWS * width, np.uint8)
        for batch in batches:
            cells, times = np.unique(_cells(batch.column("node"), width), return_counts=True)
            counters[cells] = np.minimum(counters[cells] + times, 2)
        for start in range(0, len(counters), SKETCH_PART):
            if (part := counters[start:start + SKETCH_PART]).any():
                yield start, part.tobytes()

    def add(batches):
        sums = {}
        for start, part in _rows(batches):
            sums[start] = np.minimum(sums.get(start, 0) + np.frombuffer(part, np.uint8), 2).astype(np.uint8)
        yield from ((start, part.tobytes()) for start, part in sums.items())

    counted = _map_rows(chained.select("node"), count, "start int, counters binary")
    parts = _map_rows(counted.repartition("start"), add, "start int, counters binary")
    sketch = np.zeros(SKETCH_ROWS * width, np.uint8)
    for row in parts.collect():  # never more than the sketch itself
        sketch[row["start"]:row["start"] + SKETCH_PART] = np.frombuffer(row["counters"], np.uint8)
    return sketch


def screen(chained: DataFrame, max_width: int = MAX_WIDTH) -> DataFrame:
    """Add ``alone`` and ``parent_alone``: whether they are proved to have a single conversation.

    Chance may hide that of a node whose parent is known to be alone.
    """
    width = min(max_width, 1 << (8 * max(chained.count(), 1)).bit_length())
    sketch = chained.sparkSession.sparkContext.broadcast(sketch_nodes(chained, width))

    def look_up(batches):
        for batch in batches:
            alone, above = ((sketch.value[_cells(batch.column(name), width)] == 1).any(axis=1)
                            for name in ("node", "parent"))
            above &= batch.column("depth").to_numpy() > 1  # the root is not in the sketch
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(alone), pa.array(above)],
                                             names=[*batch.schema.names, "alone", "parent_alone"])

    return chained.mapInArrow(look_up, f"{CHAIN}, alone boolean, parent_alone boolean").checkpoint()


def _digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256`` of the ascending, comma-joined ids in ``node, conv_id``.

    Many tasks sort ids and join them into pieces of text; one digest then
    reads the pieces of its node in order and holds one at a time.
    """
    def join(batches):
        node, ids = None, []
        for key, conv_id in _rows(batches):
            if key != node or len(ids) == 50_000:
                if ids:
                    yield node, ids[0], ",".join(map(str, ids))
                node, ids = key, []
            ids.append(conv_id)
        if ids:
            yield node, ids[0], ",".join(map(str, ids))

    def digest(batches):
        node, running = None, None
        for key, _, ids in _rows(batches):
            if key != node:
                if running:
                    yield node, running.hexdigest()
                node, running = key, hashlib.sha256(ids.encode())
            else:
                running.update(b"," + ids.encode())
        if running:
            yield node, running.hexdigest()

    ordered = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = _map_rows(ordered, join, "node binary, first long, ids string")
    return _map_rows(pieces.repartition("node").sortWithinPartitions("node", "first"), digest,
                     "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, max_width: int = MAX_WIDTH) -> DataFrame:
    """One row for each node of the trie of ``turns(conv_id, turn, role, text)``.

    ``conversations(conv_id)`` may name some that have no turns.  A node is
    ``depth`` turns of ``conv_id``, the smallest of its ``n_convs``
    conversations.  ``n_leaves`` and ``saved_tokens`` cover its subtree; what
    is saved is counted in characters.  ``ends_sha256`` is a digest of the
    conversations that end there.
    """
    chained = screen(chain_turns(turns), max_width)
    root = [F.lit(0).cast("long").alias("depth"), F.lit(None).cast("binary").alias("parent"),
            F.lit(ROOT).alias("node"), F.lit(0).cast("long").alias("chars"), F.lit(0).cast("long").alias("before"),
            F.lit(False).alias("parent_alone")]
    fields = ["conv_id", "depth", "parent", "node", "chars", "before", "parent_alone", "last"]
    speaking = chained.where("depth = 1")
    shared = chained.where("not alone").select(fields).unionByName(
        speaking.select("conv_id", *root, F.lit(False).alias("last")))
    if conversations is not None:
        silent = (conversations.where("conv_id is not null").select("conv_id").distinct()
                  .join(speaking.select("conv_id"), "conv_id", "left_anti"))
        shared = shared.unionByName(silent.select("conv_id", *root, F.lit(True).alias("last")))
    first_alone = chained.where("alone and not parent_alone")

    owned = shared.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("parent").alias("parent"), F.first("before").alias("before")
    ).checkpoint()
    children = (owned.select("parent").unionByName(first_alone.select("parent")).where("parent is not null")
                .groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))).checkpoint()
    leaves = owned.join(children, "node", "left_anti")

    # How many characters of a conversation an earlier one has too, and
    # whether it is the first of those that end at a leaf.
    none, one = F.lit(0), F.lit(1)
    facts = [
        owned.select("conv_id", F.col("before").alias("repeated"), none.alias("leaf"), none.alias("rows")),
        leaves.select("conv_id", F.lit(None), one, none),
        first_alone.select("conv_id", "before", one, none),
        shared.select("conv_id", F.when(F.col("last"), F.col("before") + F.col("chars")), none, one),
    ]
    union = facts[0]
    for part in facts[1:]:
        union = union.union(part)
    repeats = union.groupBy("conv_id").agg(
        F.min("repeated").alias("repeated"), F.max("leaf").alias("leaf"), F.sum("rows").alias("rows")).checkpoint()

    nodes = (
        join_skewed(shared, repeats, "conv_id", "rows").groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
            F.first("parent_alone").alias("parent_alone"), F.count("*").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
            F.sum(F.greatest(F.col("repeated") - F.col("before"), F.lit(0))).alias("saved_tokens"))
        .join(children, "node", "left").fillna(0, "n_children")
        .join(_digests(shared.where("last").select("node", "conv_id")), "node", "left").drop("node")
    )
    single = [F.lit(1).cast("long").alias("n_convs"), F.when(F.col("last"), 0).otherwise(1).alias("n_children"),
              F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
              F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).alias("ends_sha256")]
    below = nodes.where("parent is not null and not parent_alone").drop("parent_alone").unionByName(
        first_alone.select("conv_id", "depth", "parent", *single))
    parents = owned.join(children, "node").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("rows"))
    alone = chained.where("alone and parent_alone").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), *single)
    found = (
        join_skewed(below, parents, "parent", "rows").drop("parent", "rows")
        .unionByName(nodes.where("parent is null or parent_alone").withColumn(
            "parent_conv_id", F.when(F.col("parent_alone"), F.col("conv_id"))).drop("parent", "parent_alone"))
        .unionByName(alone)
    )
    return found.fillna(hashlib.sha256().hexdigest(), "ends_sha256").select(NODE_COLUMNS)
