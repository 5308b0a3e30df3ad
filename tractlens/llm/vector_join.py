"""Link vectors whose cosine reaches a threshold, exactly.

On the unit sphere a cosine is a distance.  Pivots divide the vectors into
cells; the triangle inequality tells into which other cells a vector must be
copied so that every link is seen by the cell of each of its ends.  Cells are
then joined independently by matrix products.  Where the vectors have no
structure (random directions in many dimensions) no bound can exclude much.
A vector that would have to visit many cells is not copied: such vectors are
packed, and every pack meets the others where they are read, so that disk use
grows with the number of vectors and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm.components import connected_components
from tractlens.llm.skew import join_skewed
from tractlens.session import shared_folder

MIN_COSINE = 0.9
#: Vectors that live in one block; larger cells are split.
BLOCK = 4096
MAX_PIVOTS = 1024
CHUNK = 1024
#: A vector that visits more blocks than this is not copied to them.
MAX_COPIES = 3
#: Vectors in a pack.
PACK = 2 * BLOCK
#: Packs that a task reads at least, and parts that there are at most, of the vectors which are not copied.
PACKS_PER_PART = 2
MAX_PARTS = 64


def unit_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """``vec_id, key, unit``: vectors of length 1 as bytes, and their hash.

    Shorter vectors are filled up with zeros to ``size``.  Vectors that have
    no direction (null, zero, or with null or non-finite components) or no id
    get nulls.
    """
    def run(batches):
        for batch in batches:
            keys, units = [], []
            for vec_id, row in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = np.zeros(size)
                if row.is_valid and vec_id is not None:
                    own = row.values.to_numpy(zero_copy_only=False).astype(float)
                    largest = np.abs(own).max(initial=0)  # nan if any is null
                    values[:len(own)] = own / largest if 0 < largest < np.inf else 0
                norm = np.sqrt(values @ values)
                units.append((values / norm).tobytes() if norm > 0 else None)
                keys.append(xxhash.xxh3_128_digest(units[-1]) if norm > 0 else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), pa.array(units, pa.binary())],
                ["vec_id", "key", "unit"])

    return vectors.select("vec_id", "embedding").mapInArrow(run, "vec_id long, key binary, unit binary")


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), float).reshape(-1, size)


def visits(units: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each vector, and which cells it must visit.

    A vector at home with pivot p is farther than ``reach`` from everything
    at home with q if it is farther than that from the plane halfway between.
    """
    near = units @ pivots.T
    home = near.argmax(1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    behind = near[np.arange(len(units)), home][:, None] - near
    return home, behind <= reach * apart[home] + 1e-9


class Block:
    """The vectors at home in one block; counts and joins their links."""

    def __init__(self, ids: np.ndarray, units: np.ndarray, min_cosine: float):
        order = np.argsort(ids)
        self.ids, self.units, self.min_cosine = ids[order], units[order], min_cosine
        self.rough = self.units.astype(np.float32)
        self.links = np.zeros(len(ids))
        self.parent = np.arange(len(ids))

    def _root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def visit(self, ids: np.ndarray, copies: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Add the visitors' links; returns linked visitors, each with one home vector."""
        cosine = self.rough @ units.T.astype(np.float32)
        # single precision decides all but those near the threshold
        slack = 1e-6 * units.shape[1]
        near = np.flatnonzero(cosine.max(0) >= self.min_cosine - slack)
        if not len(near):
            return ids[:0], ids[:0]
        ids, copies, units, cosine = ids[near], copies[near], units[near], cosine[:, near]
        linked = cosine >= self.min_cosine
        at, by = np.nonzero(np.abs(cosine - self.min_cosine) <= slack)
        for part in range(0, len(at), 100_000):
            a, b = at[part:part + 100_000], by[part:part + 100_000]
            linked[a, b] = np.einsum("ij,ij->i", self.units[a], units[b]) >= self.min_cosine
        place = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        own = np.flatnonzero(self.ids[place] == ids)
        linked[place[own], own] = False
        homes = np.flatnonzero(linked.any(1))
        guests = np.flatnonzero(linked[homes].any(0))
        linked = linked[np.ix_(homes, guests)]
        if not len(homes):
            return ids[:0], ids[:0]
        self.links[homes] += linked @ copies[guests].astype(float)
        self._join(homes, linked)
        return ids[guests], self.ids[homes[linked.argmax(0)]]

    def _join(self, homes: np.ndarray, linked: np.ndarray) -> None:
        """Put home vectors that share a visitor in one group."""
        first = np.array([self._root(h) for h in homes])
        label, before = first, None
        while before is None or (label != before).any():
            before = label
            seen = np.where(linked, label[:, None], len(self.ids)).min(0)
            label = np.where(linked, seen, len(self.ids)).min(1)
        for a, b in np.unique(np.stack([first, label], 1)[first != label], axis=0):
            a, b = self._root(a), self._root(b)
            self.parent[max(a, b)] = min(a, b)

    def roots(self) -> np.ndarray:
        return self.ids[[self._root(i) for i in range(len(self.ids))]]


def link_blocks(placed: DataFrame, size: int, min_cosine: float) -> DataFrame:
    """``a, b, links`` from vectors sorted by block, home vectors first.

    Rows with ``links`` say how many other vectors ``a`` links with; all rows
    together connect what is linked.
    """
    def rows(a, b, links=None):
        return pa.RecordBatch.from_arrays(
            [pa.array(a, pa.int64()), pa.array(b, pa.int64()),
             pa.nulls(len(a), pa.int64()) if links is None else pa.array(links.astype(np.int64))],
            ["a", "b", "links"])

    def run(batches):
        current, block, waiting = None, None, []
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            guest = batch.column("guest").to_numpy(zero_copy_only=False)
            ids, copies = (batch.column(c).to_numpy() for c in ("rep", "copies"))
            units = matrix(batch.column("unit"), size)
            cuts = np.flatnonzero(np.diff(blocks) | (np.diff(guest.astype(int)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(ids)]):
                if blocks[start] != current:
                    if block:
                        yield rows(block.ids, block.roots(), block.links)
                    current, block, waiting = blocks[start], None, []
                if not guest[start]:
                    waiting.append((ids[start:end], units[start:end]))
                    continue
                if waiting:
                    block = Block(*(np.concatenate(x) for x in zip(*waiting)), min_cosine)
                    waiting = []
                for at in range(start, end, CHUNK) if block else []:
                    part = slice(at, min(at + CHUNK, end))
                    yield rows(*block.visit(ids[part], copies[part], units[part]))
        if block:
            yield rows(block.ids, block.roots(), block.links)

    return placed.mapInArrow(run, "a long, b long, links long")


def pack(vectors: DataFrame, size: int, pivots: np.ndarray, reach: float, roams: np.ndarray | None) -> DataFrame:
    """``ids, copies, units, cells``: up to ``PACK`` vectors in each row, by home cell.

    ``cells`` has the home cell of each vector.  With ``roams``, the blocks in
    each cell, only vectors are packed that are not copied, and ``cells`` tells
    with a bit for each cell which of them a vector visits.
    """
    def place(batches):
        for batch in batches:
            home, visited = visits(matrix(batch.column("unit"), size), pivots, reach)
            cells = home.astype(np.int32)[:, None].view(np.uint8)
            if roams is not None:
                batch = batch.filter(pa.array(kept := visited @ roams > MAX_COPIES))
                home, cells = home[kept], np.packbits(visited[kept], axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(home, pa.int32()), pa.array([c.tobytes() for c in cells], pa.binary())],
                [*batch.schema.names, "home", "cells"])

    def fill(batches):
        waiting, held = [], 0
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                waiting.append(batch.slice(at, PACK - held))
                at += waiting[-1].num_rows
                held += waiting[-1].num_rows
                if held == PACK:
                    yield packed(waiting)
                    waiting, held = [], 0
        if held:
            yield packed(waiting)

    def packed(parts):
        table = pa.Table.from_batches(parts)
        ids, copies = (table.column(c).to_numpy().tobytes() for c in ("rep", "copies"))
        units, cells = (b"".join(table.column(c).to_pylist()) for c in ("unit", "cells"))
        return pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in (ids, copies, units, cells)],
                                          ["ids", "copies", "units", "cells"])

    placed = vectors.select("rep", "copies", "unit").mapInArrow(
        place, "rep long, copies long, unit binary, home int, cells binary")
    return placed.sortWithinPartitions("home").mapInArrow(
        fill, "ids binary, copies binary, units binary, cells binary")


def link_packs(homes: DataFrame, guests: DataFrame, size: int, min_cosine: float) -> DataFrame:
    """``a, b, links`` as ``link_blocks`` gives them, for every pack of ``homes`` with every one of ``guests``.

    Packs are read where they meet; nothing is copied to disk for a meeting.
    """
    def results(block: Block) -> Iterator[tuple]:
        linked = block.links > 0
        yield from zip(block.ids[linked].tolist(), block.roots()[linked].tolist(),
                       block.links[linked].astype(int).tolist())

    def meet(pairs):
        current, block, cells = None, None, None
        for home, guest in pairs:
            if home.ids != current:
                if block:
                    yield from results(block)
                current = home.ids
                block = Block(np.frombuffer(home.ids, np.int64), np.frombuffer(home.units).reshape(-1, size), min_cosine)
                cells = np.unique(np.frombuffer(home.cells, np.int32))
            ids, copies = (np.frombuffer(x, np.int64) for x in (guest.ids, guest.copies))
            visited = np.unpackbits(np.frombuffer(guest.cells, np.uint8).reshape(len(ids), -1), axis=1)
            here = np.flatnonzero(visited[:, cells].any(1))
            units = np.frombuffer(guest.units).reshape(-1, size)
            for at in range(0, len(here), CHUNK):
                part = here[at:at + CHUNK]
                for a, b in zip(*block.visit(ids[part], copies[part], units[part])):
                    yield int(a), int(b), None
        if block:
            yield from results(block)

    return homes.sparkSession.createDataFrame(
        homes.rdd.cartesian(guests.rdd).mapPartitions(meet), "a long, b long, links long", verifySchema=False)


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other vectors with a cosine of at least
    ``min_cosine``; the component is the smallest id reachable by links, and
    ``kept`` marks that vector.  Vectors without direction or id link with
    nothing.  Equal vectors are compared once.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    shared_folder(spark)
    size = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    size = max(size, 1)
    units = unit_vectors(vectors, size)
    distinct = units.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("unit").alias("unit"),
    ).checkpoint()
    wanted = min(MAX_PIVOTS, 1 + distinct.count() // BLOCK)
    pivots = np.array([np.frombuffer(r[0], float) for r in
                       distinct.orderBy("key").limit(wanted).select("unit").collect()]).reshape(-1, size)
    reach = float(np.sqrt(2 - 2 * min_cosine))

    def cells(batches):
        for batch in batches:
            home, _ = visits(matrix(batch.column("unit"), size), pivots, reach)
            found, n = np.unique(home, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(n)], ["cell", "n"])

    held = np.zeros(len(pivots), int)
    if len(pivots):
        counted = distinct.select("unit").mapInArrow(cells, "cell int, n long").groupBy("cell").agg(F.sum("n"))
        for cell, n in counted.collect():
            held[cell] = n
    blocks = 1 + held // BLOCK
    first = np.cumsum(blocks) - blocks
    owner = np.repeat(np.arange(len(pivots)), blocks)

    def copied(batches):
        """Cells that copied vectors visit, and under -1 how many vectors are not copied."""
        for batch in batches:
            _, visited = visits(matrix(batch.column("unit"), size), pivots, reach)
            few = visited @ blocks <= MAX_COPIES
            found = np.flatnonzero(visited[few].any(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array([*found, -1], pa.int32()), pa.array([*np.ones(len(found), int), (~few).sum()], pa.int64())],
                ["cell", "n"])

    joined, roaming = np.zeros(len(pivots), bool), 0
    if len(pivots):
        counted = distinct.select("unit").mapInArrow(copied, "cell int, n long").groupBy("cell").agg(F.sum("n"))
        for cell, n in counted.collect():
            if cell < 0:
                roaming = n
            else:
                joined[cell] = True

    def place(batches):
        for batch in batches:
            vectors = matrix(batch.column("unit"), size)
            home, visited = visits(vectors, pivots, reach)
            visited[visited @ blocks > MAX_COPIES] = False
            spread = np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint32)[::4]
            row, block = np.nonzero(visited[:, owner])
            lived = np.flatnonzero(joined[home])
            yield _placed(batch, lived, (first[home] + spread % blocks[home])[lived], False)
            for at in range(0, len(row), 10_000):
                yield _placed(batch, row[at:at + 10_000], block[at:at + 10_000], True)

    placed = (
        distinct.select("rep", "copies", "unit", "key")
        .mapInArrow(place, "block int, guest boolean, rep long, copies long, unit binary")
        .repartition(max(1, int(blocks.sum())), "block").sortWithinPartitions("block", "guest")
    )
    links = link_blocks(placed, size, min_cosine)
    if roaming:
        parts = min(MAX_PARTS, 1 + roaming // (PACK * PACKS_PER_PART))
        guests = pack(distinct, size, pivots, reach, blocks).repartition(parts)
        links = links.union(link_packs(pack(distinct, size, pivots, reach, None), guests, size, min_cosine))
    links = links.checkpoint()
    groups = connected_components(links.select("a", "b"))
    counts = links.where("links is not null").groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    result = (
        distinct.select("key", "rep", "copies").join(counts, "rep", "left")
        .join(groups.withColumnRenamed("id", "rep"), "rep", "left")
        .select("key", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "rep").alias("component_id"))
    )
    linked = join_skewed(units.select("vec_id", "key"), result, "key", "copies")
    apart = units.where("key is null")
    return (
        linked.select("vec_id", "n_links", "component_id")
        .union(apart.select("vec_id", F.lit(0).cast("long"), "vec_id"))
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _placed(batch: pa.RecordBatch, rows: np.ndarray, blocks: np.ndarray, guest: bool) -> pa.RecordBatch:
    taken = batch.select(["rep", "copies", "unit"]).take(pa.array(rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(blocks.astype(np.int32)), pa.array(np.full(len(rows), guest)), *taken.columns],
        ["block", "guest", "rep", "copies", "unit"])


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups among all embeddings."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
