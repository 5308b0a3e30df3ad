"""Point-in-polygon join over lon/lat polygon layers, as an equi-join.

Catalyst has no spatial index: a bare containment predicate would become a
nested-loop join.  This operator turns it into an equi-join on the leaves of
quadtrees:

1. Every polygon part is cut into square cells whose sides are powers of two.
   A cell splits until at most ``MAX_EDGES`` edges of the part meet it, so
   cells are small where borders are, whether a part is a city tract or a
   state.  A leaf keeps only those edges.  Cells outside the part are dropped;
   cells wholly inside are kept as *interior* and need no test.
2. Points are reduced to distinct coordinates first, so a coordinate held by
   millions of rows (a shelter, a default point) is tested once.
3. Each distinct point is equi-joined on the cell that holds it at each size in
   use.  In a city it meets the few tracts whose border is near, however many
   there are, and each test looks at a handful of edges.

A test counts the edges that a ray from the point to the east crosses.  Of the
edges east of a leaf only the latitudes matter, and those of neighbouring edges
cancel out; what remains is kept with the leaf (``odd`` and ``steps``).  So the
answer is the one that all edges would give.  A point on the outer ring counts
as inside and a point on a hole's ring stays inside.

The leaves of a boundary layer are fixed in size (they do not grow with the
points).  They are broadcast only when their measured number is under
``broadcast_max_edges``; otherwise both sides are shuffled on the cell.  With
broadcast leaves ``attach`` looks up every row where it is, so wide rows are not
shuffled to meet their point.

Edges are straight in lon/lat.  Rings must not cross the 180th meridian.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tractlens.functions.geo import valid_point

#: A leaf holds no more edges than this, unless it is the smallest that its part may have.
MAX_EDGES = 4
#: The smallest leaf is this many times shorter than the part, per edge: edges that lie on
#: each other cannot be parted.
DETAIL = 8

#: Edges and leaves together; about 50 bytes each in memory.
BROADCAST_MAX_EDGES = 4_000_000

RING = ("struct<odd: boolean, steps: array<double>, "
        "edges: array<struct<ax: double, ay: double, bx: double, by: double>>>")
LEAF = (f"layer string, feature_key string, size int, cx long, cy long, interior boolean, outer {RING}, "
        f"holes array<{RING}>")


class _Ring:
    """What a cell needs to know of one ring: its edges there and what lies to the east."""

    def __init__(self, odd: bool, steps: list[float], edges: np.ndarray):
        self.odd, self.steps, self.edges = odd, steps, edges

    def within(self, x0: float, y0: float, side: float) -> _Ring:
        """The same for the cell ``[x0, x0 + side) x [y0, y0 + side)`` inside this one."""
        x1, y1 = x0 + side, y0 + side
        ax, ay, bx, by = self.edges.T
        beside = (np.maximum(ay, by) >= y0) & (np.minimum(ay, by) < y1)
        east = beside & (np.minimum(ax, bx) >= x1)
        near = beside & ~east & (np.maximum(ax, bx) >= x0)
        steps = set(self.steps)
        for y in self.edges[east][:, 1::2].ravel().tolist():
            steps ^= {y}  # the end of one edge is the start of the next
        odd = self.odd ^ bool(sum(y >= y1 for y in steps) % 2)
        return _Ring(odd, [y for y in steps if y0 < y < y1], self.edges[near])

    def settled(self) -> bool:
        """All points of the cell are on the same side."""
        return not len(self.edges) and not self.steps

    def row(self) -> dict:
        return {"odd": self.odd, "steps": self.steps,
                "edges": [dict(zip(("ax", "ay", "bx", "by"), edge)) for edge in self.edges.tolist()]}


def part_leaves(rings: list, max_edges: int = MAX_EDGES) -> Iterator[tuple]:
    """``(size, cx, cy, interior, outer, holes)`` for every leaf of one polygon part."""
    closed = []
    for ring in rings:
        points = np.array(ring, float).reshape(-1, 2)
        closed.append(_Ring(False, [], np.hstack([points, np.roll(points, -1, axis=0)])))
    if not closed or not len(closed[0].edges):
        return
    low, high = closed[0].edges[:, :2].min(axis=0), closed[0].edges[:, :2].max(axis=0)
    size = math.ceil(math.log2(max((high - low).max(), 2.0 ** -20)))
    smallest = size - math.ceil(math.log2(DETAIL * sum(len(ring.edges) for ring in closed)))
    (x0, y0), (x1, y1) = (np.floor(corner / 2.0 ** size).astype(int).tolist() for corner in (low, high))
    cells = [(size, cx, cy, closed) for cx in range(x0, x1 + 1) for cy in range(y0, y1 + 1)]
    while cells:
        size, cx, cy, around = cells.pop()
        side = 2.0 ** size
        outer, *holes = (ring.within(cx * side, cy * side, side) for ring in around)
        if outer.settled() and not outer.odd or any(hole.settled() and hole.odd for hole in holes):
            continue
        holes = [hole for hole in holes if not hole.settled()]
        if len(outer.edges) + sum(len(hole.edges) for hole in holes) > max_edges and size > smallest:
            cells += [(size - 1, 2 * cx + i, 2 * cy + j, [outer, *holes]) for i in (0, 1) for j in (0, 1)]
        else:
            interior = outer.settled() and not holes
            yield size, cx, cy, interior, None if interior else outer.row(), [hole.row() for hole in holes]


def quadtree_leaves(layer: DataFrame, max_edges: int = MAX_EDGES) -> DataFrame:
    """The leaves of every part of ``layer, feature_key, rings``; parts are cut independently."""
    schema = to_arrow_schema(StructType.fromDDL(LEAF))
    tasks = layer.sparkSession.sparkContext.defaultParallelism  # a layer is small but costly to cut

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                leaves = [(row["layer"], row["feature_key"], *leaf)
                          for leaf in part_leaves(row["rings"] or [], max_edges)]
                if leaves:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, field.type) for column, field in zip(zip(*leaves), schema)], schema=schema)

    return layer.select("layer", "feature_key", "rings").repartition(tasks).mapInArrow(run, LEAF)


def _inside_or_on(ring: str) -> tuple[str, str]:
    """SQL for (odd number of crossings, point on the ring) of a leaf's ring at (px, py).

    The crossing rule is half-open in latitude, so a ray through a vertex
    counts once; the on-ring test uses the same cross product, exact for
    axis-parallel edges.
    """
    cross = "((px - e.ax) * (e.by - e.ay) - (e.bx - e.ax) * (py - e.ay))"
    crossing = f"(((e.ay > py) != (e.by > py)) AND (signum(e.by - e.ay) * {cross} < 0))"
    east = f"aggregate({ring}.steps, {ring}.odd, (odd, step) -> odd != (step > py))"
    odd = f"aggregate({ring}.edges, {east}, (odd, e) -> odd != {crossing})"
    on_ring = (f"exists({ring}.edges, e -> px BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx) "
               f"AND py BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by) AND {cross} = 0)")
    return odd, on_ring


def contains_sql(leaf: str = "") -> str:
    """SQL boolean: the part of a joined leaf contains its point (px, py).

    ``leaf`` is put before the names of the leaf's fields, such as ``leaf.``.
    """
    outer_odd, outer_on = _inside_or_on(f"{leaf}outer")
    hole_odd, hole_on = _inside_or_on("hole")
    return f"(({outer_odd} OR {outer_on}) AND NOT exists({leaf}holes, hole -> {hole_odd} AND NOT {hole_on}))"


class PolygonIndex:
    """The quadtree leaves of one or more boundary layers, reusable across joins."""

    def __init__(self, layer: DataFrame, max_edges: int = MAX_EDGES,
                 broadcast_max_edges: int = BROADCAST_MAX_EDGES, persist: bool = False):
        self.leaves = quadtree_leaves(layer, max_edges)
        if persist:
            self.leaves = self.leaves.persist(StorageLevel.MEMORY_AND_DISK)
        # One small action over the fixed-size layer: which cell sizes exist and
        # how much the leaves hold.  This is the size check that decides between
        # a broadcast and a shuffled join.
        edges = F.coalesce(F.size("outer.edges"), F.lit(0)) + F.aggregate(
            "holes", F.lit(0), lambda n, hole: n + F.size(hole["edges"]))
        stats = self.leaves.agg(F.collect_set("size").alias("sizes"), F.max(edges).alias("most"),
                                F.sum(edges + 1).alias("total")).first()
        self.sizes = sorted(stats["sizes"])
        self.most_edges = stats["most"] or 0
        self.broadcastable = (stats["total"] or 0) <= broadcast_max_edges
        # One row per hash of a cell; hashes may collide, so leaves are compared by cell too.
        self.cells = self.leaves.groupBy(F.xxhash64("size", "cx", "cy").alias("__cell")).agg(
            F.collect_list(F.struct(*self.leaves.columns)).alias("__leaves"))
        if persist:
            self.cells = self.cells.persist(StorageLevel.MEMORY_AND_DISK)

    @staticmethod
    def _test_partitions(points: DataFrame) -> int:
        spark = points.sparkSession
        shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        return max(shuffle, spark.sparkContext.defaultParallelism)

    def locate(self, points: DataFrame, lon: str = "lon", lat: str = "lat",
               distinct: bool = True) -> DataFrame:
        """``(px, py, layer, feature_key)`` for every containing feature.

        ``points`` may hold any rows; only distinct valid coordinates are
        tested.  Points in no feature are absent here.  With ``distinct`` off,
        a feature whose several parts contain the point appears once per part;
        callers that aggregate next (``collect_set``, ``min``) save an exchange
        that way.
        """
        if not self.sizes:
            return points.sparkSession.createDataFrame(
                [], "px double, py double, layer string, feature_key string")
        # Deduplicate first (map-side combined, so a coordinate shared by a
        # third of all rows shrinks to one row before it is shuffled), then
        # spread the distinct points evenly: adaptive coalescing of the small
        # distinct set would otherwise put it all in one task.
        pts = (points.select(F.col(lon).alias("px"), F.col(lat).alias("py"))
               .where(valid_point("px", "py"))
               .distinct()
               .repartition(self._test_partitions(points)))
        # Dividing by a power of two is exact, so a point never misses its cell.
        side = F.pow(F.lit(2.0), F.col("size"))
        pts = (pts.withColumn("size", F.explode(F.array(*[F.lit(size) for size in self.sizes])))
               .withColumns({"cx": F.floor(F.col("px") / side), "cy": F.floor(F.col("py") / side)}))
        leaves = F.broadcast(self.leaves) if self.broadcastable else self.leaves
        joined = pts.join(leaves, ["size", "cx", "cy"])
        inside = joined.where(F.col("interior") | F.expr(contains_sql()))
        out = inside.select("px", "py", "layer", "feature_key")
        return out.distinct() if distinct else out

    def attach(self, rows: DataFrame, layers: dict[str, str], lon: str = "lon", lat: str = "lat") -> DataFrame:
        """``rows`` with the sorted keys of the features that contain their point.

        ``layers`` maps each layer to the name of its new column.  The leaves
        are broadcast, once for all cell sizes, and no row is shuffled or
        grouped; use it only when ``broadcastable``.
        """
        if not self.sizes:
            return rows.withColumns({name: F.array().cast("array<string>") for name in layers.values()})
        valid = valid_point(lon, lat)
        out = rows.withColumns({"px": F.when(valid, F.col(lon)), "py": F.when(valid, F.col(lat))})
        for i, size in enumerate(self.sizes):
            cx, cy = (F.floor(F.col(c) / F.lit(2.0 ** size)) for c in ("px", "py"))
            cell = F.when(F.col("px").isNotNull(), F.xxhash64(F.lit(size), cx, cy))
            cells = self.cells.select(F.col("__cell").alias(f"__cell_{i}"), F.col("__leaves").alias(f"__leaves_{i}"))
            out = out.join(F.broadcast(cells), cell == F.col(f"__cell_{i}"), "left")
        near = F.array_compact(F.array(*[F.col(f"__leaves_{i}") for i in range(len(self.sizes))]))
        near = F.flatten(near)
        inside = F.expr(f"""filter(__near, leaf -> leaf.cx = floor(px / pow(2d, leaf.size))
            AND leaf.cy = floor(py / pow(2d, leaf.size)) AND (leaf.interior OR {contains_sql("leaf.")}))""")
        out = out.select(*rows.columns, "px", "py", near.alias("__near")).select(*rows.columns, inside.alias("__found"))
        return out.select(*rows.columns, *[
            F.expr(f"array_sort(array_distinct(transform(filter(__found, f -> f.layer = '{layer}'), f -> f.feature_key)))")
            .alias(name) for layer, name in layers.items()])

    def first_feature(self, points: DataFrame, layer: str, lon: str = "lon",
                      lat: str = "lat") -> DataFrame:
        """``(px, py, feature_key)``: the smallest containing key of one layer."""
        located = self.locate(points, lon, lat, distinct=False).where(F.col("layer") == layer)
        return located.groupBy("px", "py").agg(F.min("feature_key").alias("feature_key"))
