"""The ground that polygons of two layers share.

Polygons whose boxes meet are found by an equi-join on square cells: a polygon
lies in at most four cells as large as itself, and also names the larger cells
around it, where it meets larger polygons.  The shared area of a pair is then
exact: latitude is cut into bands in which no two edges cross, and every band is
a row of trapezoids.

Edges are straight in lon/lat.  Rings must not cross the 180th meridian.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.functions.geo import EARTH_RADIUS_M

#: Cells have sides of powers of two degrees; the largest holds the globe.
SMALLEST, LARGEST = -12, 9
#: Pairs of edges that are tested for crossings at a time.
BLOCK = 1_000_000


class _Edges:
    """Edges of several rings, from south to north; level ones bound no ground."""

    def __init__(self, shapes: list):
        edges, rings = [], []
        for shape, parts in enumerate(shapes):
            for part, part_rings in enumerate(parts):
                for hole, ring in enumerate(part_rings or []):
                    points = np.radians(np.array(ring, float).reshape(-1, 2))
                    edges.append(np.hstack([points, np.roll(points, -1, axis=0)]))
                    rings.append((shape, part, hole > 0))
        self.rings = rings
        self.ring = np.repeat(np.arange(len(edges)), [len(e) for e in edges])
        x0, y0, x1, y1 = np.concatenate([np.empty((0, 4)), *edges]).T
        up, level = y0 < y1, y0 == y1
        self.x, self.low, self.high = np.where(up, x0, x1), np.minimum(y0, y1), np.maximum(y0, y1)
        self.slope = (x1 - x0) / np.where(level, 1, y1 - y0)
        self.keep(~level)

    def keep(self, rows: np.ndarray) -> None:
        for name in ("ring", "x", "low", "high", "slope"):
            setattr(self, name, getattr(self, name)[rows])

    def at(self, y, rows=slice(None)):
        return self.x[rows] + (y - self.low[rows]) * self.slope[rows]

    def crossings(self) -> list[np.ndarray]:
        """Latitudes at which two edges cross."""
        found, step = [], max(1, BLOCK // max(len(self.x), 1))
        for start in range(0, len(self.x), step):
            one = np.arange(start, min(start + step, len(self.x)))[:, None]
            low, high = np.maximum(self.low[one], self.low), np.minimum(self.high[one], self.high)
            a, b = (self.at(y, one) - self.at(y) for y in (low, high))
            cross = (low < high) & (a * b < 0)
            found.append((low + (high - low) * a / np.where(cross, a - b, 1))[cross])
        return found


def shared_area_m2(*shapes: list) -> float:
    """Area inside all ``shapes``; each is a list of parts, a part its outer ring and its holes.

    Ground in two parts of one shape counts once.
    """
    edges = _Edges(shapes)
    spans = [[edges.low[of], edges.high[of]] for s in range(len(shapes))
             if len(of := np.flatnonzero([edges.rings[r][0] == s for r in edges.ring]))]
    if len(spans) < len(shapes):
        return 0.0
    south, north = max(low.min() for low, _ in spans), min(high.max() for _, high in spans)
    edges.keep((edges.low < north) & (edges.high > south))
    cuts = np.unique(np.concatenate([edges.low, edges.high, [south, north], *edges.crossings()]))
    cuts = cuts[(cuts >= south) & (cuts <= north)]
    total = 0.0
    for y0, y1 in zip(cuts, cuts[1:]):
        middle, half = (y0 + y1) / 2, (y1 - y0) / 2
        rows = np.flatnonzero((edges.low <= y0) & (edges.high >= y1))
        rows = rows[np.argsort(edges.at(middle, rows), kind="stable")]
        odd = np.cumsum(edges.ring[rows][:, None] == np.arange(len(edges.rings)), axis=0) % 2 == 1
        inside = np.ones(len(rows), bool)
        for s, parts in enumerate(shapes):
            within = np.zeros(len(rows), bool)
            for p in range(len(parts)):
                mine = [(i, hole) for i, (shape, part, hole) in enumerate(edges.rings) if (shape, part) == (s, p)]
                outer = [odd[:, i] for i, hole in mine if not hole]
                holes = [odd[:, i] for i, hole in mine if hole]
                if outer:
                    within |= outer[0] & ~np.logical_or.reduce([np.zeros(len(rows), bool), *holes])
            inside &= within
        ends = -np.diff(inside.astype(int), prepend=0)  # 1 where shared ground ends, -1 where it begins
        width, growth = ends @ edges.at(middle, rows), ends @ edges.slope[rows]
        total += 2 * (width * np.cos(middle) * np.sin(half)
                      - growth * np.sin(middle) * (np.sin(half) - half * np.cos(half)))
    return float(total) * EARTH_RADIUS_M**2


def with_area(shapes: DataFrame) -> DataFrame:
    """``key, parts, area_m2`` from ``key, rings``, a row for each part."""
    def run(batches):
        for batch in batches:
            areas = [shared_area_m2(parts) for parts in batch.column("parts").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(areas, pa.float64())], [*names, "area_m2"])

    names = ["key", "parts"]
    tasks = shapes.sparkSession.sparkContext.defaultParallelism  # a layer is small but costly to measure
    whole = shapes.groupBy("key").agg(F.collect_list("rings").alias("parts")).repartition(tasks)
    return whole.mapInArrow(run, "key string, parts array<array<array<array<double>>>>, area_m2 double")


def _cells(shapes: DataFrame) -> DataFrame:
    """``key, own, size, cx, cy``: the cells that a shape's box meets, from its own size up."""
    boxes = shapes.select("key", *[
        F.expr(f"array_{end}(transform(flatten(flatten(parts)), p -> p[{i}]))").alias(f"{name}{i}")
        for name, end in (("low", "min"), ("high", "max")) for i in (0, 1)]).where("low0 is not null")
    extent = F.greatest(F.col("high0") - F.col("low0"), F.col("high1") - F.col("low1"), F.lit(2.0**SMALLEST))
    sized = boxes.withColumn("own", F.ceil(F.log2(extent)).cast("int"))
    sized = sized.withColumn("size", F.explode(F.sequence("own", F.lit(LARGEST))))

    def across(i: int):
        return F.sequence(*[F.floor(F.col(f"{end}{i}") / F.pow(F.lit(2.0), "size")) for end in ("low", "high")])

    return (sized.withColumn("cx", F.explode(across(0))).withColumn("cy", F.explode(across(1)))
            .select("key", "own", "size", "cx", "cy"))


def shared_ground(left: DataFrame, right: DataFrame) -> DataFrame:
    """``a, b, area_m2`` for all pairs of ``key, parts`` whose boxes share a cell; 0 if no ground is shared."""
    def run(batches):
        for batch in batches:
            areas = [shared_area_m2(*both) for both in
                     zip(batch.column("parts_a").to_pylist(), batch.column("parts_b").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(areas, pa.float64())], ["a", "b", "area_m2"])

    x, y = (_cells(side).withColumnRenamed("key", name) for side, name in ((left, "a"), (right, "b")))
    cell = ["size", "cx", "cy"]
    pairs = (x.where("own = size").join(y.drop("own"), cell).select("a", "b")
             .union(x.where("own < size").drop("own").join(y.where("own = size"), cell).select("a", "b")).distinct())
    for side, name in ((left, "a"), (right, "b")):
        pairs = pairs.join(side.select(F.col("key").alias(name), F.col("parts").alias(f"parts_{name}")), name)
    tasks = pairs.sparkSession.sparkContext.defaultParallelism
    return pairs.repartition(4 * tasks, "a", "b").mapInArrow(run, "a string, b string, area_m2 double")
