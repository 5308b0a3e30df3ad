"""Connected components of a link table, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.session import shared_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``.

    The component is the smallest id reachable.  Alternates two steps until
    nothing changes: every node passes its smallest neighbour to its larger
    neighbours, then to its smaller ones.  Links become stars around the
    smallest id in a number of rounds that grows with the logarithm of the
    longest chain.  Each round is checkpointed to shared storage, so a lost
    executor never replays earlier rounds.  Links with a null end are ignored;
    no links give no rows.
    """
    shared_folder(links.sparkSession)
    edges = (
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("a is not null and b is not null and a <> b").distinct().checkpoint()
    )
    seen = None
    while (state := _fingerprint(edges)) != seen:
        seen = state
        edges = _towards_smaller(_towards_larger(edges)).checkpoint()
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _towards_larger(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest id around the node."""
    both = edges.union(edges.select("v", "u"))
    lowest = both.groupBy("u").agg(F.min("v").alias("low"))
    return (
        both.join(lowest, "u").where("v > u")
        .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct()
    )


def _towards_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    passed = edges.join(lowest, "u").where("v <> low").select("v", "low")
    return lowest.union(passed).distinct().toDF("u", "v")
