"""Joins on keys of which a few hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is common if it holds more than one part in so many of all rows, so
#: there are never more common keys than this.
MAX_COMMON = 10_000


def join_skewed(left: DataFrame, right: DataFrame, key: str, rows: str) -> DataFrame:
    """Inner join on ``key``; ``right`` has one row per key.

    ``right``'s column ``rows`` says how many rows of ``left`` have the key.
    Common keys are joined where their rows lie, by a broadcast of at most
    ``MAX_COMMON`` rows; the others by a shuffle that their rows cannot skew.
    """
    total = right.agg(F.sum(rows)).first()[0] or 0
    common = right.where(F.col(rows) > total / MAX_COMMON)
    rare = right.where(F.col(rows) <= total / MAX_COMMON)
    others = left.join(F.broadcast(common.select(key)), key, "left_anti")
    return left.join(F.broadcast(common), key).unionByName(others.join(rare, key))
