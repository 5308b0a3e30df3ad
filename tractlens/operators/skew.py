"""Joins on keys of which a few hold a large share of the rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one key that a task may hold; a key with more is dealt to several tasks.
ROWS_PER_TASK = 1_000_000

#: Rows without a key match nothing, so they are dealt to this many parts.
NULL_PARTS = 1024


def _same(left: list[str], right: list[str]) -> Column:
    return reduce(Column.__and__, [F.col(a) == F.col(b) for a, b in zip(left, right)])


def join_spread(left: DataFrame, right: DataFrame, on: dict[str, str], how: str = "left",
                counted: DataFrame | None = None, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Join on ``{left column: right column}``, splitting the rows of common keys of ``left``.

    ``right`` should have few rows per key: those of a common key are copied,
    once for every ``rows_per_task`` rows of ``left``.  The list of common keys
    is broadcast; it is never longer than the rows of ``left`` divided by
    ``rows_per_task``.  ``counted`` may name a table with the same keys, at
    least as often, that is cheaper to read than ``left``.  ``right``'s key
    columns are not in the result.
    """
    keys, theirs = list(on), list(on.values())
    marks = [f"__common_{i}" for i in range(len(keys))]
    common = (
        (left if counted is None else counted).groupBy(*keys).agg(F.count("*").alias("__rows"))
        .where(F.col("__rows") > rows_per_task)
        .select(*[F.col(k).alias(m) for k, m in zip(keys, marks)],
                F.ceil(F.col("__rows") / rows_per_task).cast("int").alias("__parts"))
    )
    missing = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
    place = F.xxhash64(*left.columns)
    dealt = left.join(F.broadcast(common), _same(keys, marks), "left").withColumn(
        "__part", F.when(missing, F.pmod(place, F.lit(NULL_PARTS)))
        .when(F.col("__parts").isNotNull(), F.pmod(place, F.col("__parts"))).otherwise(0).cast("int"))
    copied = right.join(F.broadcast(common), _same(theirs, marks), "left").withColumn(
        "__copy", F.explode(F.sequence(F.lit(0), F.coalesce("__parts", F.lit(1)) - 1)))
    own = [F.col(c) for c in right.columns if c not in theirs]
    copied = copied.select(*own, "__copy", *[F.col(k).alias(f"__right_{i}") for i, k in enumerate(theirs)])
    rights = [f"__right_{i}" for i in range(len(keys))]
    return (dealt.drop("__parts", *marks)
            .join(copied, _same([*keys, "__part"], [*rights, "__copy"]), how)
            .drop("__part", "__copy", *rights))
