"""Distribution statistics as aggregate expressions.

The quantile helpers here are plain aggregate expressions over Spark's exact
``percentile`` (linear interpolation at position ``1 + (n - 1) p``); they
keep a value-to-count map per group in one task, so they suit small, bounded
groups.  Reports over large groups use ``operators.quantiles``, which finds
the same values without gathering a group.  ``approx_quantiles`` wraps
``percentile_approx``, whose answer is an input value with a bounded rank
error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quantile(c, p: float) -> Column:
    return F.percentile(_col(c), F.lit(p))


def median(c) -> Column:
    return quantile(c, 0.5)


def six_numbers(c, prefix: str = "") -> list[Column]:
    """min, q1, mean, median, q3, max over the non-NULL values."""
    c = _col(c)
    qs = F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return [F.min(c).cast("double").alias(f"{prefix}min"),
            qs[0].alias(f"{prefix}q1"),
            F.avg(c).alias(f"{prefix}mean"),
            qs[1].alias(f"{prefix}median"),
            qs[2].alias(f"{prefix}q3"),
            F.max(c).cast("double").alias(f"{prefix}max")]


def strict(agg: Column, c) -> Column:
    """An aggregate that is NULL when any input value is NULL (no skipping)."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), agg)


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator; NULL when the denominator is 0."""
    return F.try_divide(F.lit(100.0) * numerator, denominator.cast("double"))


def approx_quantiles(c, probs: list[float], accuracy: int = 10_000) -> Column:
    return F.percentile_approx(_col(c), F.array(*[F.lit(p) for p in probs]), accuracy)
