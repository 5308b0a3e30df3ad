"""Exact grouped quantiles that do not gather a group in one task.

Spark's exact ``percentile`` merges a value-to-count map per group in a
single task: fine for small groups, impossible for a group holding a third
of a very large table.  ``grouped_quantiles`` finds the same exact values
(linear interpolation between order statistics at position 1 + (n - 1) p)
in distributed steps:

1. Per group: the count n and approximate quantiles at p - e and p + e
   (``percentile_approx``; its rank error is at most n / accuracy, so with
   e = 2 / accuracy the exact order statistics lie between the two).
2. Per group and probability: how many values fall below the bracket, and
   the distinct values inside it with their counts (a grouped count, so
   ties collapse and a bracket holds about 5 n / accuracy distinct values).
3. Cumulative counts inside each bracket (a window over the small bracket
   table) give exact ranks; the values at ranks k and k + 1 are interpolated.
   Brackets that may hold more than ``VALUES_PER_TASK`` distinct values are
   first narrowed in rounds, each to about a fiftieth, so no task sorts more.
4. A group whose bracket misses either rank (possible only for tiny groups,
   where the approximation degenerates) is recomputed with ``percentile``;
   such groups are small by construction.

The per-group tables of steps 1 and 3 have one row per group and
probability; only step 2 touches the rows, through hash aggregations with
map-side combining.  Groups with a NULL key are groups of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractlens.sources.stages import BROADCAST_MAX_ROWS, broadcast_if_small, reuse

ACCURACY = 10_000

#: Distinct values of one bracket that a task may sort.
VALUES_PER_TASK = 1_000_000

#: Parts that a bracket is cut into when it is narrowed.
PARTS = 100


def _match(left: list[str], right: list[str]) -> Column:
    conds = [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right)]
    return reduce(lambda x, y: x & y, conds)


def _join_on(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner"
             ) -> DataFrame:
    """Join on same-named columns with NULL matching NULL (a NULL key is a group)."""
    renamed = right.select(*[F.col(c).alias(f"__r{c}") for c in cols],
                           *[c for c in right.columns if c not in cols])
    joined = left.join(renamed, _match(cols, [f"__r{c}" for c in cols]), how)
    return joined.drop(*[f"__r{c}" for c in cols])


def _narrow(inside: DataFrame, info: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Cut brackets until none holds more than ``VALUES_PER_TASK`` distinct values.

    ``inside`` has the distinct values ``__v`` of each bracket with their counts
    ``__c``; ``info`` has the wanted ranks and the number of values ``__below``
    the bracket.  Each round cuts a bracket at quantiles of its distinct values,
    counts the rows of each part, and keeps from the part with the lower rank to
    the part with the upper one.
    """
    inside = reuse(inside)
    while (inside.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0) > VALUES_PER_TASK:
        cuts = inside.groupBy(*keys).agg(F.percentile_approx(
            "__v", F.array(*[F.lit(i / PARTS) for i in range(1, PARTS)]), 100 * PARTS).alias("__cuts"))
        placed = _join_on(inside, broadcast_if_small(cuts), keys).withColumn(
            "__part", F.size(F.filter("__cuts", lambda cut: cut < F.col("__v")))).drop("__cuts")
        running = Window.partitionBy(*keys).orderBy("__part")  # at most PARTS rows
        parts = placed.groupBy(*keys, "__part").agg(F.sum("__c").alias("__held"))
        parts = _join_on(parts.withColumn("__to", F.sum("__held").over(running)), info, keys)
        end = F.col("__below") + F.col("__to")
        kept = parts.groupBy(*keys).agg(
            F.min(F.when(end >= F.col("__k"), F.col("__part"))).alias("__first"),
            F.min(F.when(end >= F.col("__k1"), F.col("__part"))).alias("__last"),
            F.coalesce(F.max(F.when(end < F.col("__k"), F.col("__to"))), F.lit(0)).alias("__cut_off"))
        kept = reuse(kept)
        inside = reuse(_join_on(placed, broadcast_if_small(kept.drop("__cut_off")), keys)
                       .where(F.col("__part").between(F.col("__first"), F.col("__last")))
                       .drop("__part", "__first", "__last"))
        info = reuse(_join_on(info, kept.select(*keys, "__cut_off"), keys, "left")
                     .withColumn("__below", F.col("__below") + F.coalesce("__cut_off", F.lit(0)))
                     .drop("__cut_off"))
    return inside, info


def grouped_quantiles(rows: DataFrame, keys: list[str], value: str, probs: list[float],
                      names: list[str], accuracy: int = ACCURACY) -> DataFrame:
    """One row per group with a non-NULL value: ``keys`` + one column per prob."""
    if not keys:
        rows = rows.withColumn("__all", F.lit(1))
        out = grouped_quantiles(rows, ["__all"], value, probs, names, accuracy)
        return out.drop("__all")
    m = len(probs)
    e = 2.0 / accuracy
    dk = [f"__d_{k}" for k in keys]      # keys on the data side
    sk = [f"__s_{k}" for k in keys]      # keys on the per-group side
    data = (rows.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
            .select(*[F.col(k).alias(d) for k, d in zip(keys, dk)],
                    F.col(value).cast("double").alias("__v")))
    lows = [max(0.0, p - e) for p in probs]
    highs = [min(1.0, p + e) for p in probs]
    # One row per group, materialized once: it is read by the size check,
    # the bracket join and the final assembly, and must not cost a second
    # pass over the rows.
    stats = reuse(data.groupBy(*dk).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx("__v", F.array(*[F.lit(x) for x in lows + highs]), accuracy)
        .alias("__ap")))
    gk = sk + ["__i"]
    # One row per group: the row side joins it once (no copy per probability),
    # by broadcast when a count proves the group table small, so even a group
    # holding a third of the rows is never shuffled for this join.
    per_group = stats.select(*[F.col(d).alias(s) for d, s in zip(dk, sk)], "__n", "__ap")
    tagged = data.join(broadcast_if_small(per_group), _match(dk, sk), "inner")
    lo = [F.col("__ap")[i] for i in range(m)]
    below = tagged.groupBy(*sk).agg(
        *[F.count_if(F.col("__v") < lo[i]).alias(f"__below{i}") for i in range(m)])
    hits = F.filter(F.array(*[F.lit(i) for i in range(m)]),
                    lambda i: (F.col("__v") >= F.col("__ap")[i])
                    & (F.col("__v") <= F.col("__ap")[i + m]))
    inside = (tagged.select(*sk, "__v", F.explode(hits).alias("__i"))
              .groupBy(*gk, "__v").agg(F.count(F.lit(1)).alias("__c")))
    by_prob = F.arrays_zip(
        F.array(*[F.lit(i) for i in range(m)]).alias("i"),
        F.array(*[F.col(f"__below{i}") for i in range(m)]).alias("below"),
        F.array(*[F.lit(float(p)) for p in probs]).alias("p"))
    info = (_join_on(per_group, below, sk, "left")
            .select(*sk, "__n", F.explode(by_prob).alias("__b"))
            .select(*sk, "__n", F.col("__b.i").alias("__i"),
                    F.coalesce(F.col("__b.below"), F.lit(0)).alias("__below"),
                    F.col("__b.p").alias("__p")))
    h = F.lit(1.0) + (F.col("__n") - 1) * F.col("__p")
    info = (info.withColumn("__k", F.floor(h).cast("long"))
            .withColumn("__frac", h - F.floor(h))
            .withColumn("__k1", F.least(F.col("__k") + 1, F.col("__n")))
            .select(*gk, "__below", "__k", "__k1", "__frac"))
    # A bracket spans less than 8 / accuracy of its group, so only huge groups need narrowing.
    largest = stats.agg(F.max("__n")).first()[0] or 0
    if largest * 8 / accuracy > VALUES_PER_TASK:
        inside, info = _narrow(inside, info, gk)
    running = Window.partitionBy(*gk).orderBy("__v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("__cum", F.sum("__c").over(running))
    rank_to = F.col("__below") + F.col("__cum")
    rank_from = rank_to - F.col("__c") + 1
    picked = _join_on(ranked, info, gk).groupBy(*gk).agg(
        F.min(F.when(rank_to >= F.col("__k"), F.col("__v"))).alias("__vk"),
        F.min(F.when(rank_to >= F.col("__k1"), F.col("__v"))).alias("__vk1"),
        F.min(rank_from).alias("__first"), F.max(rank_to).alias("__last"),
        F.first("__k").alias("__kk"), F.first("__k1").alias("__kk1"),
        F.first("__frac").alias("__ff"))
    covered = (F.col("__first") <= F.col("__kk")) & (F.col("__last") >= F.col("__kk1"))
    picked = picked.withColumn(
        "__q", F.when(covered, F.col("__vk") + F.col("__ff") * (F.col("__vk1") - F.col("__vk"))))
    wide = picked.groupBy(*sk).agg(
        *[F.max(F.when(F.col("__i") == i, F.col("__q"))).alias(names[i]) for i in range(m)],
        F.count_if(F.col("__q").isNotNull()).alias("__found"))
    wk = [f"__w_{k}" for k in keys]
    wide = wide.select(*[F.col(s).alias(w) for s, w in zip(sk, wk)], *names, "__found")
    groups = stats.select(*[F.col(d).alias(s) for d, s in zip(dk, sk)])
    exact = groups.join(wide, _match(sk, wk), "left").select(
        *sk, *names, F.coalesce("__found", F.lit(0)).alias("__found"))
    good = exact.where(F.col("__found") == m).select(
        *[F.col(s).alias(k) for s, k in zip(sk, keys)], *names)
    missed = exact.where(F.col("__found") < m).select(*[F.col(s).alias(b) for s, b in
                                                        zip(sk, [f"__x_{k}" for k in keys])])
    # Fallback: exact percentile on the few small groups whose brackets missed.
    # A planner that cannot tell how few they are would shuffle every row to meet them.
    if stats.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS:
        missed = F.broadcast(missed)
    small = data.join(missed, _match(dk, [f"__x_{k}" for k in keys]), "left_semi")
    fallback = small.groupBy(*dk).agg(
        F.percentile("__v", F.array(*[F.lit(float(p)) for p in probs])).alias("__pq"))
    fallback = fallback.select(*[F.col(d).alias(k) for d, k in zip(dk, keys)],
                               *[F.col("__pq")[i].alias(names[i]) for i in range(m)])
    return good.unionByName(fallback)


def aggregate_with_quantiles(rows: DataFrame, keys: list[str], aggs: list[Column],
                             quantiles: dict[str, tuple[str, float]],
                             columns: list[str] | None = None,
                             accuracy: int = ACCURACY) -> DataFrame:
    """``groupBy(keys).agg(aggs)`` plus exact quantile columns.

    ``quantiles`` maps an output name to ``(value column, probability)``;
    quantiles of one value column are computed together.  A group without a
    non-NULL value gets NULL quantiles.  Both sides have one row per group,
    so the final join is between two small tables.
    """
    if not keys:
        rows = rows.withColumn("__all", F.lit(1))
        out = aggregate_with_quantiles(rows, ["__all"], aggs, quantiles, None, accuracy)
        out = out.drop("__all")
        return out.select(*columns) if columns else out
    base = rows.groupBy(*keys).agg(*aggs) if aggs else rows.select(*keys).distinct()
    by_value: dict[str, list[tuple[str, float]]] = {}
    for name, (value, p) in quantiles.items():
        by_value.setdefault(value, []).append((name, p))
    out = base
    for value, items in by_value.items():
        q = grouped_quantiles(rows, keys, value, [p for _, p in items],
                              [n for n, _ in items], accuracy)
        qk = [f"__q_{k}" for k in keys]
        q = q.select(*[F.col(k).alias(x) for k, x in zip(keys, qk)], *[n for n, _ in items])
        out = out.join(q, _match(keys, qk), "left").drop(*qk)
    return out.select(*columns) if columns else out
