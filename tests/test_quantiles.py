"""Exact grouped quantiles against Spark's single-task percentile."""

import random

import pytest
from pyspark.sql import functions as F

from tractlens.operators import quantiles
from tractlens.operators.quantiles import aggregate_with_quantiles, grouped_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]
NAMES = ["p0", "q1", "median", "q3", "p100"]


def reference(df, keys):
    qs = F.percentile("v", F.array(*[F.lit(p) for p in PROBS]))
    out = df.where(F.col("v").isNotNull()).groupBy(*keys).agg(qs.alias("q"))
    return {tuple(r[k] for k in keys): list(r["q"]) for r in out.collect()}


def compare(got, expected, keys):
    rows = {tuple(r[k] for k in keys): [r[n] for n in NAMES] for r in got.collect()}
    assert rows.keys() == expected.keys()
    for key, values in expected.items():
        assert rows[key] == pytest.approx(values, rel=1e-12, abs=1e-12), key


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_matches_percentile_with_ties_small_groups_and_null_keys(spark, accuracy):
    rnd = random.Random(7)
    rows = []
    for g in ["big", "ties", "one", "two", None]:
        n = {"big": 3000, "ties": 500, "one": 1, "two": 2, None: 40}[g]
        for _ in range(n):
            if g == "ties":
                v = float(rnd.choice([0, 0, 0, 1, 5]))
            else:
                v = rnd.random() * 1000
            rows.append((g, v))
    rows.append(("big", None))
    rows.append(("empty", None))
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = grouped_quantiles(df, ["g"], "v", PROBS, NAMES, accuracy)
    compare(got, reference(df, ["g"]), ["g"])


def test_global_quantiles_and_aggregate_helper(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 10)] + [(None,)], "v double")
    row = aggregate_with_quantiles(df, [], [F.count(F.lit(1)).alias("n")],
                                   {"q1": ("v", 0.25), "med": ("v", 0.5), "q3": ("v", 0.75)}).first()
    assert (row["n"], row["q1"], row["med"], row["q3"]) == (5, 1.75, 2.5, 4.75)


def test_group_without_values_gets_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None)], "g string, v double")
    out = aggregate_with_quantiles(df, ["g"], [F.count(F.lit(1)).alias("n")],
                                   {"med": ("v", 0.5)})
    got = {r["g"]: r["med"] for r in out.collect()}
    assert got == {"a": 1.0, "b": None}


def test_large_brackets_are_narrowed_before_they_are_sorted(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "VALUES_PER_TASK", 30)
    sizes = []

    def narrow(inside, info, keys, inner=quantiles._narrow):
        before = inside.groupBy(*keys).count().agg(F.max("count")).first()[0]
        inside, info = inner(inside, info, keys)
        sizes.append((before, inside.groupBy(*keys).count().agg(F.max("count")).first()[0]))
        return inside, info

    monkeypatch.setattr(quantiles, "_narrow", narrow)
    rnd = random.Random(8)
    rows = [("many", rnd.gauss(0, 1)) for _ in range(6000)]
    rows += [("heavy", float(rnd.choice([1, 1, 1, rnd.random() * 9]))) for _ in range(3000)]
    rows += [(None, rnd.random()) for _ in range(400)] + [("two", 1.0), ("two", 2.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = grouped_quantiles(df, ["g"], "v", PROBS, NAMES, accuracy=20)
    compare(got, reference(df, ["g"]), ["g"])
    assert sizes[0][0] > 300 and sizes[0][1] <= 30
