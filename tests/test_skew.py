"""The join that deals common keys to several tasks."""

import pytest
from pyspark.sql import functions as F

from tractlens.operators.skew import join_spread
from tractlens.plans.workspace import Workspace


@pytest.mark.parametrize("how", ["left", "inner"])
def test_same_rows_as_a_plain_join(spark, how):
    left = spark.createDataFrame(
        [(i, None if i % 7 == 0 else 5.0 if i % 3 else float(i % 20), float(i % 2)) for i in range(900)] * 2,
        "id long, x double, y double")
    right = spark.createDataFrame([(float(x), float(y), f"{x}{y}") for x in range(9) for y in (0, 1)],
                                  "px double, py double, name string")
    found = join_spread(left, right, {"x": "px", "y": "py"}, how, rows_per_task=50)
    plain = left.join(right, (F.col("x") == F.col("px")) & (F.col("y") == F.col("py")), how).drop("px", "py")
    assert found.columns == plain.columns
    assert sorted(found.collect(), key=str) == sorted(plain.collect(), key=str)


def test_a_common_point_spreads_over_all_tasks(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = spark.range(30_000).select("id", F.when(F.col("id") % 3 == 0, 1.5).otherwise(
            F.col("id").cast("double")).alias("x"))
        points = rows.select(F.col("x").alias("px")).distinct().withColumn("tract", F.lit("t"))
        tasks = (join_spread(rows, points, {"x": "px"}, rows_per_task=200)
                 .groupBy(F.spark_partition_id()).count().collect())
        assert len(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert max(r["count"] for r in tasks) < 1.5 * 30_000 / len(tasks)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
