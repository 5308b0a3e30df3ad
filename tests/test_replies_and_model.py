"""Reply stream against the batch ingest, restart safety, and the calibration model."""

import numpy as np
from pyspark.sql import functions as F

from tractlens.plans import model
from tractlens.streaming import replies


def test_streamed_outcomes_restart_without_double_counting(spark, sf001):
    a = sorted(map(tuple, replies.streaming_request_outcomes(spark, sf001).collect()))
    b = sorted(map(tuple, replies.streaming_request_outcomes(spark, sf001).collect()))
    assert a == b
    log = spark.read.parquet(f"{sf001}/geocode_responses.parquet").distinct()
    assert sum(r[2] for r in a) == log.count()


def test_calibration_quality_on_held_out_ids(spark, sf001):
    scored = model.confidence_calibration_model(spark, sf001, save=False)
    pdf = scored.toPandas()
    assert pdf["p_correct"].between(0, 1).all()
    y = pdf["label"].astype(int).to_numpy()
    p = pdf["p_correct"].to_numpy()
    order = np.argsort(p, kind="mergesort")
    ranks = np.empty(len(p))
    ranks[order] = np.arange(1, len(p) + 1)
    n1 = y.sum()
    n0 = len(y) - n1
    auc = (ranks[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert auc >= 0.75
    from tractlens.plans.workspace import Workspace
    attrs = Workspace(spark, sf001).comparison().select(
        "id", "geocoder", "result_id", "postgis_rating", "degauss_precision")
    joined = scored.join(attrs, ["id", "geocoder", "result_id"])
    best = joined.where((F.col("geocoder") == "postgis") & (F.col("postgis_rating") == 0)) \
        .agg(F.avg("p_correct")).first()[0]
    zips = joined.where((F.col("geocoder") == "degauss") & (F.col("degauss_precision") == "zip")) \
        .agg(F.avg("p_correct")).first()[0]
    assert best is not None and zips is not None and best > zips


def test_held_out_split_is_by_id(spark, sf001):
    from tractlens.plans.workspace import Workspace
    rows = model.training_rows(Workspace(spark, sf001).comparison())
    split = rows.withColumn("t", model.is_test()).groupBy("id").agg(
        F.countDistinct("t").alias("sides"))
    assert split.where(F.col("sides") > 1).count() == 0
    share = rows.select("id", model.is_test().alias("t")).distinct() \
        .agg(F.avg(F.col("t").cast("double"))).first()[0]
    assert 0.15 < share < 0.25
