"""Calibration: the chance that a candidate lands in the true tract.

A logistic regression (Spark ML, distributed L-BFGS) learns P(tract right)
from the candidate's confidence attributes: geocoder, DeGAUSS precision and
score, PostGIS rating, result count and location class.  Missing values are
a level of their own: categorical NULLs become a ``<null>`` level and each
numeric feature gets a missing-indicator next to its (zero-filled) value.
Numeric attributes are also bucketed per geocoder so the model can bend.

Locations are split about 80/20 into training and test by a hash of the id,
deterministic and with no id on both sides.  The fitted pipeline can be
saved and reloaded to score new candidates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.plans.workspace import Workspace
from tractlens.sources.stages import new_run_id, stage_dir

CATEGORICAL = ["geocoder", "degauss_precision", "loc_class", "rating_band", "score_band",
               "count_band"]
NUMERIC = ["degauss_score", "postgis_rating", "result_count"]
NULL_LEVEL = "<null>"
TEST_SHARE_PERCENT = 20


def is_test(id_col="id") -> F.Column:
    """Deterministic ~20% of ids, by a 64-bit hash of the id."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(100)) < TEST_SHARE_PERCENT


def features(rows: DataFrame) -> DataFrame:
    """Model inputs: categorical levels (NULL as a level) and numeric columns."""
    rating, score, count = F.col("postgis_rating"), F.col("degauss_score"), F.col("result_count")
    rating_band = (F.when(rating.isNull(), None).when(rating == 0, "0").when(rating <= 10, "1-10")
                   .when(rating <= 20, "11-20").when(rating <= 50, "21-50").otherwise(">50"))
    score_band = F.when(score.isNull(), None).otherwise(
        F.least(F.floor(score * 10), F.lit(9)).cast("string"))
    count_band = F.when(count >= 3, "3+").otherwise(count.cast("string"))
    out = rows.withColumns({"rating_band": rating_band, "score_band": score_band,
                            "count_band": count_band})
    filled = {c: F.coalesce(F.col(c).cast("string"), F.lit(NULL_LEVEL)) for c in CATEGORICAL}
    numeric = {f"{c}_v": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC}
    missing = {f"{c}_na": F.col(c).isNull().cast("double") for c in NUMERIC}
    return out.withColumns({**filled, **numeric, **missing})


def calibration_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL],
                            outputCols=[f"{c}_o" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_o" for c in CATEGORICAL] + [f"{c}_v" for c in NUMERIC]
        + [f"{c}_na" for c in NUMERIC], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                            regParam=0.001, standardization=True)
    return Pipeline(stages=indexers + [encoder, assembler, lr])


def training_rows(cmp: DataFrame) -> DataFrame:
    rows = cmp.where((F.col("input_qc_fail") == F.lit(False))
                     & F.col("gc_tract_correct").isNotNull())
    return features(rows).withColumn("label", F.col("gc_tract_correct").cast("double"))


def fit_calibration(cmp: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training ids; return the model and the held-out rows."""
    # The pipeline makes several passes (indexers, encoder, L-BFGS) over the
    # (materialized) comparison.
    rows = training_rows(cmp)
    model = calibration_pipeline().fit(rows.where(~is_test()))
    return model, rows.where(is_test())


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """p_correct for already featurised rows."""
    scored = model.transform(rows)
    return scored.withColumn("p_correct", vector_to_array("probability")[1])


def confidence_calibration_model(spark: SparkSession, data_dir: str, save: bool = True,
                                 model_path: str | None = None) -> DataFrame:
    """Held-out candidates with their predicted chance of the right tract.

    With ``save`` the fitted pipeline is written (to ``model_path`` or under
    the stage folder) for scoring new candidates with ``PipelineModel.load``.
    """
    cmp = Workspace(spark, data_dir).comparison()
    model, test = fit_calibration(cmp)
    if save:
        path = model_path or f"{stage_dir(spark)}/models/calibration/{new_run_id()}"
        model.write().save(path)
    return score(model, test).select(
        "id", "geocoder", "result_id", F.col("gc_tract_correct").alias("label"), "p_correct")
