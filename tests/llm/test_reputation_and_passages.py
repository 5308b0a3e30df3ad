"""Host reputation against known shares, and a line model fitted on long documents only.

All hosts and texts are made up for the tests.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractlens.llm import line_quality


def test_long_documents_take_part_in_fitting(spark):
    rows = [(i, "\n".join(["the river walks over stone." if i % 2 else "$$ 77 $$ 77"] * (200 + i)), i % 2)
            for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = line_quality.fit_quality(docs.drop("quality"), docs.select("doc_id", "quality"))
    scored = line_quality.score_quality(docs, model).where(line_quality.held_out(F.col("doc_id"))).collect()
    assert scored and all((r.score >= line_quality.ACCEPTED) == bool(r.quality) for r in scored)


def test_marginals_equal_those_over_all_labellings():
    rng = np.random.default_rng(5)
    features, _ = line_quality.document_features(b"one line\nTWO 22 $$\n\nlast one.")
    model = line_quality.LineField()
    model.weights = rng.normal(size=len(model.weights))
    model.steps = rng.normal(size=(2, 2))
    alone = ((features - model.mean) / model.scale) @ model.weights
    total, good = 0.0, np.zeros(len(features))
    for number in range(2 ** len(features)):
        labels = np.array([number >> i & 1 for i in range(len(features))])
        weight = np.exp(alone @ labels + sum(model.steps[a, b] for a, b in zip(labels, labels[1:])))
        total, good = total + weight, good + weight * labels
    assert np.allclose(model.line_probabilities([features])[0], good / total)
