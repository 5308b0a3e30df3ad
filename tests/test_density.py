"""The binned kernel density against the sum over all values."""

import math
import random

import numpy as np
import pytest

from tractlens.plans.distributions import kernel_density

CASES = {
    "spread": [random.Random(3).gauss(40, 15) for _ in range(3000)],
    "far value": [random.Random(4).random() for _ in range(500)] + [1000.0],
    "two values": [0.0] * 50 + [100.0] * 3,
    "one value": [7.0],
    "equal values": [5.0] * 20,
}


@pytest.mark.parametrize("name", CASES)
def test_equals_the_formula(spark, name):
    values = np.array(CASES[name])
    n = len(values)
    sd = values.std(ddof=1) if n > 1 else 0.0
    spread = min(sd, np.subtract(*np.quantile(values, [0.75, 0.25])) / 1.34)
    h = 0.9 * (spread if spread > 0 else sd if sd > 0 else 1.0) * n ** -0.2
    x = np.linspace(values.min() - 3 * h, values.max() + 3 * h, 512)
    density = np.exp(-((x[:, None] - values) / h) ** 2 / 2).sum(1) / (n * h * math.sqrt(2 * math.pi))
    given = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    got = kernel_density(given, "v").orderBy("grid_index").toPandas()
    assert np.allclose(got["x"], x, rtol=0, atol=1e-9 * (1 + abs(x).max()))
    assert np.abs(got["density"] - density).max() <= 1e-7 * min(1, density.max())


def test_no_values_give_an_empty_curve(spark):
    got = kernel_density(spark.createDataFrame([(None,)], "v double"), "v").toPandas()
    assert len(got) == 512 and got["density"].isna().all()
