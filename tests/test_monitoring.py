"""Early warning, explanations, stress tests, folds and export checks against slow versions."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqlens.operators import feature_shapley, lstm, stress
from seqlens.plans import samples
from seqlens.sources.tables import read_table


def test_feature_values_average_all_orders():
    rng = np.random.default_rng(2)
    model = lstm.init_model(4, 5, rng)
    predict = lambda rows: lstm.predict_proba(model, rows.reshape(-1, 4, 3).transpose(0, 2, 1))
    x, mean = rng.random((3, 4, 3)), rng.random((4, 3))
    expected = np.zeros((3, 4))
    for order in itertools.permutations(range(4)):
        for k, sample in enumerate(x):
            mixed = mean.copy()
            for f in order:
                before = predict(mixed)[0]
                mixed[f] = sample[f]
                expected[k, f] += (predict(mixed)[0] - before) / math.factorial(4)
    got = feature_shapley.feature_values(predict, x, mean)
    assert np.allclose(got, expected, atol=1e-12)
