"""Recalibrated risks, drift, backtests and contact lists against slow versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqlens.operators import isotonic
from seqlens.plans import samples, scores
from seqlens.sources.tables import read_table


def rising_fit(points):
    """Distinct scores and their fitted values: the largest over starts of the least mean over ends."""
    p = sorted({x for x, _ in points})
    size = np.array([sum(x == v for x, _ in points) for v in p])
    hits = np.array([sum(y for x, y in points if x == v) for v in p])
    total, good = np.append(0, size.cumsum()), np.append(0, hits.cumsum())
    mean = lambda a, b: (good[b + 1] - good[a]) / (total[b + 1] - total[a])
    n = len(p)
    return p, [max(min(mean(a, b) for b in range(k, n)) for a in range(k + 1)) for k in range(n)]


def expected_risk(fit, probability):
    p, values = fit
    return values[max(np.searchsorted(p, probability, side="right") - 1, 0)]


@pytest.mark.parametrize("stretch", [3, 50_000])
def test_risks_are_the_best_rising_fit(spark, monkeypatch, stretch):
    monkeypatch.setattr(isotonic, "STRETCH", stretch)
    monkeypatch.setattr(isotonic, "MERGED", 2)
    rng = np.random.default_rng(1)
    train = {"a": [(0.1, 0), (0.3, 1), (0.3, 0), (0.3, 0), (0.6, 1), (0.8, 1)], "c": [(0.5, 1)]}
    train["b"] = [(round(x, 2), int(rng.random() < x)) for x in rng.random(150).tolist()]
    rows = [(run, p, y) for run, points in train.items() for p, y in points]
    steps = isotonic.fit_steps(spark.createDataFrame(rows, "run_id string, probability double, label int").repartition(3))
    asked = [(run, float(p)) for run in "abcd" for p in (0, 0.05, 0.3, 0.5, 0.61, 1)]
    got = isotonic.apply_steps(spark.createDataFrame([*asked, asked[0]], "run_id string, probability double"), steps).collect()
    fits = {run: rising_fit(points) for run, points in train.items()}
    assert len(got) == 19 and {r.run_id for r in got} == set("abc")
    assert all(r.risk == pytest.approx(expected_risk(fits[r.run_id], r.probability)) for r in got)
