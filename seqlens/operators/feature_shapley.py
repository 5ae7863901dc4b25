"""Exact Shapley values of whole features, for every sample.

A sample has eight features, so all 256 sets of them can be scored: those in the set
keep the sample's own weeks, the others take the mean sample's.  A feature's
value is the change in probability when it joins a set, averaged over all
orders of joining, which is a fixed weighting of the 256 probabilities.  Each task
explains its own samples; nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlens.operators import lstm
from seqlens.operators.score import flat_to_batch

SAMPLES_AT_ONCE = 64


def feature_sets(m: int) -> np.ndarray:
    """All sets of ``m`` features as rows of true and false; row ``k`` holds the bits of ``k``."""
    return (np.arange(1 << m)[:, None] >> np.arange(m) & 1).astype(bool)


def joining_weights(m: int) -> np.ndarray:
    """``(m, 2**m)`` weights that turn the values of all sets into Shapley values."""
    sets = feature_sets(m)
    size = sets.sum(axis=1, keepdims=True)
    orders = np.array([math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m) if k < m else 0 for k in range(m + 1)])
    # A set with the feature counts as reached by it, a set without as left by it.
    return np.where(sets, orders[size - 1], -orders[size]).T


def feature_values(predict: Callable[[np.ndarray], np.ndarray], samples: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Shapley values ``(n, F)`` of samples ``(n, F, T)`` against the mean sample ``(F, T)``."""
    n, m, steps = samples.shape
    mixed = np.where(feature_sets(m)[None, :, :, None], samples[:, None], mean)
    return predict(mixed.reshape(-1, m * steps)).reshape(n, -1) @ joining_weights(m).T


def mean_sample(samples: DataFrame) -> np.ndarray | None:
    """Each cell's mean over ``values``, ``(F, T)``; null without samples."""
    cells = samples.select(F.posexplode("values").alias("f", "row")).select("f", F.posexplode("row").alias("t", "x"))
    rows = cells.groupBy("f", "t").agg(F.avg("x").alias("x")).orderBy("f", "t").collect()
    return np.array([r["x"] for r in rows]).reshape(1 + rows[-1]["f"], -1) if rows else None


def explain_features(samples: DataFrame, models: Broadcast, keep: tuple[str, ...] = ("sample_id", "label")) -> DataFrame:
    """Per run and sample with ``values``: the columns ``keep`` and ``attributions``, one per feature."""
    mean = mean_sample(samples)
    kept = samples.select(*keep, F.flatten("values").alias("_flat"))

    def explain(batches):
        loaded = {run: lstm.model_from_tensors(t) for run, t in models.value.items()}
        for pdf in batches:
            for k in range(0, len(pdf), SAMPLES_AT_ONCE):
                part = pdf.iloc[k : k + SAMPLES_AT_ONCE]
                x = np.stack(part["_flat"].to_list()).reshape(-1, *mean.shape)
                for run, model in loaded.items():
                    values = feature_values(lambda rows, m=model: lstm.predict_proba(m, flat_to_batch(rows, len(mean))), x, mean)
                    yield pd.DataFrame({"run_id": run, **{c: part[c] for c in keep}, "attributions": list(values)})

    kinds = ", ".join(f"{c} {samples.schema[c].dataType.simpleString()}" for c in keep)
    return kept.mapInPandas(explain, f"run_id string, {kinds}, attributions array<double>")


def average_by(explained: DataFrame, groups: list[str]) -> DataFrame:
    """Per group and ``feature_idx``: samples, and the mean attribution and mean absolute attribution."""
    return explained.select(*groups, F.posexplode("attributions").alias("feature_idx", "phi")).groupBy(*groups, "feature_idx").agg(
        F.count("*").alias("n_samples"), F.avg("phi").alias("mean_attribution"), F.avg(F.abs("phi")).alias("mean_abs_attribution")
    )
