"""Distributed scoring of samples with saved recurrent classifiers.

Samples stay where they are; every task receives the broadcast models and
scores its Arrow batches with the NumPy kernel.  No shuffle is involved, and
the cost grows linearly with the samples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlens.operators import lstm

N_FEATURES = 8


def flat_to_batch(mat: np.ndarray, n_features: int = N_FEATURES) -> np.ndarray:
    """Feature-major flat rows ``(n, F*T)`` to a time-major ``(n, T, F)`` array."""
    n_steps = mat.shape[1] // n_features
    return mat.reshape(len(mat), n_features, n_steps).transpose(0, 2, 1)


def samples_to_batch(flat_values: pd.Series, n_features: int = N_FEATURES) -> np.ndarray:
    """A column of feature-major flat vectors to a time-major ``(n, T, F)`` array."""
    mat = np.vstack([np.asarray(v, dtype=np.float64) for v in flat_values])
    return flat_to_batch(mat, n_features)


def _scorer(models_bc: Broadcast, with_lengths: bool, extra_cols: tuple[str, ...]):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = {run: lstm.model_from_tensors(t) for run, t in models_bc.value.items()}
        for pdf in batches:
            if pdf.empty:
                continue
            mat = np.vstack([np.asarray(v, dtype=np.float64) for v in pdf["_flat"]])
            lengths = pdf["seq_len"].to_numpy() if with_lengths else None
            for run_id, model in models.items():
                x = flat_to_batch(mat, model["lstm.weight_ih_l0"].shape[1])
                out = pdf[list(extra_cols)].copy()
                out.insert(0, "run_id", run_id)
                out["probability"] = lstm.predict_proba(model, x, lengths)
                yield out

    return score


def score_sequences(samples: DataFrame, models_bc: Broadcast, keep_cols=("sample_id", "label")) -> DataFrame:
    """Probability of label 1 per run and sample from the last hidden state."""
    inp = samples.select(*keep_cols, F.flatten("values").alias("_flat"))
    schema = "run_id string, " + ", ".join(f"{c} {samples.schema[c].dataType.simpleString()}" for c in keep_cols)
    return inp.mapInPandas(_scorer(models_bc, False, tuple(keep_cols)), schema + ", probability double")


def score_variable_length(samples: DataFrame, models_bc: Broadcast, keep_cols=("sample_id", "seq_len")) -> DataFrame:
    """As :func:`score_sequences`, stopping each row's recurrence after its ``seq_len`` steps."""
    inp = samples.select(*keep_cols, F.flatten("values").alias("_flat"))
    schema = "run_id string, " + ", ".join(f"{c} {samples.schema[c].dataType.simpleString()}" for c in keep_cols)
    return inp.mapInPandas(_scorer(models_bc, True, tuple(keep_cols)), schema + ", probability double")
