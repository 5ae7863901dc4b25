"""How much accuracy each perturbation costs a model.

A sample and all its perturbed copies stand in one row, so each run scores
them together and compares every prediction with the unperturbed one.  Tasks
return counts only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlens.operators import augment, lstm
from seqlens.operators.score import flat_to_batch

PERTURBATIONS = {
    "none": lambda samples, seed: samples,
    "jitter": lambda samples, seed: augment.jitter(samples, seed=seed),
    "scale": lambda samples, seed: augment.scale(samples, seed=seed),
    "inject_outliers": lambda samples, seed: augment.inject_outliers(samples, seed=seed),
    "random_replace": lambda samples, seed: augment.random_replace(samples, seed=seed),
    "magnitude_warp": lambda samples, seed: augment.magnitude_warp(samples, seed=seed),
    "class_bias": lambda samples, seed: augment.class_bias(samples, seed=seed),
    "perturb_chain": lambda samples, seed: augment.perturb_chain(samples, seed=seed),
}


def with_perturbed(samples: DataFrame, seed) -> DataFrame:
    """``label`` and one flat matrix per perturbation, from ``sample_id``, ``label`` and ``values``."""
    out = samples.select("sample_id", "label", F.col("values").alias("_own"))
    for name, change in PERTURBATIONS.items():
        out = change(out.withColumn("values", F.col("_own")), seed).withColumn(name, F.flatten("values"))
    return out.select("label", *PERTURBATIONS)


def stress_counts(samples: DataFrame, models: Broadcast, seed=augment.DEFAULT_SEED) -> DataFrame:
    """Per run and perturbation: samples, accuracy, and share of predictions that the perturbation flips.

    A run has a row for every perturbation, with zeros if there are no samples.
    """
    spark = samples.sparkSession

    def count(batches):
        loaded = {run: lstm.model_from_tensors(t) for run, t in models.value.items()}
        for pdf in batches:
            label = pdf["label"].to_numpy() == 1
            for run, model in loaded.items():
                size = model["lstm.weight_ih_l0"].shape[1]
                above = {p: lstm.predict_proba(model, flat_to_batch(np.stack(pdf[p].to_list()), size)) > 0.5 for p in PERTURBATIONS if len(pdf)}
                yield pd.DataFrame(
                    [(run, p, len(pdf), int((a == label).sum()), int((a != above["none"]).sum())) for p, a in above.items()],
                    columns=["run_id", "perturbation", "n", "right", "flipped"],
                )

    counts = with_perturbed(samples, seed).mapInPandas(count, "run_id string, perturbation string, n long, right long, flipped long")
    every = spark.createDataFrame([(run, p, 0, 0, 0) for run in models.value for p in PERTURBATIONS], counts.schema)

    def share(part: str) -> Column:
        return F.coalesce(F.try_divide(F.sum(part), F.sum("n")), F.lit(0.0))

    return counts.unionByName(every).groupBy("run_id", "perturbation").agg(
        F.sum("n").alias("n_samples"), share("right").alias("accuracy"), share("flipped").alias("flipped")
    )
