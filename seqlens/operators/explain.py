"""Kernel SHAP attributions and their summaries (Lundberg and Lee, 2017).

For a coalition ``z`` over the M cells of a sample, ``v(z)`` is the mean model
output over a background set with the cells in ``z`` taken from the sample.
The attributions solve ``v(z) ~ v(0) + z . phi`` subject to
``sum(phi) = f(x) - v(0)``.  Small M enumerates every coalition with the
Shapley kernel weight; larger M samples coalitions in complementary pairs in
proportion to that weight, so the regression is unweighted.

On Spark, each (run, sample) row is expanded to one row per coalition id;
``mapInPandas`` evaluates ``v(z)`` against the broadcast background in chunks,
and ``groupBy(run, sample).applyInPandas`` solves each sample's regression.
A group holds one row per coalition, a bounded number.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqlens.config import broadcast_if_small
from seqlens.operators import lstm
from seqlens.operators.score import flat_to_batch

DEFAULT_MASKS = 512
ENUMERATE_UP_TO = 12
CHUNK_ROWS = 32


def shapley_kernel(m: int, s: int) -> float:
    return (m - 1) / (math.comb(m, s) * s * (m - s))


def coalitions(m: int, n_masks: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Coalition matrix and regression weights, excluding the empty and the full coalition.

    Enumerates all coalitions when ``m`` is small, else draws ``n_masks`` in
    complementary pairs with size chosen in proportion to the kernel weight.
    """
    if m <= ENUMERATE_UP_TO:
        rows, weights = [], []
        for s in range(1, m):
            w = shapley_kernel(m, s)
            for idx in combinations(range(m), s):
                z = np.zeros(m)
                z[list(idx)] = 1.0
                rows.append(z)
                weights.append(w)
        return np.array(rows), np.array(weights)
    sizes = np.arange(1, m)
    p = (m - 1) / (sizes * (m - sizes))
    p = p / p.sum()
    rows = []
    for pair in range((n_masks + 1) // 2):
        rng = np.random.default_rng([seed, pair])
        s = int(rng.choice(sizes, p=p))
        z = np.zeros(m)
        z[rng.choice(m, size=s, replace=False)] = 1.0
        rows.append(z)
        rows.append(1.0 - z)
    z = np.array(rows[:n_masks])
    return z, np.ones(len(z))


def solve_shap(z: np.ndarray, w: np.ndarray, v: np.ndarray, v0: float, fx: float) -> np.ndarray:
    """Weighted least squares for phi with the efficiency constraint, by eliminating the last cell."""
    m = z.shape[1]
    total = fx - v0
    target = v - v0 - z[:, -1] * total
    design = z[:, :-1] - z[:, [-1]]
    sw = np.sqrt(w)[:, None]
    head, *_ = np.linalg.lstsq(design * sw, target * sw[:, 0], rcond=None)
    phi = np.empty(m)
    phi[:-1] = head
    phi[-1] = total - head.sum()
    return phi


def coalition_value(predict: Callable[[np.ndarray], np.ndarray], x: np.ndarray, background: np.ndarray,
                    zs: np.ndarray) -> np.ndarray:
    """``v(z)`` for each row of ``zs``: mean prediction over the background with masked cells from ``x``."""
    out = np.empty(len(zs))
    for i, z in enumerate(zs):
        mixed = np.where(z[None, :] > 0, x[None, :], background)
        out[i] = predict(mixed).mean()
    return out


def kernel_shap_local(predict: Callable[[np.ndarray], np.ndarray], x: np.ndarray, background: np.ndarray,
                      n_masks: int = DEFAULT_MASKS, seed: int = 42) -> tuple[np.ndarray, float]:
    """Attributions of one flat sample ``x``; returns ``(phi, base_value)``."""
    m = x.shape[0]
    z, w = coalitions(m, n_masks, seed)
    v = coalition_value(predict, x, background, z)
    v0 = float(predict(background).mean())
    fx = float(predict(x[None, :])[0])
    return solve_shap(z, w, v, v0, fx), v0


def _mask_for(mask_id: int, m: int, table: np.ndarray) -> np.ndarray:
    if mask_id == 0:
        return np.zeros(m)
    if mask_id == 1:
        return np.ones(m)
    return table[mask_id - 2]


def kernel_shap(explained: DataFrame, background_bc: Broadcast, models_bc: Broadcast, run_ids: list[str],
                n_masks: int = DEFAULT_MASKS, seed: int = 42, n_features: int = 8) -> DataFrame:
    """Attributions per run, explained sample and cell.

    ``explained`` holds ``sample_id``, ``label`` and ``values``; the background
    is a broadcast ``(B, M)`` array of flat samples.  Output columns:
    ``run_id, sample_id, label, feature_idx, step, value, phi, base_value``.
    """
    spark = explained.sparkSession
    flat = explained.select("sample_id", "label", F.flatten("values").alias("_flat"))
    per_run = flat.withColumn("run_id", F.explode(F.array(*[F.lit(r) for r in run_ids])))
    m_probe = n_features * 8
    n_rows = (2 ** m_probe - 2) if m_probe <= ENUMERATE_UP_TO else n_masks
    tasks = per_run.withColumn("mask_id", F.explode(F.sequence(F.lit(0), F.lit(n_rows + 1))))
    n_part = max(int(spark.conf.get("spark.sql.shuffle.partitions", "8")), 1)
    tasks = tasks.repartition(n_part, "run_id", "sample_id", "mask_id")

    def evaluate(batches):
        models = {r: lstm.model_from_tensors(t) for r, t in models_bc.value.items()}
        bg = np.asarray(background_bc.value, dtype=np.float64)
        cache: dict[int, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            out = []
            for run_id, part in pdf.groupby("run_id"):
                model = models[run_id]
                xs = np.vstack([np.asarray(v, dtype=np.float64) for v in part["_flat"]])
                m = xs.shape[1]
                if m not in cache:
                    cache[m] = coalitions(m, n_masks, seed)[0]
                ids = part["mask_id"].to_numpy()
                vals = np.empty(len(part))
                for start in range(0, len(part), CHUNK_ROWS):
                    sl = slice(start, start + CHUNK_ROWS)
                    zs = np.vstack([_mask_for(int(i), m, cache[m]) for i in ids[sl]])
                    mixed = np.where(zs[:, None, :] > 0, xs[sl][:, None, :], bg[None, :, :])
                    k = mixed.shape[0]
                    probs = lstm.predict_proba(model, flat_to_batch(mixed.reshape(-1, m), n_features))
                    vals[sl] = probs.reshape(k, -1).mean(axis=1)
                out.append(pd.DataFrame({"run_id": run_id, "sample_id": part["sample_id"].to_numpy(),
                                         "label": part["label"].to_numpy(), "mask_id": ids, "v": vals,
                                         "_flat": part["_flat"].to_numpy()}))
            yield pd.concat(out, ignore_index=True)

    values = tasks.mapInPandas(
        evaluate, "run_id string, sample_id string, label int, mask_id int, v double, _flat array<double>"
    )

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.asarray(pdf["_flat"].iloc[0], dtype=np.float64)
        m = x.shape[0]
        z, w = coalitions(m, n_masks, seed)
        by_id = dict(zip(pdf["mask_id"].astype(int), pdf["v"]))
        v0, fx = float(by_id[0]), float(by_id[1])
        v = np.array([by_id[i + 2] for i in range(len(z))])
        phi = solve_shap(z, w, v, v0, fx)
        t = m // n_features
        j = np.arange(m)
        return pd.DataFrame({
            "run_id": pdf["run_id"].iloc[0], "sample_id": pdf["sample_id"].iloc[0], "label": int(pdf["label"].iloc[0]),
            "feature_idx": (j // t).astype("int32"), "step": (j % t).astype("int32"), "value": x, "phi": phi,
            "base_value": v0,
        })

    schema = ("run_id string, sample_id string, label int, feature_idx int, step int, value double, "
              "phi double, base_value double")
    return values.groupBy("run_id", "sample_id").applyInPandas(solve, schema)


CELL_NAME = "Feature_%d_Time_Step_%d"


def attribution_summary(attributions: DataFrame) -> DataFrame:
    """Attributions with cell names, values and labels, and each cell's rank by mean |phi| per run."""
    named = attributions.withColumn("cell_name", F.format_string(CELL_NAME, "feature_idx", "step"))
    per_cell = named.groupBy("run_id", "feature_idx", "step").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
    ranked = per_cell.withColumn(
        "cell_rank",
        F.row_number().over(Window.partitionBy("run_id").orderBy(F.desc("mean_abs_phi"), "feature_idx", "step")),
    )
    return named.join(ranked, ["run_id", "feature_idx", "step"]).select(
        "run_id", "sample_id", "label", "feature_idx", "step", "cell_name", "value", "phi", "mean_abs_phi", "cell_rank"
    )


def sample_contributions(attributions: DataFrame, n_samples: int = 2) -> DataFrame:
    """Force-view rows (feature value, attribution, cell name) of the first explained samples per run."""
    firsts = (
        attributions.select("run_id", "sample_id").distinct()
        .withColumn("_r", F.row_number().over(Window.partitionBy("run_id").orderBy("sample_id")))
        .where(F.col("_r") <= n_samples)
        .drop("_r")
    )
    return attributions.join(firsts, ["run_id", "sample_id"], "left_semi").select(
        "run_id",
        "sample_id",
        "label",
        F.col("value").alias("feature_value"),
        F.col("phi").alias("shap_value"),
        F.format_string(CELL_NAME, "feature_idx", "step").alias("feature_name"),
        "base_value",
    )


def feature_importance(attributions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per run and feature: mean of absolute attributions over samples and steps, descending."""
    names = broadcast_if_small(catalog.select("feature_idx", "name", "display_name"), 10_000)
    imp = attributions.groupBy("run_id", "feature_idx").agg(F.avg(F.abs("phi")).alias("importance"))
    return imp.join(names, "feature_idx", "left").select(
        "run_id", "feature_idx", "name", "display_name", "importance"
    ).orderBy("run_id", F.desc("importance"), "feature_idx")


def importance_by_course(attributions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per run, course and feature: explained samples and the mean absolute attribution.

    ``attributions`` carry a ``course_code`` per explained sample (null when
    the student is unknown).  The table is bounded by the explained samples
    and the catalog is one row per feature.
    """
    names = broadcast_if_small(catalog.select("feature_idx", "display_name"), 10_000)
    per = attributions.groupBy("run_id", "course_code", "feature_idx").agg(
        F.countDistinct("sample_id").alias("n_samples"),
        F.avg(F.abs("phi")).alias("mean_abs_phi"),
    )
    return per.join(names, "feature_idx", "left").select(
        "run_id", "course_code", "feature_idx", "display_name", "n_samples", "mean_abs_phi"
    )


def top_features(importance: DataFrame, k: int = 3) -> DataFrame:
    """The display names of the ``k`` most important features per run, joined by ', '."""
    w = Window.partitionBy("run_id").orderBy(F.desc("importance"), "feature_idx")
    top = importance.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return top.groupBy("run_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_r", "display_name"))), lambda s: s["display_name"]),
            ", ",
        ).alias("top_features")
    )
