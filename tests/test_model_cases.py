"""Model kernels, scoring, fitting, early stopping and attributions on small inputs."""

import math
import tracemalloc
from datetime import datetime, timedelta

import numpy as np
import pytest

from seqlens.operators import explain, history, lstm
from seqlens.operators import score as sc
from seqlens.sources import checkpoints as ck


def tiny_model():
    """One feature and one hidden unit; gates in the order i, f, g, o."""
    return {
        "lstm.weight_ih_l0": ([4, 1], [0.1, 0.2, 0.3, 0.4]),
        "lstm.weight_hh_l0": ([4, 1], [0.5, 0.6, 0.7, 0.8]),
        "lstm.bias_ih_l0": ([4], [0.0] * 4),
        "lstm.bias_hh_l0": ([4], [0.0] * 4),
        "batch_norm.weight": ([1], [1.0]),
        "batch_norm.bias": ([1], [0.0]),
        "batch_norm.running_mean": ([1], [0.1]),
        "batch_norm.running_var": ([1], [0.25]),
        "batch_norm.num_batches_tracked": ([], [3.0]),
        "fc.weight": ([1, 1], [2.0]),
        "fc.bias": ([1], [0.0]),
    }


def test_kernel_state_and_probability():
    m = lstm.model_from_tensors(tiny_model())
    x = np.array([[[1.0], [0.5]]])
    h1 = lstm.lstm_last_state(m, x, np.array([1]))
    assert h1[0, 0] == pytest.approx(0.090852, abs=1e-6)
    assert lstm.head_probability(m, h1)[0] == pytest.approx(0.490853, abs=1e-6)
    assert lstm.predict_proba(m, x)[0] == pytest.approx(0.508005, abs=1e-6)


def test_variable_length_scoring_on_spark(spark):
    bc = spark.sparkContext.broadcast({"tiny": tiny_model()})
    df = spark.createDataFrame(
        [("a", 1, [[1.0, 0.5]]), ("b", 2, [[1.0, 0.5]])], "sample_id string, seq_len int, values array<array<double>>"
    )
    got = {r.sample_id: r.probability for r in sc.score_variable_length(df, bc).collect()}
    assert got["a"] == pytest.approx(0.490853, abs=1e-6)
    assert got["b"] == pytest.approx(0.508005, abs=1e-6)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    m = lstm.init_model(3, 4, rng)
    m["lstm.bias_ih_l0"] = rng.normal(size=16) * 0.1
    x = rng.random((5, 4, 3))
    y = np.array([0, 1, 1, 0, 1.0])
    _, _, grads, _, _ = lstm.train_step(m, x, y)
    for name in lstm.TRAINABLE:
        arr = m[name]
        idx = tuple(0 for _ in arr.shape)
        eps = 1e-6
        arr[idx] += eps
        up = lstm.train_step(m, x, y)[0]
        arr[idx] -= 2 * eps
        down = lstm.train_step(m, x, y)[0]
        arr[idx] += eps
        assert (up - down) / (2 * eps) == pytest.approx(grads[name][idx], rel=1e-4, abs=1e-8)


def test_gradients_with_weights_in_several_blocks():
    rng = np.random.default_rng(1)
    model = lstm.init_model(3, 2 * lstm.BLOCK_ROWS // 4, rng)
    x, y = rng.random((6, 5, 3)), np.array([0, 1, 1, 0, 1.0, 0])
    _, _, grads, _, _ = lstm.train_step(model, x, y)
    for name in lstm.TRAINABLE:
        way = rng.normal(size=model[name].shape) * 1e-6
        up, down = (lstm.train_step(model | {name: model[name] + sign * way}, x, y)[0] for sign in (1, -1))
        assert up - down == pytest.approx(2 * (way * grads[name]).sum(), rel=1e-3, abs=1e-12)


def test_update_needs_little_memory_besides_the_new_weights():
    weights = {"w": np.ones((1000, 200), np.float32)}
    optimiser = lstm.Adam()
    optimiser.update(weights, weights)
    tracemalloc.start()
    optimiser.update(weights, {"w": np.broadcast_to(np.float32(1), (1000, 200)).copy()})
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2.5 * weights["w"].nbytes  # the gradient and the new weights


def test_recurrence_computes_in_the_precision_of_its_weights():
    rng = np.random.default_rng(0)
    model, x = lstm.init_model(3, 5, rng), rng.random((4, 6, 3))
    light = lstm.with_single_recurrence(model)
    assert {h.dtype for h in lstm.lstm_states(light, x)} == {np.dtype(np.float32)}
    assert lstm.predict_proba(light, x) == pytest.approx(lstm.predict_proba(model, x), abs=1e-6)


def test_early_stop_from_log_with_resume_and_gaps(spark):
    t0 = datetime(2026, 1, 1)
    rows = [("r", e + 1, 0.5, 0.5, v, 0.5, t0 + timedelta(hours=e)) for e, v in
            enumerate([0.7, 0.5, 0.5, 0.6, 0.55, 0.52, 0.51, 0.1])]
    rows.append(("r", 3, 0.5, 0.5, 0.9, 0.5, t0 - timedelta(days=1)))
    rows += [("s", 1, 0.5, 0.5, 0.4, 0.5, t0), ("s", 2, 0.5, 0.5, None, None, t0)]
    df = spark.createDataFrame(
        rows, "run_id string, epoch int, train_loss double, train_acc double, val_loss double, val_acc double, logged_at timestamp"
    )
    got = {r.run_id: r for r in history.early_stop_from_log(df).collect()}
    assert (got["r"].n_epochs, got["r"].best_epoch, got["r"].best_val_loss, got["r"].stop_epoch) == (8, 2, 0.5, 7)
    assert (got["s"].n_epochs, got["s"].best_epoch, got["s"].stop_epoch) == (2, 1, None)


def test_shap_exact_for_interaction():
    def f(x):
        return x[:, 0] * x[:, 1] + 2 * x[:, 2]

    phi, base = explain.kernel_shap_local(f, np.ones(3), np.zeros((1, 3)))
    assert base == 0.0
    assert phi == pytest.approx([0.5, 0.5, 2.0])


def test_sampled_shap_recovers_linear_attributions():
    rng = np.random.default_rng(5)
    w = rng.normal(size=64)
    bg = rng.random((20, 64))
    x = rng.random(64)
    phi, base = explain.kernel_shap_local(lambda z: z @ w, x, bg, n_masks=512)
    assert phi == pytest.approx(w * (x - bg.mean(axis=0)), abs=1e-8)
    assert phi.sum() == pytest.approx(x @ w - base)


def test_importance_takes_absolute_value_first(spark):
    rows = [("r", "s", 0, 0, 0, 0.0, 0.4, 0.0), ("r", "s", 0, 0, 1, 0.0, -0.4, 0.0),
            ("r", "s", 0, 1, 0, 0.0, 0.1, 0.0), ("r", "s", 0, 1, 1, 0.0, 0.3, 0.0)]
    attr = spark.createDataFrame(
        rows, "run_id string, sample_id string, label int, feature_idx int, step int, value double, phi double, base_value double"
    )
    cat = spark.createDataFrame([(0, "a", "A"), (1, "b", "B")], "feature_idx int, name string, display_name string")
    imp = {r.feature_idx: r.importance for r in explain.feature_importance(attr, cat).collect()}
    assert imp[0] == pytest.approx(0.4) and imp[1] == pytest.approx(0.2)
    assert explain.top_features(explain.feature_importance(attr, cat)).first().top_features == "A, B"


def test_shap_on_spark_sums_to_prediction_gap(spark):
    rng = np.random.default_rng(1)
    model = lstm.init_model(8, 4, rng)
    tensors = {k: (list(np.shape(v)), np.asarray(v, dtype=float).reshape(-1).tolist()) for k, v in model.items()}
    models_bc = spark.sparkContext.broadcast({"m": tensors})
    bg = rng.random((6, 64))
    samples = [(f"s{i}", i % 2, rng.random((8, 8)).tolist()) for i in range(3)]
    df = spark.createDataFrame(samples, "sample_id string, label int, values array<array<double>>")
    out = explain.kernel_shap(df, spark.sparkContext.broadcast(bg), models_bc, ["m"], n_masks=64).collect()
    m = lstm.model_from_tensors(tensors)
    for sid, _, vals in samples:
        rows = [r for r in out if r.sample_id == sid]
        assert len(rows) == 64
        x = np.asarray(vals).reshape(1, 64)
        fx = lstm.predict_proba(m, sc.flat_to_batch(x))[0]
        base = lstm.predict_proba(m, sc.flat_to_batch(bg)).mean()
        assert sum(r.phi for r in rows) == pytest.approx(fx - base, abs=1e-9)
        assert rows[0].base_value == pytest.approx(base)


def _tensors(model):
    return {k: (list(np.shape(v)), np.asarray(v, dtype=float).reshape(-1).tolist()) for k, v in model.items()}


def test_roundtrip_rejects_broken_models(spark):
    good = _tensors(lstm.init_model(8, 2, np.random.default_rng(0)))
    cases = {
        "good": good,
        "missing": {k: v for k, v in good.items() if k != "fc.bias"},
        "nan": {**good, "fc.weight": ([1, 2], [math.nan, 0.0])},
        "negvar": {**good, "batch_norm.running_var": ([2], [-1.0, 1.0])},
        "shape": {**good, "lstm.weight_hh_l0": ([2, 8], good["lstm.weight_hh_l0"][1])},
        "one_feature": _tensors(lstm.model_from_tensors(tiny_model())),
    }
    rows = [(run, name, shape, data) for run, t in cases.items() for name, (shape, data) in t.items()]
    df = spark.createDataFrame(rows, "run_id string, tensor_name string, shape array<int>, data array<double>")
    got = {r.run_id: r.valid for r in ck.model_roundtrip(df.union(df)).collect()}
    assert got == {"good": True, "missing": False, "nan": False, "negvar": False, "shape": False, "one_feature": False}


def test_roundtrip_counts(spark):
    rows = [("g", name, shape, data) for name, (shape, data) in tiny_model().items()]
    df = spark.createDataFrame(rows, "run_id string, tensor_name string, shape array<int>, data array<double>")
    r = ck.model_roundtrip(df.union(df)).first()
    assert (r.hidden_size, r.n_tensors, r.n_values) == (1, 11, 23)


def _score_by_formula(tensors, matrix, steps):
    """The scoring formula with scalar loops: row-major weights, gates i, f, g, o, running batch norm."""
    def sig(z):
        return 1.0 / (1.0 + math.exp(-z))

    w_ih, w_hh = tensors["lstm.weight_ih_l0"], tensors["lstm.weight_hh_l0"]
    b_ih, b_hh = tensors["lstm.bias_ih_l0"], tensors["lstm.bias_hh_l0"]
    hs = len(tensors["batch_norm.weight"])
    n_in = len(matrix)
    h, c = [0.0] * hs, [0.0] * hs
    for t in range(steps):
        x = [matrix[f][t] for f in range(n_in)]
        z = [
            sum(w_ih[r * n_in + k] * x[k] for k in range(n_in)) + b_ih[r]
            + sum(w_hh[r * hs + k] * h[k] for k in range(hs)) + b_hh[r]
            for r in range(4 * hs)
        ]
        c = [sig(z[hs + j]) * c[j] + sig(z[j]) * math.tanh(z[2 * hs + j]) for j in range(hs)]
        h = [sig(z[3 * hs + j]) * math.tanh(c[j]) for j in range(hs)]
    u = [
        tensors["batch_norm.weight"][j] * (h[j] - tensors["batch_norm.running_mean"][j])
        / math.sqrt(tensors["batch_norm.running_var"][j] + 1e-5) + tensors["batch_norm.bias"][j]
        for j in range(hs)
    ]
    return sig(sum(tensors["fc.weight"][j] * u[j] for j in range(hs)) + tensors["fc.bias"][0])


def test_scoring_queries_match_the_formula_on_saved_models(spark, small_dir, data_root):
    from pyspark.sql import functions as F

    from seqlens.plans import models, samples

    tensors = {}
    for r in spark.read.parquet(f"{small_dir}/checkpoints.parquet").collect():
        tensors.setdefault(r.run_id, {})[r.tensor_name] = list(r.data)
    ok = {r.sample_id: r["values"] for r in samples.ok_samples(spark, small_dir).orderBy("sample_id").limit(3).collect()}
    got = models.score_sequences(spark, small_dir).where(F.col("sample_id").isin(list(ok))).collect()
    assert len(got) == len(ok) * len(tensors)
    for r in got:
        assert r.probability == pytest.approx(_score_by_formula(tensors[r.run_id], ok[r.sample_id], 8), abs=1e-9)
    # Exports narrower than eight weeks first occur in the larger tables.
    wider = f"{data_root}/sf0.1"
    short = models.score_variable_length(spark, wider).where(F.col("seq_len") < 8).limit(4).collect()
    assert short
    ing = {r.sample_id: r["values"] for r in samples.ingested(spark, wider).collect()}
    for r in short:
        expected = _score_by_formula(tensors[r.run_id], ing[r.sample_id], r.seq_len)
        assert r.probability == pytest.approx(expected, abs=1e-9)


def test_scoring_in_parts_gives_the_same_probabilities():
    model = lstm.init_model(8, 4, np.random.default_rng(0))
    x = np.random.default_rng(1).uniform(size=(2500, 8, 8))
    whole = lstm.head_probability(model, lstm.lstm_last_state(model, x))
    assert np.allclose(lstm.predict_proba(model, x), whole)
