"""Evaluation operators on small score tables built here."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from seqlens.operators import evaluate as ev
from seqlens.operators.ranking import ordered_scan

SCHEMA = "run_id string, sample_key string, label int, probability double"

# A tie at the threshold: two scores of 0.5, one of each class.
TIE_LABELS = [1, 1, 1, 0, 1, 0, 0, 0]
TIE_SCORES = [0.9, 0.8, 0.7, 0.6, 0.5, 0.5, 0.2, 0.1]


def tie_frame(spark):
    rows = [("r", f"s{i}", y, p) for i, (y, p) in enumerate(zip(TIE_LABELS, TIE_SCORES))]
    return spark.createDataFrame(rows, SCHEMA)


def test_confusion_and_ratios_with_tie(spark):
    m = ev.binary_metrics(tie_frame(spark)).first()
    assert (m.tp, m.fp, m.fn, m.tn) == (3, 1, 1, 3)
    for v in (m.accuracy, m.precision, m.recall, m.f1):
        assert v == pytest.approx(0.75)


def test_confusion_counts_give_known_ratios(spark):
    rows = (
        [("r", f"a{i}", 1, 0.9) for i in range(909)]
        + [("r", f"b{i}", 0, 0.9) for i in range(76)]
        + [("r", f"c{i}", 1, 0.1) for i in range(91)]
        + [("r", f"d{i}", 0, 0.1) for i in range(924)]
    )
    m = ev.binary_metrics(spark.createDataFrame(rows, SCHEMA)).first()
    assert round(m.accuracy, 4) == 0.9165
    assert round(m.precision, 4) == 0.9228
    assert round(m.recall, 4) == 0.9090
    assert round(m.f1, 4) == 0.9159


def test_no_predicted_positive_gives_zero_ratios(spark):
    df = spark.createDataFrame([("r", "a", 1, 0.2), ("r", "b", 0, 0.5)], SCHEMA)
    m = ev.binary_metrics(df).first()
    assert m.precision == 0.0 and m.recall == 0.0 and m.f1 == 0.0


def test_confusion_matrix_is_zero_filled(spark):
    df = spark.createDataFrame([("r", "a", 1, 0.9)], SCHEMA)
    rows = {(r.label, r.prediction): r.n for r in ev.confusion_matrix(df).collect()}
    assert rows == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 1}


def test_auc_with_ties_and_one_class(spark):
    assert ev.roc_auc(tie_frame(spark)).first().auc == pytest.approx(0.90625)
    one = spark.createDataFrame([("r", "a", 1, 0.9), ("r", "b", 1, 0.2)], SCHEMA)
    assert ev.roc_auc(one).first().auc is None


def test_roc_curve_drops_collinear_points(spark):
    pts = sorted(ev.roc_curve(tie_frame(spark)).collect(), key=lambda r: r.point_idx)
    assert [r.threshold for r in pts] == [math.inf, 0.9, 0.7, 0.6, 0.5, 0.1]
    assert [(r.fpr, r.tpr) for r in pts] == [(0, 0), (0, 0.25), (0, 0.75), (0.25, 0.75), (0.5, 1.0), (1.0, 1.0)]


def test_roc_curve_skips_runs_with_one_class(spark):
    one = spark.createDataFrame([("r", "a", 1, 0.9), ("r", "b", 1, 0.2)], SCHEMA)
    assert ev.roc_curve(one).count() == 0


def test_loss_as_mean_of_batch_means(spark):
    df = tie_frame(spark)
    one = ev.loss_and_accuracy(df, batch_size=8).first()
    assert one.loss == pytest.approx(0.414534, abs=1e-6)
    threes = ev.loss_and_accuracy(df, batch_size=3).first()
    assert threes.loss == pytest.approx(0.386724, abs=1e-6)
    assert threes.n_batches == 3 and threes.accuracy == pytest.approx(0.75)


def test_histogram_constant_scores_fill_bin_one(spark):
    df = spark.createDataFrame([("r", "a", 1, 0.3), ("r", "b", 0, 0.3)], SCHEMA)
    rows = ev.score_histogram(df).collect()
    assert len(rows) == 100
    assert all(r.bin_lo is None for r in rows)
    assert {(r.label, r.bin): r.n for r in rows if r.n} == {(0, 1): 1, (1, 1): 1}
    assert ev.score_density(df).count() == 0


def test_histogram_top_edge_in_last_bin(spark):
    df = spark.createDataFrame([("r", "a", 1, 0.0), ("r", "b", 0, 1.0), ("r", "c", 0, 0.5)], SCHEMA)
    rows = {(r.label, r.bin): r.n for r in ev.score_histogram(df).collect() if r.n}
    w = 1.0 / 50
    mid = next(b for b in range(1, 51) if (b - 1) * w <= 0.5 < b * w)
    assert rows == {(1, 1): 1, (0, 50): 1, (0, mid): 1}


def test_density_integrates_to_count_times_width(spark):
    rnd = random.Random(3)
    rows = [("r", f"s{i}", i % 2, rnd.random()) for i in range(400)]
    df = spark.createDataFrame(rows, SCHEMA)
    width = (max(r[3] for r in rows) - min(r[3] for r in rows)) / 50
    for label in (0, 1):
        pts = sorted((r.x, r.y) for r in ev.score_density(df).where(F.col("label") == label).collect())
        area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(pts, pts[1:]))
        assert area == pytest.approx(200 * width, rel=0.01)


def test_density_equals_the_sum_of_all_kernels(spark):
    rnd = random.Random(5)
    scores = [0.0, 1.0, 1.0] + [rnd.betavariate(2, 9) for _ in range(3000)]  # a crowd with distant points
    got = ev.score_density(spark.createDataFrame([("r", f"s{i}", 1, p) for i, p in enumerate(scores)], SCHEMA)).collect()
    h = statistics.stdev(scores) * len(scores) ** -0.2
    assert len(got) == 200
    for r in got:
        exact = sum(math.exp(-(((r.x - p) / h) ** 2) / 2) for p in scores) / h / math.sqrt(2 * math.pi) / 50
        assert r.y == pytest.approx(exact, rel=1e-9, abs=1e-12)


def test_ordered_scan_matches_brute_force_on_skewed_groups(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 else rnd.choice(["a", "b", None])
        rows.append((g, rnd.randint(0, 500), i, rnd.randint(0, 5)))
    df = spark.createDataFrame(rows, "g string, v int, id int, w int")
    got = ordered_scan(df, ["g"], [F.col("v").desc(), F.col("id").asc()], sum_cols=["w"], num_blocks=7).collect()
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        total = 0
        for rank, r in enumerate(members):
            expected[r[2]] = (rank, total)
            total += r[3]
    assert len(got) == len(rows)
    for r in got:
        assert (r["rank"], r["w_before"]) == expected[r.id]


def test_ordered_scan_ranks_without_sums_match_brute_force(spark):
    rnd = random.Random(5)
    rows = [("hot" if i % 4 else rnd.choice(["a", None]), rnd.randint(0, 50), i) for i in range(2500)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(3)
    got = {r.id: r["rank"] for r in ordered_scan(df, ["g"], [F.col("v").asc(), F.col("id").desc()], num_blocks=5).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], -r[2]))
        expected.update({r[2]: rank for rank, r in enumerate(members)})
    assert got == expected


def test_quantiles_have_small_rank_error(spark):
    rnd = random.Random(11)
    vals = [round(rnd.random(), 2) for _ in range(5000)]
    df = spark.createDataFrame([("r", f"s{i}", 0, v) for i, v in enumerate(vals)], SCHEMA)
    rows = sorted(ev.approx_score_quantiles(df).collect(), key=lambda r: r.q)
    assert len(rows) == 99
    n = len(vals)
    for r in rows:
        below = sum(v < r.value for v in vals)
        at_or_below = sum(v <= r.value for v in vals)
        assert below <= (r.q + 0.01) * n and at_or_below >= (r.q - 0.01) * n
    assert all(a.value <= b.value for a, b in zip(rows, rows[1:]))
