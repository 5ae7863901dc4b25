"""Evaluation of score tables: thresholds, confusion counts, ratios, ROC, AUC and curves.

Every function takes a scores DataFrame with ``label`` (1 is the positive
class) and ``probability`` and a list of group columns (usually the run).
Aggregates are map-side combined, so a run holding most rows is no hot spot;
ordered work goes through :func:`seqlens.operators.ranking.ordered_scan`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlens.config import broadcast_if_small
from seqlens.functions.frames import join_keys
from seqlens.operators.ranking import ordered_scan, pin

THRESHOLD = 0.5
N_BINS = 50
N_GRID = 200
KERNEL_BIN = 0.25  # width of a density bin in bandwidths
KERNEL_TERMS = 12
LOG_FLOOR = -100.0


def prediction(prob: Column, threshold: float = THRESHOLD) -> Column:
    """1 when ``prob`` is strictly above ``threshold``; null for a NaN or null score."""
    return F.when(prob.isNotNull() & ~F.isnan(prob), (prob > F.lit(float(threshold))).cast("int"))


def threshold_scores(scores: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    return scores.withColumn("prediction", prediction(F.col("probability"), threshold))


def _is_pos() -> Column:
    return F.col("label") == 1


def confusion_counts(scores: DataFrame, group_cols: Sequence[str], threshold: float = THRESHOLD) -> DataFrame:
    pred = prediction(F.col("probability"), threshold) == 1
    pos = _is_pos()
    return scores.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pos & pred).alias("tp"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(~pos & ~pred).alias("tn"),
    )


def confusion_matrix(scores: DataFrame, group_cols: Sequence[str] = ("run_id",), threshold: float = THRESHOLD) -> DataFrame:
    """Four rows per group: true label by predicted label, zero-filled."""
    c = confusion_counts(scores, group_cols, threshold)
    cells = F.array(
        F.struct(F.lit(0).alias("label"), F.lit(0).alias("prediction"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("label"), F.lit(1).alias("prediction"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("label"), F.lit(0).alias("prediction"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("label"), F.lit(1).alias("prediction"), F.col("tp").alias("n")),
    )
    return c.select(*group_cols, F.inline(cells))


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def with_ratios(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1; each is 0 when its denominator is 0."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return (
        counts.withColumn("accuracy", _ratio(tp + tn, tp + fp + fn + tn))
        .withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("f1", _ratio(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    )


def binary_metrics(scores: DataFrame, group_cols: Sequence[str] = ("run_id",), threshold: float = THRESHOLD) -> DataFrame:
    return with_ratios(confusion_counts(scores, group_cols, threshold)).select(
        *group_cols, "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1"
    )


def score_points(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Positives and negatives per group and distinct probability."""
    pos = _is_pos()
    return scores.groupBy(*group_cols, "probability").agg(
        F.count_if(pos).alias("pos"), F.count_if(~pos).alias("neg")
    )


def roc_auc(scores: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Area under the ROC curve per group; ties earn half credit; null without both classes.

    ``AUC = sum_v pos_v * (neg_below_v + neg_v / 2) / (P * N)`` over distinct scores ``v``.
    """
    pts = ordered_scan(
        score_points(scores, group_cols), group_cols, [F.col("probability").asc()], sum_cols=["neg"]
    )
    agg = pts.groupBy(*group_cols).agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_before").cast("double") + F.col("neg").cast("double") / 2)).alias(
            "_wins"
        ),
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return agg.select(*group_cols, "n_pos", "n_neg", auc.alias("auc"))


def roc_curve(scores: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """ROC points per group over distinct thresholds, descending, collinear interior points dropped.

    ``fp(v)`` and ``tp(v)`` count negatives and positives with probability >= v.
    A point is dropped when both have zero second difference with its list
    neighbours; then the origin ``(0, 0, +inf)`` is prepended as point 0.
    Groups lacking either class give no rows.
    """
    desc = [F.col("probability").desc()]
    pts = ordered_scan(score_points(scores, group_cols), group_cols, desc, sum_cols=["pos", "neg"])
    pts = pts.select(
        *group_cols,
        "probability",
        "rank",
        (F.col("pos_before") + F.col("pos")).alias("tp"),
        (F.col("neg_before") + F.col("neg")).alias("fp"),
    )
    totals = broadcast_if_small(
        pts.groupBy(*group_cols).agg(F.max("tp").alias("P"), F.max("fp").alias("N")).where((F.col("P") > 0) & (F.col("N") > 0))
    )
    keys = [*group_cols, "rank"]
    prev = pts.select(*group_cols, (F.col("rank") + 1).alias("rank"), F.col("tp").alias("tp_prev"), F.col("fp").alias("fp_prev"))
    nxt = pts.select(*group_cols, (F.col("rank") - 1).alias("rank"), F.col("tp").alias("tp_next"), F.col("fp").alias("fp_next"))
    linked = join_keys(join_keys(join_keys(pts, totals, group_cols), prev, keys, "left"), nxt, keys, "left")
    flat = (
        (F.col("tp_next") - 2 * F.col("tp") + F.col("tp_prev") == 0)
        & (F.col("fp_next") - 2 * F.col("fp") + F.col("fp_prev") == 0)
    )
    keep = F.col("tp_prev").isNull() | F.col("tp_next").isNull() | ~flat
    numbered = ordered_scan(linked.where(keep), group_cols, desc)
    points = numbered.select(
        *group_cols,
        (F.col("rank") + 1).cast("int").alias("point_idx"),
        (F.col("fp") / F.col("N")).alias("fpr"),
        (F.col("tp") / F.col("P")).alias("tpr"),
        F.col("probability").alias("threshold"),
    )
    origin = totals.select(
        *group_cols,
        F.lit(0).alias("point_idx"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
        F.lit(float("inf")).alias("threshold"),
    )
    return origin.unionByName(points)


def best_threshold(scores: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per group, the ``threshold`` among its own scores with the best ``f1``, the largest one on ties.

    Predictions are 1 above the threshold, so counts of the greater scores, found in one ordered scan
    over the distinct scores, give the F1 of each.
    """
    pts = ordered_scan(score_points(scores, group_cols), group_cols, [F.col("probability").desc()], sum_cols=["pos", "neg"])
    totals = pts.groupBy(*group_cols).agg(F.sum("pos").alias("n_pos"))
    tp, fp = F.col("pos_before"), F.col("neg_before")
    f1 = _ratio(2 * tp, tp + fp + F.col("n_pos"))  # false negatives and true positives are all positives
    best = F.max(F.struct(f1.alias("f1"), F.col("probability").alias("threshold")))
    return join_keys(pts, totals, group_cols).groupBy(*group_cols).agg(best.alias("b")).select(*group_cols, "b.threshold", "b.f1")


def counts_above(scores: DataFrame, thresholds: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Every row of ``thresholds`` with counts and F1 of the group's scores under it; zeros without scores."""
    joined = join_keys(scores.select(*group_cols, "label", "probability"), thresholds.select(*group_cols, "threshold"), group_cols)
    above, pos = F.col("probability") > F.col("threshold"), _is_pos()
    cells = {"tp": pos & above, "fp": ~pos & above, "fn": pos & ~above, "tn": ~pos & ~above}
    counts = joined.groupBy(*group_cols).agg(F.count("*").alias("n"), *[F.count_if(c).alias(name) for name, c in cells.items()])
    out = join_keys(thresholds, counts, group_cols, "left").na.fill(0, ["n", *cells])
    return out.withColumn("f1_above", _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")))


def score_range(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return scores.groupBy(*group_cols).agg(F.min("probability").alias("lo"), F.max("probability").alias("hi"))


def score_histogram(scores: DataFrame, group_cols: Sequence[str] = ("run_id",), n_bins: int = N_BINS) -> DataFrame:
    """Counts per group, label and equal-width bin over the group's observed range.

    Bin ``b`` holds ``lo + (b-1)w <= p < lo + b w``; the last bin also holds ``hi``.
    When ``lo == hi`` every row is in bin 1 and edges are null.
    """
    # One pre-aggregate of distinct scores, written once, feeds the range, the
    # counts and the label grid; ties (coarse runs) collapse before any other
    # shuffle, and the score table is read and shuffled only once.
    points = pin(scores.groupBy(*group_cols, "label", "probability").agg(F.count(F.lit(1)).alias("c")))
    rng = broadcast_if_small(score_range(points, group_cols).withColumn("w", (F.col("hi") - F.col("lo")) / n_bins))
    j = join_keys(points, rng, group_cols)
    p, lo, w = F.col("probability"), F.col("lo"), F.col("w")
    guess = F.floor((p - lo) / w).cast("int") + 1
    fixed = (
        F.when(p < lo + (guess - 1) * w, guess - 1).when(p >= lo + guess * w, guess + 1).otherwise(guess)
    )
    b = F.when(w == 0, F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(1)), F.lit(n_bins)))
    counts = j.groupBy(*group_cols, "label", b.alias("bin")).agg(F.sum("c").alias("n"))
    present = join_keys(points.select(*group_cols, "label").distinct(), rng, group_cols)
    grid = present.select(*group_cols, "label", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"))
    edges_ok = F.col("w") > 0
    return join_keys(grid, counts, [*group_cols, "label", "bin"], "left").select(
        *group_cols,
        "label",
        F.col("bin").cast("int"),
        F.when(edges_ok, F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
        F.when(edges_ok, F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def score_density(scores: DataFrame, group_cols: Sequence[str] = ("run_id",), n_grid: int = N_GRID,
                  n_bins: int = N_BINS) -> DataFrame:
    """Gaussian kernel density per group and label, scaled by the histogram bin width.

    Bandwidth ``h = sd * n^(-1/5)``; the grid spans ``min - 3h`` to ``max + 3h``.
    Scores are first collapsed into bins of a quarter bandwidth, each with its
    moments around the centre, so the work on the grid follows the bins and not
    the scores.  With ``d`` a score's and ``u`` a grid point's distance from the
    centre in bandwidths, ``exp(-(u-d)^2/2)`` is ``exp(-u^2/2)`` times the sum of
    ``u^k * d^k exp(-d^2/2) / k!``; twelve terms leave an error below 1e-14 of a
    kernel's peak for each score.
    """
    keys = [*group_cols, "label"]
    # Range, moments and distinct values all read one written copy of the scores.
    scores = pin(scores.select(*keys, "probability"))
    width = score_range(scores, group_cols).select(*group_cols, ((F.col("hi") - F.col("lo")) / n_bins).alias("w"))
    stats = (
        scores.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.stddev_samp("probability").alias("sd"),
            F.min("probability").alias("pmin"),
            F.max("probability").alias("pmax"),
        )
        .where((F.col("n") >= 2) & (F.col("sd") > 0))
        .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
        .transform(lambda d: join_keys(d, width, group_cols))
        .withColumn("x0", F.col("pmin") - 3 * F.col("h"))
        .withColumn("dx", (F.col("pmax") + 3 * F.col("h") - F.col("x0")) / (n_grid - 1))
    )
    stats = broadcast_if_small(stats)
    placed = join_keys(scores, stats.select(*keys, "h", "x0", "dx", "w"), keys)
    step = F.col("h") * KERNEL_BIN
    placed = placed.withColumn("_bin", F.round((F.col("probability") - F.col("x0")) / step))
    d = (F.col("probability") - F.col("x0") - F.col("_bin") * step) / F.col("h")
    terms = [F.sum(F.pow(d, F.lit(k)) * F.exp(-0.5 * d * d) / math.factorial(k)).alias(f"_m{k}") for k in range(KERNEL_TERMS)]
    bins = placed.groupBy(*keys, "h", "x0", "dx", "w", "_bin").agg(*terms)
    g = bins.withColumn("grid_idx", F.explode(F.sequence(F.lit(0), F.lit(n_grid - 1))))
    x = F.col("x0") + F.col("grid_idx") * F.col("dx")
    g = g.withColumn("_u", (x - F.col("x0") - F.col("_bin") * step) / F.col("h"))
    series = F.lit(0.0)
    for k in reversed(range(KERNEL_TERMS)):
        series = series * F.col("_u") + F.col(f"_m{k}")
    kernel = F.exp(-0.5 * F.col("_u") * F.col("_u")) * series / F.lit(math.sqrt(2 * math.pi)) / F.col("h")
    dens = g.groupBy(*keys, "grid_idx").agg(F.sum(kernel).alias("_s"), F.first("w").alias("w"), F.first(x).alias("x"))
    return dens.select(*keys, F.col("grid_idx").cast("int"), "x", (F.col("w") * F.col("_s")).alias("y"))


def row_loss(prob: Column, label: Column) -> Column:
    """Binary cross-entropy with each logarithm floored at -100."""
    lp = F.greatest(F.log(prob), F.lit(LOG_FLOOR))
    lq = F.greatest(F.log(F.lit(1.0) - prob), F.lit(LOG_FLOOR))
    y = label.cast("double")
    return -(y * F.coalesce(lp, F.lit(LOG_FLOOR)) + (F.lit(1.0) - y) * F.coalesce(lq, F.lit(LOG_FLOOR)))


def loss_and_accuracy(scores: DataFrame, group_cols: Sequence[str] = ("run_id",), batch_size: int = 32,
                      order_col: str = "sample_key") -> DataFrame:
    """Mean of batch-mean losses over ordered batches of ``batch_size`` and per-row accuracy."""
    ranked = ordered_scan(scores, group_cols, [F.col(order_col).asc()])
    per_batch = ranked.groupBy(*group_cols, F.floor(F.col("rank") / batch_size).alias("batch")).agg(
        F.avg(row_loss(F.col("probability"), F.col("label"))).alias("batch_loss"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(prediction(F.col("probability")) == F.col("label")).alias("correct"),
    )
    return per_batch.groupBy(*group_cols).agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).cast("int").alias("n_batches"),
        F.avg("batch_loss").alias("loss"),
        (F.sum("correct") / F.sum("n")).alias("accuracy"),
    )


QUANTILE_LEVELS = [round(0.01 * i, 2) for i in range(1, 100)]


def approx_score_quantiles(scores: DataFrame, group_cols: Sequence[str] = ("run_id",), accuracy: int = 10_000) -> DataFrame:
    """Per group, score quantiles 0.01 .. 0.99 with rank error far below 0.01 n.

    ``percentile_approx`` merges per-task sketches, so no group gathers in one task.
    """
    qs = F.array(*[F.lit(q) for q in QUANTILE_LEVELS])
    values = F.percentile_approx("probability", qs, accuracy)
    per = scores.groupBy(*group_cols).agg(values.alias("_v"))
    return per.select(*group_cols, F.posexplode("_v").alias("_i", "value")).select(
        *group_cols, F.round((F.col("_i") + 1) / 100.0, 2).alias("q"), "value"
    )


def evaluation_summary(scores: DataFrame, top_features: DataFrame | None = None,
                       group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """One report row per group: sample count, ratios, real AUC, counts and top features."""
    counts = with_ratios(confusion_counts(scores, group_cols))
    auc = roc_auc(scores, group_cols).select(*group_cols, "auc")
    out = join_keys(counts, auc, group_cols, "left")
    if top_features is not None:
        out = join_keys(out, top_features.select(*group_cols, "top_features"), group_cols, "left")
    else:
        out = out.withColumn("top_features", F.lit(None).cast("string"))
    return out.select(
        *group_cols,
        F.col("n").alias("n_samples"),
        "accuracy",
        "precision",
        "recall",
        "f1",
        "auc",
        "tp",
        "fp",
        "fn",
        "tn",
        "top_features",
    )
