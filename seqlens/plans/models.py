"""Jobs over saved models: validation, scoring, evaluation, fitting, training and attribution."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlens.config import work_dir
from seqlens.functions.frames import join_keys
from seqlens.operators import evaluate as ev
from seqlens.operators import explain as xp
from seqlens.operators import fit as ft
from seqlens.operators import history
from seqlens.operators import impute as imp
from seqlens.operators import sampling
from seqlens.operators import score as sc
from seqlens.operators.ranking import pin
from seqlens.plans import samples as sp
from seqlens.plans import scores as spl
from seqlens.sources import checkpoints as ck
from seqlens.sources import readings as rd
from seqlens.sources.students import norm_key
from seqlens.sources.students import students_current as merge_students
from seqlens.sources.tables import read_table

RUN = ("run_id",)
EXPLAIN_SEED = 42
BACKGROUND_SIZE = 100
EXPLAINED_PER_CLASS = 5


def checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "checkpoints")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: hidden size, tensor and value counts, and whether the saved model is complete."""
    return ck.model_roundtrip(checkpoints(spark, data_dir))


def score_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of label 1 for every ok sample under every valid saved model."""
    models = ck.broadcast_models(spark, checkpoints(spark, data_dir))
    return sc.score_sequences(sp.ok_samples(spark, data_dir).select("sample_id", "label", "values"), models)


def score_variable_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores at each sample's true length: files of at least 8 lines, ``seq_len = min(8, columns)``."""
    models = ck.broadcast_models(spark, checkpoints(spark, data_dir))
    ing = sp.ingested(spark, data_dir)
    short = ing.where(F.col("status").isin("ok", "reshaped") & (F.col("orig_rows") >= 8)).select(
        "sample_id", F.least(F.col("orig_cols"), F.lit(8)).cast("int").alias("seq_len"), "values"
    )
    return sc.score_variable_length(short, models).select("run_id", "sample_id", "seq_len", "probability")


def test_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    test = sp.ok_samples(spark, data_dir).where(F.col("split") == "test").select("sample_id", "label", "values")
    models = ck.broadcast_models(spark, checkpoints(spark, data_dir))
    return sc.score_sequences(test, models)


def evaluate_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every ok test sample with each checkpoint; report counts, ratios and AUC per run.

    Writes the scores table and, per run, ROC points, the score histogram, the
    metrics and the summary row under a fresh job folder.
    """
    out = work_dir(spark, "evaluate")
    scored = test_model_scores(spark, data_dir)
    scored.write.mode("errorifexists").partitionBy("run_id").parquet(f"{out}/scores")
    scores = spark.read.schema(scored.schema).parquet(f"{out}/scores")  # run ids stay text, as in 0012
    counts = ev.with_ratios(ev.confusion_counts(scores, RUN))
    auc = ev.roc_auc(scores, RUN).select("run_id", "auc")
    runs = checkpoints(spark, data_dir).select("run_id").distinct()
    summary = join_keys(join_keys(runs, counts, RUN, "left"), auc, RUN, "left").select(
        "run_id",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_samples"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("accuracy", "precision", "recall", "f1")],
        "auc",
    )
    ev.roc_curve(scores, RUN).write.mode("errorifexists").partitionBy("run_id").csv(f"{out}/roc", header=True)
    ev.score_histogram(scores, RUN).write.mode("errorifexists").partitionBy("run_id").csv(f"{out}/histogram", header=True)
    ev.binary_metrics(scores, RUN).write.mode("errorifexists").partitionBy("run_id").csv(f"{out}/metrics", header=True)
    summary.write.mode("errorifexists").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def early_stop_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.early_stop_from_log(read_table(spark, data_dir, "epoch_log"))


def _train_val(samples_df: DataFrame):
    train = samples_df.where(F.col("split") == "train").select("sample_id", "label", "values")
    parts = sampling.split_exact(train, 0.2, sp.SAMPLING_SEED)
    return parts.where(F.col("part") == "train"), parts.where(F.col("part") == "val")


def _fit(spark: SparkSession, samples_df: DataFrame, out: str, settings: ft.FitSettings | None = None):
    train, val = _train_val(samples_df)
    result = ft.fit_classifier(spark, train, val, settings or ft.JOB_SETTINGS)
    run_id = f"fit-{uuid.uuid4().hex[:8]}"
    ft.weights_frame(spark, result.model, run_id).write.mode("errorifexists").parquet(f"{out}/weights")
    ft.history_frame(spark, result.history, run_id).write.mode("errorifexists").parquet(f"{out}/history")
    return result, train, val, run_id


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the train part of an exact split, validate on the rest; one history row per epoch.

    The best epoch's weights are written in the checkpoint layout, so
    :func:`model_roundtrip` can load them, beside the history table.
    """
    out = work_dir(spark, "fit")
    # Written once: dividing and ordering samples reads them several times.
    _fit(spark, pin(sp.samples(spark, data_dir)), out)
    return spark.read.parquet(f"{out}/history").select(
        "epoch", "train_loss", "train_acc", "val_loss", "val_acc"
    )


TRAIN_REPORT_SCHEMA = (
    "n_train bigint, n_val bigint, n_test bigint, epochs_run int, best_epoch int, "
    "test_accuracy double, test_f1 double"
)


def fit_and_test(spark: SparkSession, samples_df: DataFrame, out: str, pinned: bool = False) -> tuple:
    """Split the train samples, fit with early stopping, save weights and history, test the best model.

    The samples are written once (unless ``pinned`` says they already are), so
    the split, the fit and the test read one copy.  Returns the report values
    in the order of :data:`TRAIN_REPORT_SCHEMA`.
    """
    if not pinned:
        samples_df = pin(samples_df.select("sample_id", "label", "split", "values"))
    result, train, val, run_id = _fit(spark, samples_df, out)
    test = samples_df.where(F.col("split") == "test").select("sample_id", "label", "values")
    weights = spark.read.parquet(f"{out}/weights")
    models = ck.broadcast_models(spark, weights)
    metrics = ev.binary_metrics(sc.score_sequences(test, models), RUN).first()
    return (
        train.count(),
        val.count(),
        test.count(),
        result.epochs_run,
        result.best_epoch,
        float(metrics["accuracy"]) if metrics else None,
        float(metrics["f1"]) if metrics else None,
    )


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole training job: ingest, split, fit with early stopping, save, and test the best model."""
    out = work_dir(spark, "train")
    row = fit_and_test(spark, sp.samples(spark, data_dir), out)
    spark.createDataFrame([row], TRAIN_REPORT_SCHEMA).write.mode("errorifexists").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def fit_from_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training job over samples built from readings, with missing cells imputed.

    A missing week takes the feature's last reported value, or its first one
    when nothing was reported before; a feature never reported takes that
    feature's mean over all reported cells.  The report row carries the
    number of imputed cells beside the usual counts and held-out metrics.
    """
    out = work_dir(spark, "fit_from_readings")
    built = rd.build_samples_from_readings(
        read_table(spark, data_dir, "readings"),
        read_table(spark, data_dir, "students"),
        read_table(spark, data_dir, "feature_catalog"),
    )
    # A feature that no reading ever reported cannot be filled; such samples cannot be scored.
    filled = pin(
        imp.impute_missing(built)
        .where(imp.is_complete(F.col("values")))
        .select("sample_id", "label", "split", "values", "n_imputed")
    )
    n_imputed = filled.agg(F.sum("n_imputed")).first()[0] or 0
    row = fit_and_test(spark, filled, out, pinned=True) + (int(n_imputed),)
    schema = TRAIN_REPORT_SCHEMA + ", imputed_cells bigint"
    spark.createDataFrame([row], schema).write.mode("errorifexists").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def attributions(spark: SparkSession, data_dir: str, n_masks: int = xp.DEFAULT_MASKS) -> DataFrame:
    """Kernel SHAP of up to five test samples per class against up to 100 background samples, per valid run."""
    # Written once: the choice of explained samples, the background and their rows all read it.
    test = pin(sp.samples(spark, data_dir).where(F.col("split") == "test").select("sample_id", "label", "values"))
    chosen = sampling.sample_per_class(test.select("sample_id", "label"), EXPLAINED_PER_CLASS, EXPLAIN_SEED)
    explained = test.join(chosen.select("sample_id"), "sample_id", "left_semi")
    bg_ids = sampling.sample_background(test.select("sample_id"), BACKGROUND_SIZE, EXPLAIN_SEED)
    bg_rows = test.join(bg_ids, "sample_id", "left_semi").select(F.flatten("values").alias("v")).collect()
    background = np.array([r.v for r in bg_rows], dtype=np.float64)
    models = ck.broadcast_models(spark, checkpoints(spark, data_dir))
    run_ids = sorted(models.value)
    bg_bc = spark.sparkContext.broadcast(background)
    return xp.kernel_shap(explained, bg_bc, models, run_ids, n_masks=n_masks, seed=EXPLAIN_SEED)


def kernel_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    return attributions(spark, data_dir)


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return xp.attribution_summary(attributions(spark, data_dir))


def sample_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return xp.sample_contributions(attributions(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return xp.feature_importance(attributions(spark, data_dir), read_table(spark, data_dir, "feature_catalog"))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return xp.top_features(feature_importance(spark, data_dir))


def evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report row per run: test-score metrics, real AUC, counts and the run's top features.

    Metrics come from the run's current test scores; the top three features
    from attributions of the same run's saved model (null for a run without a
    valid model).  Written as a table under a fresh job folder and read back.
    """
    out = work_dir(spark, "evaluation_summary")
    summary = ev.evaluation_summary(spl.test_scores(spark, data_dir), top_features(spark, data_dir), RUN)
    summary.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def attributions_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which metrics drive each run's risk scores in each course, over the explained test samples."""
    courses = merge_students(read_table(spark, data_dir, "students")).select("student_key", "course_code")
    # An explained sample's stem is its student key.
    attr = attributions(spark, data_dir).withColumn(
        "student_key", norm_key(F.element_at(F.split(F.col("sample_id"), "/"), -1))
    )
    with_course = attr.join(courses, "student_key", "left")
    return xp.importance_by_course(with_course, read_table(spark, data_dir, "feature_catalog"))


def export_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every result of an evaluation as files, one folder per artifact, partitioned by run.

    Metrics, confusion matrix, ROC points, AUC and scores come from the score
    log; attributions, explained samples and feature importances from the
    saved checkpoints.  Returns one row per artifact with its path and rows.
    """
    out = work_dir(spark, "export")
    test = spl.test_scores(spark, data_dir)
    attr = pin(attributions(spark, data_dir))
    catalog = read_table(spark, data_dir, "feature_catalog")
    artifacts = {
        "metrics": ev.binary_metrics(test, RUN),
        "confusion_matrix": ev.confusion_matrix(test, RUN),
        "roc_points": ev.roc_curve(test, RUN),
        "auc": ev.roc_auc(test, RUN),
        "scores": ev.threshold_scores(test).select("run_id", "sample_key", "label", "probability", "prediction"),
        "attributions": attr,
        "explained_samples": attr.groupBy("run_id", "sample_id", "label").agg(
            F.array_sort(F.collect_list(F.struct("feature_idx", "step", "value"))).alias("_c")
        ).select("run_id", "sample_id", "label", F.array_join(F.transform("_c", lambda c: c["value"].cast("string")), ",").alias("values")),
        "feature_importance": xp.feature_importance(attr, catalog),
    }
    rows = []
    for name, df in artifacts.items():
        path = f"{out}/{name}"
        df.write.mode("errorifexists").partitionBy("run_id").csv(path, header=True)
        rows.append((name, path, spark.read.option("header", True).csv(path).count()))
    return spark.createDataFrame(rows, "artifact string, path string, n_rows bigint")


# Reference SQL (DuckDB) stating what the history and checkpoint queries return, used by the tests.

EARLY_STOP_FROM_LOG_SQL = r"""
WITH ep AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) AS rn FROM epoch_log)
    WHERE rn = 1
),
w AS (
    SELECT run_id, epoch, CASE WHEN isnan(val_loss) THEN NULL ELSE val_loss END AS l,
        row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS pos
    FROM ep
),
walk AS (
    SELECT *, min(l) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
    FROM w
),
imp AS (SELECT *, (l IS NOT NULL AND (prev_best IS NULL OR l < prev_best)) AS improves FROM walk),
cnt AS (
    SELECT *, pos - coalesce(max(CASE WHEN improves THEN pos END)
                             OVER (PARTITION BY run_id ORDER BY epoch ROWS UNBOUNDED PRECEDING), 0) AS counter
    FROM imp
),
stops AS (SELECT run_id, min(CASE WHEN counter >= 5 THEN pos END) AS stop_pos, count(*)::INT AS n_epochs FROM cnt GROUP BY run_id),
best AS (
    SELECT run_id, epoch AS best_epoch, l AS best_val_loss FROM (
        SELECT c.*, row_number() OVER (PARTITION BY c.run_id ORDER BY c.pos DESC) AS r
        FROM cnt c JOIN stops s USING (run_id)
        WHERE c.improves AND (s.stop_pos IS NULL OR c.pos <= s.stop_pos)
    ) WHERE r = 1
)
SELECT s.run_id, s.n_epochs, b.best_epoch::INT AS best_epoch, b.best_val_loss, c.epoch::INT AS stop_epoch
FROM stops s LEFT JOIN best b USING (run_id)
LEFT JOIN cnt c ON c.run_id = s.run_id AND c.pos = s.stop_pos
"""

MODEL_ROUNDTRIP_SQL = r"""
WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, tensor_name) AS rn FROM checkpoints) WHERE rn = 1),
h AS (
    SELECT run_id, max(CASE WHEN tensor_name = 'batch_norm.weight' THEN len(data) END)::INT AS hidden_size,
        count(DISTINCT tensor_name)::INT AS n_tensors, sum(len(data))::BIGINT AS n_values
    FROM t GROUP BY run_id
),
chk AS (
    SELECT t.run_id, t.tensor_name, t.shape, t.data, h.hidden_size AS hs,
        CASE t.tensor_name
            WHEN 'lstm.weight_ih_l0' THEN [4 * h.hidden_size, 8]
            WHEN 'lstm.weight_hh_l0' THEN [4 * h.hidden_size, h.hidden_size]
            WHEN 'lstm.bias_ih_l0' THEN [4 * h.hidden_size]
            WHEN 'lstm.bias_hh_l0' THEN [4 * h.hidden_size]
            WHEN 'batch_norm.weight' THEN [h.hidden_size]
            WHEN 'batch_norm.bias' THEN [h.hidden_size]
            WHEN 'batch_norm.running_mean' THEN [h.hidden_size]
            WHEN 'batch_norm.running_var' THEN [h.hidden_size]
            WHEN 'batch_norm.num_batches_tracked' THEN []::INT[]
            WHEN 'fc.weight' THEN [1, h.hidden_size]
            WHEN 'fc.bias' THEN [1]
        END AS expected
    FROM t JOIN h USING (run_id)
),
good AS (
    SELECT run_id,
        count(*) FILTER (WHERE expected IS NOT NULL AND shape = expected
            AND coalesce(list_product(shape), 1) = len(data)
            AND list_bool_and(list_transform(data, lambda x: NOT isnan(x) AND NOT isinf(x)))
            AND (tensor_name <> 'batch_norm.running_var' OR list_bool_and(list_transform(data, lambda x: x > 0)))) AS n_good,
        count(*) AS n_all
    FROM chk GROUP BY run_id
)
SELECT h.run_id, h.hidden_size, h.n_tensors, h.n_values,
    coalesce(g.n_good = 11 AND g.n_all = 11 AND h.hidden_size IS NOT NULL, false) AS valid
FROM h JOIN good g USING (run_id)
"""
