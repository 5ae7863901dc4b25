"""Jobs that turn early warnings into action: whom to contact and why, and how well past alerts found students at risk."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlens.config import work_dir
from seqlens.functions.frames import join_keys
from seqlens.functions.text import strip_space
from seqlens.operators import evaluate as ev
from seqlens.operators import lstm
from seqlens.operators.ranking import ordered_scan, pin
from seqlens.operators.score import samples_to_batch, score_variable_length
from seqlens.plans.cohort import current_students
from seqlens.plans.monitoring import ALERT_ABOVE, carried_forward, current_matrices
from seqlens.sources import checkpoints as ck
from seqlens.sources import readings as rd
from seqlens.sources.tables import read_table

TERM_START = datetime(2026, 1, 12, tzinfo=UTC)
N_REASONS = 3


def alert_backtest_job(spark: SparkSession, data_dir: str, term_start: datetime = TERM_START) -> DataFrame:
    """Replay the term week by week and count how well each model's alerts found the students at risk.

    A week's row uses only readings received by its end, so later ones, corrections
    included, never change it.  Students without any value by then have no alert.
    """
    students = pin(current_students(spark, data_dir).where(F.col("label").isin(0, 1)).select("student_key", "label"))
    models = ck.broadcast_models(spark, read_table(spark, data_dir, "checkpoints"))
    tables = (read_table(spark, data_dir, t) for t in ("readings", "students", "feature_catalog"))
    known = rd.student_matrices(rd.cells_by_week_end(*tables, term_start), ["student_key", "as_of"])
    series = known.join(students, "student_key").select(
        F.col("as_of").alias("week"), "label", F.col("last_week").alias("seq_len"), carried_forward(F.col("values")).alias("values")
    )
    scores = pin(score_variable_length(series, models, ("week", "label", "seq_len")))
    n, positive = students.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    keys = ["run_id", "week"]
    weeks = spark.createDataFrame([(run, w) for run in models.value for w in range(1, rd.N_WEEKS + 1)], "run_id string, week int")
    counts = join_keys(weeks, ev.confusion_counts(scores, keys, ALERT_ABOVE).select(*keys, "n", "tp", "fp"), keys, "left").fillna(0)
    counts = counts.withColumn("fn", F.lit(positive) - F.col("tp")).withColumn("tn", F.lit(n - positive) - F.col("fp"))
    return join_keys(ev.with_ratios(counts), ev.roc_auc(scores, keys).select(*keys, "auc"), keys, "left").select(
        *keys, F.lit(n).cast("long").alias("n_students"), F.col("n").alias("n_scored"), "tp", "fp", "fn", "tn", "precision", "recall", "auc"
    )


def flag_with_reasons(students: DataFrame, models: Broadcast, usual: dict[int, float], names: dict[int, str]) -> DataFrame:
    """Students above the alert level per run, with the features whose recovery would lower the risk most.

    A feature's relief is how far the probability falls when the feature alone is at
    its ``usual`` value in every week so far.  ``reasons`` names the largest ones
    above zero, ties by feature index; null if there is none.
    """
    features = sorted(usual)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loaded = {run: lstm.model_from_tensors(t) for run, t in models.value.items()}
        for pdf in batches:
            if pdf.empty:
                continue
            series, weeks = samples_to_batch(pdf["_flat"]), pdf["last_week"].to_numpy()
            for run, model in loaded.items():
                risk = lstm.predict_proba(model, series, weeks)
                flagged = risk > ALERT_ABOVE
                if not flagged.any():
                    continue
                relief = np.empty((flagged.sum(), len(features)))
                for k, f in enumerate(features):
                    eased = series[flagged]
                    eased[:, :, f] = usual[f]
                    relief[:, k] = risk[flagged] - lstm.predict_proba(model, eased, weeks[flagged])
                best = np.argsort(-relief, axis=1, kind="stable")[:, :N_REASONS]
                reasons = [", ".join(names[features[k]] for k in ks if r[k] > 0) or None for ks, r in zip(best, relief, strict=True)]
                yield pdf.loc[flagged, ["student_key", "course_code"]].assign(run_id=run, probability=risk[flagged], reasons=reasons)

    schema = "student_key string, course_code string, run_id string, probability double, reasons string"
    return students.select("student_key", "course_code", "last_week", F.flatten("values").alias("_flat")).mapInPandas(score, schema)


def intervention_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom each course should contact now, most at risk first, and which metrics to work on.

    Withdrawn students are left out.  Writes the list under a new job folder.
    """
    out = work_dir(spark, "interventions")
    withdrawn = F.lower(strip_space(F.col("status"))) == "withdrawn"
    staying = current_students(spark, data_dir).where(~F.coalesce(withdrawn, F.lit(False))).select("student_key", "course_code")
    series = current_matrices(spark, data_dir).withColumn("values", carried_forward(F.col("values"))).join(staying, "student_key")
    # One row a feature in both tables.
    profiles = read_table(spark, data_dir, "class_profiles").where("label = 0 and base_lo + base_hi is not null")
    usual = {r.feature_idx: (r.base_lo + r.base_hi) / 2 for r in profiles.collect()}
    names = {r.feature_idx: r.display_name for r in read_table(spark, data_dir, "feature_catalog").collect()}
    models = ck.broadcast_models(spark, read_table(spark, data_dir, "checkpoints"))
    flagged = flag_with_reasons(series, models, usual, names)
    placed = ordered_scan(flagged, ["run_id", "course_code"], [F.col("probability").desc(), F.col("student_key").asc()])
    listed = placed.select("run_id", "student_key", "course_code", (F.col("rank") + 1).cast("int").alias("place"), "probability", "reasons")
    listed.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
