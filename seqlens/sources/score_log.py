"""The model score log upserted into one current score per run and sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def valid_score(prob="probability", label="label"):
    p = F.col(prob)
    return F.col(label).isNotNull() & p.isNotNull() & ~F.isnan(p)


def current_scores(score_log: DataFrame) -> DataFrame:
    """Per ``(run_id, sample_key)``: the valid row with the latest ``scored_at``, ties to the larger probability.

    ``n_rows`` counts the key's raw rows, copies and invalid rows included.  The
    aggregate is keyed by run and sample, so a run holding most rows still
    spreads over many tasks.
    """
    latest = F.max(F.when(valid_score(), F.struct("scored_at", "probability", "split", "label")))
    return (
        score_log.groupBy("run_id", "sample_key")
        .agg(latest.alias("cur"), F.count(F.lit(1)).cast("int").alias("n_rows"))
        .where(F.col("cur").isNotNull())
        .select(
            "run_id",
            "sample_key",
            F.col("cur.split").alias("split"),
            F.col("cur.label").alias("label"),
            F.col("cur.probability").alias("probability"),
            F.col("cur.scored_at").alias("scored_at"),
            "n_rows",
        )
    )


def test_scores(current: DataFrame) -> DataFrame:
    """Current scores of the test split, the input of the evaluation reports."""
    return current.where(F.col("split") == "test")
