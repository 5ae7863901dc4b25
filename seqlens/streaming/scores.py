"""Streaming confusion counts over current test scores.

The score log is read as a file stream.  A streaming aggregation keyed by run
and sample keeps the current score (latest ``scored_at``, then the larger
probability, valid rows only) in Spark's state store; in update mode each
micro-batch appends only the changed keys to the current-score change log.
Confusion counts of the test split are refreshed from the current scores
every few micro-batches and when a run has processed the available input.  Re-delivered rows and replayed
batches change nothing; progress is checkpointed for restarts.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlens.config import work_dir
from seqlens.operators import evaluate as ev
from seqlens.sources.score_log import valid_score
from seqlens.sources.tables import table_path
from seqlens.streaming.tables import LatestLog, VersionedTable, run_available, stream_files

SCORE_KEY = ["run_id", "sample_key"]
CURRENT_SCHEMA = "run_id string, sample_key string, scored_at timestamp, probability double, split string, label int"
CONFUSION_SCHEMA = "run_id string, label int, prediction int, n long"


def current_score_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: the current valid score per run and sample so far."""
    latest = F.max(F.struct("scored_at", "probability", "split", "label"))
    return (
        stream.where(valid_score())
        .groupBy(*SCORE_KEY)
        .agg(latest.alias("cur"))
        .select(*SCORE_KEY, "cur.scored_at", "cur.probability", "cur.split", "cur.label")
    )


# Micro-batches between refreshes of the confusion counts (each refresh reads the current scores).
CONFUSION_EVERY = 10


class ScoreConfusion:
    def __init__(self, spark: SparkSession, root: str, confusion_every: int = CONFUSION_EVERY):
        self.root = root.rstrip("/")
        self.confusion_every = max(int(confusion_every), 1)
        self.current = LatestLog(spark, f"{self.root}/current", CURRENT_SCHEMA, SCORE_KEY, ["scored_at", "probability"])
        self.confusion = VersionedTable(spark, f"{self.root}/confusion", CONFUSION_SCHEMA)

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        self.current.append(batch, batch_id)
        if (batch_id + 1) % self.confusion_every == 0:
            self.refresh_confusion()

    def refresh_confusion(self) -> None:
        """Recompute the confusion counts (four rows per run) from the current test scores."""
        test = self.current.read().where(F.col("split") == "test")
        self.confusion.commit(ev.confusion_matrix(test, ("run_id",)), time.time_ns() // 1000)

    def run(self, stream: DataFrame) -> None:
        run_available(current_score_updates(stream), self._batch, f"{self.root}/_progress", output_mode="update")
        self.refresh_confusion()


def run_score_confusion(spark: SparkSession, stream: DataFrame, root: str,
                        confusion_every: int = CONFUSION_EVERY) -> ScoreConfusion:
    job = ScoreConfusion(spark, root, confusion_every)
    job.run(stream)
    return job


def score_stream_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the score log and return live confusion counts per run over current test scores."""
    schema = spark.read.parquet(table_path(data_dir, "score_log")).schema
    stream = stream_files(spark, data_dir, "score_log.parquet", schema)
    return run_score_confusion(spark, stream, work_dir(spark, "score_confusion")).confusion.read()
