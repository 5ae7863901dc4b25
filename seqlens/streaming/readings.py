"""Streaming jobs over weekly readings: current values, late arrivals and course activity.

Readings are read as a file stream in arrival order and cleaned with the same
rules as the batch jobs (quarantine, metric names, keys, units).  Two queries
run over the stream, each with its own checkpointed progress:

* quarantined rows are appended to a side log, one folder per micro-batch,
  read back once per ``reading_id``;
* valid rows feed a streaming aggregation keyed by ``(student, feature, week)``
  that keeps the latest ``ingest_time`` (then the larger ``reading_id``) in
  Spark's state store.  In update mode each micro-batch emits only the keys it
  changed, which are appended to the current table's change log.  The merge
  is a maximum, so replayed batches, re-delivered rows and late rows of any
  lag all give the same final table, and no batch rewrites the table.

Course activity is an aggregate over the current values (one row per course,
metric and week); it is refreshed from the current table every few
micro-batches and when a run has processed the available input.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlens.config import work_dir
from seqlens.sources import readings as rd
from seqlens.sources.tables import read_table, table_path
from seqlens.streaming.tables import AppendLog, LatestLog, VersionedTable, run_available, stream_files

CELL_KEY = ["student_key", "feature_idx", "week"]
CURRENT_SCHEMA = (
    "student_key string, feature_idx int, week int, value double, reading_id long, "
    "ingest_time timestamp, course_code string"
)
QUARANTINE_SCHEMA = "reading_id long, reason string"
LATE_SCHEMA = "reading_id long, student_key string, lag_seconds long"
ACTIVITY_SCHEMA = "course_code string, feature_idx int, week int, n_students long, mean_value double"
LATE_AFTER_SECONDS = 7 * 24 * 3600
# Micro-batches between refreshes of the course activity table.  A refresh reads
# the current table, so it is amortised over several batches rather than paid
# on every one.
ACTIVITY_EVERY = 10


def current_value_updates(stream: DataFrame, students: DataFrame, catalog: DataFrame) -> DataFrame:
    """Streaming aggregation: the latest valid reading per student, feature and week so far."""
    valid = rd.classify_readings(stream, students, catalog, distinct=False).where(F.col("reason").isNull())
    latest = F.max(F.struct("ingest_time", "reading_id", F.col("ratio").alias("value"), "course_code"))
    return (
        valid.groupBy(F.col("key").alias("student_key"), F.col("feature_idx").cast("int").alias("feature_idx"), "week")
        .agg(latest.alias("cur"))
        .select(
            *CELL_KEY,
            F.col("cur.value").alias("value"),
            F.col("cur.reading_id").alias("reading_id"),
            F.col("cur.ingest_time").alias("ingest_time"),
            F.col("cur.course_code").alias("course_code"),
        )
    )


def course_activity(current: DataFrame) -> DataFrame:
    """Per course (of the kept reading), feature and week: current values and their mean."""
    return current.groupBy("course_code", "feature_idx", "week").agg(
        F.count(F.lit(1)).alias("n_students"), F.avg("value").alias("mean_value")
    )


class ReadingsUpsert:
    """One streaming upsert: the current-value change log, the quarantine log and the activity table."""

    def __init__(self, spark: SparkSession, root: str, students: DataFrame, catalog: DataFrame,
                 activity_every: int = ACTIVITY_EVERY):
        self.spark = spark
        self.activity_every = max(int(activity_every), 1)
        self.root = root.rstrip("/")
        self.students = students
        self.catalog = catalog
        self.current = LatestLog(spark, f"{self.root}/current", CURRENT_SCHEMA, CELL_KEY, ["ingest_time", "reading_id"])
        self.quarantine = AppendLog(spark, f"{self.root}/quarantine", QUARANTINE_SCHEMA, ["reading_id"])
        self.activity = VersionedTable(spark, f"{self.root}/activity", ACTIVITY_SCHEMA)

    def _quarantine_batch(self, batch: DataFrame, batch_id: int) -> None:
        classified = rd.classify_readings(batch, self.students, self.catalog, distinct=False)
        self.quarantine.append(classified.where(F.col("reason").isNotNull()).select("reading_id", "reason"), batch_id)

    def _current_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.current.append(batch, batch_id)
        if (batch_id + 1) % self.activity_every == 0:
            self.refresh_activity()

    def refresh_activity(self) -> None:
        """Recompute the activity table (one row per course, metric and week) from the current values."""
        self.activity.commit(course_activity(self.current.read()), time.time_ns() // 1000)

    def run(self, stream: DataFrame) -> None:
        """Process the available input of ``stream``; the activity table is refreshed every
        ``activity_every`` micro-batches and when the run ends."""
        run_available(stream, self._quarantine_batch, f"{self.root}/_progress_quarantine")
        run_available(
            current_value_updates(stream, self.students, self.catalog),
            self._current_batch,
            f"{self.root}/_progress_current",
            output_mode="update",
        )
        self.refresh_activity()


def _readings_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    schema = spark.read.parquet(table_path(data_dir, "readings")).schema
    return stream_files(spark, data_dir, "readings.parquet", schema, max_files)


def run_readings_upsert(spark: SparkSession, stream: DataFrame, root: str, students: DataFrame,
                        catalog: DataFrame, activity_every: int = ACTIVITY_EVERY) -> ReadingsUpsert:
    job = ReadingsUpsert(spark, root, students, catalog, activity_every)
    job.run(stream)
    return job


def readings_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and return the final current value per student, feature and week."""
    job = run_readings_upsert(
        spark,
        _readings_stream(spark, data_dir),
        work_dir(spark, "readings_upsert"),
        read_table(spark, data_dir, "students"),
        read_table(spark, data_dir, "feature_catalog"),
    )
    return job.current.read().select("student_key", "feature_idx", "week", "value", "reading_id", "ingest_time")


def course_week_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings into per-course, per-feature, per-week counts and means of current values."""
    job = run_readings_upsert(
        spark,
        _readings_stream(spark, data_dir),
        work_dir(spark, "course_activity"),
        read_table(spark, data_dir, "students"),
        read_table(spark, data_dir, "feature_catalog"),
    )
    return job.activity.read()


def late_rows(batch: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Rows received more than ``late_after`` seconds after they were observed, with the whole-second lag."""
    lag_us = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    return batch.where(lag_us > F.lit(late_after * 1_000_000)).select(
        "reading_id", "student_key", F.floor(lag_us / 1_000_000).cast("long").alias("lag_seconds")
    )


def run_late_readings(spark: SparkSession, stream: DataFrame, root: str) -> AppendLog:
    log = AppendLog(spark, f"{root.rstrip('/')}/late", LATE_SCHEMA, ["reading_id"])
    run_available(stream, lambda b, i: log.append(late_rows(b), i), f"{root.rstrip('/')}/_progress")
    return log


def late_readings_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and list those that arrived more than seven days after they were observed."""
    log = run_late_readings(spark, _readings_stream(spark, data_dir), work_dir(spark, "late_readings"))
    return log.read()
