"""Versioned tables that streaming jobs merge into, batch by batch.

Each commit writes the whole new version of a table to a fresh folder and then
appends a small commit record ``(batch_id, path)``.  Readers take the version
of the highest committed batch.  Nothing is overwritten or deleted, so a
micro-batch that is replayed after a restart simply commits an equal version
again; a version whose commit record was never written is ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "batch_id long, path string"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def current_path(self) -> str | None:
        try:
            commits = self.spark.read.schema(COMMIT_SCHEMA).json(self._commits)
        except AnalysisException:
            return None
        row = commits.orderBy(F.desc("batch_id"), F.desc("path")).select("path").limit(1).collect()
        return row[0].path if row else None

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path)

    def commit(self, df: DataFrame, batch_id: int) -> None:
        path = f"{self.root}/v-{batch_id:012d}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        record = self.spark.createDataFrame([(int(batch_id), path)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(self._commits)


class AppendLog:
    """Append-only side output; each batch attempt writes its own folder, readers drop copies by key."""

    def __init__(self, spark: SparkSession, root: str, schema: str, key: list[str]):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key

    def append(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("errorifexists").parquet(f"{self.root}/batch-{batch_id:012d}-{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        try:
            df = self.spark.read.schema(self.schema).parquet(f"{self.root}/batch-*")
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)
        return df.dropDuplicates(self.key)


class LatestLog:
    """Change log of a keyed table of current rows, fed by a streaming aggregation in update mode.

    The aggregation keeps the current row per key in Spark's state store and
    emits only the keys a micro-batch changed; each batch appends those rows
    to its own folder, so a batch costs what it changed, not the table size.
    The current table is the greatest row per key over the log, ordered by
    ``order`` then the other columns -- the same maximum the aggregation
    computes -- so rows written again by a replayed batch, or superseded by a
    later one, drop out.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: list[str], order: list[str]):
        self.spark, self.root, self.schema, self.key, self.order = spark, root.rstrip("/"), schema, key, order
        self._log = AppendLog(spark, root, schema, [])

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._log.append(df, batch_id)

    def read(self) -> DataFrame:
        try:
            log = self.spark.read.schema(self.schema).parquet(f"{self.root}/batch-*")
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)
        rest = [c for c in log.columns if c not in self.key and c not in self.order]
        latest = F.max(F.struct(*self.order, *rest))
        return (
            log.groupBy(*self.key)
            .agg(latest.alias("_cur"))
            .select(*[F.col(c) if c in self.key else F.col(f"_cur.{c}").alias(c) for c in log.columns])
        )


def stream_files(spark: SparkSession, folder: str, file_glob: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over what ``file_glob`` matches in ``folder``: Parquet files, or tables of several files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if "*" not in file_glob:  # a stream takes a single file only by pattern
        file_glob = f"{file_glob[:-1]}[{file_glob[-1]}]"
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")


def run_available(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now through ``handler(batch_df, batch_id)`` and stop.

    Aggregating streams pass ``output_mode="update"``, so each batch holds only
    the keys it changed.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
