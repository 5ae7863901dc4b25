"""Export files picked up as they land, with the current samples and a ledger per export batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlens.sources import sample_files as sf
from seqlens.sources.arrivals import ExportArrivals
from seqlens.streaming.tables import AppendLog, LatestLog, run_available

FILE_SCHEMA = "path string, batch_id string, sample_id string, size_bytes long, status string"
SAMPLE_SCHEMA = (
    "sample_id string, batch_id string, path string, label int, split string, status string, values array<array<double>>"
)


class ExportFolder:
    """The state of one folder of exports, kept below ``state`` in shared storage."""

    def __init__(self, spark: SparkSession, folder: str, state: str, seed=sf.DEFAULT_SEED):
        self.spark, self.folder, self.state, self.seed = spark, folder, state.rstrip("/"), seed
        self.files = AppendLog(spark, f"{self.state}/files", FILE_SCHEMA, ["path"])
        self.samples = LatestLog(spark, f"{self.state}/samples", SAMPLE_SCHEMA, ["sample_id"], ["batch_id", "path"])

    def pick_up(self) -> None:
        """Take in all files that have landed since the last call, however that ended."""
        self.spark.dataSource.register(ExportArrivals)
        landed = (
            self.spark.readStream.format("export_arrivals").option("path", self.folder).option("log", f"{self.state}/arrivals").load()
        )
        run_available(landed, self._take_in, f"{self.state}/progress")

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        named = batch.withColumn("batch_id", F.regexp_extract("path", sf.CANDIDATE_PATH, 1))
        repaired = sf.repair(sf.parse_files(sf.candidate_files(named)), self.seed).persist()
        try:
            # The samples go first: a file in the ledger always has its sample in the table.
            self.samples.append(repaired.select(*[c.strip().split(" ")[0] for c in SAMPLE_SCHEMA.split(", ")]), batch_id)
            self.files.append(repaired.select("path", "batch_id", "sample_id", "size_bytes", "status"), batch_id)
        finally:
            repaired.unpersist()

    def current_samples(self) -> DataFrame:
        """One sample per identity, from the export batch of the greatest name."""
        return self.samples.read()

    def ledger(self) -> DataFrame:
        """Per export batch: its files, how many are current, replaced for being corrupt, and empty."""
        counts = self.files.read().groupBy("batch_id").agg(
            F.count("*").alias("n_files"),
            F.count_if(F.col("status") == "replaced").alias("n_replaced"),
            F.count_if(F.col("size_bytes") == 0).alias("n_empty"),
        )
        current = self.current_samples().groupBy("batch_id").agg(F.count("*").alias("n_current"))
        return counts.join(current, "batch_id", "left").select(
            "batch_id", "n_files", F.coalesce("n_current", F.lit(0)).alias("n_current"), "n_replaced", "n_empty"
        )


def export_ledger(spark: SparkSession, folder: str, state: str) -> DataFrame:
    """Take in what has landed in ``folder`` and return the ledger; run it again after each delivery."""
    exports = ExportFolder(spark, folder, state)
    exports.pick_up()
    return exports.ledger()
