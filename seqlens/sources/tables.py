"""Readers for the stored input tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "students",
    "readings",
    "sample_files",
    "score_log",
    "feature_catalog",
    "class_profiles",
    "checkpoints",
    "epoch_log",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
