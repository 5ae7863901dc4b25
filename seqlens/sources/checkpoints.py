"""Saved model tensors: validation, size report and a shared copy for scoring tasks."""

from __future__ import annotations

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlens.operators.lstm import TENSOR_NAMES

# Largest number of model values (all runs together) shipped to scoring tasks.
MAX_MODEL_VALUES = 50_000_000


def _expected_shape(name: Column, h: Column) -> Column:
    """Expected shape of each of the eleven tensors for hidden size ``h``."""
    g4 = h * 4
    return (
        F.when(name == "lstm.weight_ih_l0", F.array(g4, F.lit(8)))
        .when(name == "lstm.weight_hh_l0", F.array(g4, h))
        .when(name.isin("lstm.bias_ih_l0", "lstm.bias_hh_l0"), F.array(g4))
        .when(
            name.isin("batch_norm.weight", "batch_norm.bias", "batch_norm.running_mean", "batch_norm.running_var"),
            F.array(h),
        )
        .when(name == "batch_norm.num_batches_tracked", F.array().cast("array<int>"))
        .when(name == "fc.weight", F.array(F.lit(1), h))
        .when(name == "fc.bias", F.array(F.lit(1)))
    )


def model_roundtrip(checkpoints: DataFrame) -> DataFrame:
    """One row per run: hidden size, tensor count, value count and whether the model is complete.

    A model is valid when the eleven tensors of a one-layer classifier are all
    present with their shapes, each shape's product equals its data length,
    the running variance is positive and every value is finite.
    """
    tensors = checkpoints.dropDuplicates(["run_id", "tensor_name"])
    name = F.col("tensor_name")
    sizes = tensors.groupBy("run_id").agg(
        F.max(F.when(name == "batch_norm.weight", F.size("data"))).cast("int").alias("hidden_size"),
        F.countDistinct("tensor_name").cast("int").alias("n_tensors"),
        F.sum(F.size("data")).cast("long").alias("n_values"),
    )
    checked = tensors.join(sizes.select("run_id", "hidden_size"), "run_id")
    expected = _expected_shape(name, F.col("hidden_size").cast("int"))
    product = F.aggregate(F.col("shape"), F.lit(1).cast("long"), lambda acc, d: acc * d)
    finite = F.forall("data", lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    positive = F.when(name == "batch_norm.running_var", F.forall("data", lambda x: x > 0)).otherwise(F.lit(True))
    good = (
        expected.isNotNull()
        & (F.col("shape") == expected)
        & (product == F.size("data"))
        & finite
        & positive
    )
    per_run = checked.groupBy("run_id").agg(
        F.count_if(name.isin(*TENSOR_NAMES) & good).alias("_good"),
        F.count(F.lit(1)).alias("_all"),
    )
    valid = (F.col("_good") == len(TENSOR_NAMES)) & (F.col("_all") == len(TENSOR_NAMES)) & F.col("hidden_size").isNotNull()
    return sizes.join(per_run, "run_id").select(
        "run_id", "hidden_size", "n_tensors", "n_values", F.coalesce(valid, F.lit(False)).alias("valid")
    )


def valid_model_tensors(checkpoints: DataFrame) -> DataFrame:
    ok = model_roundtrip(checkpoints).where("valid").select("run_id")
    return checkpoints.dropDuplicates(["run_id", "tensor_name"]).join(ok, "run_id", "left_semi")


def broadcast_models(spark: SparkSession, checkpoints: DataFrame) -> Broadcast:
    """Load every valid model once and share it with all tasks as a broadcast variable.

    The total number of values is checked first; models are small and bounded
    by their hidden size, not by the data they score.
    """
    valid = valid_model_tensors(checkpoints)
    total = valid.agg(F.sum(F.size("data"))).first()[0] or 0
    if total > MAX_MODEL_VALUES:
        raise ValueError(f"models hold {total} values, above the broadcast limit {MAX_MODEL_VALUES}")
    models: dict[str, dict[str, tuple[list[int], list[float]]]] = {}
    for row in valid.select("run_id", "tensor_name", "shape", "data").toLocalIterator():
        models.setdefault(row.run_id, {})[row.tensor_name] = (list(row.shape), list(row.data))
    return spark.sparkContext.broadcast(models)
