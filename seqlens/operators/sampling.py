"""Exact random splits, mini-batch assignment and sampling without replacement.

Randomness comes from keyed hashes of the sample id, so every choice repeats
for the same seed under any partitioning.  Exact sizes need a global order;
it is computed with :func:`seqlens.operators.ranking.ordered_scan`, never with
an unpartitioned window.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqlens.functions.draws import uniform
from seqlens.operators.ranking import ordered_scan

DEFAULT_SEED = 42


def split_exact(samples: DataFrame, fraction: float = 0.2, seed=DEFAULT_SEED, id_col: str = "sample_id") -> DataFrame:
    """``part`` is ``val`` for exactly ``floor(fraction * n)`` samples chosen uniformly, else ``train``."""
    keyed = samples.withColumn("_u", uniform(seed, "split", F.col(id_col)))
    ranked = ordered_scan(keyed, [], [F.col("_u").asc(), F.col(id_col).asc()])
    n_val = int(math.floor(ranked.count() * fraction))
    return ranked.withColumn("part", F.when(F.col("rank") < n_val, F.lit("val")).otherwise(F.lit("train"))).drop(
        "_u", "rank"
    )


def assign_batches(samples: DataFrame, epochs: int = 3, batch_size: int = 16, shuffle: bool = True,
                   seed=DEFAULT_SEED, id_col: str = "sample_id") -> DataFrame:
    """Batch number per epoch and sample: ``floor(rank / batch_size)`` in the epoch's order.

    With ``shuffle`` the order is a fresh keyed permutation per epoch, else the
    id order.  The last batch keeps the remainder, even a single sample.
    """
    per_epoch = samples.select(id_col, F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    if shuffle:
        per_epoch = per_epoch.withColumn("_u", uniform(seed, "batch", F.col("epoch"), F.col(id_col)))
        order = [F.col("_u").asc(), F.col(id_col).asc()]
    else:
        order = [F.col(id_col).asc()]
    ranked = ordered_scan(per_epoch, ["epoch"], order)
    return ranked.select(
        F.col("epoch").cast("int"), id_col, F.floor(F.col("rank") / batch_size).cast("int").alias("batch")
    )


def sample_background(samples: DataFrame, k: int = 100, seed=DEFAULT_SEED, id_col: str = "sample_id") -> DataFrame:
    """``min(k, n)`` samples uniformly without replacement (top-k of a keyed hash)."""
    keyed = samples.withColumn("_u", uniform(seed, "background", F.col(id_col)))
    return keyed.orderBy(F.col("_u"), F.col(id_col)).limit(k).drop("_u")


def sample_per_class(samples: DataFrame, k: int = 5, seed=DEFAULT_SEED, id_col: str = "sample_id",
                     label_col: str = "label") -> DataFrame:
    """``min(k, n_label)`` samples per label uniformly without replacement.

    The rank filter is planned as a group limit, so each task keeps only its
    own top ``k`` per label before the shuffle.
    """
    keyed = samples.withColumn("_u", uniform(seed, "per_class", F.col(id_col)))
    w = Window.partitionBy(label_col).orderBy(F.col("_u"), F.col(id_col))
    return keyed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_u", "_r")
