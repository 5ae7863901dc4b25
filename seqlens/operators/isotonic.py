"""Isotonic regression of 0/1 labels on scores, per group.

The rising step function with the least squared error follows the slopes of the
greatest convex curve below the running sum of labels.  Corners of that curve are
corners of the curve of any stretch they lie in, so stretches of bounded length
are reduced side by side, and only their corners are merged into longer ones.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqlens.functions.frames import join_keys
from seqlens.operators.ranking import ordered_scan, pin

STRETCH = 50_000  # distinct scores reduced in one task
MERGED = 16  # stretches merged at a time


def convex_corners(points: pd.DataFrame) -> pd.DataFrame:
    """The points (``before``, ``positive_before``) at which their lower convex hull turns, in order."""
    points = points.sort_values("rank")
    x, y, kept = points["before"].tolist(), points["positive_before"].tolist(), []
    for k in range(len(x)):
        while len(kept) > 1:
            a, b = kept[-2:]
            if (y[k] - y[b]) * (x[b] - x[a]) > (y[b] - y[a]) * (x[k] - x[b]):
                break
            kept.pop()
        kept.append(k)
    return points.iloc[kept]


def fit_steps(scores: DataFrame) -> DataFrame:
    """Steps of the fitted function per ``run_id``: ``risk`` from the probability ``start`` on, up to the next start."""
    counts = scores.groupBy("run_id", "probability").agg(
        F.count("*").alias("size"), F.count_if(F.col("label") == 1).alias("positive")
    )
    placed = ordered_scan(counts, ["run_id"], [F.col("probability").asc()], ["size", "positive"])
    points = placed.select("run_id", "rank", "probability", F.col("size_before").alias("before"), "positive_before")
    ends = counts.groupBy("run_id").agg(
        F.count("*").alias("rank"), F.lit(None).cast("double").alias("probability"),
        F.sum("size").alias("before"), F.sum("positive").alias("positive_before"),
    )
    corners = pin(points.unionByName(ends))
    last, stretch = corners.agg(F.max("rank")).first()[0] or 0, STRETCH
    while True:
        near = corners.groupBy("run_id", F.floor(F.col("rank") / stretch))
        corners = pin(near.applyInPandas(convex_corners, corners.schema))
        if stretch > last:
            break
        stretch *= MERGED
    following = Window.partitionBy("run_id").orderBy("rank")  # few rows: corners, not scores
    rise = F.lead("positive_before").over(following) - F.col("positive_before")
    steps = corners.withColumn("risk", rise / (F.lead("before").over(following) - F.col("before")))
    return steps.where(F.col("probability").isNotNull()).select("run_id", F.col("probability").alias("start"), "risk")


def apply_steps(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``risk`` to the scores of runs that have steps; those below the first step take its value.

    Scores and starts are put in one order, where the number of starts so far names the step.
    """
    starts = steps.select("run_id", F.col("start").alias("probability"), F.lit(1).alias("starts"), "risk")
    asked = scores.select("run_id", "probability").distinct().withColumn("starts", F.lit(0)).withColumn("risk", F.lit(None).cast("double"))
    order = [F.col("probability").asc(), F.col("starts").desc()]
    placed = ordered_scan(starts.unionByName(asked), ["run_id"], order, ["starts"])
    step = F.greatest(F.col("starts_before") + F.col("starts"), F.lit(1))
    placed = placed.withColumn("step", step)
    values = placed.where("starts = 1").select("run_id", "step", "risk")
    found = join_keys(placed.where("starts = 0").select("run_id", "probability", "step"), values, ["run_id", "step"])
    return join_keys(scores, found.drop("step"), ["run_id", "probability"])
