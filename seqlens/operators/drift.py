"""How far two sets of values lie apart, per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlens.operators.ranking import ordered_scan


def distribution_gaps(before: DataFrame, now: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group, the sizes and means of both sides' ``value`` and the largest gap between their cumulative shares.

    Returns ``n_before``, ``n_now``, ``distance`` (the two-sample Kolmogorov-Smirnov
    statistic) and ``shift`` (mean now less mean before); the last two are null if
    a side is empty.  Equal values are counted before they are put in order.
    """
    sides = before.select(*group_cols, "value", F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        now.select(*group_cols, "value", F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    points = sides.groupBy(*group_cols, "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    placed = ordered_scan(points, group_cols, [F.col("value").asc()], ["old", "new"])
    totals = points.groupBy(*group_cols).agg(
        F.sum("old").alias("n_before"), F.sum("new").alias("n_now"),
        F.sum(F.col("value") * F.col("old")).alias("sum_before"), F.sum(F.col("value") * F.col("new")).alias("sum_now"),
    )
    shares = [F.try_divide(F.col(f"{c}_before") + F.col(c), F.col(t)) for c, t in (("old", "n_before"), ("new", "n_now"))]
    means = [F.try_divide(F.col(f"sum_{s}"), F.col(f"n_{s}")) for s in ("now", "before")]
    return placed.join(totals, list(group_cols)).groupBy(*group_cols, "n_before", "n_now", (means[0] - means[1]).alias("shift")).agg(
        F.max(F.abs(shares[0] - shares[1])).alias("distance")
    )
