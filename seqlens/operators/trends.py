"""Series expansion from class profiles and trend injection.

``expand_profiles`` gives each labelled entity one level per feature drawn from
its class range, held over every step.  The two trend operators add a linear
rise or a piecewise class decline without clipping, so noise can be added and
clipped once afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlens.config import broadcast_if_small
from seqlens.functions.draws import uniform, uniform_between

DEFAULT_SEED = 42
N_STEPS = 8
NO_AXIS = -1


def profiles_by_label(profiles: DataFrame) -> DataFrame:
    """One row per label with its feature profiles sorted by feature index.

    Copies of a (label, feature) row are dropped.  The result has one row per
    label, so it is broadcast once its size is checked.
    """
    per_label = (
        profiles.dropDuplicates(["label", "feature_idx"])
        .groupBy("label")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("feature_idx", "base_lo", "base_hi", "decline", "sigma"))
            ).alias("profile")
        )
    )
    return broadcast_if_small(per_label, 10_000)


def expand_profiles(entities: DataFrame, profiles: DataFrame, n_steps: int = N_STEPS, seed=DEFAULT_SEED,
                    id_col: str = "sample_id") -> DataFrame:
    """Per entity and feature one level ``U(base_lo, base_hi)`` of its class, repeated over ``n_steps``."""
    sid = F.col(id_col)
    joined = entities.join(profiles_by_label(profiles), "label")
    values = F.transform(
        F.col("profile"),
        lambda p: F.array_repeat(
            uniform_between(p["base_lo"], p["base_hi"], seed, "level", sid, p["feature_idx"], NO_AXIS), n_steps
        ),
    )
    return joined.withColumn("values", values).drop("profile")


def add_linear_trend(df: DataFrame, p: float = 0.7, lo: float = 0.01, hi: float = 0.03, seed=DEFAULT_SEED,
                     id_col: str = "sample_id") -> DataFrame:
    """Per feature with probability ``p``: add ``r * t / (T - 1)``, ``r ~ U(lo, hi)`` the total rise.

    A series of one step has no slope and is left unchanged.
    """
    sid = F.col(id_col)

    def row_fn(row, f):
        last = (F.size(row) - 1).cast("double")
        hit = uniform(seed, "trend.gate", sid, f, NO_AXIS) < F.lit(float(p))
        r = uniform_between(lo, hi, seed, "trend.rise", sid, f, NO_AXIS)
        return F.transform(
            row,
            lambda x, t: F.when(hit & (last > 0), x + r * t.cast("double") / last).otherwise(x),
        )

    return df.withColumn("values", F.transform(F.col("values"), row_fn))


def add_piecewise_trend(df: DataFrame, profiles: DataFrame, p: float = 0.6, slow_factor: float = 0.6,
                        seed=DEFAULT_SEED, id_col: str = "sample_id") -> DataFrame:
    """Add the class decline ``-d * t / (T - 1)``; with probability ``p`` the second half falls at another rate.

    ``d`` is the profile's decline for the label and feature.  With the gate on,
    steps ``t >= m = T div 2`` get ``-d*m/(T-1) - slow_factor*d*(t-m)/(T-m-1)``.
    Denominators of zero (T of 1 or 2) give no slope on that piece.
    """
    sid = F.col(id_col)
    joined = df.join(profiles_by_label(profiles), "label")

    def row_fn(row, f):
        size = F.size(row)
        last = (size - 1).cast("double")
        m = F.floor(size / 2).cast("int")
        tail = (size - m - 1).cast("double")
        d = F.get(F.col("profile"), f)["decline"]
        hit = uniform(seed, "piecewise.gate", sid, f, NO_AXIS) < F.lit(float(p))

        def offset(t):
            td = t.cast("double")
            straight = F.when(last > 0, -d * td / last).otherwise(F.lit(0.0))
            knee = F.when(last > 0, -d * m.cast("double") / last).otherwise(F.lit(0.0))
            bent = knee - F.when(tail > 0, F.lit(float(slow_factor)) * d * (td - m) / tail).otherwise(F.lit(0.0))
            return F.when(hit & (t >= m), bent).otherwise(straight)

        return F.transform(row, lambda x, t: x + offset(t))

    return joined.withColumn("values", F.transform(F.col("values"), row_fn)).drop("profile")
