"""Column helpers for samples stored as ``array<array<double>>`` matrices.

``values[f][t]`` is feature ``f`` at step ``t``.  All helpers are built-in
higher-order functions, so they run inside the JVM without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(x: Column, fn) -> Column:
    """Evaluate ``x`` once and apply ``fn`` to it.

    An expression used several times in ``fn`` would otherwise be copied and
    evaluated once per use, which matters for keyed draws inside lambdas.
    """
    return F.get(F.transform(F.array(x), fn), 0)


def clip01(x: Column) -> Column:
    """Clamp to [0, 1], letting null and NaN pass through unchanged.

    ``least(greatest(x, 0), 1)`` alone would turn null into 0 and NaN into 1.
    """
    return bind(
        x, lambda v: F.when(v.isNull() | F.isnan(v), v).otherwise(F.least(F.greatest(v, F.lit(0.0)), F.lit(1.0)))
    )


def map_cells(values: Column, fn) -> Column:
    """Apply ``fn(x, f, t)`` to every cell of a matrix column."""
    return F.transform(values, lambda row, f: F.transform(row, lambda x, t: fn(x, f, t)))


def map_rows(values: Column, fn) -> Column:
    """Apply ``fn(row, f)`` to every feature row of a matrix column."""
    return F.transform(values, lambda row, f: fn(row, f))


def present_mean(row: Column) -> Column:
    """Mean of the non-null elements (null when there are none)."""
    acc = F.aggregate(
        row,
        F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("n")),
        lambda a, x: F.when(
            x.isNull(), a
        ).otherwise(F.struct((a["s"] + x).alias("s"), (a["n"] + 1).alias("n"))),
    )
    return bind(acc, lambda a: F.try_divide(a["s"], a["n"].cast("double")))


def n_steps(values: Column) -> Column:
    """Steps per feature (width of the first row)."""
    return F.size(F.get(values, 0))


def transpose(values: Column) -> Column:
    """``[feature][step]`` to ``[step][feature]``; empty input stays empty."""
    width = n_steps(values)
    return F.when(
        F.size(values) > 0,
        F.transform(
            F.sequence(F.lit(0), width - 1),
            lambda t: F.transform(values, lambda row: F.get(row, t)),
        ),
    ).otherwise(F.array().cast("array<array<double>>"))


def flat(values: Column) -> Column:
    """Feature-major flat vector: cell ``j = f * T + t``."""
    return F.flatten(values)


def unflatten(vector: Column, n_features: int, n_steps_: int) -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_features - 1)),
        lambda f: F.slice(vector, f * n_steps_ + 1, n_steps_),
    )


def matrix_of(n_features: int, n_steps_: int, fn) -> Column:
    """Build an ``n_features x n_steps_`` matrix from ``fn(f, t)``."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_features - 1)),
        lambda f: F.transform(F.sequence(F.lit(0), F.lit(n_steps_ - 1)), lambda t: fn(f, t)),
    )
