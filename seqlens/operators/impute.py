"""Filling missing cells of sample matrices.

Samples built from readings hold null for a week that was never reported.
:func:`impute_missing` fills each feature's gaps from the same student's
series -- the last reported week before the gap, else the first one after
it -- and a feature with no reported week at all from that feature's mean
over every reported cell of the input.  Everything is built-in array
expressions; the feature means are one small aggregate with one value per
feature, inlined into the expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlens.functions.arrays import bind


def _last_before(row: Column, t: Column) -> Column:
    """The last non-null element of ``row`` at positions before ``t`` (0-based), else null."""
    seen = F.filter(F.slice(row, F.lit(1), t), lambda y: y.isNotNull())
    return F.get(seen, F.size(seen) - 1)


def _first_after(row: Column, t: Column) -> Column:
    """The first non-null element of ``row`` at positions after ``t`` (0-based), else null."""
    rest = F.filter(F.slice(row, t + 2, F.greatest(F.size(row) - t - 1, F.lit(0))), lambda y: y.isNotNull())
    return F.get(rest, 0)


def fill_row(row: Column, fallback: Column) -> Column:
    """Carry the last reported value forward, then the first one backward, then ``fallback``."""
    return bind(
        row,
        lambda r: F.transform(r, lambda x, t: F.coalesce(x, _last_before(r, t), _first_after(r, t), fallback)),
    )


def feature_means(samples: DataFrame) -> dict[int, float]:
    """Mean of every reported cell per feature index.

    The result has one value per feature (bounded by the feature catalog), so
    it is brought to the driver and inlined as a literal map.
    """
    cells = samples.select(F.posexplode("values").alias("f", "row")).select("f", F.explode("row").alias("x"))
    rows = cells.groupBy("f").agg(F.avg("x").alias("m")).where(F.col("m").isNotNull()).collect()
    return {int(r.f): float(r.m) for r in rows}


def impute_missing(samples: DataFrame) -> DataFrame:
    """Samples with every null cell filled, and ``n_imputed``, the number of cells filled per sample.

    A feature that no sample ever reported stays null.
    """
    means = feature_means(samples)
    lookup = F.create_map(*[F.lit(x) for f, m in sorted(means.items()) for x in (f, m)]) if means else None

    def mean_of(f: Column) -> Column:
        return F.try_element_at(lookup, f) if lookup is not None else F.lit(None).cast("double")

    def n_missing(values: Column) -> Column:
        return F.aggregate(F.flatten(values), F.lit(0), lambda acc, x: acc + F.when(x.isNull(), 1).otherwise(0))

    filled = F.transform("values", lambda row, f: fill_row(row, mean_of(f)))
    return (
        samples.withColumn("_filled", filled)
        .withColumn("n_imputed", (n_missing(F.col("values")) - n_missing(F.col("_filled"))).cast("long"))
        .withColumn("values", F.col("_filled"))
        .drop("_filled")
    )


def is_complete(values: Column) -> Column:
    """True when a matrix has no missing cell."""
    return F.forall(F.flatten(values), lambda x: x.isNotNull())
