"""Views of sample matrices: flat named cells, time-major, long cells and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlens.config import broadcast_if_small
from seqlens.functions.arrays import n_steps, transpose

CELL_NAME_FORMAT = "Feature_%d_Time_Step_%d"


def flatten_named(samples: DataFrame) -> DataFrame:
    """One row per cell in feature-major order: ``cell_index = f * T + t`` and its name."""
    width = n_steps(F.col("values"))
    exploded = samples.select("sample_id", width.alias("_t"), F.posexplode(F.flatten("values")).alias("pos", "value"))
    return exploded.select(
        "sample_id",
        F.col("pos").cast("int").alias("cell_index"),
        F.format_string(CELL_NAME_FORMAT, F.floor(F.col("pos") / F.col("_t")), F.col("pos") % F.col("_t")).alias(
            "cell_name"
        ),
        "value",
    )


def unflatten_named(cells: DataFrame, n_steps_: int = 8) -> DataFrame:
    """Inverse of :func:`flatten_named`: regroup cells by sample into a matrix."""
    grouped = cells.groupBy("sample_id").agg(
        F.array_sort(F.collect_list(F.struct("cell_index", "value"))).alias("_cells")
    )
    vec = F.transform(F.col("_cells"), lambda c: c["value"])
    n_rows = F.floor(F.size(vec) / n_steps_).cast("int")
    values = F.transform(F.sequence(F.lit(0), n_rows - 1), lambda f: F.slice(vec, f * n_steps_ + 1, n_steps_))
    return grouped.select("sample_id", values.alias("values"))


def to_time_major(samples: DataFrame) -> DataFrame:
    """``steps[t][f] = values[f][t]``."""
    return samples.select("sample_id", transpose(F.col("values")).alias("steps"))


def explode_cells(samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Long view: one row per sample, feature and step with the feature's name."""
    names = broadcast_if_small(catalog.select("feature_idx", "name"), 10_000)
    rows = samples.select("sample_id", "label", "split", F.posexplode("values").alias("feature_idx", "row"))
    cells = rows.select(
        "sample_id", "label", "split", F.col("feature_idx").cast("int"), F.posexplode("row").alias("step", "value")
    )
    return cells.join(names, "feature_idx", "left").select(
        "sample_id", "label", "split", "feature_idx", "name", F.col("step").cast("int"), "value"
    )


def sample_range(samples: DataFrame) -> DataFrame:
    flat = F.flatten("values")
    return samples.select("sample_id", F.array_min(flat).alias("min_value"), F.array_max(flat).alias("max_value"))


def class_counts(samples: DataFrame) -> DataFrame:
    """Samples per split and label, split subtotals and a grand total (``rollup``)."""
    return samples.rollup("split", "label").agg(F.count(F.lit(1)).alias("n"))


def class_feature_profile(samples: DataFrame) -> DataFrame:
    """Per label, split, feature and week: count, mean, sample deviation, min and max.

    Cells are exploded in the map stage and pre-aggregated before the shuffle,
    so only one partial row per group and task crosses the network.
    """
    rows = samples.select("label", "split", F.posexplode("values").alias("feature_idx", "row"))
    cells = rows.select("label", "split", "feature_idx", F.posexplode("row").alias("step", "value"))
    return cells.groupBy(
        "label", "split", F.col("feature_idx").cast("int").alias("feature_idx"), (F.col("step") + 1).cast("int").alias("week")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
