"""Global order within groups without moving a group into one task.

A window ``partitionBy(group).orderBy(key)`` sends every row of a group to one
task, and one run or label can hold most of the rows.  :func:`ordered_scan`
instead range-partitions rows by ``(group, key)`` so that a large group spans
many blocks, numbers and sums rows within each block, and adds the totals of
earlier blocks of the same group from a small table of block totals (at most
blocks + groups rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqlens.config import broadcast_if_small, shuffle_partitions, work_dir
from seqlens.functions.frames import join_keys


# monotonically_increasing_id() holds the partition in its upper 31 bits and
# the row's position within the partition in its lower 33 bits.
_POSITION_BITS = 33


def _num_blocks(df: DataFrame) -> int:
    return shuffle_partitions(df.sparkSession)


def pin(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table under the session's checkpoint folder and read it back.

    Used where one physical result must be read several times consistently
    (nondeterministic layouts, iterative jobs).  The plan runs exactly once,
    the lineage is cut, and a lost executor re-reads the table instead of
    recomputing it.
    """
    spark = df.sparkSession
    path = work_dir(spark, "pinned")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ordered_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    sum_cols: Sequence[str] = (),
    num_blocks: int | None = None,
) -> DataFrame:
    """Add ``rank`` (0-based position within the group in ``order``) and, for every
    column ``c`` in ``sum_cols``, ``c_before``: the sum of ``c`` over earlier rows of
    the group.

    ``order`` must be a total order within each group (add a unique tiebreaker).
    Rows are range-partitioned by ``(group, order)`` into blocks -- the only
    shuffle of the full rows -- and sorted within each block; a row's position
    in its block comes from ``monotonically_increasing_id``.  Running sums need
    a window per block, which adds one exchange, so only pass ``sum_cols`` for
    pre-aggregated inputs.  Block totals (at most blocks + groups rows) give
    each block's offset within its group.
    """
    n = num_blocks or _num_blocks(df)
    groups = [F.col(c) for c in group_cols]
    ranged = (
        df.repartitionByRange(n, *groups, *order)
        .sortWithinPartitions(*groups, *order)
        .withColumn("_blk", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
    )
    if sum_cols:
        w = Window.partitionBy("_blk", *group_cols).orderBy("_pos")
        before = w.rowsBetween(Window.unboundedPreceding, -1)
        for c in sum_cols:
            ranged = ranged.withColumn(f"_run_{c}", F.coalesce(F.sum(c).over(before), F.lit(0)))
    pinned = pin(ranged)

    blocks = pinned.groupBy("_blk", *group_cols).agg(
        F.count(F.lit(1)).alias("_bn"),
        F.min("_pos").alias("_first"),
        *[F.sum(c).alias(f"_bs_{c}") for c in sum_cols],
    )
    wb = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.select(
        "_blk",
        *group_cols,
        "_first",
        F.coalesce(F.sum("_bn").over(wb), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_bs_{c}").over(wb), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    out = join_keys(pinned, broadcast_if_small(offsets), ["_blk", *group_cols])
    out = out.withColumn("rank", (F.col("_off_n") + F.col("_pos") - F.col("_first")).cast("long"))
    for c in sum_cols:
        out = out.withColumn(f"{c}_before", F.col(f"_off_{c}") + F.col(f"_run_{c}"))
    drop = ["_blk", "_pos", "_first", "_off_n", *[f"_run_{c}" for c in sum_cols], *[f"_off_{c}" for c in sum_cols]]
    return out.drop(*drop)
