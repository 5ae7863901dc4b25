"""Upserting keyed tables of current rows.

A current table (one row per key) is stored as versions of a
:class:`seqlens.streaming.tables.VersionedTable`.  An upsert merges new rows
into the stored version by the same rule that chose them -- the greatest row
per key -- and commits the result as a new version, so merging the same input
again, or re-delivered rows, leaves the table unchanged.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlens.streaming.tables import VersionedTable


def upsert_latest(spark: SparkSession, root: str, updates: DataFrame, key: Sequence[str], order: Sequence[str],
                  counts: Sequence[str] = ()) -> DataFrame:
    """Merge ``updates`` into the table at ``root``; return the committed version.

    Per key, the row with the greatest ``order`` columns (then the other
    columns) wins over the stored rows and the updates together.  Columns in
    ``counts`` hold how many raw rows of a key one delivery brought; the
    largest is kept, so delivering any part again changes nothing.  The merge
    is one aggregate by key.
    """
    table = VersionedTable(spark, root, updates.schema)
    cols = updates.columns
    rest = [c for c in cols if c not in key and c not in order and c not in counts]
    merged = (
        table.read().select(*cols).unionByName(updates).groupBy(*key)
        .agg(F.max(F.struct(*order, *rest)).alias("_cur"), *[F.max(c).alias(c) for c in counts])
        .select(*[F.col(c) if c in key or c in counts else F.col(f"_cur.{c}").alias(c) for c in cols])
    )
    table.commit(merged, time.time_ns() // 1000)
    return table.read()
