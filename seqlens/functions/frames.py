"""DataFrame helpers shared by operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_keys(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` treating null keys as equal, keeping one copy of each key column."""
    cols = list(cols)
    if not cols:
        raise ValueError("join_keys needs at least one key column")
    renamed = right.select(
        *[right[c].alias(f"_rk_{c}") for c in cols], *[right[c] for c in right.columns if c not in cols]
    )
    cond = [left[c].eqNullSafe(renamed[f"_rk_{c}"]) for c in cols]
    return left.join(renamed, cond, how).drop(*[f"_rk_{c}" for c in cols])
