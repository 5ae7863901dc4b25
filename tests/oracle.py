"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "students", "readings", "sample_files", "score_log", "feature_catalog",
    "class_profiles", "checkpoints", "epoch_log",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).df()


def _norm(v):
    if isinstance(v, np.ma.MaskedArray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _norm(v.item())
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, pd.Timestamp):
        return _naive(v)
    if v is pd.NaT:
        return None
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _naive(v) -> pd.Timestamp:
    t = pd.Timestamp(v)
    return t.tz_convert("UTC").tz_localize(None) if t.tzinfo is not None else t


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None:
        return False
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(float(a)) or math.isinf(float(b)):
            return float(a) == float(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return _naive(a) == _naive(b)
    return a == b


def spark_rows(df) -> pd.DataFrame:
    rows = [r.asDict(recursive=True) for r in df.collect()]
    return pd.DataFrame(rows, columns=df.columns)


def compare(spark_df, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9) -> list[str]:
    """Differences between the Spark result and the expected frame; empty when they agree."""
    got = spark_rows(spark_df)
    problems = []
    if sorted(got.columns) != sorted(expected.columns):
        problems.append(f"columns differ: {sorted(got.columns)} vs {sorted(expected.columns)}")
        return problems
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} vs {len(expected)}")

    def keyed(df):
        out = {}
        for rec in df.to_dict("records"):
            k = tuple(_norm(rec[c]) for c in keys)
            k = tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in k)
            out.setdefault(k, []).append(rec)
        return out

    g, e = keyed(got), keyed(expected)
    missing = [k for k in e if k not in g]
    extra = [k for k in g if k not in e]
    if missing:
        problems.append(f"{len(missing)} keys missing, e.g. {missing[:3]}")
    if extra:
        problems.append(f"{len(extra)} unexpected keys, e.g. {extra[:3]}")
    bad = 0
    for k, recs in e.items():
        if k not in g:
            continue
        if len(recs) != len(g[k]):
            problems.append(f"key {k} repeated {len(g[k])} vs {len(recs)}")
            continue
        for col in expected.columns:
            if not _same(g[k][0][col], recs[0][col], rel):
                bad += 1
                if bad <= 5:
                    problems.append(f"key {k} column {col}: {g[k][0][col]!r} vs {recs[0][col]!r}")
    if bad > 5:
        problems.append(f"... {bad} differing cells in all")
    return problems
