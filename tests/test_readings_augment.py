"""Perturbations keep missing cells missing; the readings-based augmentation keeps each sample's pattern."""

import pytest
from seqlens.sources.tables import read_table

SCHEMA = "sample_id string, label int, values array<array<double>>"


def _fill_brute(matrix, means):
    out = []
    for f, row in enumerate(matrix):
        new = []
        for t, x in enumerate(row):
            if x is None:
                before = [y for y in row[:t] if y is not None]
                after = [y for y in row[t + 1:] if y is not None]
                x = before[-1] if before else (after[0] if after else means.get(f))
            new.append(x)
        out.append(new)
    return out


def test_impute_missing_matches_brute_force(spark):
    import random

    from seqlens.operators.impute import impute_missing

    rnd = random.Random(9)
    rows = []
    for i in range(40):
        m = [[None if rnd.random() < 0.4 else round(rnd.random(), 3) for _ in range(6)] for _ in range(4)]
        m[3] = [None] * 6  # a feature no sample reports
        if i % 7 == 0:
            m[1] = [None] * 6
        rows.append((f"s{i}", m))
    sums, counts = {}, {}
    for _, m in rows:
        for f, row in enumerate(m):
            for x in row:
                if x is not None:
                    sums[f] = sums.get(f, 0.0) + x
                    counts[f] = counts.get(f, 0) + 1
    means = {f: sums[f] / counts[f] for f in sums}
    df = spark.createDataFrame(rows, "sample_id string, values array<array<double>>")
    got = {r.sample_id: r for r in impute_missing(df).collect()}
    for sid, m in rows:
        expected = _fill_brute(m, means)
        g = got[sid]
        for row_g, row_e in zip(g["values"], expected):
            assert row_g == pytest.approx(row_e)
        filled = sum(1 for a, b in zip(sum(m, []), sum(expected, [])) if a is None and b is not None)
        assert g.n_imputed == filled
