"""Ingest, augmentation, trends, views and sampling on small inputs built here."""

import math
from datetime import datetime

import pytest

from seqlens.functions.draws import uniform, uniform_py
from seqlens.operators import reshape, sampling, trends
from seqlens.sources import sample_files as sf
from seqlens.sources.matrix_files import write_matrix_files

LISTING_SCHEMA = "path string, body string, size_bytes long, modified_at timestamp, batch_id string"


def matrix_text(rows, cols, sep=",", end="\n"):
    lines = [sep.join(f"{(8 * f + t) / 64:.6f}" for t in range(cols)) for f in range(rows)]
    return end.join(lines) + end


def listing(spark, files):
    rows = [
        (f"exports/b1/{label}/{split}/{stem}{ext}", body, len(body), datetime(2026, 3, 1, 0, 0, i), "b1")
        for i, (label, split, stem, ext, body) in enumerate(files)
    ]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


# Malformed exports made up for the test: shapes, bad cells, empty and ragged files.
MALFORMED = [
    (0, "train", "ok", ".csv", matrix_text(8, 8)),
    (0, "train", "rows6", ".csv", matrix_text(6, 8)),
    (0, "train", "cols5", ".csv", matrix_text(8, 5, sep=", ", end="\r\n")),
    (1, "test", "big", ".csv", matrix_text(10, 12)),
    (1, "test", "both", ".csv", matrix_text(6, 5)),
    (1, "test", "abc", ".csv", matrix_text(8, 8).replace("0.000000", "abc", 1)),
    (1, "train", "empty", ".csv", ""),
    (1, "train", "blank", ".csv", matrix_text(8, 8).replace("0.015625", "", 1)),
    (0, "test", "short", ".csv", matrix_text(8, 8).rsplit(",", 1)[0] + "\n"),
    (0, "test", "skip", ".csv.bak", matrix_text(8, 8)),
    (2, "test", "skip2", ".csv", matrix_text(8, 8)),
    (0, "val", "skip3", ".csv", matrix_text(8, 8)),
]


def test_ingest_statuses_and_summary(spark):
    lst = listing(spark, MALFORMED)
    ing = sf.ingest(lst, 44)
    got = {r.sample_id: (r.status, r.reason) for r in ing.collect()}
    assert got == {
        "0/train/ok": ("ok", None),
        "0/train/rows6": ("reshaped", None),
        "0/train/cols5": ("reshaped", None),
        "1/test/big": ("reshaped", None),
        "1/test/both": ("reshaped", None),
        "1/test/abc": ("replaced", "bad_cell"),
        "1/train/empty": ("replaced", "empty"),
        "1/train/blank": ("replaced", "bad_cell"),
        "0/test/short": ("replaced", "ragged"),
    }
    s = sf.ingest_summary(ing, lst).first()
    assert (s.total, s.successful, s.failed, s.skipped) == (9, 5, 4, 3)


def test_repair_keeps_top_left_and_pads_in_range(spark):
    ing = {r.sample_id: r for r in sf.ingest(listing(spark, MALFORMED), 44).collect()}
    for sid, (rows, cols) in {"0/train/rows6": (6, 8), "0/train/cols5": (8, 5), "1/test/big": (10, 12),
                              "1/test/both": (6, 5)}.items():
        v = ing[sid]["values"]
        assert len(v) == 8 and all(len(r) == 8 for r in v)
        for f in range(8):
            for t in range(8):
                if f < rows and t < cols:
                    assert v[f][t] == pytest.approx((8 * f + t) / 64, abs=1e-6)
                else:
                    assert 0.2 <= v[f][t] <= 0.8
        assert (ing[sid].orig_rows, ing[sid].orig_cols) == (rows, cols)
    for sid in ("1/test/abc", "1/train/empty"):
        assert all(0.2 <= x <= 0.8 for r in ing[sid]["values"] for x in r)


def test_latest_export_wins(spark):
    old = (0, "train", "dup", ".csv", matrix_text(8, 8))
    new_body = matrix_text(8, 8).replace("0.000000", "0.500000", 1)
    rows = [
        ("exports/b1/0/train/dup.csv", old[4], 1, datetime(2026, 3, 1), "b1"),
        ("exports/b2/0/train/dup.csv", new_body, 1, datetime(2026, 4, 1), "b2"),
        ("exports/b2/0/train/dup.csv", new_body, 1, datetime(2026, 4, 1), "b2"),
    ]
    lst = spark.createDataFrame(rows, LISTING_SCHEMA)
    d = sf.dedupe_exports(lst).first()
    assert (d.n_listed, d.n_versions, d.current_batch) == (3, 2, "b2")
    assert sf.ingest(lst).first()["values"][0][0] == 0.5


def test_draw_matches_plain_python(spark):
    v = spark.range(1).select(uniform(44, "jitter.a", "0", 0, 0)).first()[0]
    assert v == uniform_py(44, "jitter.a", "0", 0, 0) == pytest.approx(0.5639604221945286, abs=0)


def samples_frame(spark, values, label=0, n=1):
    return spark.createDataFrame([(f"s{i}", label, values) for i in range(n)], "sample_id string, label int, values array<array<double>>")


GRID = [[(8 * f + t) / 70 + 0.02 for t in range(8)] for f in range(8)]


PROFILE_SCHEMA = "label int, feature_idx int, base_lo double, base_hi double, decline double, sigma double"


def profiles(spark, decline=0.07):
    rows = [(lab, f, 0.4, 0.6, 0.0 if lab == 0 else decline, 0.05) for lab in (0, 1) for f in range(8)]
    return spark.createDataFrame(rows + rows[:3], PROFILE_SCHEMA)


def test_expand_and_trends(spark):
    ents = spark.createDataFrame([(f"e{i}", i % 2) for i in range(40)], "sample_id string, label int")
    base = trends.expand_profiles(ents, profiles(spark))
    rows = base.collect()
    assert len(rows) == 40
    for r in rows:
        assert all(len(set(row)) == 1 and 0.4 <= row[0] <= 0.6 for row in r["values"])
    lin = trends.add_linear_trend(base.where("label = 0")).collect()
    for r in lin:
        for row in r["values"]:
            off = [x - row[0] for x in row]
            rise = off[-1]
            assert rise == 0 or 0.01 <= rise <= 0.03
            assert all(o == pytest.approx(rise * t / 7) for t, o in enumerate(off))
    gate_off = [0, -0.01, -0.02, -0.03, -0.04, -0.05, -0.06, -0.07]
    gate_on = [0, -0.01, -0.02, -0.03, -0.04, -0.054, -0.068, -0.082]
    for r in trends.add_piecewise_trend(base.where("label = 1"), profiles(spark)).collect():
        for row in r["values"]:
            off = [x - row[0] for x in row]
            assert off == pytest.approx(gate_off) or off == pytest.approx(gate_on)


def test_views_round_trip(spark):
    df = samples_frame(spark, GRID, n=3)
    back = {r.sample_id: r["values"] for r in reshape.unflatten_named(reshape.flatten_named(df)).collect()}
    assert all(v == GRID for v in back.values())
    names = {r.cell_index: r.cell_name for r in reshape.flatten_named(df).where("sample_id = 's0'").collect()}
    assert names[21] == "Feature_2_Time_Step_5"
    tm = reshape.to_time_major(df).first().steps
    assert all(tm[t][f] == GRID[f][t] for f in range(8) for t in range(8))


def test_split_and_batches_are_exact(spark):
    ids = spark.createDataFrame([(f"id{i:04d}",) for i in range(203)], "sample_id string")
    parts = sampling.split_exact(ids, 0.2).collect()
    assert sum(p.part == "val" for p in parts) == 40 and len(parts) == 203
    again = {p.sample_id: p.part for p in sampling.split_exact(ids.repartition(5), 0.2).collect()}
    assert again == {p.sample_id: p.part for p in parts}
    b = sampling.assign_batches(ids, epochs=2, batch_size=16, shuffle=True).collect()
    for e in (1, 2):
        sizes = {}
        for r in b:
            if r.epoch == e:
                sizes[r.batch] = sizes.get(r.batch, 0) + 1
        assert sorted(sizes) == list(range(13)) and sizes[12] == 203 - 12 * 16
    fixed = {r.sample_id: r.batch for r in sampling.assign_batches(ids, 1, 16, shuffle=False).collect()}
    assert fixed["id0000"] == 0 and fixed["id0016"] == 1 and fixed["id0202"] == 12


def test_sampling_without_replacement(spark):
    df = spark.createDataFrame([(f"t{i}", i % 2) for i in range(31)], "sample_id string, label int")
    bg = [r.sample_id for r in sampling.sample_background(df, 10).collect()]
    assert len(bg) == len(set(bg)) == 10
    assert sampling.sample_background(df, 100).count() == 31
    per = sampling.sample_per_class(df, 5).collect()
    assert sorted(r.label for r in per) == [0] * 5 + [1] * 5


def test_matrix_files_round_trip(spark, tmp_path):
    vals = [[(8 * f + t) / 3.0 + 1e-7 for t in range(8)] for f in range(8)]
    df = spark.createDataFrame([("1/test/a", 1, "test", vals), ("0/train/b", 0, "train", GRID)],
                               "sample_id string, label int, split string, values array<array<double>>")
    target = str(tmp_path / "files")
    first = {r.path: r.body for r in write_matrix_files(df, target).collect()}
    assert set(first) == {"1/test/a.csv", "0/train/b.csv"}
    parsed = [[float(x) for x in line.split(",")] for line in first["1/test/a.csv"].splitlines()]
    assert parsed == vals
    second = write_matrix_files(df.where("label = 1"), target).collect()
    assert [r.path for r in second] == ["1/test/a.csv"]


def test_folder_listing_ingests_like_the_listing_table(spark, tmp_path):
    from seqlens.sources import sample_files as sfl

    # Exports made up for the test, written as real files: one ok, one reshaped, one corrupt,
    # one skipped by extension and one re-export in a later batch.
    files = {
        "exports/b1/0/train/S01.csv": matrix_text(8, 8),
        "exports/b1/1/test/S02.csv": matrix_text(6, 5),
        "exports/b1/1/train/S03.csv": matrix_text(8, 8).replace("0.000000", "n/a", 1),
        "exports/b1/0/test/S04.txt": matrix_text(8, 8),
        "exports/b2/0/train/S01.csv": matrix_text(8, 7),
    }
    for rel, body in files.items():
        p = tmp_path / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text(body)
    listing = sfl.listing_from_folder(spark, str(tmp_path))
    got = {r.path: r for r in listing.collect()}
    assert set(got) == set(files)
    assert all(got[k].body == v and got[k].batch_id == k.split("/")[1] for k, v in files.items())
    by_folder = {r.sample_id: (r.status, r.orig_cols) for r in sfl.ingest(listing).collect()}
    table = spark.createDataFrame(
        [(k, v, len(v.encode()), got[k].modified_at, k.split("/")[1]) for k, v in files.items()],
        "path string, body string, size_bytes bigint, modified_at timestamp, batch_id string",
    )
    by_table = {r.sample_id: (r.status, r.orig_cols) for r in sfl.ingest(table).collect()}
    assert by_folder == by_table
    assert set(by_folder) == {"0/train/S01", "1/test/S02", "1/train/S03"}
