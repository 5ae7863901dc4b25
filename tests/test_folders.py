"""Export files landing in a folder, and versions of written matrix files."""

import pytest
from pyspark.sql import functions as F

from seqlens.sources import matrix_files as mf
from seqlens.streaming.exports import ExportFolder

GOOD = "\n".join(",".join(["0.5"] * 8) for _ in range(8)) + "\n"


def put(folder, batch, stem, body, split="train"):
    path = folder / "exports" / batch / "1" / split / f"{stem}.csv"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(body)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ledger_follows_a_folder_over_restarts(spark, tmp_path):
    folder, state = tmp_path / "landing", str(tmp_path / "state")

    def ledger():  # each call is a new start
        exports = ExportFolder(spark, str(folder), state)
        exports.pick_up()
        return exports

    assert ledger().ledger().count() == 0  # nothing has landed
    put(folder, "b2", "S1", GOOD)
    put(folder, "b2", "S2", "")  # arrived empty
    put(folder, "b2", "S3", "0.1,n/a\n")
    put(folder, "b2", "notes", GOOD, split="other")  # not a sample
    assert rows(ledger().ledger()) == [("b2", 3, 3, 2, 1)]
    put(folder, "b1", "S1", "")  # an older batch lands late
    put(folder, "b3", "S2", GOOD)
    done = ledger()
    expected = [("b1", 1, 0, 1, 1), ("b2", 3, 2, 2, 1), ("b3", 1, 1, 0, 0)]
    assert rows(done.ledger()) == expected
    assert {(r.sample_id, r.batch_id, r.status) for r in done.current_samples().collect()} == {
        ("1/train/S1", "b2", "ok"), ("1/train/S2", "b3", "ok"), ("1/train/S3", "b2", "replaced"),
    }
    assert rows(ledger().ledger()) == expected  # no new files


def test_a_stopped_batch_is_taken_in_again(spark, tmp_path, monkeypatch):
    put(tmp_path / "in", "b1", "S1", GOOD)
    exports = ExportFolder(spark, str(tmp_path / "in"), str(tmp_path / "state"))
    with monkeypatch.context() as broken:
        broken.setattr(exports.files, "append", lambda *_: 1 / 0)  # stops after the samples were written
        with pytest.raises(Exception):
            exports.pick_up()
    put(tmp_path / "in", "b1", "S2", "")
    again = ExportFolder(spark, str(tmp_path / "in"), str(tmp_path / "state"))
    again.pick_up()
    again.pick_up()
    assert rows(again.ledger()) == [("b1", 2, 2, 1, 1)]


def samples(spark, stems):
    matrix = F.array(*[F.array(*[F.lit(0.1 * k) for k in range(8)]) for _ in range(8)])
    return spark.createDataFrame([(f"1/train/{s}", 1, "train") for s in stems], "sample_id string, label int, split string").withColumn("values", matrix)


def test_a_new_version_replaces_written_files(spark, tmp_path):
    first = mf.write_matrix_files(samples(spark, ["A", "B"]), str(tmp_path))
    assert {r.path for r in first.collect()} == {"1/train/A.csv", "1/train/B.csv"}
    before = mf.current_version(str(tmp_path))
    failing = samples(spark, ["C", "D"]).withColumn("label", F.when(F.col("sample_id").endswith("D"), F.raise_error(F.lit("stop"))).otherwise(1))
    with pytest.raises(Exception):
        mf.write_matrix_files(failing.coalesce(1), str(tmp_path))
    assert mf.current_version(str(tmp_path)) == before
    second = mf.write_matrix_files(samples(spark, ["C"]), str(tmp_path))
    assert [r.path for r in second.collect()] == ["1/train/C.csv"]
    assert first.count() == 2  # files of the earlier version are left
    assert not [p for p in tmp_path.rglob("*") if ".csv." in p.name]
