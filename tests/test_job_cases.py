"""Attribution summaries against brute force, and the export and training jobs end to end."""

import random

import pytest
from pyspark.sql import functions as F

from seqlens.operators import explain as xp
from seqlens.plans import models, samples

ATTR_SCHEMA = ("run_id string, sample_id string, label int, feature_idx int, step int, value double, "
               "phi double, base_value double")


def attributions_frame(spark, seed=3):
    rnd = random.Random(seed)
    rows = []
    for run in ("r1", "r2"):
        for s in ("s3", "s1", "s2"):
            for f in range(2):
                for t in range(3):
                    rows.append((run, s, int(s == "s2"), f, t, rnd.random(), rnd.uniform(-1, 1), 0.4))
    return rows, spark.createDataFrame(rows, ATTR_SCHEMA)


def test_attribution_summary_matches_brute_force(spark):
    rows, df = attributions_frame(spark)
    got = {(r.run_id, r.sample_id, r.feature_idx, r.step): r for r in xp.attribution_summary(df).collect()}
    assert len(got) == len(rows)
    for run in ("r1", "r2"):
        cells = {}
        for r in rows:
            if r[0] == run:
                cells.setdefault((r[3], r[4]), []).append(abs(r[6]))
        means = {c: sum(v) / len(v) for c, v in cells.items()}
        order = sorted(means, key=lambda c: (-means[c], c[0], c[1]))
        for r in rows:
            if r[0] != run:
                continue
            g = got[(run, r[1], r[3], r[4])]
            assert g.cell_name == f"Feature_{r[3]}_Time_Step_{r[4]}"
            assert g.mean_abs_phi == pytest.approx(means[(r[3], r[4])])
            assert g.cell_rank == order.index((r[3], r[4])) + 1
            assert (g.value, g.phi, g.label) == (r[5], r[6], r[2])


def test_sample_contributions_take_first_samples_per_run(spark):
    rows, df = attributions_frame(spark)
    got = xp.sample_contributions(df, n_samples=2).collect()
    assert {(r.run_id, r.sample_id) for r in got} == {(run, s) for run in ("r1", "r2") for s in ("s1", "s2")}
    assert len(got) == 2 * 2 * 6
    expected = {(r[0], r[1], f"Feature_{r[3]}_Time_Step_{r[4]}"): (r[5], r[6]) for r in rows}
    for r in got:
        assert (r.feature_value, r.shap_value) == expected[(r.run_id, r.sample_id, r.feature_name)]
        assert r.base_value == 0.4


def test_export_results_writes_every_artifact(spark, small_dir):
    out = {r.artifact: r for r in models.export_results(spark, small_dir).collect()}
    assert set(out) == {"metrics", "confusion_matrix", "roc_points", "auc", "scores", "attributions",
                        "explained_samples", "feature_importance"}
    for r in out.values():
        back = spark.read.option("header", True).csv(r.path)
        assert back.count() == r.n_rows
    assert out["metrics"].n_rows >= 1
    assert out["confusion_matrix"].n_rows == 4 * out["metrics"].n_rows
    assert out["attributions"].n_rows == 64 * out["explained_samples"].n_rows


def test_train_job_accepts_on_generated_samples(spark, data_root):
    data = f"{data_root}/sf0.01"
    row = models.train_job(spark, data).first()
    n_samples = samples.samples(spark, data).count()
    assert row.n_train + row.n_val + row.n_test == n_samples
    assert row.n_val == (row.n_train + row.n_val) // 5
    assert 1 <= row.best_epoch <= row.epochs_run <= 30
    assert row.test_accuracy >= 0.85


def _rows(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=lambda t: tuple(str(x) for x in t))


def test_score_upsert_ignores_any_part_delivered_again(spark, odd_dir, tmp_path):
    from seqlens.sources.score_log import current_scores
    from seqlens.sources.upsert import upsert_latest

    log = spark.read.parquet(f"{odd_dir}/score_log.parquet")
    merge = (["run_id", "sample_key"], ["scored_at", "probability"], ["n_rows"])
    target = str(tmp_path / "scores")
    before = _rows(upsert_latest(spark, target, current_scores(log), *merge))
    part = log.where(F.crc32(F.concat("sample_key", F.col("scored_at").cast("string"))) % 3 == 0)
    assert part.count() > 0
    assert _rows(upsert_latest(spark, target, current_scores(part), *merge)) == before


def test_streams_read_a_table_of_several_files(spark, small_dir, tmp_path):
    """The same rows whether a table is one file or a folder of files."""
    from seqlens.streaming import readings, scores

    for table in ("readings", "score_log", "students", "feature_catalog"):
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
        rows.repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    for job in (readings.late_readings_watermark, scores.score_stream_confusion):
        whole = _rows(job(spark, small_dir))
        assert whole and _rows(job(spark, str(tmp_path))) == whole


def test_evaluation_keeps_run_ids_as_text(spark, small_dir, tmp_path):
    """Runs 0012 and 12 stay apart, and each counts every test sample once."""
    from seqlens.plans import models

    saved = spark.read.parquet(f"{small_dir}/checkpoints.parquet")
    one = saved.where(F.col("run_id") == saved.first()["run_id"])
    both = one.withColumn("run_id", F.lit("0012")).unionByName(one.withColumn("run_id", F.lit("12")))
    both.write.parquet(str(tmp_path / "checkpoints.parquet"))
    listing = spark.read.parquet(f"{small_dir}/sample_files.parquet")
    listing.write.parquet(str(tmp_path / "sample_files.parquet"))
    report = {r["run_id"]: r for r in models.evaluate_model_job(spark, str(tmp_path)).collect()}
    n_test = models.test_model_scores(spark, str(tmp_path)).select("sample_id").distinct().count()
    assert set(report) == {"0012", "12"}
    assert {r["n_samples"] for r in report.values()} == {n_test}
    assert report["0012"]["auc"] == pytest.approx(report["12"]["auc"])


def test_importance_by_course_matches_brute_force(spark):
    rows, _ = attributions_frame(spark)
    course = {"s1": "C-1", "s2": "C-1", "s3": None}
    df = spark.createDataFrame(
        [r + (course[r[1]],) for r in rows], ATTR_SCHEMA + ", course_code string"
    )
    catalog = spark.createDataFrame([(0, "a", "Alpha"), (1, "b", "Beta")], "feature_idx int, name string, display_name string")
    got = {(r.run_id, r.course_code, r.feature_idx): r for r in xp.importance_by_course(df, catalog).collect()}
    groups = {}
    for r in rows:
        groups.setdefault((r[0], course[r[1]], r[3]), []).append((r[1], abs(r[6])))
    assert set(got) == set(groups)
    for k, members in groups.items():
        assert got[k].n_samples == len({m[0] for m in members})
        assert got[k].mean_abs_phi == pytest.approx(sum(m[1] for m in members) / len(members))
        assert got[k].display_name == ("Alpha" if k[2] == 0 else "Beta")


def test_evaluation_summary_matches_sql_and_carries_top_features(spark, odd_dir):
    from oracle import compare, run_sql

    from seqlens.plans import scores

    got = models.evaluation_summary(spark, odd_dir)
    assert not compare(got.drop("top_features"), run_sql(odd_dir, scores.EVALUATION_SUMMARY_SQL), ["run_id"])
    top = {r.run_id: r.top_features for r in models.top_features(spark, odd_dir).collect()}
    for r in got.collect():
        assert r.top_features == top.get(r.run_id)
        assert r.top_features is None or len(r.top_features.split(", ")) == 3
