"""Jobs over the exported sample files: ingest, repair, profiles, views, augmentation and sampling.

Each job takes a session and the folder of stored tables and returns a
DataFrame.  Ingest and augmentation use seed 44; sampling and splits use 42.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlens.config import work_dir
from seqlens.operators import augment, reshape, sampling
from seqlens.sources import sample_files as sf
from seqlens.sources.matrix_files import write_matrix_files
from seqlens.sources.tables import read_table

INGEST_SEED = 44
SAMPLING_SEED = 42


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sample_files")


def ingested(spark: SparkSession, data_dir: str, seed=INGEST_SEED) -> DataFrame:
    return sf.ingest(listing(spark, data_dir), seed)


def samples(spark: SparkSession, data_dir: str, seed=INGEST_SEED) -> DataFrame:
    return sf.samples_of(ingested(spark, data_dir, seed))


def ok_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples(spark, data_dir).where(F.col("status") == "ok")


def usable_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples that may be perturbed: parsed files, repaired or not (``ok`` or ``reshaped``)."""
    return samples(spark, data_dir).where(F.col("status").isin("ok", "reshaped"))


def write_samples_table(samples_df: DataFrame, out_dir: str) -> DataFrame:
    """Write samples as Parquet partitioned by label and split and read them back."""
    samples_df.write.mode("errorifexists").partitionBy("label", "split").parquet(out_dir)
    spark = samples_df.sparkSession
    back = spark.read.parquet(out_dir)
    return back.select(
        "sample_id", F.col("label").cast("int"), F.col("split").cast("string"), "status", "values"
    )


def ingest_sample_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export listing into one repaired 8 x 8 sample per identity.

    The samples table is written to a new folder, partitioned by label and
    split, beside the run's counts of total, successful and failed samples;
    the listing is only read.  The returned frame reads the written table.
    """
    out = work_dir(spark, "ingest")
    written = write_samples_table(samples(spark, data_dir), f"{out}/samples")
    # Counts of the run, from the written samples and the listing's skipped files.
    sf.ingest_summary(written, listing(spark, data_dir)).coalesce(1).write.mode("errorifexists").parquet(f"{out}/summary")
    return written


def ingest_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest exports stored as files below ``folder`` (``exports/{batch}/{label}/{split}/...``).

    The same job as :func:`ingest_sample_files`, fed by the folder instead of
    a listing table; the samples and counts are written under a new job folder.
    """
    out = work_dir(spark, "ingest_folder")
    lst = sf.listing_from_folder(spark, folder)
    written = write_samples_table(sf.samples_of(sf.ingest(lst, INGEST_SEED)), f"{out}/samples")
    sf.ingest_summary(written, lst).coalesce(1).write.mode("errorifexists").parquet(f"{out}/summary")
    return written


def dedupe_sample_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.dedupe_exports(listing(spark, data_dir))


def shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.shape_profile(listing(spark, data_dir))


def conform_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.conform_shape(ingested(spark, data_dir))


def replace_corrupt(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.replace_corrupt(ingested(spark, data_dir))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    lst = listing(spark, data_dir)
    return sf.ingest_summary(sf.ingest(lst, INGEST_SEED), lst)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.class_counts(samples(spark, data_dir))


def sample_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.sample_range(ok_samples(spark, data_dir))


def flatten_named(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.flatten_named(ok_samples(spark, data_dir))


def to_time_major(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.to_time_major(ok_samples(spark, data_dir))


def explode_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.explode_cells(ok_samples(spark, data_dir), read_table(spark, data_dir, "feature_catalog"))


def class_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.class_feature_profile(ok_samples(spark, data_dir))


def _perturbed(spark: SparkSession, data_dir: str, op) -> DataFrame:
    return op(usable_samples(spark, data_dir).select("sample_id", "label", "values"))


def jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _perturbed(spark, data_dir, lambda d: augment.jitter(d, 0.2, INGEST_SEED))


def scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return _perturbed(spark, data_dir, lambda d: augment.scale(d, 0.6, 1.4, INGEST_SEED))


def inject_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _perturbed(spark, data_dir, lambda d: augment.inject_outliers(d, 0.25, 0.5, INGEST_SEED))


def random_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    return _perturbed(spark, data_dir, lambda d: augment.random_replace(d, 0.05, INGEST_SEED))


def magnitude_warp(spark: SparkSession, data_dir: str) -> DataFrame:
    return _perturbed(spark, data_dir, lambda d: augment.magnitude_warp(d, 0.7, INGEST_SEED))


def class_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    return _perturbed(spark, data_dir, lambda d: augment.class_bias(d, INGEST_SEED))


def perturb_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    return _perturbed(spark, data_dir, lambda d: augment.perturb_chain(d, INGEST_SEED))


def augment_samples(ingested_df: DataFrame, seed=INGEST_SEED) -> DataFrame:
    """Perturb ``ok`` and ``reshaped`` samples with the fixed chain; replaced samples pass through."""
    usable = ingested_df.where(F.col("status").isin("ok", "reshaped"))
    kept = ingested_df.where(~F.col("status").isin("ok", "reshaped"))
    cols = ["sample_id", "label", "split", "status", "values"]
    return augment.perturb_chain(usable.select(*cols), seed).unionByName(kept.select(*cols))


def augment_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole augmentation job: ingest, repair, perturb, write to a new folder, count.

    The listing is never modified.  The augmented samples and the ingest
    summary are written under a fresh job folder; the returned frame reads the
    written samples.
    """
    out = work_dir(spark, "augment")
    lst = listing(spark, data_dir)
    ing = sf.ingest(lst, INGEST_SEED)
    written = write_samples_table(augment_samples(ing, INGEST_SEED), f"{out}/samples")
    sf.ingest_summary(ing, lst).coalesce(1).write.mode("errorifexists").parquet(f"{out}/summary")
    return written


def split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    train = samples(spark, data_dir).where(F.col("split") == "train")
    return sampling.split_exact(train, 0.2, SAMPLING_SEED).select("sample_id", "part")


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    train = samples(spark, data_dir).where(F.col("split") == "train").select("sample_id")
    return sampling.assign_batches(train, epochs=3, batch_size=16, shuffle=True, seed=SAMPLING_SEED)


def sample_background(spark: SparkSession, data_dir: str) -> DataFrame:
    test = samples(spark, data_dir).where(F.col("split") == "test").select("sample_id")
    return sampling.sample_background(test, 100, SAMPLING_SEED)


def sample_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    test = samples(spark, data_dir).where(F.col("split") == "test").select("sample_id", "label")
    return sampling.sample_per_class(test, 5, SAMPLING_SEED)


def write_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every ingested sample as a headerless CSV under ``{label}/{split}/{stem}.csv``.

    Output goes to a new version of a job folder; the returned rows are the
    written files (relative path and body) read back from storage.
    """
    target = work_dir(spark, "matrix_files")
    return write_matrix_files(samples(spark, data_dir), target)


# Reference SQL (DuckDB) stating what the sample-file queries return, used by the tests.
# Keyed draws are reproduced exactly: uniform(key) uses the first 13 hex digits of md5(key).


def _u(key_sql: str) -> str:
    return f"(((('0x' || substr(md5({key_sql}), 1, 13))::UBIGINT)::DOUBLE + 0.5) / 4503599627370496.0)"


def _key(seed, tag: str, sid: str, f: str, t: str) -> str:
    return f"'{seed}|{tag}|' || {sid} || '|' || ({f})::VARCHAR || '|' || ({t})::VARCHAR"


def _clip(x: str) -> str:
    return f"least(greatest({x}, 0.0), 1.0)"


INGEST_CTE = rf"""
cand AS (
    SELECT *, regexp_extract(path, '{sf.CANDIDATE_PATH}', 2)::INT AS label,
        regexp_extract(path, '{sf.CANDIDATE_PATH}', 3) AS split,
        regexp_extract(path, '{sf.CANDIDATE_PATH}', 4) AS stem
    FROM sample_files WHERE regexp_full_match(path, '{sf.CANDIDATE_PATH}')
),
ided AS (SELECT *, label::VARCHAR || '/' || split || '/' || stem AS sample_id FROM cand),
cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY modified_at DESC, path DESC) AS rn FROM ided)
    WHERE rn = 1
),
p1 AS (SELECT *, string_split_regex(body, '\r?\n') AS ls0 FROM cur),
p2 AS (SELECT *, CASE WHEN ls0[-1] = '' THEN ls0[1:len(ls0) - 1] ELSE ls0 END AS ls FROM p1),
p3 AS (
    SELECT *, list_transform(ls, lambda l: list_transform(string_split(l, ','), lambda c: regexp_replace(c, '^\s+|\s+$', '', 'g'))) AS cells
    FROM p2
),
p4 AS (
    SELECT *, len(cells)::INT AS orig_rows,
        CASE WHEN len(cells) > 0 AND list_min(list_transform(cells, lambda r: len(r))) = list_max(list_transform(cells, lambda r: len(r)))
             THEN len(cells[1]) END::INT AS orig_cols,
        list_transform(cells, lambda r: list_transform(r, lambda c:
            CASE WHEN regexp_full_match(c, '{sf.NUMBER_PATTERN}') THEN TRY_CAST(c AS DOUBLE) END)) AS parsed
    FROM p3
),
p5 AS (
    SELECT *, CASE WHEN orig_rows = 0 THEN 'empty'
        WHEN list_bool_or(list_transform(parsed, lambda r: list_bool_or(list_transform(r, lambda x: x IS NULL OR isnan(x) OR isinf(x)))))
             THEN 'bad_cell'
        WHEN orig_cols IS NULL THEN 'ragged' END AS reason
    FROM p4
),
ing AS (
    SELECT sample_id, label, split, stem, reason, orig_rows, orig_cols,
        CASE WHEN reason IS NOT NULL THEN 'replaced' WHEN orig_rows = 8 AND orig_cols = 8 THEN 'ok' ELSE 'reshaped' END AS status,
        CASE WHEN reason IS NOT NULL
             THEN list_transform(range(8), lambda f: list_transform(range(8), lambda t: 0.2 + 0.6 * {_u(_key(44, 'replace', 'sample_id', 'f', 't'))}))
             ELSE list_transform(range(8), lambda f: list_transform(range(8), lambda t:
                  coalesce(parsed[f + 1][t + 1], 0.2 + 0.6 * {_u(_key(44, 'pad', 'sample_id', 'f', 't'))})))
        END AS "values"
    FROM p5
),
ok AS (SELECT * FROM ing WHERE status = 'ok'),
usable AS (SELECT * FROM ing WHERE status IN ('ok', 'reshaped'))
"""

INGEST_SAMPLE_FILES_SQL = f'WITH {INGEST_CTE} SELECT sample_id, label, split, status, "values" FROM ing'

CONFORM_SHAPE_SQL = f"""WITH {INGEST_CTE}
SELECT sample_id, orig_rows, orig_cols, status, "values" FROM ing WHERE status <> 'replaced'"""

REPLACE_CORRUPT_SQL = f"""WITH {INGEST_CTE}
SELECT sample_id, reason, "values" FROM ing WHERE status = 'replaced'"""

DEDUPE_SAMPLE_EXPORTS_SQL = f"""WITH {INGEST_CTE}
SELECT i.sample_id, count(*)::INT AS n_listed, count(DISTINCT i.body)::INT AS n_versions,
    any_value(c.path) AS current_path, any_value(c.batch_id) AS current_batch
FROM ided i JOIN cur c USING (sample_id) GROUP BY i.sample_id"""

SHAPE_PROFILE_SQL = f"""WITH {INGEST_CTE}
SELECT orig_rows AS n_rows, orig_cols AS n_cols, count(*) AS n_samples FROM p4 GROUP BY orig_rows, orig_cols"""

INGEST_SUMMARY_SQL = rf"""WITH {INGEST_CTE}
SELECT count(*) AS total, count(*) FILTER (WHERE status = 'ok') AS ok,
    count(*) FILTER (WHERE status = 'reshaped') AS reshaped, count(*) FILTER (WHERE status = 'replaced') AS replaced,
    count(*) FILTER (WHERE status IN ('ok', 'reshaped')) AS successful, count(*) FILTER (WHERE status = 'replaced') AS failed,
    (SELECT count(*) FROM sample_files WHERE NOT coalesce(regexp_full_match(path, '{sf.CANDIDATE_PATH}'), false)) AS skipped
FROM ing"""

CLASS_COUNTS_SQL = f"""WITH {INGEST_CTE}
SELECT split, label, count(*) AS n FROM ing GROUP BY ROLLUP (split, label)"""

SAMPLE_RANGE_SQL = f"""WITH {INGEST_CTE}
SELECT sample_id, list_min(flatten("values")) AS min_value, list_max(flatten("values")) AS max_value FROM ok"""

FLATTEN_NAMED_SQL = f"""WITH {INGEST_CTE}
SELECT sample_id, (f * 8 + t)::INT AS cell_index, 'Feature_' || f || '_Time_Step_' || t AS cell_name,
    "values"[f + 1][t + 1] AS value
FROM ok CROSS JOIN range(8) AS a(f) CROSS JOIN range(8) AS b(t)"""

TO_TIME_MAJOR_SQL = f"""WITH {INGEST_CTE}
SELECT sample_id, list_transform(range(8), lambda t: list_transform(range(8), lambda f: "values"[f + 1][t + 1])) AS steps FROM ok"""

EXPLODE_CELLS_SQL = f"""WITH {INGEST_CTE}
SELECT o.sample_id, o.label, o.split, f::INT AS feature_idx, c.name, t::INT AS step, o."values"[f + 1][t + 1] AS value
FROM ok o CROSS JOIN range(8) AS a(f) CROSS JOIN range(8) AS b(t) LEFT JOIN feature_catalog c ON c.feature_idx = f"""

CLASS_FEATURE_PROFILE_SQL = f"""WITH {INGEST_CTE},
cells AS (
    SELECT label, split, f::INT AS feature_idx, (t + 1)::INT AS week, "values"[f + 1][t + 1] AS v
    FROM ok CROSS JOIN range(8) AS a(f) CROSS JOIN range(8) AS b(t)
)
SELECT label, split, feature_idx, week, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM cells GROUP BY label, split, feature_idx, week"""


def _cells_sql(expr: str) -> str:
    """Per-cell transform of ``values``; ``x`` is the cell, ``f`` and ``t`` its 0-based indices."""
    return f'list_transform(range(8), lambda f: list_transform(range(8), lambda t: {expr}))'


_X = '"values"[f + 1][t + 1]'

JITTER_SQL = f"""WITH {INGEST_CTE}
SELECT sample_id, label, {_cells_sql(_clip(f"{_X} + 0.2 * sqrt(-2 * ln({_u(_key(44, 'jitter.a', 'sample_id', 'f', 't'))})) * cos(2 * pi() * {_u(_key(44, 'jitter.b', 'sample_id', 'f', 't'))})"))} AS "values"
FROM usable"""

SCALE_SQL = f"""WITH {INGEST_CTE}
SELECT sample_id, label, {_cells_sql(_clip(f"{_X} * (0.6 + 0.8 * {_u(_key(44, 'scale', 'sample_id', 'f', '-1'))})"))} AS "values"
FROM usable"""

INJECT_OUTLIERS_SQL = f"""WITH {INGEST_CTE}
SELECT sample_id, label, {_cells_sql(
    f"CASE WHEN {_u(_key(44, 'outlier.gate', 'sample_id', 'f', 't'))} < 0.25 THEN "
    f"CASE WHEN {_u(_key(44, 'outlier.sign', 'sample_id', 'f', 't'))} < 0.5 "
    f"THEN least(1.0, {_X} + (0.2 + 0.3 * {_u(_key(44, 'outlier.size', 'sample_id', 'f', 't'))})) "
    f"ELSE greatest(0.0, {_X} - (0.2 + 0.3 * {_u(_key(44, 'outlier.size', 'sample_id', 'f', 't'))})) END "
    f"ELSE {_X} END")} AS "values"
FROM usable"""

RANDOM_REPLACE_SQL = f"""WITH {INGEST_CTE}
SELECT sample_id, label, {_cells_sql(
    f"CASE WHEN {_u(_key(44, 'replace.gate', 'sample_id', 'f', 't'))} < 0.05 "
    f"THEN 0.1 + 0.8 * {_u(_key(44, 'replace.value', 'sample_id', 'f', 't'))} ELSE {_X} END")} AS "values"
FROM usable"""

MAGNITUDE_WARP_SQL = f"""WITH {INGEST_CTE}
SELECT sample_id, label, {_cells_sql(_clip(
    f"CASE WHEN {_u(_key(44, 'warp.gate', 'sample_id', 'f', '-1'))} < 0.7 "
    f"THEN list_avg(\"values\"[f + 1]) + ({_X} - list_avg(\"values\"[f + 1])) * (0.5 + 1.5 * {_u(_key(44, 'warp.factor', 'sample_id', 'f', '-1'))}) "
    f"ELSE {_X} END"))} AS "values"
FROM usable"""

CLASS_BIAS_SQL = f"""WITH {INGEST_CTE},
picks AS (
    SELECT sample_id,
        CASE WHEN {_u(_key(44, 'bias.count', 'sample_id', '-1', '-1'))} < 0.5 THEN 2 ELSE 3 END AS k,
        list_sort(list_transform(range(8), lambda f: struct_pack(u := {_u(_key(44, 'bias.pick', 'sample_id', 'f', '-1'))}, f := f))) AS ord
    FROM usable
),
chosen AS (SELECT sample_id, list_transform(ord[1:k], lambda s: s.f) AS picked FROM picks)
SELECT u.sample_id, u.label, {_cells_sql(
    f"CASE WHEN list_contains(c.picked, f) THEN " + _clip(
        f"{_X} + CASE WHEN u.label = 0 THEN -0.3 + 0.15 * {_u(_key(44, 'bias.shift', 'u.sample_id', 'f', '-1'))} "
        f"ELSE 0.2 + 0.2 * {_u(_key(44, 'bias.shift', 'u.sample_id', 'f', '-1'))} END") + f" ELSE {_X} END")} AS "values"
FROM usable u JOIN chosen c USING (sample_id)"""
