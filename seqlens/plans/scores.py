"""Jobs over the score log: current scores and the evaluation reports per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlens.config import work_dir

from seqlens.functions.frames import join_keys
from seqlens.operators import evaluate as ev
from seqlens.sources import score_log as sl
from seqlens.sources.students import norm_key
from seqlens.sources.students import students_current as merge_students
from seqlens.sources.tables import read_table
from seqlens.sources.upsert import upsert_latest

RUN = ("run_id",)


def run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current valid score per run and sample, computed from the score log (nothing written)."""
    return sl.current_scores(read_table(spark, data_dir, "score_log"))


def current_scores(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the score log into the current-score table at ``target`` (default: a new job folder).

    Merging the same log again, or a log with re-delivered rows, leaves the table unchanged.
    """
    target = target or work_dir(spark, "current_scores")
    return upsert_latest(
        spark, target, run_scores(spark, data_dir), ["run_id", "sample_key"], ["scored_at", "probability"], ["n_rows"]
    )


def test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.test_scores(run_scores(spark, data_dir))


def threshold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.threshold_scores(run_scores(spark, data_dir)).select(
        "run_id", "sample_key", "label", "probability", "prediction"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(test_scores(spark, data_dir), RUN)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.binary_metrics(test_scores(spark, data_dir), RUN)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve(test_scores(spark, data_dir), RUN)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(test_scores(spark, data_dir), RUN)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.score_histogram(test_scores(spark, data_dir), RUN)


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.score_density(test_scores(spark, data_dir), RUN)


def loss_and_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.loss_and_accuracy(test_scores(spark, data_dir), RUN, batch_size=32)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.approx_score_quantiles(run_scores(spark, data_dir), RUN)


def metrics_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and course: counts, accuracy and AUC, to find courses where a model fails."""
    scores = test_scores(spark, data_dir)
    courses = merge_students(read_table(spark, data_dir, "students")).select("student_key", "course_code")
    keyed = scores.withColumn("student_key", norm_key(F.col("sample_key")))
    joined = keyed.join(courses, "student_key", "left")
    groups = ("run_id", "course_code")
    counts = ev.with_ratios(ev.confusion_counts(joined, groups))
    auc = ev.roc_auc(joined, groups).select(*groups, "auc")
    return join_keys(counts, auc, groups, "left").select(
        "run_id", "course_code", "n", "tp", "fp", "fn", "tn", "accuracy", "auc"
    )


# Reference SQL (DuckDB) stating what the score-log queries return, used by the tests.
# Tables are views named after the stored tables.

RUN_SCORES_CTE = r"""
run_scores AS (
    SELECT run_id, sample_key, split, label, probability, scored_at, n_rows::INT AS n_rows
    FROM (
        SELECT *,
            count(*) OVER (PARTITION BY run_id, sample_key) AS n_rows,
            row_number() OVER (
                PARTITION BY run_id, sample_key
                ORDER BY (label IS NOT NULL AND probability IS NOT NULL AND NOT isnan(probability)) DESC,
                         scored_at DESC, probability DESC
            ) AS rn
        FROM score_log
    )
    WHERE rn = 1 AND label IS NOT NULL AND probability IS NOT NULL AND NOT isnan(probability)
),
test AS (SELECT * FROM run_scores WHERE split = 'test')
"""

COUNTS_CTE = r"""
counts AS (
    SELECT run_id,
        count(*) AS n,
        count(*) FILTER (WHERE label = 1 AND probability > 0.5) AS tp,
        count(*) FILTER (WHERE label <> 1 AND probability > 0.5) AS fp,
        count(*) FILTER (WHERE label = 1 AND NOT probability > 0.5) AS fn,
        count(*) FILTER (WHERE label <> 1 AND NOT probability > 0.5) AS tn
    FROM test GROUP BY run_id
),
ratios AS (
    SELECT *,
        CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / n END AS accuracy,
        CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall
    FROM counts
),
metrics AS (
    SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
    FROM ratios
)
"""

AUC_CTE = r"""
points AS (
    SELECT run_id, probability,
        count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
    FROM test GROUP BY run_id, probability
),
below AS (
    SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY probability
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
    FROM points
),
aucs AS (
    SELECT run_id, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
        CASE WHEN sum(pos) > 0 AND sum(neg) > 0
             THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
    FROM below GROUP BY run_id
)
"""

CURRENT_SCORES_SQL = f"WITH {RUN_SCORES_CTE} SELECT * FROM run_scores"

THRESHOLD_SCORES_SQL = f"""WITH {RUN_SCORES_CTE}
SELECT run_id, sample_key, label, probability, (probability > 0.5)::INT AS prediction FROM run_scores"""

CONFUSION_MATRIX_SQL = f"""WITH {RUN_SCORES_CTE}, {COUNTS_CTE}
SELECT run_id, 0 AS label, 0 AS prediction, tn AS n FROM counts
UNION ALL SELECT run_id, 0, 1, fp FROM counts
UNION ALL SELECT run_id, 1, 0, fn FROM counts
UNION ALL SELECT run_id, 1, 1, tp FROM counts"""

BINARY_METRICS_SQL = f"""WITH {RUN_SCORES_CTE}, {COUNTS_CTE}
SELECT run_id, tp, fp, fn, tn, accuracy, precision, recall, f1 FROM metrics"""

ROC_AUC_SQL = f"""WITH {RUN_SCORES_CTE}, {AUC_CTE}
SELECT run_id, n_pos, n_neg, auc FROM aucs"""

ROC_CURVE_SQL = f"""WITH {RUN_SCORES_CTE}, {AUC_CTE},
cum AS (
    SELECT run_id, probability,
        sum(pos) OVER w AS tp, sum(neg) OVER w AS fp
    FROM points WINDOW w AS (PARTITION BY run_id ORDER BY probability DESC ROWS UNBOUNDED PRECEDING)
),
tot AS (SELECT run_id, max(tp) AS p, max(fp) AS n FROM cum GROUP BY run_id HAVING max(tp) > 0 AND max(fp) > 0),
nb AS (
    SELECT *, lag(tp) OVER o AS tp_prev, lag(fp) OVER o AS fp_prev, lead(tp) OVER o AS tp_next, lead(fp) OVER o AS fp_next
    FROM cum WINDOW o AS (PARTITION BY run_id ORDER BY probability DESC)
),
kept AS (
    SELECT * FROM nb
    WHERE tp_prev IS NULL OR tp_next IS NULL
       OR NOT (tp_next - 2 * tp + tp_prev = 0 AND fp_next - 2 * fp + fp_prev = 0)
)
SELECT run_id, 0 AS point_idx, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr, 'inf'::DOUBLE AS threshold FROM tot
UNION ALL
SELECT k.run_id, (row_number() OVER (PARTITION BY k.run_id ORDER BY k.probability DESC))::INT,
    k.fp::DOUBLE / t.n, k.tp::DOUBLE / t.p, k.probability
FROM kept k JOIN tot t USING (run_id)"""

SCORE_HISTOGRAM_SQL = f"""WITH {RUN_SCORES_CTE},
rng AS (SELECT run_id, min(probability) AS lo, (max(probability) - min(probability)) / 50 AS w FROM test GROUP BY run_id),
g AS (
    SELECT t.run_id, t.label, t.probability AS p, r.lo, r.w,
        CASE WHEN r.w = 0 THEN NULL ELSE floor((t.probability - r.lo) / r.w)::INT + 1 END AS guess
    FROM test t JOIN rng r USING (run_id)
),
b AS (
    SELECT run_id, label,
        CASE WHEN w = 0 THEN 1 ELSE least(greatest(
            CASE WHEN p < lo + (guess - 1) * w THEN guess - 1 WHEN p >= lo + guess * w THEN guess + 1 ELSE guess END,
            1), 50) END AS bin
    FROM g
),
counts AS (SELECT run_id, label, bin, count(*) AS n FROM b GROUP BY ALL),
present AS (SELECT DISTINCT run_id, label FROM test)
SELECT p.run_id, p.label, i::INT AS bin,
    CASE WHEN r.w > 0 THEN r.lo + (i - 1) * r.w END AS bin_lo,
    CASE WHEN r.w > 0 THEN r.lo + i * r.w END AS bin_hi,
    coalesce(c.n, 0)::BIGINT AS n
FROM present p JOIN rng r USING (run_id) CROSS JOIN range(1, 51) AS s(i)
LEFT JOIN counts c ON c.run_id = p.run_id AND c.label = p.label AND c.bin = i"""

SCORE_DENSITY_SQL = f"""WITH {RUN_SCORES_CTE},
width AS (SELECT run_id, (max(probability) - min(probability)) / 50 AS w FROM test GROUP BY run_id),
st AS (
    SELECT run_id, label, count(*) AS n, stddev_samp(probability) AS sd, min(probability) AS pmin, max(probability) AS pmax
    FROM test GROUP BY run_id, label HAVING count(*) >= 2 AND stddev_samp(probability) > 0
),
hh AS (SELECT st.*, sd * pow(n, -0.2) AS h, width.w FROM st JOIN width USING (run_id)),
grid AS (
    SELECT run_id, label, i AS grid_idx, h, w,
        (pmin - 3 * h) + i * ((pmax + 3 * h) - (pmin - 3 * h)) / 199 AS x
    FROM hh CROSS JOIN range(0, 200) AS s(i)
)
SELECT g.run_id, g.label, g.grid_idx::INT AS grid_idx, g.x,
    g.w * sum(exp(-0.5 * ((g.x - t.probability) / g.h) ^ 2) / sqrt(2 * pi()) / g.h) AS y
FROM grid g JOIN test t ON t.run_id = g.run_id AND t.label = g.label
GROUP BY g.run_id, g.label, g.grid_idx, g.x, g.w"""

LOSS_AND_ACCURACY_SQL = f"""WITH {RUN_SCORES_CTE},
r AS (SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY sample_key) - 1) // 32 AS batch FROM test),
b AS (
    SELECT run_id, batch,
        avg(-(label * greatest(ln(probability), -100) + (1 - label) * greatest(ln(1 - probability), -100))) AS bl,
        count(*) AS n, count(*) FILTER (WHERE (probability > 0.5)::INT = label) AS c
    FROM r GROUP BY run_id, batch
)
SELECT run_id, sum(n)::BIGINT AS n, count(*)::INT AS n_batches, avg(bl) AS loss, sum(c)::DOUBLE / sum(n) AS accuracy
FROM b GROUP BY run_id"""

# The report row without its top features (those come from attributions, which SQL cannot state).
EVALUATION_SUMMARY_SQL = f"""WITH {RUN_SCORES_CTE}, {COUNTS_CTE}, {AUC_CTE}
SELECT m.run_id, m.n AS n_samples, accuracy, precision, recall, f1, a.auc, tp, fp, fn, tn
FROM metrics m LEFT JOIN aucs a USING (run_id)"""

STUDENTS_CURRENT_CTE = r"""
students_cur AS (
    SELECT key AS student_key, student_id, course_code,
        CASE WHEN lower(regexp_replace(split, '^\s+|\s+$', '', 'g')) IN ('train', 'test')
             THEN lower(regexp_replace(split, '^\s+|\s+$', '', 'g')) END AS split,
        label, status, enrolled_on, n_records::INT AS n_records
    FROM (
        SELECT *, upper(regexp_replace(student_key, '^\s+|\s+$', '', 'g')) AS key,
            count(*) OVER (PARTITION BY upper(regexp_replace(student_key, '^\s+|\s+$', '', 'g'))) AS n_records,
            row_number() OVER (PARTITION BY upper(regexp_replace(student_key, '^\s+|\s+$', '', 'g'))
                               ORDER BY enrolled_on DESC, student_id DESC) AS rn
        FROM students
    ) WHERE rn = 1
)
"""

METRICS_BY_COURSE_SQL = rf"""WITH {RUN_SCORES_CTE}, {STUDENTS_CURRENT_CTE},
j AS (
    SELECT t.*, s.course_code FROM test t
    LEFT JOIN students_cur s ON s.student_key = upper(regexp_replace(t.sample_key, '^\s+|\s+$', '', 'g'))
),
c AS (
    SELECT run_id, course_code, count(*) AS n,
        count(*) FILTER (WHERE label = 1 AND probability > 0.5) AS tp,
        count(*) FILTER (WHERE label <> 1 AND probability > 0.5) AS fp,
        count(*) FILTER (WHERE label = 1 AND NOT probability > 0.5) AS fn,
        count(*) FILTER (WHERE label <> 1 AND NOT probability > 0.5) AS tn
    FROM j GROUP BY run_id, course_code
),
pts AS (
    SELECT run_id, course_code, probability,
        count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
    FROM j GROUP BY ALL
),
bl AS (
    SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, course_code ORDER BY probability
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
    FROM pts
),
a AS (
    SELECT run_id, course_code,
        CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (nb + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
    FROM bl GROUP BY run_id, course_code
)
SELECT c.run_id, c.course_code, n, tp, fp, fn, tn, (tp + tn)::DOUBLE / n AS accuracy, a.auc
FROM c LEFT JOIN a ON a.run_id = c.run_id AND a.course_code IS NOT DISTINCT FROM c.course_code"""

SCORE_STREAM_CONFUSION_SQL = CONFUSION_MATRIX_SQL
