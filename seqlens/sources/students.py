"""Enrolment records merged into one current record per student."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlens.functions.text import strip_space


def norm_key(c: Column) -> Column:
    """Student keys compare trimmed and upper-cased."""
    return F.upper(strip_space(c))


def norm_split(c: Column) -> Column:
    """``train`` or ``test`` after trimming and lower-casing, else null."""
    s = F.lower(strip_space(c))
    return F.when(s.isin("train", "test"), s)


def students_current(students: DataFrame) -> DataFrame:
    """Latest ``enrolled_on`` per normalised key, ties to the larger ``student_id``.

    One aggregate with map-side combine; a re-issued student has only a few records.
    """
    latest = F.max(F.struct("enrolled_on", "student_id", "course_code", "split", "label", "status"))
    return (
        students.withColumn("_key", norm_key(F.col("student_key")))
        .groupBy("_key")
        .agg(latest.alias("cur"), F.count(F.lit(1)).cast("int").alias("n_records"))
        .select(
            F.col("_key").alias("student_key"),
            F.col("cur.student_id").alias("student_id"),
            F.col("cur.course_code").alias("course_code"),
            norm_split(F.col("cur.split")).alias("split"),
            F.col("cur.label").alias("label"),
            F.col("cur.status").alias("status"),
            F.col("cur.enrolled_on").alias("enrolled_on"),
            "n_records",
        )
    )
