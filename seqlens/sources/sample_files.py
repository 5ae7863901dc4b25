"""Ingest of exported sample matrices from a file listing.

Each listing row holds one exported file: its path
``exports/{batch}/{label}/{split}/{stem}{ext}`` and its whole text.  A body is a
headerless CSV, one line per feature and one cell per week.  Ingest keeps one
current file per sample identity, parses it, repairs its shape and replaces
files that cannot be parsed, giving every sample a ``status``:

* ``ok`` -- 8 lines of 8 finite numbers, values kept as parsed;
* ``reshaped`` -- a well-formed matrix of another shape: the top-left part is
  kept and missing cells are drawn uniformly in [0.2, 0.8];
* ``replaced`` -- an empty body, a cell that is not a finite number, or lines
  of unequal length: all cells are drawn uniformly in [0.2, 0.8].

Everything is built-in column expressions; the only shuffle is the
de-duplication by sample identity.
"""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlens.functions.arrays import matrix_of
from seqlens.functions.draws import uniform_between
from seqlens.functions.text import strip_space

N_FEATURES = 8
N_STEPS = 8
DEFAULT_SEED = 44

# A candidate path: exports/{batch}/{label 0|1}/{split train|test}/{stem}.csv
CANDIDATE_PATH = r"^exports/([^/]+)/([01])/(train|test)/([^/]+)\.csv$"
# A cell is a plain, fixed or exponent-notation decimal number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

PAD_LO, PAD_HI = 0.2, 0.8


def listing_from_folder(spark: SparkSession, root: str) -> DataFrame:
    """An export folder tree as a listing with the columns of the listing table.

    Every file below ``root`` is read whole by Spark's binary file source, on
    the executors, so a folder of many small exports is one distributed scan;
    ``path`` is relative to ``root`` (``exports/{batch}/{label}/{split}/...``),
    ``body`` the file decoded as UTF-8.  Spark's file sources skip zero-byte
    files, so an empty export does not appear here as it does in a listing.
    """
    root_path = urlparse(root).path.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    # Listed paths carry the scheme (file:, hdfs://host, ...); keep what follows the root folder.
    rel = F.regexp_extract(F.col("path"), "^.*?" + re.escape(root_path + "/") + "(.*)$", 1)
    return files.select(
        rel.alias("path"),
        F.decode(F.col("content"), "UTF-8").alias("body"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.regexp_extract(rel, r"^exports/([^/]+)/", 1).alias("batch_id"),
    )


def candidate_files(listing: DataFrame) -> DataFrame:
    """Listing rows that are sample files, with label, split, stem and sample_id."""
    path = F.col("path")
    return (
        listing.where(path.rlike(CANDIDATE_PATH))
        .withColumn("label", F.regexp_extract(path, CANDIDATE_PATH, 2).cast("int"))
        .withColumn("split", F.regexp_extract(path, CANDIDATE_PATH, 3))
        .withColumn("stem", F.regexp_extract(path, CANDIDATE_PATH, 4))
        .withColumn("sample_id", F.concat_ws("/", F.col("label").cast("string"), "split", "stem"))
    )


def skipped_files(listing: DataFrame) -> DataFrame:
    """Listing rows that are not sample files (other folders, labels, splits or extensions)."""
    return listing.where(~F.coalesce(F.col("path").rlike(CANDIDATE_PATH), F.lit(False)))


LATEST_FIELDS = ("modified_at", "path", "batch_id", "label", "split", "stem")


def _latest_struct() -> Column:
    return F.max(F.struct(*LATEST_FIELDS, "body"))


def latest_files(listing: DataFrame) -> DataFrame:
    """One current candidate per sample_id: the latest ``modified_at``, then the larger path.

    The aggregate combines map-side, so copies of a file and older versions
    collapse within each task before the shuffle by identity; even one file
    listed a great many times costs one row per task.
    """
    return (
        candidate_files(listing)
        .groupBy("sample_id")
        .agg(_latest_struct().alias("cur"))
        .select("sample_id", *[f"cur.{c}" for c in LATEST_FIELDS], "cur.body")
    )


def current_files(listing: DataFrame) -> DataFrame:
    """:func:`latest_files` with the identity's listings (copies included) and distinct bodies."""
    return (
        candidate_files(listing)
        .groupBy("sample_id")
        .agg(
            _latest_struct().alias("cur"),
            F.count(F.lit(1)).cast("int").alias("n_listed"),
            F.countDistinct("body").cast("int").alias("n_versions"),
        )
        .select("sample_id", *[f"cur.{c}" for c in LATEST_FIELDS], "cur.body", "n_listed", "n_versions")
    )


def split_cells(body: Column) -> Column:
    """Lines on ``\\n`` or ``\\r\\n`` (one final empty line dropped), each split on commas and stripped."""
    lines = F.split(body, r"\r?\n", -1)
    lines = F.when(F.element_at(lines, -1) == F.lit(""), F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
    return F.transform(lines, lambda line: F.transform(F.split(line, ",", -1), strip_space))


def parse_cells(cells: Column) -> dict[str, Column]:
    """Shape and parsed numbers of split cells; a cell that is not a plain finite number is null."""
    n_rows = F.size(cells)
    widths = F.transform(cells, lambda r: F.size(r))
    n_cols = F.when((n_rows > 0) & (F.array_min(widths) == F.array_max(widths)), F.get(widths, 0))
    parsed = F.transform(
        cells,
        lambda r: F.transform(r, lambda c: F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))),
    )
    return {"n_rows": n_rows, "n_cols": n_cols, "parsed": parsed}


def has_bad_cell(parsed: Column) -> Column:
    return F.exists(
        parsed,
        lambda r: F.exists(r, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))),
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Add ``orig_rows``, ``orig_cols``, ``parsed`` and the corruption ``reason`` (null if none).

    The body is split once and the parsed cells are computed once: each stage
    is its own projection, read by several expressions of the next, so the
    optimizer keeps them apart instead of re-parsing the body per use.
    """
    p = parse_cells(F.col("_cells"))
    staged = (
        files.withColumn("_cells", split_cells(F.col("body")))
        .select(
            *files.columns,
            p["n_rows"].cast("int").alias("orig_rows"),
            p["n_cols"].cast("int").alias("orig_cols"),
            p["parsed"].alias("parsed"),
        )
    )
    reason = (
        F.when(F.col("orig_rows") == 0, F.lit("empty"))
        .when(has_bad_cell(F.col("parsed")), F.lit("bad_cell"))
        .when(F.col("orig_cols").isNull(), F.lit("ragged"))
    )
    return staged.withColumn("reason", reason)


def replacement_matrix(seed, sample_id: Column, n_features: int = N_FEATURES, n_steps: int = N_STEPS) -> Column:
    """A whole matrix of independent draws in [0.2, 0.8] for a corrupt sample."""
    return matrix_of(n_features, n_steps, lambda f, t: uniform_between(PAD_LO, PAD_HI, seed, "replace", sample_id, f, t))


def conformed_matrix(seed, sample_id: Column, parsed: Column, n_features: int = N_FEATURES, n_steps: int = N_STEPS) -> Column:
    """Keep parsed cells inside the target shape and draw the missing ones in [0.2, 0.8]."""
    return matrix_of(
        n_features,
        n_steps,
        lambda f, t: F.coalesce(
            F.get(F.get(parsed, f), t),
            uniform_between(PAD_LO, PAD_HI, seed, "pad", sample_id, f, t),
        ),
    )


def repair(parsed_files: DataFrame, seed=DEFAULT_SEED) -> DataFrame:
    """Give every parsed file a status and an 8 x 8 ``values`` matrix."""
    sid = F.col("sample_id")
    status = (
        F.when(F.col("reason").isNotNull(), F.lit("replaced"))
        .when((F.col("orig_rows") == N_FEATURES) & (F.col("orig_cols") == N_STEPS), F.lit("ok"))
        .otherwise(F.lit("reshaped"))
    )
    values = F.when(F.col("reason").isNotNull(), replacement_matrix(seed, sid)).otherwise(
        conformed_matrix(seed, sid, F.col("parsed"))
    )
    return parsed_files.withColumn("status", status).withColumn("values", values)


def ingest(listing: DataFrame, seed=DEFAULT_SEED) -> DataFrame:
    """Full ingest of a listing: one repaired sample per identity with its parse facts.

    Each candidate file is parsed where it is read, and only its shape, its
    corruption reason and the top-left 8 x 8 cells enter the de-duplication,
    whose aggregate combines map-side: copies of a file and older versions
    collapse within each task before the single shuffle by identity.  The
    aggregate is also the boundary that keeps the optimizer from copying the
    parse into later filters (on ``status``) and into the per-cell lambda
    that builds the matrix.
    """
    parsed = parse_files(candidate_files(listing)).withColumn(
        "top",
        F.transform(F.slice(F.col("parsed"), 1, N_FEATURES), lambda r: F.slice(r, 1, N_STEPS)),
    )
    latest = F.max(
        F.struct(
            *LATEST_FIELDS, "orig_rows", "orig_cols", "reason", F.col("top").alias("parsed"),
        )
    )
    current = parsed.groupBy("sample_id").agg(latest.alias("cur")).select("sample_id", "cur.*")
    return repair(current, seed).select(
        "sample_id",
        "label",
        "split",
        "stem",
        "status",
        "reason",
        "orig_rows",
        "orig_cols",
        "values",
        "path",
        "batch_id",
        "modified_at",
    )


SAMPLE_COLUMNS = ("sample_id", "label", "split", "status", "values")


def samples_of(ingested: DataFrame) -> DataFrame:
    return ingested.select(*SAMPLE_COLUMNS)


def dedupe_exports(listing: DataFrame) -> DataFrame:
    """Per identity: listings, distinct versions and the current path and batch."""
    return current_files(listing).select(
        "sample_id",
        "n_listed",
        "n_versions",
        F.col("path").alias("current_path"),
        F.col("batch_id").alias("current_batch"),
    )


def shape_profile(listing: DataFrame) -> DataFrame:
    """Count current files by parsed shape, before any repair (cell content not checked)."""
    return (
        parse_files(current_files(listing))
        .groupBy(F.col("orig_rows").alias("n_rows"), F.col("orig_cols").alias("n_cols"))
        .agg(F.count(F.lit(1)).alias("n_samples"))
    )


def conform_shape(ingested: DataFrame) -> DataFrame:
    """Repaired matrices of the well-formed files, with their parsed shape."""
    return ingested.where(F.col("status") != "replaced").select(
        "sample_id", "orig_rows", "orig_cols", "status", "values"
    )


def replace_corrupt(ingested: DataFrame) -> DataFrame:
    """Corrupt files with the reason and their whole replacement matrix."""
    return ingested.where(F.col("status") == "replaced").select("sample_id", "reason", "values")


def ingest_summary(ingested: DataFrame, listing: DataFrame) -> DataFrame:
    """One row of counts for an ingest run; ``skipped`` counts non-candidate listing rows."""
    st = F.col("status")
    rows = ingested.select("status").unionByName(skipped_files(listing).select(F.lit("skipped").alias("status")))
    counts = rows.agg(
        F.count_if(st != "skipped").alias("total"),
        F.count_if(st == "ok").alias("ok"),
        F.count_if(st == "reshaped").alias("reshaped"),
        F.count_if(st == "replaced").alias("replaced"),
        F.count_if(st == "skipped").alias("skipped"),
    )
    return counts.select(
        "total",
        "ok",
        "reshaped",
        "replaced",
        (F.col("ok") + F.col("reshaped")).alias("successful"),
        F.col("replaced").alias("failed"),
        "skipped",
    )
