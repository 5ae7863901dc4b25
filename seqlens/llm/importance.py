"""Draw documents that resemble a target collection, by importance weights over hashed word runs.

A regular expression splits lower-cased texts into words.  Every run of one to
three words falls into one of a fixed number of buckets by its checksum.  A
bucket's gain is the logarithm of how much more often the target fills it than
the documents do, and a document's weight is the sum of gains over its runs.
Adding a Gumbel draw to the weight and keeping the greatest sums samples
without replacement in proportion to the exponential of the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from seqlens.llm.batches import map_rows
from seqlens.operators.ranking import ordered_scan, pin

#: A word is a run of digits, lower-case letters and characters outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
PIECE = 1 << 20  # characters split at a time, to bound memory in very long texts


@dataclass(frozen=True)
class SamplingSettings:
    buckets: int = 10_000  # at most 65,536
    longest_run: int = 3
    share: tuple[int, int] = (5, 100)  # of the documents with enough words, as a fraction
    least_words: int = 20
    seed: int = 42
    scale: int = 1_000  # gains and draws are whole numbers: this many to a natural logarithm's unit


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """Cut a long text between words into pieces of about ``size`` characters."""
    start = 0
    while len(text) - start > size and (gap := BETWEEN.search(text, start + size)):
        yield text[start : gap.end()]
        start = gap.end()
    yield text[start:]


class Runs:
    """Buckets of all word runs of a text."""

    def __init__(self, settings: SamplingSettings):
        self.settings = settings
        self.splitter = pre_tokenizers.Split(Regex(WORD), behavior="removed", invert=True)

    def buckets(self, text: str | None) -> tuple[int, np.ndarray]:
        """Number of words, and the bucket of each run of one word, then of two, and so on.

        The checksum of a run continues that of the run one word shorter, so
        the runs' texts are never built.
        """
        n_words, found = 0, []
        before: list[bytes] = []  # the last words of the piece before, whose runs go on in this one
        for piece in pieces(text.encode().lower().decode() if text else ""):
            fresh = [word.encode() for word, _ in self.splitter.pre_tokenize_str(piece)]
            words = before + fresh
            spaced = [b" " + word for word in words]
            sums = list(map(crc32, words))
            for length in range(1, self.settings.longest_run + 1):
                if length > 1:
                    sums = list(map(crc32, islice(spaced, length - 1, None), sums))
                old = max(0, len(before) - length + 1)
                found.append(np.fromiter(islice(sums, old, None), np.int64, max(0, len(sums) - old)))
            n_words += len(fresh)
            before = words[max(0, len(words) - self.settings.longest_run + 1) :]
        return n_words, (np.concatenate(found) % self.settings.buckets).astype("<u2")


def bucketed(texts: DataFrame, settings: SamplingSettings) -> DataFrame:
    """``id``, ``n_words`` and ``runs`` (two bytes a run) of rows with ``id`` and ``text``."""

    def start():
        own = Runs(settings)

        def compute(part: pa.RecordBatch):
            read = [own.buckets(t.as_py()) for t in part.column(1)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([n for n, _ in read], pa.int64()), pa.array([r.tobytes() for _, r in read], pa.binary())],
                names=["id", "n_words", "runs"],
            )

        return compute

    return map_rows(texts.select("id", "text"), "id long, n_words long, runs binary", start)


def histogram(runs: DataFrame, buckets: int) -> DataFrame:
    """``bucket`` and ``n``, the number of runs in it, counted within each task first."""

    def start():
        def compute(part: pa.RecordBatch):
            counts = np.zeros(buckets, np.int64)
            for row in part.column(0):
                counts += np.bincount(np.frombuffer(row.as_py(), "<u2"), minlength=buckets)
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["bucket", "n"])

        return compute

    return map_rows(runs.select("runs"), "bucket long, n long", start).groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(source: DataFrame, target: DataFrame, settings: SamplingSettings) -> np.ndarray:
    """Gain of each bucket, from the histograms of the documents and of the target.

    One is added to every count, so an empty bucket has a gain too.  The result has
    as many values as there are buckets, whatever the size of the input.
    """
    spark, n = source.sparkSession, settings.buckets
    both = (
        spark.range(n).withColumnRenamed("id", "bucket")
        .join(source.withColumnRenamed("n", "s"), "bucket", "left").join(target.withColumnRenamed("n", "t"), "bucket", "left")
        .na.fill(0)
    )
    totals = both.agg(F.sum("s").alias("all_s"), F.sum("t").alias("all_t")).first()
    s, t = F.col("s").cast("double"), F.col("t").cast("double")
    odds = (t + 1) * float(totals["all_s"] + n) / ((s + 1) * float(totals["all_t"] + n))
    rows = both.select("bucket", F.floor(settings.scale * F.log(odds)).alias("gain")).toPandas()
    gains = np.zeros(n, np.int64)
    gains[rows["bucket"]] = rows["gain"]
    return gains


def weigh(runs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` (number of runs) and ``weight`` (sum of their gains)."""
    shared = runs.sparkSession.sparkContext.broadcast(gains)

    def start():
        def compute(part: pa.RecordBatch):
            found = [np.frombuffer(r.as_py(), "<u2") for r in part.column(2)]
            columns = [pa.array([len(r) for r in found], pa.int64()), pa.array([int(shared.value[r].sum()) for r in found], pa.int64())]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns], names=["id", "n_words", "n_features", "weight"])

        return compute

    return map_rows(runs.select("id", "n_words", "runs"), "id long, n_words long, n_features long, weight long", start)


def gumbel(doc_id: Column, settings: SamplingSettings) -> Column:
    """A whole-number Gumbel draw that depends on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{settings.seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-settings.scale * F.log(-F.log(even)))


def resample(docs: DataFrame, target: DataFrame, settings: SamplingSettings = SamplingSettings(),
             doc_id: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw a share of them.

    Returns one row per row of ``docs``: ``doc_id`` (under its own name),
    ``n_features``, ``weight``, ``score`` and ``rank`` (1 for the greatest score; null if not
    drawn).  Equal scores go by the smaller id.  Only documents with ``least_words`` words
    can be drawn.  Null and empty texts have no runs and weight 0; repeated rows count and are drawn each on
    their own; without documents the result is empty, and without a target the gains only
    favour rare runs.  Other columns are not read.
    """
    source = pin(bucketed(docs.select(docs[doc_id].cast("long").alias("id"), docs[text].alias("text")), settings))
    wanted = bucketed(target.select(F.lit(0).cast("long").alias("id"), target[target_text].alias("text")), settings)
    gains = bucket_gains(histogram(source, settings.buckets), histogram(wanted, settings.buckets), settings)
    scored = pin(
        weigh(source, gains)
        .withColumn("score", F.col("weight") + gumbel(F.col("id"), settings))
        .withColumn("eligible", F.col("n_words") >= settings.least_words)
    )
    share, whole = settings.share
    drawn = share * scored.where("eligible").count() // whole
    placed = ordered_scan(scored, ["eligible"], [F.col("score").desc(), F.col("id").asc()])
    rank = F.when(F.col("eligible") & (F.col("rank") < drawn), F.col("rank") + 1)
    return placed.select(F.col("id").alias(doc_id), "n_features", "weight", "score", rank.alias("rank"))
