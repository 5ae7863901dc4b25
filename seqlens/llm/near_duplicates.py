"""Near-duplicate documents: one-permutation MinHash, banded buckets and star-shaped candidate links.

A text's word shingles are hashed once; the hash range is cut into bins and the
least hash of each bin is kept.  Empty bins borrow from a bin that a fixed
random sequence picks, so sparse texts keep the right collision rate.  Texts
that agree in one band of bins share a bucket.

Texts with equal shingle sets are collapsed first.  In each bucket, members are
compared only with a centre, the member that shares the most buckets with
others, so a bucket of ``n`` texts gives ``n - 1`` candidates.  Candidates are
confirmed on their full shingle sets.  Members that are still apart from
another part of their bucket then meet the centres of the two largest parts,
round by round, until a round confirms no further link.

Texts of different parts that still share a bucket may be linked although
neither met a centre like itself.  Each of them then meets, for each of its
rarest shingles, the text in which that shingle can count most.  Two sets that
overlap enough share one of these, and a member adds few pairs however large
its bucket is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlens.llm.batches import map_rows
from seqlens.llm.components import connected_components
from seqlens.llm.words import MULTIPLIER, mix, set_digest, shingle_set
from seqlens.operators.ranking import pin

BINS = 128
BAND_ROWS = 4
SHINGLE_WORDS = 5


class Signer:
    """Band keys of a shingle set."""

    def __init__(self, bins: int = BINS, rows: int = BAND_ROWS):
        self.rows = rows
        self.edges = (np.arange(bins, dtype=np.uint64) << np.uint64(64 - int(bins).bit_length() + 1))
        self.donors = np.random.default_rng(20).integers(0, bins, (16 * bins, bins))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Least hash of each bin of a sorted, non-empty set; empty bins copy their first filled donor."""
        at = np.searchsorted(shingles, self.edges)
        until = np.append(at[1:], len(shingles))
        filled = until > at
        source = np.arange(len(at))
        missing = np.flatnonzero(~filled)
        for first, last in ((0, 16), (16, len(self.donors))):
            if len(missing):
                hit = filled[self.donors[first:last, missing]]
                source[missing] = self.donors[first + hit.argmax(axis=0), missing]
                missing = missing[~hit.any(axis=0)]
        source[missing] = np.flatnonzero(filled)[0]
        return shingles[at[source]]

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        values = self.signature(shingles).reshape(-1, self.rows)
        keys = np.arange(len(values), dtype=np.uint64)
        for k in range(self.rows):
            keys = keys * MULTIPLIER + values[:, k]
        return mix(keys).view(np.int64)


def sketches(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Per document: size and digest of its shingle set, and its band keys (null without words)."""

    def start():
        signer = Signer()

        def compute(part: pa.RecordBatch):
            sets = [shingle_set(t.as_py(), SHINGLE_WORDS) for t in part.column(1)]
            digests = [set_digest(s) if len(s) else None for s in sets]
            bands = [signer.bands(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["id", "n", "digest", "bands"],
            )

        return compute

    rows = docs.select(docs[doc_id].cast("long").alias("id"), docs[text].alias("text"))
    return map_rows(rows, "id long, n long, digest long, bands array<long>", start)


def shingle_sets(rows: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` (array of long) of rows with ``id`` and ``text``."""

    def start():
        def compute(part: pa.RecordBatch):
            sets = [shingle_set(t.as_py(), SHINGLE_WORDS).view(np.int64) for t in part.column(1)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"]
            )

        return compute

    return map_rows(rows.select("id", "text"), "id long, shingles array<long>", start)


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` whose full sets share at least ``percent`` in a hundred of their union."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    sized = pairs.join(left, "a").join(right, "b").select("a", "b", shared.alias("both"), (F.size("sa") + F.size("sb")).alias("total"))
    return sized.where(F.col("both") * 100 >= percent * (F.col("total") - F.col("both"))).select("a", "b")


def star_candidates(members: DataFrame) -> DataFrame:
    """Pairs of bucket members with the centres of the bucket's two weightiest parts, if those are not their own.

    ``members``: ``bucket``, ``id``, ``part``, ``weight``.  A centre is the
    member of greatest weight, then of smallest id.
    """
    top = F.max(F.struct("weight", (-F.col("id")).alias("id"), "part"))
    first = members.groupBy("bucket").agg(top.alias("c"))
    apart = members.join(first, "bucket").where(F.col("part") != F.col("c.part"))
    second = apart.groupBy("bucket").agg(top.alias("c"))
    other = members.join(second, "bucket").where(F.col("part") != F.col("c.part"))
    pairs = apart.select("id", "c").unionByName(other.select("id", "c")).withColumn("c", -F.col("c.id"))
    return pairs.select(F.least("id", "c").alias("a"), F.greatest("id", "c").alias("b")).distinct()


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, as many as two sets need to share one if they overlap by ``percent``.

    ``sets``: ``id`` and ``shingles``.  Returns a row for each: ``id``, ``place`` (0 for the rarest) and ``shingle``.
    """
    spread = sets.select("id", F.explode("shingles").alias("shingle"))
    counts = spread.groupBy("shingle").count()
    ordered = spread.join(counts, "shingle").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("all"))
    needed = F.size("all") - F.ceil(F.size("all") * F.lit(percent) / 100).cast("int") + 1
    return ordered.select("id", F.posexplode(F.slice("all", 1, needed)).alias("place", "s")).select("id", "place", "s.shingle")


def remaining_candidates(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of members with the best placed member of another part for each of their rarest shingles.

    Shingles before the first shared one belong to one set only, so the member in
    which a shingle comes earliest can overlap most with the others that hold it.
    """
    parts = members.select("id", "part").distinct()
    rare = pin(rarest_shingles(sets.join(parts, "id", "left_semi"), percent).join(parts, "id"))

    centre = F.min(F.struct("place", "id", "part"))
    ranked = rare.join(rare.groupBy("shingle").agg(centre.alias("best")), "shingle")
    second = ranked.where("part != best.part").groupBy("shingle").agg(centre.alias("next"))
    other = F.when(F.col("part") == F.col("best.part"), F.col("next")).otherwise(F.col("best"))
    met = ranked.join(second, "shingle").select("id", other.alias("c"))
    return met.select(F.least("id", "c.id").alias("a"), F.greatest("id", "c.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` in a hundred or more, directly or in a chain.

    Returns one row per document: ``doc_id`` (under its own name),
    ``n_shingles``, ``component_id`` (the smallest id of its group) and
    ``kept`` (true for that smallest one).  Null, empty and blank texts have no
    shingles and stay alone, and rows with a null id are kept; other columns of ``docs`` are not read.
    """
    found = pin(sketches(docs, doc_id, text))
    classes = pin(found.where("digest is not null and id is not null").groupBy("digest").agg(F.min("id").alias("id")))
    distinct = found.join(classes.select("id"), "id", "left_semi")

    banded = distinct.select("id", F.explode("bands").alias("bucket"))
    crowded = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    buckets = pin(banded.join(crowded, "bucket"))
    weights = buckets.groupBy("id").agg(F.sum("size").alias("weight"))
    buckets = pin(buckets.drop("size").join(weights, "id").withColumn("part", F.col("id")))

    texts = docs.select(docs[doc_id].cast("long").alias("id"), docs[text].alias("text"))
    sets = pin(shingle_sets(texts.join(weights.select("id"), "id", "left_semi")))

    spark = docs.sparkSession
    tried = links = spark.createDataFrame([], "a long, b long")
    parts = spark.createDataFrame([], "node long, component long")
    while True:
        pairs = pin(star_candidates(buckets).join(tried, ["a", "b"], "left_anti"))
        fresh = pin(confirm(pairs, sets, percent))
        if fresh.isEmpty():
            break
        tried, links = tried.unionByName(pairs), links.unionByName(fresh)
        parts = connected_components(links)
        part = F.coalesce("component", "id")
        open_buckets = (
            buckets.drop("part").join(parts, F.col("id") == F.col("node"), "left").select("bucket", "id", "weight", part.alias("part"))
        )
        mixed = open_buckets.groupBy("bucket").agg(F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo < hi")
        buckets = pin(open_buckets.join(mixed.select("bucket"), "bucket", "left_semi"))

    last = pin(confirm(pin(remaining_candidates(buckets, sets, percent)), sets, percent))
    if not last.isEmpty():
        parts = connected_components(links.unionByName(last))

    named = classes.join(parts, F.col("id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "id").alias("component_id")
    )
    component = F.coalesce("component_id", "id")
    return found.join(named, "digest", "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
