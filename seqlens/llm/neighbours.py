"""Nearest neighbours by inner product: learned binary codes in a multi-index, then exact scores.

A vector gets an extra component that gives all rows the same length, so the
order by angle is that by inner product.  Rotations learned on a sample turn
vectors into sign bits that keep angles.  Codes are cut into bytes and each
byte position is indexed.  If two codes differ in at most ``radius`` bits, they
differ in at most ``radius / bytes`` bits in some byte, so probing every byte
that near finds all codes within the radius; these are ranked by their exact
inner products.  Queries with too few codes that near search again with a wider
radius, at last among all vectors.

Rows are dealt into blocks of bounded size and every block gets all queries, so
one shuffle brings them together: a task indexes its block and lets the queries
stream past.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqlens.operators.ranking import pin

BITS_SET = np.bitwise_count(np.arange(256, dtype=np.uint8))
DISTANCE = BITS_SET[np.arange(256)[:, None] ^ np.arange(256)]


@dataclass(frozen=True)
class IndexSettings:
    rotations: int = 2  # each gives a bit for each component
    sample_rows: int = 10_000  # vectors on which rotations and radius are fitted, first by hashed id
    sample_queries: int = 200
    share_found: float = 0.98  # of the sample's true neighbours within the radius
    block_rows: int = 20_000  # vectors that a task indexes at a time; each block ranks its own k for each query


@dataclass
class Codes:
    """Rotations, the radius to search, and the length that all vectors are brought to."""

    rotations: np.ndarray
    length: float
    radius: int = 0

    def lift(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.length**2 - (x * x).sum(axis=1), 0))
        return np.column_stack([x, rest])

    def encode(self, lifted: np.ndarray) -> np.ndarray:
        return np.packbits(lifted @ self.rotations > 0, axis=1)


def learn_rotation(x: np.ndarray, seed: int, rounds: int = 20) -> np.ndarray:
    """An orthogonal matrix that brings the rows of ``x`` close to the corners of a cube."""
    size = x.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(x.T @ np.where(x @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``id`` and ``v`` (array of double) of vectors that are finite and not zero, one row an id."""
    rows = vectors.select(vectors[vec_id].cast("long").alias("id"), vectors[vector].cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    return rows.groupBy("id").agg(F.min("v").alias("v"))


def fit(rows: DataFrame, k: int, settings: IndexSettings) -> Codes | None:
    """Learn the codes on a bounded sample; None if there are no vectors."""
    size = F.size("v")
    most = rows.groupBy(size.alias("size")).agg(F.count("*").alias("n"), F.max(F.expr("aggregate(v, 0D, (s, x) -> s + x * x)")).alias("longest"))
    top = most.orderBy(F.desc("n"), "size").first()
    if top is None:
        return None
    sample = rows.where(size == top["size"]).orderBy(F.xxhash64("id"), "id").limit(settings.sample_rows).toPandas()
    x = np.array(sample["v"].tolist())
    codes = Codes(np.zeros(0), float(np.sqrt(top["longest"])))
    lifted = codes.lift(x)
    codes.rotations = np.hstack([learn_rotation(lifted, seed) for seed in range(settings.rotations)])
    queries = x[: settings.sample_queries]
    near = np.argsort(-(queries @ x.T), axis=1, kind="stable")[:, 1 : k + 1]
    own = codes.encode(np.column_stack([queries, np.zeros(len(queries))]))
    apart = BITS_SET[own[:, None] ^ codes.encode(lifted)[near]].sum(axis=2) if near.size else np.zeros(1)
    codes.radius = int(np.ceil(np.quantile(apart, settings.share_found)))
    return codes


def as_words(code: np.ndarray) -> np.ndarray:
    """Codes of bytes as codes of 64-bit words, filled up with zeros."""
    return np.pad(code, ((0, 0), (0, -code.shape[1] % 8))).view(np.uint64)


class MultiIndex:
    """A block of vectors, indexed by each byte of their codes."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, codes: Codes):
        self.ids, self.x, self.radius = ids, x, codes.radius
        code = codes.encode(codes.lift(x))
        self.words = as_words(code)
        self.places = np.arange(code.shape[1])
        near = self.radius // code.shape[1]
        # For each byte position and value, one bit a vector: is its byte there within reach of the value?
        self.reach = np.stack([np.packbits(DISTANCE[:, b] <= near, axis=1) for b in code.T])

    def within_radius(self, code: np.ndarray) -> np.ndarray:
        """Rows whose codes differ from ``code`` in at most ``radius`` bits."""
        probed = np.bitwise_or.reduce(self.reach[self.places, code])
        rows = np.flatnonzero(np.unpackbits(probed, count=len(self.ids)))
        apart = np.bitwise_count(self.words[rows] ^ as_words(code[None])).sum(axis=1, dtype=np.int64)
        return rows[apart <= self.radius]

    def nearest(self, query_id: int, query: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        rows = self.within_radius(code)
        rows = rows[self.ids[rows] != query_id]
        scores = self.x[rows] @ query
        if len(rows) > k:
            least = np.partition(scores, len(rows) - k)[len(rows) - k]
            rows, scores = rows[scores >= least], scores[scores >= least]
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[best]], scores[best]


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, settings: IndexSettings = IndexSettings(),
                       vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for each row that ``is_query`` (a condition on ``id``) picks, or all if there are fewer.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product of the vectors as they are; ties go to the smaller id.  A row is
    not its own neighbour.  Vectors that are null or zero, hold a null or
    non-finite component, or differ in length from most others take no part.
    Rows that repeat an id count once, with the smallest of their vectors.
    """
    rows = pin(usable(vectors, vec_id, vector))
    codes = fit(rows, k, settings)
    if codes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == len(codes.rotations) - 1)
    queries, bits = rows.where(is_query), codes.rotations.shape[1]
    found = pin(search(rows, queries, codes, k, settings))
    while codes.radius < bits:
        full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
        queries = pin(queries.join(full, "id", "left_anti"))
        if queries.isEmpty():
            break
        codes = replace(codes, radius=min(2 * codes.radius + 1, bits))
        wider = search(rows, queries, codes, k, settings)
        found = pin(found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(wider))
    return found


def search(rows: DataFrame, queries: DataFrame, codes: Codes, k: int, settings: IndexSettings) -> DataFrame:
    """The ``k`` nearest rows within the radius of ``codes`` for each query."""
    blocks = rows.count() // settings.block_rows + 1
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = rows.select(own.alias("block"), F.lit(False).alias("asks"), "id", "v").unionByName(
        queries.select(every.alias("block"), F.lit(True).alias("asks"), "id", "v")
    )
    met = dealt.repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "asks")
    found = met.mapInArrow(searcher(codes, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def searcher(codes: Codes, k: int):
    """Searches each block, whose rows come before its queries."""

    def ids_and_vectors(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.concatenate([p.column("id").to_numpy() for p in parts])
        return ids, np.concatenate([p.column("v").flatten().to_numpy() for p in parts]).reshape(len(ids), -1)

    def answer(index: MultiIndex, part: pa.RecordBatch) -> pa.RecordBatch:
        ids, x = ids_and_vectors([part])
        asked = codes.encode(np.column_stack([x, np.zeros(len(x))]))
        hits = [index.nearest(i, q, c, k) for i, q, c in zip(ids.tolist(), x, asked, strict=True)]
        found, scores = (np.concatenate([h[n] for h in hits]) for n in (0, 1))
        owner = np.repeat(ids, [len(h[0]) for h in hits])
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (owner, found, scores)], names=["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, index = None, [], None
        for batch in batches:
            block, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(block) != 0) | (asks[1:] != asks[:-1])) + 1
            for first, last in zip([0, *edges], [*edges, len(block)], strict=True):
                if block[first] != current:
                    current, held, index = block[first], [], None
                part = batch.slice(first, last - first)
                if not asks[first]:
                    held.append(part)
                    continue
                if held:
                    index, held = MultiIndex(*ids_and_vectors(held), codes), []
                if index:
                    yield answer(index, part)

    return run
