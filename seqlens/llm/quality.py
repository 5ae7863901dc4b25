"""Document quality from text statistics: random Fourier features, ridge regression, isotonic calibration.

Random cosines of the standardised statistics approximate a Gaussian kernel, so
a linear fit on them is a kernel fit.  Each task adds up its share of the
normal equations; the sums are small and are solved once.  The fitted scores
are then mapped to rates of good documents by a monotone curve.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlens.llm.batches import map_rows
from seqlens.llm.spans import text_bytes
from seqlens.operators.ranking import pin

FEATURES = 160
BINS = 100

#: Classes of bytes whose share of a text is a statistic.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
    b"!?",
    b"|/\\<>{}[]=_`~^",
    b"#$%&*+@",
)
STATISTICS = len(BYTE_CLASSES) + 6


def statistics(text: bytes) -> list[float]:
    """Shares of byte classes, size, word and line lengths, and how varied words and lines are."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = [counts[list(c)].sum() / max(1, len(text)) for c in BYTE_CLASSES]
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    return [
        *shares, np.log1p(len(text)), np.log1p(sum(map(len, words)) / n), np.log1p(n / len(lines)),
        len(set(words)) / n, len(set(lines)) / len(lines), np.log1p(max(map(len, words), default=0)),
    ]


def measure(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``stats`` of each whole text; a null text counts as empty."""

    def start():
        def compute(part: pa.RecordBatch):
            rows = [statistics(text_bytes(t)) for t in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["id", "stats"])

        return compute

    return map_rows(docs.select(docs[doc_id].alias("id"), docs[text]), f"id {docs.schema[doc_id].dataType.simpleString()}, stats array<double>", start)


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray  # knots of the calibration curve
    rate: np.ndarray

    def fourier(self, stats: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(5)
        directions = random.normal(0, 0.25, (STATISTICS, FEATURES))
        phases = random.uniform(0, 2 * np.pi, FEATURES)
        waves = np.cos(np.clip((stats - self.centre) / self.scale, -8, 8) @ directions + phases)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.fourier(stats) @ self.weights, self.raw, self.rate)


def stats_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def monotone(good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbours until the rates rise: start of each pool, and its rate."""
    pools: list[list[float]] = []
    for k, (g, m) in enumerate(zip(good, n, strict=True)):
        pools.append([k, g, m])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            _, g1, m1 = pools.pop()
            pools[-1][1] += g1
            pools[-1][2] += m1
    return np.array([p[0] for p in pools], np.int64), np.array([p[1] / p[2] for p in pools])


def fit(measured: DataFrame, labels: DataFrame, doc_id: str = "doc_id", label: str = "quality", ridge: float = 1.0) -> QualityModel:
    """Fit on all measured documents with a label of 0 or 1; without any, every score is 0.5."""
    known = labels.where(F.col(label).isin(0, 1)).select(labels[doc_id].alias("id"), F.col(label).cast("double").alias("y"))
    rows = pin(measured.join(known, "id").select("stats", "y"))
    moments = rows.agg(
        F.array(*[F.avg(F.col("stats")[k]) for k in range(STATISTICS)]).alias("mean"),
        F.array(*[F.stddev_pop(F.col("stats")[k]) for k in range(STATISTICS)]).alias("sd"),
        F.count("*").alias("n"),
    ).first()
    nothing = np.zeros(FEATURES + 1)
    if not moments["n"]:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), nothing, np.zeros(1), np.array([0.5]))
    model = QualityModel(np.array(moments["mean"]), np.maximum(moments["sd"], 1e-6), nothing, np.zeros(1), np.zeros(1))

    def sums():
        def compute(part: pa.RecordBatch):
            z = model.fourier(stats_matrix(part.column(0)))
            both = z.T @ np.column_stack([z, part.column(1).to_numpy()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(both.size)), pa.array(both.ravel())], names=["k", "v"]
            )

        return compute

    total = np.zeros((FEATURES + 1) * (FEATURES + 2))
    for r in map_rows(rows, "k long, v double", sums).groupBy("k").agg(F.sum("v").alias("v")).toPandas().itertuples():
        total[r.k] = r.v
    total = total.reshape(FEATURES + 1, FEATURES + 2)
    model.weights = np.linalg.solve(total[:, :-1] + ridge * np.eye(FEATURES + 1), total[:, -1])

    def bins():
        def compute(part: pa.RecordBatch):
            raw = np.clip(model.fourier(stats_matrix(part.column(0))) @ model.weights, -0.5, 1.5)
            yield pa.RecordBatch.from_arrays(
                [pa.array(((raw + 0.5) / 2 * BINS).astype(np.int64)), pa.array(raw), part.column(1)], names=["bin", "raw", "y"]
            )

        return compute

    binned = map_rows(rows, "bin long, raw double, y double", bins).groupBy("bin").agg(
        F.sum("y").alias("good"), F.count("*").alias("n"), F.sum("raw").alias("raw")
    ).orderBy("bin").toPandas()
    first, rate = monotone(binned["good"].to_numpy(), binned["n"].to_numpy())
    model.raw = np.add.reduceat(binned["raw"].to_numpy(), first) / np.add.reduceat(binned["n"].to_numpy(), first)
    model.rate = rate
    return model


def score(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``id`` and ``score`` (0 to 1) of measured documents."""

    def start():
        def compute(part: pa.RecordBatch):
            scores = model.score(stats_matrix(part.column(1)))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], names=["id", "score"])

        return compute

    return map_rows(measured.select("id", "stats"), f"id {measured.schema['id'].dataType.simpleString()}, score double", start)
