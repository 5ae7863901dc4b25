"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Each task holds a block of rows in buckets of similar length.  A bucket keeps,
for every coordinate, its unit vectors in order of that coordinate.  To reach a
score, a vector's angle to the anchor has a limit, and so each coordinate has a range of
feasible values.  The ranges of the anchor's largest coordinates are looked up in the
ordered lists and intersected, and only what is left is scored.  The limit
rises with the scores found so far; a bucket too short to reach it ends the search.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqlens.operators.ranking import pin

SLACK = 1e-9  # for rounding in the angles


@dataclass(frozen=True)
class MiningSettings:
    positives: int = 5  # for each anchor
    negatives: int = 3  # for each positive
    percent: tuple[int, int] = (50, 95)  # of the positive's score
    steps: int = 256  # components are rounded down to this many steps to one
    focus: int = 4  # coordinates whose ranges are intersected
    bucket_rows: int = 1_000
    block_rows: int = 10_000  # rows, and as many anchors at most, that one task compares at a time


@dataclass
class Search:
    """The best ``keep`` rows with scores between ``low`` and ``high``, best first and then by id."""

    low: float
    high: float
    keep: int
    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def between(cls, low: float, high: float, keep: int) -> Search:
        return cls(low, high, keep, np.zeros(0, np.int64), np.zeros(0, np.int64))

    def least(self) -> float:
        """What a further row must reach to matter."""
        return float(self.scores[-1]) if len(self.scores) == self.keep else self.low

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.least()) & (scores <= self.high)
        if fits.any():
            scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
            order = np.lexsort((ids, -scores))[: self.keep]
            self.scores, self.ids = scores[order], ids[order]


class Bucket:
    """Rows of similar length with an ordered list for each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths[0]
        self.units = vectors / np.maximum(lengths, 1)[:, None]  # whole numbers: a length under 1 is 0
        self.order = np.argsort(self.units, axis=0)
        self.values = np.take_along_axis(self.units, self.order, axis=0)

    def candidates(self, unit: np.ndarray, cosine: float, focus: int) -> np.ndarray:
        """Rows that may have at least this cosine with a unit vector."""
        if cosine <= 0:
            return np.arange(len(self.ids))
        reach = np.arccos(min(cosine, 1.0))
        at = np.argsort(-np.abs(unit))[:focus]
        angles = np.arccos(np.clip(unit[at], -1, 1))
        low = np.cos(np.minimum(angles + reach, np.pi)) - SLACK
        high = np.cos(np.maximum(angles - reach, 0)) + SLACK
        spans = [(np.searchsorted(self.values[:, f], a), np.searchsorted(self.values[:, f], b, "right")) for f, a, b in zip(at, low, high, strict=True)]
        first = min(range(len(at)), key=lambda k: spans[k][1] - spans[k][0])
        found = self.order[slice(*spans[first]), at[first]]
        for k, f in enumerate(at):
            if k != first:
                value = self.units[found, f]
                found = found[(value >= low[k]) & (value <= high[k])]
        return found


class Rows:
    """A block of rows in buckets, longest vectors first."""

    def __init__(self, rows: pd.DataFrame, width: int, settings: MiningSettings):
        vectors = padded(rows["v"], width)
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        cuts = [order[k : k + settings.bucket_rows] for k in range(0, len(order), settings.bucket_rows)]
        self.buckets = [Bucket(ids[c], labels[c], vectors[c], lengths[c]) for c in cuts]
        self.focus = settings.focus

    def search(self, anchor: int, label: int, vector: np.ndarray, same: bool, searches: list[Search]) -> None:
        """Offer every row that can matter, of the anchor's label or (not ``same``) of others, to the searches."""
        length = np.sqrt(vector @ vector)
        unit = vector / max(length, 1)
        for bucket in self.buckets:
            least, most = min(s.least() for s in searches), length * bucket.longest
            if least > most * (1 + SLACK):
                break
            near = bucket.candidates(unit, least / most - SLACK if most else 0, self.focus)
            near = near[((bucket.labels[near] == label) == same) & (bucket.ids[near] != anchor)]
            scores = (bucket.vectors[near] @ vector).astype(np.int64)
            for s in searches:
                s.offer(scores, bucket.ids[near])


def padded(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def usable(rows: DataFrame, vec_id: str, embedding: str, label: str, steps: int) -> DataFrame:
    """``id``, ``label`` and whole-number vector ``v`` of rows that have all of them; one row for an id."""
    infinite = F.lit(float("inf"))
    ok = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != infinite))
    v = F.transform(rows[embedding], lambda x: F.floor(x.cast("double") * steps))
    whole = rows.where(rows[vec_id].isNotNull() & rows[label].isNotNull() & rows[embedding].isNotNull() & ok)
    return (
        whole.select(whole[vec_id].cast("long").alias("id"), whole[label].cast("long").alias("label"), v.alias("v"))
        .groupBy("id").agg(F.min(F.struct("label", "v")).alias("r")).select("id", "r.label", "r.v")
    )


def in_blocks(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int]):
    """Groups in which each block of rows meets each block of anchors once."""

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = rows.withColumn("row_block", own(blocks[0])).withColumn("anchor_block", every(blocks[1]))
    right = anchors.withColumn("anchor_block", own(blocks[1])).withColumn("row_block", every(blocks[0]))
    keys = ("row_block", "anchor_block")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys))


def best(found: DataFrame, group: list[str], keep: int) -> DataFrame:
    """The ``keep`` rows of greatest score in each group, numbered from 1; equal scores by the smaller id."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine(rows: DataFrame, is_anchor: Column, settings: MiningSettings = MiningSettings(),
         vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives of every anchor for each of its nearest positives.

    ``is_anchor`` chooses anchors by the column ``id``.  An anchor's positives are the
    other rows of its label with the greatest inner products; a positive's negatives are the rows
    of other labels whose score lies in ``percent`` of the positive's.  Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows without an id, label or vector, or with a null or non-finite component, take no part.
    An id counts once (with its least label and vector, if rows differ); shorter
    vectors count as if they ended in zeros; equal scores go by the smaller id; a positive
    without negatives, as any with a score below 0, gives no row.  Scores are exact below 2**53.
    """
    s = settings
    table = pin(usable(rows, vec_id, embedding, label, s.steps))
    anchors = table.where(is_anchor)
    size = table.agg(F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors"), F.max(F.size("v")).alias("width")).first()
    blocks = 1 + size["rows"] // s.block_rows, 1 + size["anchors"] // s.block_rows
    width = size["width"] or 0

    def positives(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        held, out = Rows(block, width, s), []
        for a, its_label, v in zip(asked["id"], asked["label"], padded(asked["v"], width), strict=True):
            search = Search.between(-np.inf, np.inf, s.positives)
            held.search(a, its_label, v, True, [search])
            out += [(a, other, score) for other, score in zip(search.ids, search.scores, strict=True)]
        return pd.DataFrame(out, columns=["anchor", "other", "score"])

    near = in_blocks(table, anchors, blocks).applyInPandas(positives, "anchor long, other long, score long")
    chosen = best(near, ["anchor"], s.positives).groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("other", "score")).alias("positives"))
    asking = pin(anchors.join(chosen, "id"))

    def negatives(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        held, out = Rows(block, width, s), []
        low, high = s.percent
        for a, its_label, v, its_positives in zip(asked["id"], asked["label"], padded(asked["v"], width), asked["positives"], strict=True):
            # Whole scores between low and high percent of the positive's: rounded inwards.
            reach = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in its_positives]
            searches = [Search.between(a, b, s.negatives) for a, b in reach]
            held.search(a, its_label, v, False, searches)
            for p, search in zip(its_positives, searches, strict=True):
                out += [(a, p["other"], p["score"], other, score) for other, score in zip(search.ids, search.scores, strict=True)]
        return pd.DataFrame(out, columns=["anchor", "positive", "positive_score", "other", "score"])

    schema = "anchor long, positive long, positive_score long, other long, score long"
    found = in_blocks(table, asking, blocks).applyInPandas(negatives, schema)
    return best(found, ["anchor", "positive"], s.negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
