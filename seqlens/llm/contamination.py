"""Benchmark passages in training texts: rare word n-grams as seeds, then local alignment.

The n-grams of a block of test items are counted over the whole corpus.  All of them are
seeds but phrases that are common everywhere, so an edited copy is found by
whichever n-grams its edits left whole.  Where a seed occurs in a
document, the words around it are aligned with the item (Smith-Waterman), which
finds copies with words changed, added or left out.  Places with too few of the item's
words for a sufficient score are passed over.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlens.llm.batches import map_rows
from seqlens.llm.words import MULTIPLIER, mix, split_words

MATCH, MISMATCH, GAP = 2, -1, -1


@dataclass(frozen=True)
class AlignmentSettings:
    ngram: int = 3
    # An n-gram is no seed if it occurs in more than 1 of so many documents, and so many times as often as its rarest neighbour.
    common_documents: int = 1_000
    common_factor: int = 10
    stretch: int = 4  # n-grams that count as neighbours
    least_score: float = 0.6  # alignment score over that of the item with itself
    long_run: int = 50  # as many copied words count in any item, however long it is
    block_items: int = 5_000  # test items sent to the tasks at a time


def align(item: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment score of the item with each row of ``passages`` (padded with -1)."""
    columns = np.arange(passages.shape[1] + 1)
    above = np.zeros((len(passages), passages.shape[1] + 1), np.int64)
    best = np.zeros(len(passages), np.int64)
    for word in item:
        here = np.maximum(above + GAP, 0)
        here[:, 1:] = np.maximum(here[:, 1:], above[:, :-1] + np.where(passages == word, MATCH, MISMATCH))
        above = np.maximum.accumulate(here - GAP * columns, axis=1) + GAP * columns  # gaps along the passage
        best = np.maximum(best, above.max(axis=1))
    return best


def run_codes(w: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """A code for each run of ``n`` word numbers that begins at the positions ``at``."""
    out = np.full(len(at), n, np.uint64)
    for k in range(n):
        out = mix(out * MULTIPLIER + w[at + k].astype(np.uint64))
    return (out >> np.uint64(1)).astype(np.int64)


class Items:
    """A block of test items as word numbers, with the places of their n-grams."""

    def __init__(self, items: list[tuple[int, str | None]], ngram: int):
        self.numbers: dict[bytes, int] = {}
        read = ((i, [self.numbers.setdefault(w, len(self.numbers) + 1) for w in split_words(t)]) for i, t in items)
        self.words = {i: np.array(w, np.int64) for i, w in read if w}
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.lengths = sorted({min(ngram, len(w)) for w in self.words.values()})
        self.ngrams: dict[int, list[int]] = {}
        for i, w in self.words.items():
            n = min(ngram, len(w))
            self.ngrams[i] = run_codes(w, np.arange(len(w) - n + 1), n).tolist()
            for at, code in enumerate(self.ngrams[i]):
                self.places[code].append((i, at))
        self.keep(set(self.places))

    def keep(self, codes: set[int]) -> None:
        """From now on look only for these n-grams."""
        self.wanted = np.array(sorted(codes), np.int64)
        self.maybe = np.zeros(1 << 20, np.bool_)
        self.maybe[self.wanted & (len(self.maybe) - 1)] = True

    def keep_seeds(self, counts: dict[int, int], n_docs: int, settings: AlignmentSettings) -> None:
        """Look only for n-grams that occur and are not common phrases."""
        seeds = set()
        for codes in self.ngrams.values():
            times = [counts.get(c, 0) for c in codes]
            for at, (code, n) in enumerate(zip(codes, times, strict=True)):
                near = [t for t in times[max(0, at - settings.stretch + 1) : at + settings.stretch] if t]
                if n and (n * settings.common_documents <= n_docs or n <= settings.common_factor * min(near)):
                    seeds.add(code)
        self.keep(seeds)

    def read(self, text: str | None) -> np.ndarray:
        """Word numbers of a text; words of no item are 0."""
        find, words = self.numbers.get, split_words(text)
        return np.fromiter([find(w, 0) for w in words], np.int64, len(words))

    def hits(self, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and codes of the wanted n-grams in a text."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for n in self.lengths:
            known = w > 0
            for k in range(1, n):
                known = known[:-1] & (w[k:] > 0)
            at = np.flatnonzero(known)
            codes = run_codes(w, at, n)
            likely = self.maybe[codes & (len(self.maybe) - 1)]
            at, codes = at[likely], codes[likely]
            if len(at):
                slot = np.minimum(np.searchsorted(self.wanted, codes), len(self.wanted) - 1)
                same = self.wanted[slot] == codes
                found.append((at[same], codes[same]))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def matches(self, text: str | None, settings: AlignmentSettings) -> list[tuple[int, float, int]]:
        """Item, score and first word of the passage for each item that a text holds."""
        w = self.read(text)
        diagonals = defaultdict(set)
        for at, code in zip(*(x.tolist() for x in self.hits(w)), strict=True):
            for item, place in self.places[code]:
                diagonals[item].add(at - place)
        found = []
        for item, starts in diagonals.items():
            words = self.words[item]
            least = min(settings.least_score * len(words), settings.long_run)
            score, first = self.best_passage(w, words, sorted(starts), least)
            if score >= MATCH * least:
                found.append((item, score / (MATCH * len(words)), first))
        return found

    @staticmethod
    def best_passage(w: np.ndarray, item: np.ndarray, starts: list[int], least: float) -> tuple[int, int]:
        """Best alignment score, and where its passage begins, around the places where the item would start.

        Near places share a passage.  Passages with under ``least`` words of the item are left out.
        """
        slack = len(item) // 4 + 2
        passages, first = [], starts[0]
        for here, following in zip(starts, [*starts[1:], None], strict=True):
            if following is None or following - first > slack:
                passages.append((max(0, first - slack), here + len(item) + slack))
                first = following
        passages = [(a, b) for a, b in passages if np.isin(w[a:b], item).sum() >= least]
        if not passages:
            return 0, 0
        best = (0, 0)
        width = max(b - a for a, b in passages)
        step = max(1, 1_000_000 // width)
        for k in range(0, len(passages), step):
            block = np.full((len(passages[k : k + step]), width), -1, np.int64)
            for row, (a, b) in zip(block, passages[k : k + step], strict=True):
                row[: len(w[a:b])] = w[a:b]
            scores = align(item, block)
            top = int(scores.argmax())
            best = max(best, (int(scores[top]), -passages[k + top][0]))
        return best[0], -best[1]


def contaminated(docs: DataFrame, items: DataFrame, settings: AlignmentSettings = AlignmentSettings(),
                 doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold a copy or an edited copy of a test item.

    Returns ``doc_id``, ``item_id``, ``score`` (1 for a verbatim copy; at least
    ``least_score``, or less where ``long_run`` words of a longer item are copied) and ``first_word``, about where the passage begins.  Every
    item is compared with every document, a block of items at a time; null and
    empty texts match nothing, and items of equal text each get their rows.
    A repeated document gets its rows once for each time it is there, as do texts under one id.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[doc_id].cast("long").alias("id"), docs[text].alias("text"))
    wanted = items.select(items[item_id].cast("long").alias("id"), items[item_text].alias("text")).where("text is not null")
    schema = "doc_id long, item_id long, score double, first_word long"
    found = spark.createDataFrame([], schema)
    rows, n_docs = wanted.toLocalIterator(), texts.count()
    while block := list(islice(rows, settings.block_items)):
        known = Items([(r["id"], r["text"]) for r in block], settings.ngram)
        if known.words:
            known.keep_seeds(corpus_counts(texts, known), n_docs, settings)
            found = found.unionByName(map_rows(texts, schema, aligner(spark.sparkContext.broadcast(known), settings)))
    return found


def corpus_counts(texts: DataFrame, items: Items) -> dict[int, int]:
    """How often each n-gram of the items occurs in the corpus."""
    shared = texts.sparkSession.sparkContext.broadcast(items)

    def start():
        def compute(part: pa.RecordBatch):
            own = shared.value
            codes = [own.hits(own.read(t.as_py()))[1] for t in part.column(1)]
            values, counts = np.unique(np.concatenate(codes), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts.astype(np.int64))], names=["code", "n"])

        return compute

    totals = map_rows(texts, "code long, n long", start).groupBy("code").agg(F.sum("n").alias("n"))
    return {r["code"]: r["n"] for r in totals.toLocalIterator()}


def aligner(shared, settings: AlignmentSettings):
    def start():
        def compute(part: pa.RecordBatch):
            rows = [
                (doc, item, score, first)
                for doc, text in zip(part.column(0).to_pylist(), part.column(1), strict=True)
                for item, score, first in shared.value.matches(text.as_py(), settings)
            ]
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "score", "first_word"])

        return compute

    return start
