"""Toxicity: a word classifier that must not react to which group a text mentions.

A logistic model over the presence of informative words is fitted on labelled
texts.  For each text that names a group, a twin is made in which the group
term is swapped for another of the same kind; the squared difference of the two
scores (in log-odds) is added to the loss, so the model cannot learn that
mentioning a group is toxic.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqlens.llm.batches import add_columns
from seqlens.llm.words import split_words

#: Neutral words for groups of people; the words of a line can stand for one another.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "queer"),
    ("black", "white", "asian", "latino", "hispanic", "african", "european", "american"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("blind", "deaf", "disabled"),
    ("old", "young", "elderly"),
)
SLOTS = 1 << 20
STEM = 5


@dataclass(frozen=True)
class ToxicitySettings:
    max_training_rows: int = 20_000  # labelled texts read for fitting, drawn by a hash of their ids
    max_words: int = 512  # informative words and stems, besides the identity terms
    least_texts: int = 5  # training texts that they must occur in
    ridge: float = 0.5
    swap_penalty: float = 10.0
    identity_terms: tuple[tuple[str, ...], ...] = field(default=IDENTITY_TERMS)


def slot(word: bytes) -> int:
    return crc32(word) % SLOTS


def features(text: str | None) -> set[int]:
    """Slots of the distinct words of a text and of the beginnings of longer ones, which inflected forms share."""
    words = set(split_words(text))
    return {crc32(w) % SLOTS for w in words} | {crc32(w[:STEM] + b"*") % SLOTS for w in words if len(w) > STEM}


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_slots(found: list[np.ndarray], toxic: np.ndarray, settings: ToxicitySettings) -> dict[int, float]:
    """Weight of each chosen slot; slot -1 holds the intercept."""
    n = np.bincount(toxic, minlength=2)
    if not n.all():
        return {-1: float(np.log((n[1] + 0.5) / (n[0] + 0.5)))}
    groups = [[slot(t.encode()) for t in g] for g in settings.identity_terms]
    terms = list(dict.fromkeys(t for g in groups for t in g))
    mild, bad = (
        np.bincount(np.concatenate([f for f, y in zip(found, toxic, strict=True) if y == k]), minlength=SLOTS) for k in (0, 1)
    )
    total = mild + bad
    rate = total / n.sum()
    # Difference of a slot's rates in the two classes, in standard errors.
    apart = np.abs(bad / n[1] - mild / n[0]) / np.sqrt(rate * (1 - rate) * (1 / n[0] + 1 / n[1]) + 1e-12)
    apart[total < settings.least_texts] = 0
    apart[terms] = 0
    apart[[slot(t.encode()[:STEM] + b"*") for g in settings.identity_terms for t in g]] = 0  # would give the group away
    top = np.argsort(-apart, kind="stable")[: settings.max_words]
    chosen = [*terms, *top[apart[top] > 0].tolist()]
    at = np.full(SLOTS, -1)
    at[chosen] = np.arange(len(chosen))
    x = np.zeros((len(found), len(chosen) + 1), np.float32)
    x[:, -1] = 1
    for row, f in zip(x, found, strict=True):
        row[at[f][at[f] >= 0]] = 1
    swaps = np.zeros((len(chosen) + 1, len(chosen) + 1))
    for g in groups:
        for term, other in zip(g, g[1:] + g[:1], strict=True):
            twin = np.zeros(len(chosen) + 1)
            twin[at[other]], twin[at[term]] = 1, -1
            swaps += total[term] * np.outer(twin, twin)
    penalty = settings.swap_penalty * swaps + settings.ridge * np.diag([1.0] * len(chosen) + [1e-6])
    w = np.zeros(len(chosen) + 1)
    for _ in range(25):  # Newton steps on a convex loss
        p = sigmoid(x @ w)
        gradient = x.T @ (p - toxic) + penalty @ w
        step = np.linalg.solve((x * (p * (1 - p))[:, None].astype(np.float32)).T @ x + penalty + 1e-6 * np.eye(len(w)), gradient)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return dict(zip([*chosen, -1], w.tolist(), strict=True))


def fit(docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings(),
        doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> dict[int, float]:
    """Fit word weights on the labelled documents.

    At most ``max_training_rows`` labelled texts are used, those whose hashed
    ids come first; their word slots are fitted in one task.  Rows with a null
    label are left out.  Without texts of both classes the model is a constant.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1)).select(labels[doc_id].alias("id"), F.col(label).cast("int").alias("y"))
        .orderBy(F.xxhash64("id"), "id").limit(settings.max_training_rows)
    )
    texts = docs.select(docs[doc_id].alias("id"), docs[text].alias("text"))

    def start():
        def compute(column: pa.Array) -> list[pa.Array]:
            return [pa.array([list(features(t.as_py())) for t in column], pa.list_(pa.int32()))]

        return compute

    def run(part: pd.DataFrame) -> pd.DataFrame:
        found = [np.asarray(f, np.int64) for f in part["slots"]]
        model = fit_slots(found, part["y"].to_numpy(np.int64), settings)
        return pd.DataFrame({"slot": list(model), "weight": list(model.values())})

    labelled = texts.join(F.broadcast(chosen), "id").select("text", "y")
    slots = add_columns(labelled, ["text"], [T.StructField("slots", T.ArrayType(T.IntegerType()))], start)
    fitted = slots.select(F.lit(0).alias("all"), "slots", "y").groupBy("all").applyInPandas(run, "slot int, weight double")
    return {r["slot"]: r["weight"] for r in fitted.collect()} or {-1: 0.0}


def score(docs: DataFrame, model: dict[int, float], text: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``, the probability of toxicity of each whole text.

    Null and empty texts get the model's intercept.  A column already named
    like ``out`` is replaced.
    """

    def start():
        weights = np.zeros(SLOTS)
        weights[[s for s in model if s >= 0]] = [w for s, w in model.items() if s >= 0]
        known, intercept = {s for s in model if s >= 0}, model.get(-1, 0.0)

        def compute(texts: pa.Array) -> list[pa.Array]:
            odds = [intercept + weights[sorted(known & features(t.as_py()))].sum() for t in texts]
            return [pa.array(sigmoid(np.array(odds, float)), pa.float64())]

        return compute

    return add_columns(docs, [text], [T.StructField(out, T.DoubleType())], start)
