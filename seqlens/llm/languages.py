"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  A trigram's vector binds
(multiplies) those of its letters, each rotated by its place, and a text's
vector bundles (adds) its trigrams.  A language's prototype bundles the texts
known to be in it; a text is given the language whose prototype has the
greatest cosine with its own vector.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqlens.llm.batches import add_columns, map_rows

DIMENSIONS = 512
LETTERS = 64  # 0 separates words, 1-26 are a-z, the others share the rest
TRIGRAMS = LETTERS**3
BLOCK_CHARS = 1 << 19


class Letters:
    """Letter numbers of code points, and trigram vectors."""

    @cached_property
    def numbers(self) -> np.ndarray:
        """Letter number by code point; anything but a letter is 0."""
        points = np.arange(0x110000)
        letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.bool_, 0x110000)
        low = np.fromiter((ord(chr(c).lower()[0]) for c in range(0x110000)), np.int64, 0x110000)
        latin = (low >= 97) & (low <= 122)
        other = 27 + (low * 2654435761 >> 7) % (LETTERS - 27)
        return np.where(letter[points], np.where(latin, low - 96, other), 0).astype(np.int32)

    @cached_property
    def vectors(self) -> np.ndarray:
        return np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))

    def trigram_vectors(self, codes: np.ndarray) -> np.ndarray:
        first, second, third = codes // LETTERS**2, codes // LETTERS % LETTERS, codes % LETTERS
        v = self.vectors
        return (np.roll(v, 2, axis=1)[first] * np.roll(v, 1, axis=1)[second] * v[third]).astype(np.float32)

    def count(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Trigram codes found, their counts per text, and whether each text has a letter."""
        sizes = np.array([len(t) for t in texts]) + 2
        points = np.frombuffer(("\n" + "\n\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = self.numbers[points]
        keep = np.append(True, (letters[1:] > 0) | (letters[:-1] > 0))  # one separator between words
        owner = np.repeat(np.arange(len(texts)), sizes)[keep]
        letters = letters[keep]
        codes = (letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:]
        owner = np.where(letters[1:-1] > 0, owner[1:-1], -1)  # the middle one is a letter, so all are of one text
        codes, owner = codes[owner >= 0], owner[owner >= 0]
        seen = np.zeros(TRIGRAMS, np.bool_)
        seen[codes] = True
        found = np.flatnonzero(seen)
        slot = np.zeros(TRIGRAMS, np.int64)
        slot[found] = np.arange(len(found))
        counts = np.bincount(owner * len(found) + slot[codes], minlength=len(texts) * len(found))
        counts = counts.reshape(len(texts), len(found)).astype(np.float32)
        return found, counts, np.bincount(owner, minlength=len(texts)) > 0


LETTER_TABLE = Letters()


def blocks(texts: pa.Array):
    """Runs of texts of bounded total length (a longer one alone)."""
    held, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        if held and (size + len(text) > BLOCK_CHARS or len(held) >= 256):
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Prototype of each language from all texts whose ``lang`` is known.

    Tasks add up trigram counts per language; a prototype is the sum of the
    trigram vectors so often.  Null languages are left out.
    """

    def start():
        def compute(part: pa.RecordBatch):
            langs = np.array(part.column(1).to_pylist(), object)
            at = 0
            for texts in blocks(part.column(0)):
                found, counts, _ = LETTER_TABLE.count(texts)
                counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
                here = langs[at : at + len(texts)]
                at += len(texts)
                names = sorted(set(here))
                sums = [counts[here == name].sum(axis=0) @ LETTER_TABLE.trigram_vectors(found) for name in names]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()), pa.array([s.astype(float) for s in sums], pa.list_(pa.float64()))],
                    names=["lang", "bundle"],
                )

        return compute

    known = docs.where(F.col(lang).isNotNull()).select(docs[text], docs[lang])
    bundles = map_rows(known, "lang string, bundle array<double>", start)
    sums = (
        bundles.select("lang", F.posexplode("bundle").alias("k", "v")).groupBy("lang", "k").agg(F.sum("v").alias("v"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("k", "v"))).alias("v"))
    )
    return {r["lang"]: np.array([x["v"] for x in r["v"]]) for r in sums.orderBy("lang").collect()}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text",
             lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the language of each whole text and its cosine, clipped to 0 to 1.

    Texts that are null or have no letter, and all texts when no language is
    known, get ``und`` and 0; of equally near languages the first by name wins.
    Columns already named like the new ones are replaced.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] / max(np.linalg.norm(prototypes[n]), 1e-12) for n in names], np.float32)

    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            langs, scores = [], []
            for held in blocks(texts):
                found, counts, lettered = LETTER_TABLE.count(held)
                vectors = counts @ LETTER_TABLE.trigram_vectors(found)
                cosines = vectors @ matrix.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
                best = cosines.argmax(axis=1)
                langs += [names[b] if ok else "und" for b, ok in zip(best, lettered, strict=True)]
                scores.append(np.where(lettered, np.clip(cosines.max(axis=1), 0, 1), 0))
            return [pa.array(langs, pa.string()), pa.array(np.concatenate(scores), pa.float64())]

        def unknown(texts: pa.Array) -> list[pa.Array]:
            return [pa.array(["und"] * len(texts)), pa.array([0.0] * len(texts))]

        return compute if names else unknown

    return add_columns(docs, [text], [T.StructField(lang, T.StringType()), T.StructField(score, T.DoubleType())], start)
