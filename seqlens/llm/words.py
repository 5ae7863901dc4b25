"""Words and word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

#: Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces.
FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words; ASCII punctuation only separates."""
    return text.encode("utf-8", "surrogatepass").translate(FOLD).split() if text else []


def words(text: str | None) -> list[bytes]:
    """Runs of bytes other than ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_hashes(items: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, items)), ">u8").astype(np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words, in order; a shorter text is one run of its own length."""
    n = min(n, len(hashes))
    if n == 0:
        return hashes
    out = np.full(len(hashes) - n + 1, n, np.uint64)
    for k in range(n):
        out = out * MULTIPLIER + hashes[k : len(hashes) - n + 1 + k]
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def set_digest(values: np.ndarray) -> int:
    """A 63-bit digest of a sorted array."""
    return xxhash.xxh3_64_intdigest(values.tobytes()) >> 1


def shingle_set(text: str | None, n: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word shingles of a text; empty without words."""
    return distinct(ngram_hashes(word_hashes(words(text)), n))
