"""Byte-pair encoding as an automaton over tokens.

A sequence of tokens is the encoding of its text exactly when every two
neighbours may stand side by side.  That relation is a deterministic automaton
whose state is the last token read.  It is built from the merge list, one
gadget per merge ``u v -> w``: ``w`` leads where ``v`` led, is entered from
wherever ``u`` was entered, and the arc from ``u`` over ``v`` is cut.  Tokens
whose arcs are still alike share a state and an input class, so the table has
about as many rows and columns as there are left and right merge partners.

Encoding a word walks its prefixes: each prefix has one accepted path, so the
token that ends it is the one that the state before it lets through.  Decoding
writes the labels of the arcs.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from seqlens.llm.batches import add_columns

CACHED_WORDS = 200_000
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"


def byte_letters() -> list[str]:
    """The printable stand-in for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class Transitions:
    """The growing table of arcs: a bit for each state of the last token and class of the next one."""

    def __init__(self, n_tokens: int):
        self.state = np.zeros(n_tokens, np.int32)
        self.label = np.zeros(n_tokens, np.int32)
        self.bits = np.full((256, 32), 255, np.uint8)
        self.state_users, self.label_users = [0], [0]

    def column(self, label: int) -> np.ndarray:
        """1 for each state that lets the class through."""
        return self.bits[:, label >> 3] >> (7 - (label & 7)) & 1

    def may_follow(self, a: int, b: int) -> bool:
        return bool(self.bits[self.state[a], self.label[b] >> 3] & 128 >> (self.label[b] & 7))

    def add_base(self, token: int) -> None:
        self.state_users[0] += 1
        self.label_users[0] += 1

    def cut(self, a: int, b: int) -> None:
        """Remove the arc from ``a`` over ``b``, splitting off whatever they share with other tokens."""
        s, c = int(self.state[a]), int(self.label[b])
        if self.state_users[s] > 1:
            self.state_users[s] -= 1
            self.state_users.append(1)
            new = len(self.state_users) - 1
            if new == len(self.bits):
                self.bits = np.vstack([self.bits, np.full_like(self.bits, 255)])
            self.bits[new] = self.bits[s]
            self.state[a] = s = new
        if self.label_users[c] > 1:
            self.label_users[c] -= 1
            self.label_users.append(1)
            new = len(self.label_users) - 1
            if new == 8 * self.bits.shape[1]:
                self.bits = np.hstack([self.bits, np.full_like(self.bits, 255)])
            # A new class is let through by every state until here.
            self.bits[:, new >> 3] ^= (1 - self.column(c)) << (7 - (new & 7))
            self.label[b] = c = new
        self.bits[s, c >> 3] &= 255 - (128 >> (c & 7))

    def merge(self, u: int, v: int, w: int) -> bool:
        """Add the gadget of ``u v -> w``; False if ``u v`` can no longer occur, so ``w`` never does."""
        if not self.may_follow(u, v):
            return False
        self.state[w], self.label[w] = self.state[v], self.label[u]
        self.state_users[self.state[w]] += 1
        self.label_users[self.label[w]] += 1
        self.cut(u, v)
        if u == v:  # runs pair up from the left: a lone token never precedes a pair
            self.cut(u, w)
        return True


@dataclass
class Automaton:
    """A compiled vocabulary, small enough to send to every task.

    ``arcs`` gives for each token's text its id, the byte and bit of its input
    class in a state's row, and the row of the state it leads to.
    """

    arcs: dict[str, tuple[int, int, int, bytes]]
    start: bytes
    specials: dict[str, int]
    suffix: str
    longest: int

    @cached_property
    def encoder(self) -> TextEncoder:
        """One encoder for each process, so that later tasks find known words."""
        return TextEncoder(self)

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one pre-split word in byte letters."""
        n, find, longest = len(word), self.arcs.get, self.longest
        closed = b"\0" * len(self.start)
        rows, last, back = [self.start], [0], [0]
        for end in range(1, n + 1):
            for begin in range(end - 1, max(-1, end - 1 - longest), -1):
                arc = find(word[begin:end] if end < n else word[begin:] + self.suffix)
                if arc is not None and rows[begin][arc[1]] & arc[2]:
                    last.append(arc[0])
                    back.append(begin)
                    rows.append(arc[3])
                    break
            else:
                last.append(-1)
                back.append(0)
                rows.append(closed)
        out = []
        while n:
            if last[n] < 0:
                raise ValueError(f"the vocabulary has no path for {word[:80]!r}")
            out.append(last[n])
            n = back[n]
        return out[::-1]


def read_tokenizer(path: str) -> dict:
    with open(path, encoding="utf-8") as f:
        return json.load(f)


def arc_labels(tokenizer_path: str) -> list[str]:
    """The text of each token by id."""
    spec = read_tokenizer(tokenizer_path)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    labels = [""] * (max(ids.values()) + 1)
    for text, i in ids.items():
        labels[i] = text
    return labels


def compile_automaton(tokenizer_path: str) -> Automaton:
    """Build the automaton of a tokenizer file (JSON) with byte letters and a word-end suffix."""
    spec = read_tokenizer(tokenizer_path)
    model = spec["model"]
    vocab: dict[str, int] = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    n = max(vocab.values()) + 1
    table = Transitions(n)
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    merged = [u + v for u, v in pairs]
    if len(set(merged)) != len(merged):
        raise ValueError("two merges make the same token")
    made = set(merged)
    reachable = {t: i for t, i in vocab.items() if t not in made}
    for i in reachable.values():
        table.add_base(i)
    for (u, v), w in zip(pairs, merged, strict=True):
        if u in reachable and v in reachable and table.merge(vocab[u], vocab[v], vocab[w]):
            reachable[w] = vocab[w]
    specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    width = (len(table.label_users) + 7) // 8
    rows = [r[:width].tobytes() for r in table.bits[: len(table.state_users)]]
    arcs = {
        t: (i, int(table.label[i]) >> 3, 128 >> (int(table.label[i]) & 7), rows[table.state[i]])
        for t, i in reachable.items()
    }
    return Automaton(arcs, b"\xff" * width, specials, suffix, max(map(len, reachable)))


class TextEncoder:
    """Whole texts to token ids: normalise, split into words, look words up or walk the automaton."""

    def __init__(self, automaton: Automaton):
        self.automaton = automaton
        self.letters = byte_letters()
        self.seen: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.special = re.compile("(" + "|".join(map(re.escape, automaton.specials)) + ")") if automaton.specials else None
        self.ascii_words = re.compile(CONTRACTIONS + r"|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII).findall
        self.words = regex.compile(CONTRACTIONS + r"|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall

    def split(self, text: str) -> list[str]:
        if text.isascii():
            return self.ascii_words(text.lower())
        text = unicodedata.normalize("NFC", text)
        return self.words(text.replace("Σ", "σ").lower())  # letter by letter: no final form of sigma

    def encode_plain(self, text: str) -> bytes:
        words = self.split(text)
        seen = self.seen
        try:
            return b"".join([seen[w] for w in words])
        except KeyError:
            pass
        out = []
        for w in words:
            ids = seen.get(w)
            if ids is None:
                ids = self.older.get(w) or self.walk(w)
                if len(w) < 64:
                    seen[w] = ids
            out.append(ids)
        if len(seen) >= CACHED_WORDS:  # words not met again since the last turn are forgotten
            self.older, self.seen = seen, {}
        return b"".join(out)

    def walk(self, word: str) -> bytes:
        mapped = word if word.isascii() and word.isprintable() else "".join([self.letters[b] for b in word.encode()])
        ids = self.automaton.encode_word(mapped)
        return struct.pack(f"={len(ids)}i", *ids)

    def encode(self, text: str | None) -> bytes:
        """Ids as packed 32-bit integers; a null text has none."""
        if not text:
            return b""
        if self.special is None or not self.special.search(text):
            return self.encode_plain(text)
        ids = self.automaton.specials
        return b"".join(
            np.int32(ids[part]).tobytes() if i % 2 else self.encode_plain(part)
            for i, part in enumerate(self.special.split(text))
        )


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add ``ids``, the token ids (array of int) of each whole text.

    Null and empty texts get an empty array.  A column already named like
    ``ids`` is replaced; all others are kept.  The tokenizer file is read on
    the driver and its compiled automaton sent to the tasks once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(compile_automaton(tokenizer_path))

    def start():
        encoder = shared.value.encoder

        def compute(texts: pa.Array) -> list[pa.Array]:
            packed = [encoder.encode(t.as_py()) for t in texts]
            offsets = np.zeros(len(packed) + 1, np.int32)
            np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
            values = pa.array(np.frombuffer(b"".join(packed), np.int32))
            return [pa.ListArray.from_arrays(pa.array(offsets), values)]

        return compute

    return add_columns(docs, [text], [T.StructField(ids, T.ArrayType(T.IntegerType()))], start)


def decode(docs: DataFrame, tokenizer_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``, the labels of each row's token ids joined by spaces.

    Null or empty id lists give an empty text.  A column already named like
    ``decoded`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(arc_labels(tokenizer_path))

    def start():
        labels = pa.array(shared.value, pa.string())

        def compute(lists: pa.Array) -> list[pa.Array]:
            lists = pc.fill_null(lists, pa.scalar([], lists.type)) if lists.null_count else lists
            offsets = pc.subtract(lists.offsets, lists.offsets[0])
            words = pa.ListArray.from_arrays(offsets, labels.take(lists.flatten()))
            return [pc.binary_join(words, " ")]

        return compute

    return add_columns(docs, [ids], [T.StructField(decoded, T.StringType())], start)
