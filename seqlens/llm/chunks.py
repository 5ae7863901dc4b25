"""Repeated chunks: texts are cut where their own content says so, and each chunk is kept once.

A gear hash rolls over the last 32 bytes; a chunk ends where it is least among
the places around.  The cut points depend on nearby bytes alone, so text that was
inserted or removed elsewhere does not shift them, and a copied passage falls into
the same chunks but for its first and last one.  No other cut lies near a least
place, so chunks have a minimum length and every one of them is looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from seqlens.llm.batches import map_rows
from seqlens.llm.repeats import begins_later, running_least
from seqlens.llm.spans import cut_ranges, text_bytes, text_version
from seqlens.llm.words import mix

GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint64).astype(np.uint32)
LEAST = 40  # bytes of a chunk, unless the whole text is shorter; twice as many on average


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where the chunks of a text end."""
    if len(data) < 2 * LEAST:
        return np.full(min(1, len(data)), len(data))
    rolled = GEAR[data]
    for width in (1, 2, 4, 8, 16):  # the hash of 2 * width bytes from two of width bytes
        rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint32(width))
    place = np.arange(len(data), dtype=np.uint64)
    least = running_least(rolled.astype(np.uint64) << np.uint64(32) | place, 2 * LEAST - 1)[:-1]
    cuts = np.flatnonzero(least & np.uint64((1 << 32) - 1) == place[LEAST - 1 : LEAST - 1 + len(least)]) + LEAST
    return np.append(cuts, len(data))


def file_chunks(part: pa.RecordBatch) -> pa.RecordBatch:
    """``high``, ``low`` (digest), ``id``, ``version``, ``first``, ``last`` of the chunks of some documents.

    A chunk already met at an earlier place here is a repeat: its ``low`` is null
    and its ``high`` spreads it.
    """
    digests, ids, versions, firsts, lasts = [], [], [], [], []
    for doc, version, value in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2), strict=True):
        data = text_bytes(value)
        ends = chunk_ends(np.frombuffer(data, np.uint8)).tolist()
        for a, b in zip([0, *ends], ends, strict=False):
            digests.append(xxhash.xxh3_128_digest(data[a:b]))
            ids.append(doc)
            versions.append(version)
            firsts.append(a)
            lasts.append(b)
    digest = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
    doc, first = np.array(ids, np.int64), np.array(firsts, np.int64)
    order = np.lexsort((first, doc, digest[:, 1], digest[:, 0]))
    same, again = np.zeros((2, len(doc)), np.bool_)
    same[1:] = (digest[order[1:]] == digest[order[:-1]]).all(axis=1)
    again[order] = begins_later(same, doc[order], first[order])
    high = np.where(again, mix((doc * 1000003 + first).view(np.uint64)).view(np.int64), digest[:, 0])
    places = [pa.array(doc), pa.array(versions, pa.int64()), pa.array(first), pa.array(lasts, pa.int64())]
    columns = [pa.array(high), pa.array(digest[:, 1], mask=again), *places]
    return pa.RecordBatch.from_arrays(columns, names=["high", "low", "id", "version", "first", "last"])


def later_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of chunks sorted by digest and place, all that begin after the first of their digest.

    Only that first chunk is carried from batch to batch, however many copies follow.
    """
    lead: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([*lead, batch])
        high, low = table.column("high").to_numpy(), table.column("low")
        known, value = low.is_valid().to_numpy(), low.fill_null(0).to_numpy()
        same = np.append(False, (high[1:] == high[:-1]) & (value[1:] == value[:-1]) & known[1:] & known[:-1])
        again = ~known | begins_later(same, table.column("id").to_numpy(), table.column("first").to_numpy())
        yield from table.select(["id", "version", "first", "last"]).filter(pa.array(again)).combine_chunks().to_batches()
        first = int(np.flatnonzero(~same)[-1])
        lead = table.slice(first, 1).to_batches() if known[first] else []


def remove_repeated_chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep_characters: bool = True) -> DataFrame:
    """Cut every chunk that occurs in an earlier document or earlier in the same one.

    Returns what ``spans.cut_ranges`` does.  Null texts count as empty;
    documents with a null id stay as they are.  Rows that share an id are
    treated as in ``repeats.remove_repeats``.
    """
    version = text_version(docs, doc_id, text)
    texts = docs.select(docs[doc_id].cast("long").alias("id"), version.alias("version"), docs[text].alias("text"))
    chunks = map_rows(
        texts.where("id is not null"), "high long, low long, id long, version long, first long, last long",
        lambda: lambda part: iter([file_chunks(part)]),
    )
    chunks = chunks.repartition("high").sortWithinPartitions("high", "low", "id", "first")
    found = chunks.mapInArrow(later_copies, "id long, version long, first long, last long")
    return cut_ranges(docs, found, version, doc_id, text, keep_characters)
