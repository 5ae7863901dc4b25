"""Repeated passages: bytes of a text that lie in a 100-byte string which starts earlier in the collection.

Every window of 100 bytes is filed under its anchor, the 24-byte piece of least
hash within it.  Equal windows have equal anchors, and neighbouring windows
mostly share one, so a text becomes a few stretches, each with one anchor, and
only stretches with the same anchor have to be compared.

* A stretch whose bytes occurred before is repeated as a whole.
* Stretches that share an anchor but differ are laid one below the other, with
  their anchors in one column.  Their suffixes are then sorted column by column
  from the last: each round puts one more symbol in front of every suffix and
  updates their order, the column of the Burrows-Wheeler transform that those
  symbols make in it, and the lengths of the common prefixes.  Equal windows
  begin in the same column, so only the newest suffix of each stretch has to be
  kept.  Neighbours with 100 bytes in common begin equal windows; all but the
  earliest are repeats.
* Where very many stretches share an anchor, as at the edges of a passage that
  stands in many different texts, each of their windows is filed under its own
  content instead, which spreads them over the cluster.

The order passes from stage to stage as sorted shuffle files, which tasks read
once from front to back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlens.llm.batches import map_rows
from seqlens.llm.spans import cut_ranges, text_bytes, text_version
from seqlens.llm.words import MULTIPLIER, mix
from seqlens.operators.ranking import pin

WINDOW = 100
PIECE = 24
MAX_PLACES = (1 << 24) - 256  # of a text hashed at a time; places take 24 bits
SPAN = WINDOW - PIECE + 1
SLICE = 1 << 18  # bytes of text hashed at a time
BLOCK_ROWS = 30_000  # stretches sorted at a time, and the rest of their last group
CROWD = 4_000  # differing stretches with one anchor that are still compared with each other


def piece_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the 24 and of the 64 bytes from each position (shorter at the end of ``data``)."""
    data = np.append(data, np.zeros(63, np.uint8))
    h, kept = data.astype(np.uint64) + np.uint64(1), {}
    for width in (1, 2, 4, 8, 16, 32):
        h = h[:-width] * (MULTIPLIER + np.uint64(2 * width)) + h[width:]
        h ^= h >> np.uint64(31)
        kept[2 * width] = h
    short = kept[16][: len(h)] * MULTIPLIER + kept[8][16 : 16 + len(h)]
    return mix(short), h


def running_least(values: np.ndarray, span: int) -> np.ndarray:
    """The least of every ``span`` neighbours."""
    width = 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - span + width], values[span - width :])


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor hash, content hash, first window, number of windows, place of the anchor.

    ``data`` holds texts one after the other, ``ends`` where each ends.
    """
    if len(data) < WINDOW:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    short, long = piece_hashes(data)
    place = np.arange(len(data), dtype=np.uint64)
    least = running_least((short >> np.uint64(24) << np.uint64(24) | place)[: len(short)], SPAN)
    anchor = (least & np.uint64((1 << 24) - 1)).astype(np.int64)[: len(data) - WINDOW + 1]
    starts = np.append(0, ends[:-1])
    for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
        anchor[max(a, b - WINDOW + 1) : b] = -1  # no window begins here
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    count = np.diff(np.append(first, len(anchor)))
    first, count = first[anchor[first] >= 0], count[anchor[first] >= 0]
    size = count + WINDOW - 1
    content = long[first]
    for at in (first + (size - 64) // 2, first + size - 64):
        content = mix(content * MULTIPLIER + long[at])
    content = mix(content + size.astype(np.uint64))
    return short[anchor[first]].view(np.int64), content.view(np.int64), first, count, anchor[first] - first


def begins_later(same: np.ndarray, doc: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether a row begins after the first row of its run; ``same`` marks rows equal to the one before.

    Rows of a run are sorted by place.  Rows that were delivered twice begin at
    the same place, so neither is later.
    """
    lead = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
    return (doc != doc[lead]) | (first != first[lead])


def first_met(key, content, doc, version, first, windows, anchor) -> pa.RecordBatch:
    """Stretches as a batch in which only the first of equal bytes keeps its content hash.

    Later ones are repeats already, and get a key that spreads them.
    """
    order = np.lexsort((first, doc, content, key))
    same, again = np.zeros((2, len(key)), np.bool_)
    same[1:] = (key[order[1:]] == key[order[:-1]]) & (content[order[1:]] == content[order[:-1]])
    again[order] = begins_later(same, doc[order], first[order])
    key = np.where(again, mix((doc * 1000003 + first).view(np.uint64)).view(np.int64), key)
    columns = [pa.array(key), pa.array(content, mask=again), pa.array(doc), pa.array(version), pa.array(first)]
    small = [pa.array(windows.astype(np.int16)), pa.array(anchor.astype(np.int16))]
    names = ["key", "content", "id", "version", "first", "windows", "anchor"]
    return pa.RecordBatch.from_arrays([*columns, *small], names=names)


def file_stretches(part: pa.RecordBatch) -> pa.RecordBatch:
    """The stretches of some documents: ``key``, ``content``, ``id``, ``version``, ``first``, ``windows``, ``anchor``."""
    ids, versions = (part.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
    texts = [text_bytes(t) for t in part.column(2)]
    found, k = [], 0
    while k < len(texts):
        begin, size = k, 0
        while k < len(texts) and (size == 0 or size + len(texts[k]) <= SLICE):
            size += len(texts[k])
            k += 1
        ends = np.cumsum([len(t) for t in texts[begin:k]])
        for low in range(0, max(1, size - WINDOW + 1), MAX_PLACES):  # a longer text in overlapping parts
            data = np.frombuffer(b"".join(texts[begin:k]), np.uint8)[low : low + MAX_PLACES + WINDOW - 1]
            key, content, first, windows, anchor = stretches(data, np.minimum(ends - low, len(data)))
            doc = np.searchsorted(ends, first + low, side="right")
            starts = ends - [len(t) for t in texts[begin:k]]
            found.append((key, content, ids[begin + doc], versions[begin + doc], first + low - starts[doc], windows, anchor))
    return first_met(*(np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)))


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows in which no run of equal first-column values is cut."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            table = pa.Table.from_batches(held)
            key = table.column(0).to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if cut:
                yield table.slice(0, cut)
                held, count = table.slice(cut).to_batches(), len(key) - cut
    if count:
        yield pa.Table.from_batches(held)


def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted stretches keep repeats (null key) and those that share an anchor with other content.

    A stretch that begins a run of equal ones waits for the next such, which
    tells whether its anchor has other content; nothing else is held.
    """
    names = ["key", "id", "version", "first", "windows", "anchor"]
    waiting: list[pa.RecordBatch] = []
    shares = False  # whether the waiting stretch has the anchor of the one before it
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([*waiting, batch])
        key, content = table.column("key").to_numpy(), table.column("content")
        known = content.is_valid().to_numpy()
        value = content.fill_null(0).to_numpy()
        doc, version, first = (table.column(c).to_numpy() for c in ("id", "version", "first"))
        same = np.append(False, (key[1:] == key[:-1]) & (value[1:] == value[:-1]) & known[1:] & known[:-1])
        again = ~known | begins_later(same, doc, first)
        twice = same & np.append(False, (doc[1:] == doc[:-1]) & (version[1:] == version[:-1]) & (first[1:] == first[:-1]))
        lead = np.flatnonzero(~again & ~twice)
        mixed = np.zeros(len(key), np.bool_)
        if len(lead):
            joined = np.append(shares and bool(waiting), key[lead[1:]] == key[lead[:-1]])
            mixed[lead] = joined | np.append(joined[1:], False)
            mixed[lead[-1]] = False  # decided with the next batch
            waiting, shares = table.slice(int(lead[-1]), 1).to_batches(), bool(joined[-1])
        kept = table.select(names).set_column(0, "key", pa.array(key, mask=again))
        yield from kept.filter(pa.array(again | mixed)).combine_chunks().to_batches()
    if shares:
        yield from pa.Table.from_batches(waiting).select(names).to_batches()


def equal_windows(group: np.ndarray, place: np.ndarray, texts: list[bytes], anchor: np.ndarray) -> np.ndarray:
    """For each stretch and column, whether an earlier stretch of its group has the same window there.

    ``group`` is sorted; ``place`` ranks the stretches by where their anchors lie.
    Column ``SPAN - 1`` holds the anchors.
    """
    n, columns = len(texts), SPAN + WINDOW - 1
    symbols = np.zeros((columns, n), np.int16)  # 0: outside the stretch
    for k, (text, at) in enumerate(zip(texts, anchor.tolist(), strict=True)):
        symbols[SPAN - 1 - at : SPAN - 1 - at + len(text), k] = np.frombuffer(text, np.uint8).astype(np.int16) + 1
    order, common = np.arange(n), np.zeros(n, np.int64)  # common prefix with the suffix before
    new_group = np.append(True, group[1:] != group[:-1])
    base = np.cumsum(new_group) * 512
    repeats = np.zeros((columns, n), np.bool_)
    for column in range(columns - 1, -1, -1):
        transform = symbols[column][order]
        moved = np.argsort(base + transform, kind="stable")  # groups keep their places
        now = transform[moved]
        same = np.append(False, (now[1:] == now[:-1]) & (now[1:] > 0)) & ~new_group
        at = np.flatnonzero(same)
        if len(at):
            # The common prefix of two suffixes is the least one between their old places.
            bounds = np.stack([moved[at - 1] + 1, moved[at] + 1], axis=1).ravel()
            least = np.minimum.reduceat(np.append(common, 0), bounds)[::2]
            common = np.zeros(n, np.int64)
            common[at] = least + 1
        else:
            common = np.zeros(n, np.int64)
        order = order[moved]
        if column < SPAN:
            run = np.flatnonzero(common < WINDOW)
            earliest = np.repeat(np.minimum.reduceat(place[order], run), np.diff(np.append(run, n)))
            repeats[column, order] = place[order] > earliest
    return repeats


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows (``id``, ``version``, ``first``, ``windows``) among sorted stretches with their bytes."""
    for table in whole_groups(batches, BLOCK_ROWS):
        key, doc, first, anchor = (table.column(c).to_numpy() for c in ("key", "id", "first", "anchor"))
        version, spot = table.column("version").to_numpy(), first + anchor
        order, place = np.lexsort((spot, doc)), np.zeros(len(key), np.int64)
        place[order[1:]] = np.cumsum((np.diff(doc[order]) != 0) | (np.diff(spot[order]) != 0))
        repeats = equal_windows(key, place, table.column("bytes").to_pylist(), anchor)
        edges = np.diff(np.pad(repeats.astype(np.int8), ((1, 1), (0, 0))), axis=0).T
        row, begin = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1]
        at = first[row] + begin - (SPAN - 1 - anchor[row])
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[row]), pa.array(version[row]), pa.array(at), pa.array((end - begin).astype(np.int16))],
            names=["id", "version", "first", "windows"],
        )


def fetch(part: pa.RecordBatch) -> pa.RecordBatch:
    """The bytes of the listed stretches of each document (``id``, ``version``, ``text``, ``wanted``)."""
    rows = []
    ids, versions, found = (part.column(c).to_pylist() for c in (0, 1, 3))
    for doc, version, text, wanted in zip(ids, versions, part.column(2), found, strict=True):
        data = text_bytes(text)
        rows += [
            (w["key"], doc, version, w["first"], w["anchor"], data[w["first"] : w["first"] + w["windows"] + WINDOW - 1])
            for w in wanted
        ]
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int16(), pa.binary())
    columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
    return pa.RecordBatch.from_arrays(columns, names=["key", "id", "version", "first", "anchor", "bytes"])


def file_windows(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Every window of the listed stretches as a stretch of its own, filed under its digest."""
    digests, places = [], []

    def filed() -> pa.RecordBatch:
        digest = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        doc, version, first = np.array(places, np.int64).T
        return first_met(digest[:, 0], digest[:, 1], doc, version, first, np.ones_like(first), np.zeros_like(first))

    ids, versions, found = (part.column(c).to_pylist() for c in (0, 1, 3))
    for doc, version, text, wanted in zip(ids, versions, part.column(2), found, strict=True):
        data = text_bytes(text)
        for w in wanted:
            for at in range(w["first"], w["first"] + w["windows"]):
                digests.append(xxhash.xxh3_128_digest(data[at : at + WINDOW]))
                places.append((doc, version, at))
            if len(places) >= SLICE:
                yield filed()
                digests.clear()
                places.clear()
    if places:
        yield filed()


def sifted(filed: DataFrame) -> DataFrame:
    """Repeats (null key) among filed stretches, and those that share a key with other content."""
    ordered = filed.repartition("key").sortWithinPartitions("key", "content", "id", "first", "version")
    return ordered.mapInArrow(sift, "key long, id long, version long, first long, windows short, anchor short")


def repeated_windows(texts: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Runs of repeated windows (``id``, ``version``, ``first``, ``windows``) in rows of ``id``, ``version`` and ``text``.

    ``crowd`` is the number of differing stretches with one anchor above which their windows are filed singly.
    """
    stretch = "key long, content long, id long, version long, first long, windows short, anchor short"
    found = pin(sifted(map_rows(texts, stretch, lambda: lambda part: iter([file_stretches(part)]))))
    alike = found.where("key is not null")
    crowded = pin(alike.groupBy("key").count().where(F.col("count") > crowd).select("key"))

    def with_texts(stretches: DataFrame) -> DataFrame:
        wanted = stretches.groupBy("id", "version").agg(F.collect_list(F.struct("key", "first", "windows", "anchor")).alias("wanted"))
        return texts.join(wanted, ["id", "version"])

    shared = map_rows(
        with_texts(alike.join(crowded, "key", "left_anti")), "key long, id long, version long, first long, anchor short, bytes binary",
        lambda: lambda part: iter([fetch(part)]),
    )
    partly = shared.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "id long, version long, first long, windows short")
    single = sifted(map_rows(with_texts(alike.join(crowded, "key", "left_semi")), stretch, lambda: file_windows))
    whole = found.unionByName(single).where("key is null").select("id", "version", "first", "windows")
    return whole.unionByName(partly)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep_characters: bool = True) -> DataFrame:
    """Cut repeated passages out of the documents; see ``spans.cut_ranges`` for what is returned.

    Null texts count as empty, texts under 100 bytes stay as they are, and so
    do documents with a null id.  Earlier is what has a smaller id, or the same
    id and a smaller start.  So a row that is present twice loses nothing to
    its copy, and of two texts under one id each loses only what starts at a
    smaller place in either.
    """
    version = text_version(docs, doc_id, text)
    texts = docs.select(docs[doc_id].cast("long").alias("id"), version.alias("version"), docs[text].alias("text"))
    last = F.col("first") + F.col("windows") + WINDOW - 1
    found = repeated_windows(texts.where("id is not null")).select("id", "version", "first", last.alias("last"))
    return cut_ranges(docs, found, version, doc_id, text, keep_characters)
