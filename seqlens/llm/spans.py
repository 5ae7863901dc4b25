"""Cut byte ranges out of texts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqlens.llm.batches import map_rows, without


def text_bytes(value: pa.Scalar) -> bytes:
    text = value.as_py()
    return text.encode("utf-8", "surrogatepass") if text else b""


def text_version(docs: DataFrame, doc_id: str, text: str) -> Column:
    """Tells the texts of one id apart: a hash of the text, or 0 for all rows if no id has two texts."""
    digest = F.xxhash64(docs[text])
    ids = docs.where(docs[doc_id].cast("long").isNotNull()).groupBy(docs[doc_id].cast("long"))
    several = ids.agg(F.min(digest).alias("lo"), F.max(digest).alias("hi")).where("lo < hi")
    return F.lit(0).cast("long") if several.isEmpty() else digest


def covered(ranges: list[dict]) -> list[tuple[int, int]]:
    """Overlapping and touching byte ranges joined into maximal ones."""
    spans: list[tuple[int, int]] = []
    for first, last in sorted((r["first"], r["last"]) for r in ranges):
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(last, spans[-1][1]))
        else:
            spans.append((first, last))
    return spans


def whole_characters(data: bytes, first: int, last: int) -> tuple[int, int]:
    """The largest part of a byte range that cuts no UTF-8 character."""
    while first < last and data[first] & 0xC0 == 0x80:
        first += 1
    while first < last < len(data) and data[last] & 0xC0 == 0x80:
        last -= 1
    return first, last


def cut_ranges(
    docs: DataFrame, ranges: DataFrame, version: Column, doc_id: str, text: str, keep_characters: bool = True
) -> DataFrame:
    """Cut the byte ranges (``id``, ``version``, ``first``, ``last``) out of the documents of those ids and versions.

    Returns the columns of ``docs`` with what is left of ``text``, and
    ``n_bytes`` (size before) and ``spans`` (array of ``start``, ``end`` in
    bytes, of what was cut); columns already named so are replaced.  With
    ``keep_characters`` a span shrinks to whole characters; without, ``text``
    becomes binary.
    """
    own = ranges.groupBy("id", "version").agg(F.collect_list(F.struct("first", "last")).alias("_ranges"))
    rows = without(docs, ["n_bytes", "spans", "_ranges"])
    same = (rows[doc_id].cast("long") == own["id"]) & (version == own["version"])
    rows = rows.join(own, same, "left").drop(own["id"], own["version"])
    kind = T.BinaryType() if not keep_characters else T.StringType()
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    fields = [T.StructField(f.name, kind) if f.name == text else f for f in rows.schema.fields[:-1]]
    schema = T.StructType([*fields, T.StructField("n_bytes", T.LongType()), T.StructField("spans", span)])
    place = rows.columns.index(text)

    def start():
        def compute(part: pa.RecordBatch):
            sizes, spans, kept = [], [], []
            for value, found in zip(part.column(place), part.column(part.num_columns - 1).to_pylist(), strict=True):
                data = text_bytes(value)
                cut = covered(found or [])
                if keep_characters:
                    cut = [s for s in (whole_characters(data, *s) for s in cut) if s[0] < s[1]]
                edges = [0, *(e for s in cut for e in s), len(data)]
                sizes.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in cut])
                kept.append(b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]))
            left = pa.array(kept, pa.binary())
            columns = part.columns[:-1]
            columns[place] = left.cast(pa.string()) if keep_characters else left
            cuts = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sizes, pa.int64()), cuts], names=schema.names)

        return compute

    return map_rows(rows, schema, start)
