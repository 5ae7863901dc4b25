"""Arrow batches of bounded size: add computed columns, or map rows to new rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``max_bytes`` each (a single larger row stays whole)."""
    n = batch.num_rows
    if n == 0:
        return
    if batch.nbytes <= max_bytes or n == 1:
        yield batch
        return
    half = n // 2
    yield from slices(batch.slice(0, half), max_bytes)
    yield from slices(batch.slice(half), max_bytes)


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` less any column that is named, in any case, like one of ``names``."""
    taken = {n.lower() for n in names}
    return df.select(*[df[c] for c in df.columns if c.lower() not in taken])


def add_columns(df: DataFrame, inputs: list[str], fields: list[T.StructField], start: Callable) -> DataFrame:
    """Append ``fields`` computed from the ``inputs`` columns, batch by batch.

    ``start()`` runs once per task and returns a function from the input
    Arrow arrays to one Arrow array per field.  Columns of ``df`` that already
    bear a new field's name are replaced, unless they are inputs, which the
    caller must not name alike.
    """
    kept = without(df, [f.name for f in fields])
    schema = T.StructType([*kept.schema.fields, *fields])
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch):
                made = compute(*[part.column(part.schema.get_field_index(c)) for c in inputs])
                yield pa.RecordBatch.from_arrays([*part.columns, *made], names=names)

    return kept.mapInArrow(run, schema)


def map_rows(df: DataFrame, schema: str | T.StructType, start: Callable) -> DataFrame:
    """Map bounded batches to new rows; ``start()`` gives a generator function over a record batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch):
                yield from compute(part)

    return df.mapInArrow(run, schema)
