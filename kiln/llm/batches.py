"""Helpers for functions that run inside ``mapInArrow``.

Spark hands such a function record batches of thousands of rows.  ``slices`` cuts them into pieces
holding about a megabyte of text, so that the arrays a function builds beside the text stay small
however long the texts are; only a single text longer than that makes a larger piece.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of the batches with about ``limit`` bytes of ``column`` each."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(size, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def raw_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's texts as UTF-8 bytes; null gives an empty text."""
    return pc.fill_null(batch.column(column).cast(pa.binary()), b"").to_pylist()


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column's texts; null gives an empty text."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def record_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A batch of ``schema`` from arrays or lists, one for each field."""
    return pa.RecordBatch.from_arrays(
        [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, type=f.type)
         for c, f in zip(columns, schema, strict=True)], schema=schema)
