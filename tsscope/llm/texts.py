"""Helpers shared by the text operators: folds by document id and raw text buffers."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold in ``0 .. folds-1`` from the CRC-32 of its id as text (null: 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


class Shared:
    """A value for all tasks, sent once to each executor together with the code of its class."""

    def __init__(self, spark: SparkSession, value: Any):
        self._sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> Any:
        return pickle.loads(self._sent.value)


def byte_slices(column: pa.Array, limit: int | Iterator[int] = 2 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole texts of an Arrow column as byte buffers of about ``limit`` bytes.

    Yields ``(start, stop, data, offsets)``: rows ``start..stop`` of the column,
    their bytes one after another, and the ``stop - start + 1`` offsets of the
    texts in them.  Nulls count as empty.  A text longer than ``limit`` gets a
    buffer of its own.  ``limit`` may be an iterator that gives each buffer's.
    """
    binary = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    rows = len(binary)
    if not rows:
        return
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[binary.offset : binary.offset + rows + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer and data_buffer.size else np.zeros(0, np.uint8)
    start = 0
    while start < rows:
        size = limit if isinstance(limit, int) else next(limit)
        stop = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        stop = min(rows, max(start + 1, stop))
        yield start, stop, data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
        start = stop
