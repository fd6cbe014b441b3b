"""Removes passages that occur more than once, by comparing positions at growing lengths.

Every position is ranked by the string that starts there, first by a part of
it, then by more, and leaves as soon as it is unique or known to repeat over
the full length.  Neighbouring positions share most of their strings, so they
are ranked in runs: all positions whose next ``REACH`` bytes have their smallest
hash at the same place, the anchor.  Equal strings have equal anchors.

1. Runs whose ``CORE`` bytes from the anchor on are unique leave.
2. Runs that agree with another one in everything their strings cover repeat as
   a whole.
3. The others, at the edges of repeated passages, are split into blocks of
   ``BLOCK`` positions, which are told apart in the same way.
4. What is left, a block or two at each edge, is ranked position by position
   over the full length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsscope.llm.texts import byte_slices
from tsscope.plans.workspace import job_dir, write_table

LENGTH = 200
REACH = 100
CORE = LENGTH - REACH + 1
BLOCK = 8
_GRAM = 8
#: The filter of repeated cores has 16 to 32 bits for each, but never more than 32 MB; false hits only cost time.
_MOST_FILTER_BITS = 28
#: 64-bit words of the filter that reach the driver in one piece.
_FILTER_PIECE = 1 << 13
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(1).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Hashes:
    """64-bit hashes of all substrings of a buffer, from running sums."""

    def __init__(self, data: np.ndarray):
        power = lambda base: np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(data), base, np.uint64)]))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * power(np.uint64(_BASE))[:-1], out=self._sums[1:])
        self._back = power(np.uint64(pow(_BASE, -1, 1 << 64)))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (self._sums[end] - self._sums[start]) * self._back[start]
        return (found ^ (found >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, first position, length, core hash, extent hash and distance to the anchor of every run of positions in a buffer."""
    usable = np.diff(offsets) >= LENGTH
    if not usable.any():
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64), none
    hashes, places = Hashes(data), np.arange(len(data) - _GRAM + 1)
    least = (hashes.of(places, places + _GRAM) & ~np.uint64(0xFFFFFFFF)) | places.astype(np.uint64)
    width = 1
    while 2 * width <= REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (REACH - width)], least[REACH - width :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    edge = np.zeros(len(anchor) + 1, np.int32)  # positions whose string lies within one text
    np.add.at(edge, offsets[:-1][usable], 1)
    np.add.at(edge, offsets[1:][usable] - LENGTH + 1, -1)
    inside = np.cumsum(edge)[:-1] > 0
    new = np.ones(len(anchor), bool)
    new[1:] = anchor[1:] != anchor[:-1]
    new[offsets[:-1][usable]] = True
    first = np.flatnonzero(inside & new)
    after = np.ones(len(anchor), bool)
    after[:-1] = new[1:] | ~inside[1:]
    last = np.flatnonzero(inside & after)
    at = anchor[first]
    extent = hashes.of(first, last + LENGTH) + (at - first).astype(np.uint64) * np.uint64(_BASE) + (last - first).astype(np.uint64)
    return np.searchsorted(offsets, first, side="right") - 1, first, last - first + 1, hashes.of(at, at + CORE), extent, at - first


def blocks(data: np.ndarray, first: np.ndarray, count: np.ndarray, lead: np.ndarray) -> tuple[np.ndarray, ...]:
    """First position, length, core and extent hash of the blocks of some runs of a text, and where each block's
    positions start in the last array, the hashes of all positions.

    Blocks are counted from the anchor, so equal strings lie at equal places of their blocks.
    """
    hashes = Hashes(data)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(first, count) + place
    number = (np.repeat(lead, count) - place) // BLOCK
    new = (place == 0) | (np.diff(number, prepend=-1) != 0)
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, len(at)))
    start, top = at[begin], np.repeat(first + lead, count)[begin] - BLOCK * number[begin]
    core = hashes.of(top, top - BLOCK + 1 + LENGTH)  # in the string of every position that the block can have
    extent = hashes.of(start, start + size - 1 + LENGTH) + (top - start).astype(np.uint64) * np.uint64(_BASE) + size.astype(np.uint64)
    return start, size, core, extent, begin, hashes.of(at, at + LENGTH)


def _pieces(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Buffers of whole texts, or of overlapping parts of a very long one: rows, places in the text, bytes, offsets."""
    limit = 2 << 20
    for start, stop, data, offsets in byte_slices(column, limit):
        if stop - start > 1 or len(data) <= 2 * limit:
            yield np.arange(start, stop), np.zeros(stop - start, np.int64), data, offsets
            continue
        for i in range(0, len(data) - LENGTH + 1, limit):
            part = data[i : i + limit + LENGTH - 1]
            yield np.array([start]), np.array([i]), part, np.array([0, len(part)])


def remove_repeats(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every row and its text without repeated passages.

    A byte goes if a string of ``LENGTH`` bytes that covers it also starts
    anywhere else, in the same text or another one.  Returns ``n_bytes``,
    ``n_removed``, ``n_spans`` (unbroken removed stretches), ``kept`` (the
    remaining bytes) and ``kept_sha256``.  Null texts count as empty; rows that
    repeat a text repeat its passages, so long copies are removed everywhere.
    """
    spark = docs.sparkSession
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), *keep, F.coalesce(text, F.lit("")).cast("binary").alias("_text"))
    texts = rows.select("_row", "_text")

    def cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in _pieces(batch.column(1)):
                yield pa.RecordBatch.from_arrays([pa.array(runs(data, offsets)[3].view(np.int64))], names=["core"])

    repeated = write_table(texts.mapInArrow(cores, "core long").groupBy("core").count().where("count > 1").select("core"), job_dir(spark, "repeat-cores"))
    filter_bits = min(_MOST_FILTER_BITS, max(6, (16 * repeated.count()).bit_length()))
    word, bit = f"shiftrightunsigned(core, {64 - filter_bits + 6})", f"cast(shiftrightunsigned(core, {64 - filter_bits}) & 63 as int)"
    words = repeated.groupBy(F.expr(word).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, {bit})")).alias("bits"))

    def filled(part: pa.Table) -> pa.Table:
        at, piece = part["word"].to_numpy(), np.zeros(_FILTER_PIECE, np.int64)
        piece[at % _FILTER_PIECE] = part["bits"].to_numpy()
        return pa.table({"piece": at[:1] // _FILTER_PIECE, "bits": [piece.tobytes()]})

    # put together in tasks: as single rows the words take the driver many times the size of the filter
    table = np.zeros(max(1 << (filter_bits - 6), _FILTER_PIECE), np.int64)
    for piece, bits in words.groupBy(F.expr(f"word div {_FILTER_PIECE}")).applyInArrow(filled, "piece long, bits binary").toLocalIterator():
        table[piece * _FILTER_PIECE : (piece + 1) * _FILTER_PIECE] = np.frombuffer(bits, np.int64)
    table = spark.sparkContext.broadcast(table.view(np.uint64))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            for own, place, data, offsets in _pieces(batch.column(1)):
                owner, first, count, core, extent, lead = runs(data, offsets)
                at = core >> np.uint64(64 - filter_bits)
                hit = (table.value[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1
                owner, first, count = owner[hit], first[hit], count[hit]
                yield pa.RecordBatch.from_arrays([
                    pa.array(numbers[own[owner]]), pa.array(first - offsets[owner] + place[owner]), pa.array(count),
                    pa.array(core[hit].view(np.int64)), pa.array(extent[hit].view(np.int64)), pa.array(lead[hit]),
                ], names=["_row", "first", "n", "core", "extent", "lead"])

    found = write_table(texts.mapInArrow(candidates, "_row long, first long, n long, core long, extent long, lead long"), job_dir(spark, "repeat-runs"))
    classes = write_table(
        found.groupBy("core", "extent").agg(F.count("*").alias("copies"), F.min(F.struct("_row", "first", "n", "lead")).alias("one")), job_dir(spark, "repeat-classes")
    )
    span = ["_row", F.col("first").alias("start"), (F.col("first") + F.col("n") - 1 + LENGTH).alias("end")]
    whole = found.join(classes.where("copies > 1").select("core", "extent"), ["core", "extent"], "left_semi").select(*span)
    several = classes.groupBy("core").count().where("count > 1").select("core")
    # written, so that their size is known and texts are shuffled only if it is large
    edges = write_table(
        classes.join(several, "core", "left_semi").groupBy("one._row").agg(F.collect_list(F.struct("one.first", "one.n", "one.lead")).alias("runs")), job_dir(spark, "repeat-edges")
    )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, value, parts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                fields = [parts.values.field(f).to_numpy() for f in ("first", "n", "lead")]
                first, count, core, extent, begin, hashes = blocks(np.frombuffer(value.as_buffer(), np.uint8), *fields)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(first), number)), pa.array(first), pa.array(count), pa.array(core.view(np.int64)), pa.array(extent.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.append(begin, len(hashes)), pa.int32()), pa.array(hashes.view(np.int64))),
                ], names=["_row", "first", "n", "core", "extent", "hashes"])

    parts = write_table(
        texts.join(edges, "_row").mapInArrow(split, "_row long, first long, n long, core long, extent long, hashes array<long>"), job_dir(spark, "repeat-blocks")
    )
    kinds = write_table(parts.groupBy("core", "extent").agg(F.count("*").alias("copies")).where("copies > 1"), job_dir(spark, "repeat-block-classes"))
    within = parts.join(kinds.select("core", "extent"), ["core", "extent"], "left_semi").select(*span)
    mixed = write_table(
        parts.groupBy("core").agg(F.min("extent").alias("least"), F.max("extent").alias("most")).where("least < most").select("core"), job_dir(spark, "repeat-block-edges")
    )
    single = parts.join(mixed, "core", "left_semi").select("_row", "first", F.posexplode("hashes").alias("i", "hash"))
    single = write_table(single.select("_row", (F.col("first") + F.col("i")).alias("start"), "hash"), job_dir(spark, "repeat-positions"))
    again = single.groupBy("hash").count().where("count > 1").select("hash")
    spans = whole.unionByName(within).unionByName(single.join(again, "hash", "left_semi").select("_row", "start", (F.col("start") + LENGTH).alias("end")))
    by_row = write_table(spans.groupBy("_row").agg(F.collect_list(F.struct("start", "end")).alias("_spans")), job_dir(spark, "repeat-spans"))

    width = len(keep)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keep).schema)
    names = [*keep, "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, stretches, kept = [], [], [], []
            for value, parts in zip(batch.column(width), batch.column(width + 1)):
                data = np.frombuffer(value.as_buffer(), np.uint8)
                edge = np.zeros(len(data) + 1, np.int64)
                if parts.is_valid:
                    np.add.at(edge, parts.values.field("start").to_numpy(), 1)
                    np.add.at(edge, parts.values.field("end").to_numpy(), -1)
                gone = np.cumsum(edge)[:-1] > 0
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                stretches.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:width], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(stretches, pa.int64()),
                pa.array(kept, pa.binary()), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
            ], names=names)

    joined = rows.join(by_row, "_row", "left").select(*keep, "_text", "_spans")
    return joined.mapInArrow(cut, f"{fields}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
