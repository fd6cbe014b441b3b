"""How far the sources of each language differ in their use of words.

The counts of terms by source form one sparse matrix per language.  Spark deals
its columns out in blocks; each block is held as a quadtree whose quadrants
record whether they hold any count.  All pairs of sources are compared in one
descent of the tree: a quadrant without counts on either side has one price for
all its terms and is settled there, and only leaves with counts are compared
term by term.  Sums over the blocks give the divergence of each pair.

All shares are whole billionths and all results exact integers, so they don't
depend on how rows are dealt out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A language keeps the terms that at least this many of its documents hold.
LEAST_DOCUMENTS = 10
#: Terms reported for each source.
TOP_TERMS = 10
#: Columns of the matrix in one block, and rows and columns of a leaf of its tree.
BLOCK_TERMS, LEAF = 4096, 8
#: Counts that a task holds before it passes them on, and bytes of a text that it splits at once.
_HELD, _PIECE = 200_000, 1 << 20
#: Maps A-Z to a-z and everything in ASCII but letters to a space.
_LETTERS = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, piece by piece."""
    text, start = text.translate(_LETTERS), 0
    while start < len(text):
        stop = text.find(b" ", start + _PIECE)
        stop = len(text) if stop < 0 else stop
        yield text[start:stop].split()
        start = stop


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, and a row without term for each of these."""
    uses: dict[tuple, Counter] = {}
    documents: dict[tuple, Counter] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in uses.items():
            held_by = documents[lang, source]
            n = len(found) + 1
            yield pa.RecordBatch.from_arrays([
                pa.repeat(pa.scalar(lang, pa.string()), n), pa.repeat(pa.scalar(source, pa.string()), n),
                pa.array([None, *found], pa.binary()).cast(pa.string()),
                pa.array([0, *found.values()], pa.int64()), pa.array([0, *map(held_by.__getitem__, found)], pa.int64()),
            ], ["lang", "source", "term", "n", "docs"])
        uses.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2].cast(pa.large_binary())):
            group, terms = uses.setdefault((lang, source), Counter()), set()
            for piece in _terms(text.as_py()):
                group.update(piece)
                terms.update(piece)
            documents.setdefault((lang, source), Counter()).update(terms)
        if sum(map(len, uses.values())) > _HELD:
            yield from passed_on()
    yield from passed_on()


def _share(count: Column, size: Column) -> Column:
    """``1 + floor(10^9 (count + 2) / size)`` by long division, three digits at a time, so that nothing overflows."""
    rest, whole = count + 2, F.lit(0).cast("long")
    for _ in range(3):
        rest = rest * 1000
        whole, rest = whole * 1000 + F.call_function("div", rest, size), rest % size
    return whole + 1


def _shares(counts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """:func:`_share` of arrays."""
    rest, whole = counts + 2, np.zeros_like(counts)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, size)
        whole = whole * 1000 + more
    return whole + 1


def _price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def pair_prices(row: np.ndarray, column: np.ndarray, counts: np.ndarray, sizes: np.ndarray, columns: int) -> np.ndarray:
    """Prices of all pairs of rows of a sparse matrix, summed over its columns.

    ``counts[i]`` stands at ``(row[i], column[i])``; ``sizes`` has one entry per row.
    Only the upper triangle of the result counts.
    """
    rows = len(sizes)
    if not columns:
        return np.zeros((rows, rows), np.int64)
    bands, tiles = -(-rows // LEAF), -(-columns // LEAF)
    size = np.ones(bands * LEAF, np.int64)
    size[:rows] = sizes
    nothing = _shares(np.zeros_like(size), size)
    shares = np.repeat(nothing[:, None], tiles * LEAF, axis=1)
    shares[:, columns:] = 1  # beyond the last column all rows are alike
    shares[row, column] = _shares(counts, size[row])

    levels = [np.zeros((bands, tiles), bool)]  # whether a quadrant holds counts, leaves first
    levels[0][row // LEAF, column // LEAF] = True
    while max(levels[-1].shape) > 1:
        below = np.pad(levels[-1], [(0, n % 2) for n in levels[-1].shape])
        levels.append(below[::2, ::2] | below[1::2, ::2] | below[::2, 1::2] | below[1::2, 1::2])

    without = np.zeros((bands, bands), np.int64)  # columns settled without a look, by pair of bands
    a = b = quadrant = np.zeros(1, np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        held, wide = levels[depth], LEAF << depth
        counted = held[a, quadrant] | held[b, quadrant]
        settled = np.zeros((held.shape[0],) * 2, np.int64)
        np.add.at(settled, (a[~counted], b[~counted]), np.minimum(columns - quadrant[~counted] * wide, wide))
        without += settled.repeat(1 << depth, 0).repeat(1 << depth, 1)[:bands, :bands]
        a, b, quadrant = a[counted], b[counted], quadrant[counted]
        if depth:
            a, b, quadrant = (np.concatenate([2 * x + (i >> bit & 1) for i in range(8)]) for bit, x in enumerate((a, b, quadrant)))
            there = (a <= b) & (b < levels[depth - 1].shape[0]) & (quadrant < levels[depth - 1].shape[1])
            a, b, quadrant = a[there], b[there], quadrant[there]

    leaves = shares.reshape(bands, LEAF, tiles, LEAF).swapaxes(1, 2)
    looked_at = np.zeros((bands, bands, LEAF, LEAF), np.int64)
    for i in range(0, len(a), BLOCK_TERMS):
        x, y, z = (v[i : i + BLOCK_TERMS] for v in (a, b, quadrant))
        np.add.at(looked_at, (x, y), _price(leaves[x, z][:, :, None], leaves[y, z][:, None]).sum(-1))
    alike = without.repeat(LEAF, 0).repeat(LEAF, 1) * _price(nothing[:, None], nothing)
    return (looked_at.swapaxes(1, 2).reshape(alike.shape) + alike)[:rows, :rows]


def _block_prices(block: pa.Table) -> pa.Table:
    """Prices of all pairs of sources over one block of terms.

    The row without a term lists all sources of the language with their sizes.
    """
    lists, columns = block.filter(block["is_list"]), block.filter(pc.invert(block["is_list"]))
    sources, sizes = (lists["cells"].combine_chunks().flatten().field(i) for i in range(2))
    order = pc.sort_indices(sources)
    sources, sizes = sources.take(order), sizes.take(order).to_numpy()
    cells = columns["cells"].combine_chunks()
    held = pc.list_value_length(cells).to_numpy(zero_copy_only=False).astype(np.int64)
    row = pc.index_in(cells.flatten().field(0), sources).to_numpy(zero_copy_only=False).astype(np.int64)
    column = np.repeat(np.arange(len(held)), held)
    first = np.full(len(held), len(sources))
    np.minimum.at(first, column, row)
    place = np.empty_like(held)
    place[np.lexsort((first, held))] = np.arange(len(held))  # terms of the same few sources side by side
    prices = pair_prices(row, place[column], cells.flatten().field(1).to_numpy(), sizes, len(held))
    a, b = np.triu_indices(len(sources), 1)
    lang = pa.repeat(lists["lang"][0], len(a))
    return pa.table({"lang": lang, "a": sources.take(pa.array(a)), "b": sources.take(pa.array(b)), "value": prices[a, b]})


def source_divergence(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """Divergence of each source from the others of its language, and the terms that it uses more than the language does.

    Returns ``lang, source, part, item, value, rank``.  With part ``pair``, ``item``
    is another source of the language and ``value`` their divergence; with part
    ``term``, ``item`` is one of the source's ten most peculiar terms.  Ranks start
    at 1 for each source and part, by falling value, then by item.

    A term is a run of letters and characters beyond ASCII, A-Z in lower case.
    Null texts, languages and sources count as empty.  A source without terms
    is compared like any other; where a language keeps no term, all its pairs
    have the value 0.  An empty table gives no rows.
    """
    read = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for n, c in (("lang", lang), ("source", source), ("text", text))])
    found = read.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    counts = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).checkpoint()

    # one row for each kept term, with a cell for each source that uses it
    terms = counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("cells"))
    terms = terms.where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs").checkpoint()
    cells = terms.select("lang", "term", "total", F.inline("cells"))

    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("lang_total"))
    groups = counts.where("term is null").select("lang", "source").join(langs, "lang", "left")
    groups = groups.join(cells.groupBy("lang", "source").agg(F.sum("n").alias("group_total")), ["lang", "source"], "left").na.fill(0)
    groups = groups.select("lang", "source", "kept", (F.col("group_total") + 2 * F.col("kept")).alias("size"), (F.col("lang_total") + 2 * F.col("kept")).alias("lang_size"))
    groups = groups.checkpoint()

    p, q = F.col("p"), F.col("q")
    peculiar = cells.join(groups, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        _share(F.col("n"), F.col("size")).alias("p"), _share(F.col("total"), F.col("lang_size")).alias("q")).where(p > q)
    peculiar = peculiar.select("lang", "source", "part", "item", F.call_function("div", (p - q) * (p - q), p + q).alias("value"))

    blocks = F.greatest(F.ceil(F.col("kept") / BLOCK_TERMS), F.lit(1))
    block = F.pmod(F.xxhash64("term"), blocks).alias("block")
    columns = terms.join(langs.select("lang", "kept"), "lang").select("lang", block, F.lit(False).alias("is_list"), "cells")
    lists = groups.groupBy("lang", blocks.alias("blocks")).agg(F.collect_list(F.struct("source", F.col("size").alias("n"))).alias("cells"))
    lists = lists.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("is_list"), "cells")
    prices = columns.unionByName(lists).groupBy("lang", "block").applyInArrow(_block_prices, "lang string, a string, b string, value long")
    pairs = prices.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    pairs = pairs.select("lang", "value", F.inline(both)).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(peculiar.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS))
