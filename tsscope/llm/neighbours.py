"""Approximate nearest neighbours by cross-polytope hashing with multiprobe tables.

A pseudo-rotation (random signs and a fast Hadamard transform, three times)
turns each vector; the nearest signed axis is its largest coordinate.  A cell of
a table is a pair of such axes from two rotations, together with the vector's
length in steps of half a power of two.  A query probes the cells where its own
two coordinates add up to enough for a near vector, and the vectors found there
are ranked by their exact inner product.  What is enough follows from the number
of vectors and their lengths, so the share of vectors that a query ranks falls
as the table grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsscope.plans.workspace import job_dir, write_table

#: Bytes of vectors, as doubles, that one task holds.  A task returns ``k`` results for each query, so larger is better.
TASK_BYTES = 1 << 26
#: Queries that one task ranks.
TASK_QUERIES = 4096
_NORMAL = NormalDist()


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of rows whose length is a power of two."""
    n, width = x.shape
    h = 1
    while h < width:
        pairs = x.reshape(n, -1, 2, h)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        h *= 2
    return x / math.sqrt(width)


def signed_axes(x: np.ndarray, rotation: int) -> np.ndarray:
    """Coordinates of rotated vectors along all axes and their opposites."""
    width = 1 << max(0, x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    rng = np.random.default_rng([rotation, width])
    for _ in range(3):
        x = hadamard(x * rng.choice([-1.0, 1.0], width))
    return np.concatenate([x, -x], axis=1)


def _usable(vector: Column) -> Column:
    """Vectors without null or non-finite components that are not zero."""
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(wide, lambda v: v != 0), F.lit(False))


def least_sums(
    size: int, lengths: np.ndarray, longest: np.ndarray, counts: np.ndarray, k: int, tables: int, recall: float
) -> np.ndarray:
    """How much a unit query's two coordinates must add up to, for each band of lengths.

    A vector that is just near enough to be among the ``k`` nearest is then
    found in one of the tables with probability ``recall``, nearer ones more
    often.  How near that is follows from vectors of the bands' mean ``lengths``
    and ``counts`` that point in any direction.
    """
    low, high = 0.0, float(lengths.max())
    for _ in range(60):
        middle = (low + high) / 2
        nearer = sum(n * _NORMAL.cdf(-middle * math.sqrt(size) / length) for n, length in zip(counts, lengths))
        low, high = (middle, high) if nearer > k else (low, middle)
    cosine = np.minimum(low / longest, 1)
    width = 1 << max(0, size - 1).bit_length()
    largest = _NORMAL.inv_cdf((2 * width - 0.375) / (2 * width + 0.25))  # of all coordinates, on average
    margin = _NORMAL.inv_cdf((1 - recall) ** (1 / tables))
    return (2 * largest * cosine + margin * np.sqrt(2 * (1 - cosine**2))) / math.sqrt(width)


def _probes(first: np.ndarray, second: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of axes whose coordinates add up to ``least`` or more, by first axis."""
    order = np.argsort(-second, kind="stable")
    counts = np.searchsorted(-second[order], first - least, side="right")
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(np.arange(len(first)), counts), order[place]


def _ranker(k: int, dtype: type):
    """Ranks the vectors in the cells that each query probes (no cells given: all of them)."""

    def rank(found: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": np.zeros(0, int), "vec_id": np.zeros(0, int), "score": np.zeros(0)})]
        if len(found) and len(queries):
            found = found.sort_values("cell")
            stacked = lambda part: np.frombuffer(b"".join(part["v"]), dtype).reshape(len(part), -1).astype(float)
            x, asked, cell = stacked(found), stacked(queries), found["cell"].to_numpy()
            ids, asking = found["id"].to_numpy(), queries["id"].to_numpy()
            pending, size = [], 0
            for q, cells in enumerate(queries["cells"]):
                if cells is None:
                    at = np.arange(len(ids))
                else:
                    cells = np.frombuffer(cells, np.int64)
                    start = np.searchsorted(cell, cells)
                    n = np.searchsorted(cell, cells, side="right") - start
                    at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
                at = at[ids[at] != asking[q]]
                pending.append((q, at))
                size += len(at) * x.shape[1]
                if size > 1 << 22 or q == len(queries) - 1:
                    of = np.repeat([p[0] for p in pending], [len(p[1]) for p in pending])
                    at = np.concatenate([p[1] for p in pending])
                    scores = np.einsum("ij,ij->i", asked[of], x[at])  # row by row, so equal vectors score the same
                    order = np.lexsort((ids[at], -scores, of))
                    order = order[np.arange(len(of)) - np.searchsorted(of, of) < k]
                    out.append(pd.DataFrame({"query_id": asking[of[order]], "vec_id": ids[at[order]], "score": scores[order]}))
                    pending, size = [], 0
        return pd.concat(out)

    return rank


def nearest(
    vectors: DataFrame, vec_id: str, vector: str, is_query: Column, k: int = 20, tables: int = 8, recall: float = 0.9,
    enough: int = 2000,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for each query row.

    Candidates are all other rows of the same length.  ``score`` is the inner
    product in double precision; ties go to the smaller id.  The last of the
    ``k`` nearest is found with probability ``recall``, the others more often.
    Up to ``enough`` vectors are searched whole, and so is the table for queries
    that find fewer than ``k`` vectors in their cells.  Rows whose vector is
    null, empty, zero or not finite take no part; of rows that repeat an id, the
    nearest counts.
    """
    spark = vectors.sparkSession
    dtype = np.float32 if vectors.schema[vector].dataType.simpleString() == "array<float>" else np.float64
    rows = vectors.where(_usable(F.col(vector)) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("q")
    )

    def by_size(frame: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame, np.ndarray]]:
        for size, part in frame.groupby(frame["v"].map(len)):
            yield size, part, np.stack(part["v"].to_numpy())

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for frame in frames:
            for size, part, x in by_size(frame):
                sums[size] = sums.get(size, 0) + np.append(x.sum(0), len(x))
        for size, total in sums.items():
            yield pd.DataFrame({"size": size, "place": np.arange(size + 1), "total": total})

    # distances from the mean rank vectors for a query as they do from zero, and spread them over more cells
    centre: dict[int, np.ndarray] = {}
    sums = rows.select("v").mapInPandas(add_up, "size int, place int, total double").groupBy("size", "place").agg(F.sum("total").alias("total"))
    for size, part in sums.toPandas().sort_values("place").groupby("size"):
        centre[size] = part["total"].to_numpy()
    counts = {size: int(total[-1]) for size, total in centre.items()}
    centre = {size: total[:-1] / total[-1] for size, total in centre.items()}

    def part_of(table: int, axis: np.ndarray, size: int, axes: int) -> np.ndarray:
        """Neighbouring first axes share a part of about ``TASK_BYTES``."""
        parts = min(axes, math.ceil(counts[size] * size * 8 / TASK_BYTES))
        return table * axes + axis * parts // axes

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part, x in by_size(frame):
                packed = [r.tobytes() for r in x.astype(dtype)]
                x = x - centre[size]
                length = np.maximum(np.linalg.norm(x, axis=1), 1e-300)
                band = np.floor(2 * np.log2(length)).astype(int)
                parts, cells = [], []
                for table in range(tables):
                    first, second = (signed_axes(x, 2 * table + i) for i in (0, 1))
                    axes, a, b = first.shape[1], first.argmax(1), second.argmax(1)
                    parts.append(part_of(table, a, size, axes))
                    cells.append((band * axes + a) * axes + b)
                yield pd.DataFrame({
                    "size": size, "band": band, "length": length, "parts": list(np.stack(parts, 1)), "cells": list(np.stack(cells, 1)),
                    "id": part["id"].to_numpy(), "v": packed,
                })

    schema = "size int, band int, length double, parts array<int>, cells array<long>, id long, v binary"
    placed = write_table(rows.select("id", "v").mapInPandas(index, schema), job_dir(spark, "vector-index"))
    indexed = placed.select("size", "id", "v", F.explode(F.arrays_zip("parts", "cells")).alias("at")).select(
        "size", F.col("at.parts").alias("part"), F.col("at.cells").alias("cell"), "id", "v"
    )
    bands = placed.groupBy("size", "band").agg(F.avg("length").alias("mean"), F.max("length").alias("longest"), F.count("*").alias("n"))
    least = {
        size: list(zip(part["band"], least_sums(size, *part[["mean", "longest", "n"]].to_numpy().T, k, tables, recall)))
        for size, part in bands.toPandas().sort_values("band").groupby("size")
    }

    def ask(whole: bool):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for size, part, x in by_size(frame):
                    found: list[tuple] = []
                    packed, ids = [r.tobytes() for r in x.astype(dtype)], part["id"].to_numpy()
                    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
                    for table in range(1 if whole else tables):
                        first, second = (signed_axes(unit, 2 * table + i) for i in (0, 1))
                        axes = first.shape[1]
                        for q in range(len(x)):
                            if whole:  # every vector is in one part of the first table
                                found += [(size, p, None, ids[q], packed[q]) for p in np.unique(part_of(0, np.arange(axes), size, axes)).tolist()]
                                continue
                            cells, parts = [], []
                            for band, enough_sum in least[size]:
                                a, b = _probes(first[q], second[q], enough_sum)
                                cells.append((band * axes + a) * axes + b)
                                parts.append(part_of(table, a, size, axes))
                            cells, parts = np.concatenate(cells), np.concatenate(parts)
                            found += [(size, p, cells[parts == p].tobytes(), ids[q], packed[q]) for p in np.unique(parts).tolist()]
                    yield pd.DataFrame(found, columns=["size", "part", "cells", "id", "v"])

        return run

    key = ["size", "part", "vector_block", "query_block"]
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def search(queries: DataFrame, whole: bool) -> DataFrame:
        asked = write_table(
            queries.select("id", "v").mapInPandas(ask(whole), "size int, part int, cells binary, id long, v binary"), job_dir(spark, "vector-queries")
        )
        # parts with many vectors or queries are cut into blocks; each query block meets each vector block once
        blocks = lambda df, n, name: df.groupBy("size", "part").agg(F.count("*").alias("n")).select("size", "part", F.ceil(n).cast("int").alias(name))
        cut = blocks(indexed, F.col("n") * F.col("size") * 8 / TASK_BYTES, "vector_blocks").join(
            blocks(asked, F.col("n") / TASK_QUERIES, "query_blocks"), ["size", "part"]
        )
        spread = lambda df, own, other, column: (
            df.join(cut, ["size", "part"])
            .withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
            .select(*key, column, "id", "v")
        )
        ranked = (
            spread(indexed, "vector_block", "query_block", "cell").groupBy(*key)
            .cogroup(spread(asked, "query_block", "vector_block", "cells").groupBy(*key))
            .applyInPandas(_ranker(k, dtype), "query_id long, vec_id long, score double")
        )
        once = ranked.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return once.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).select(
            "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"
        )

    queries = rows.where("q")
    large = F.size("v").isin([size for size, n in counts.items() if n > enough])
    found = write_table(search(queries.where(large), False), job_dir(spark, "vector-neighbours"))
    complete = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    rest = queries.join(complete, "id", "left_anti")
    return found.join(complete.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(search(rest, True))
