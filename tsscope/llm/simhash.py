"""Near-duplicate detection on SimHash fingerprints with pivot distance tables.

Every distinct fingerprint gets its Hamming distances to a fixed set of
reference fingerprints (pivots).  Two fingerprints within ``d`` bits differ by
at most ``d`` in each of these distances, so a pair with a larger difference in
any coordinate is discarded before the fingerprints are compared.

The pivots come in ``d + 2`` groups that vary in different bits.  Distances
within a group, relative to the common base pivot, depend on that group's bits
only, so a pair within ``d`` bits has equal relative distances in at least two
groups: those are the keys under which candidates meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsscope.llm.components import components
from tsscope.llm.texts import LOWER_ASCII
from tsscope.plans.workspace import job_dir, write_table

SEED = 42
_BITS = 64
_PIVOTS_PER_GROUP = 10
#: Keys shared by more fingerprints than this are linked through shared midpoints.
_PAIRED = 32


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text: the majority of each bit over the XXH64 of its word shingles."""
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1 :].tolist())], np.uint64)
    ones = np.zeros(_BITS, np.int64)
    for i in range(0, len(hashes), 1 << 15):
        part = hashes[i : i + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """``(doc_id, fp)`` of every row; a null or blank text has fingerprint 0."""
    kind = docs.select(doc_id).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (fingerprint(t.as_py() or b"", shingle) for t in batch.column(1))
            values = np.fromiter(values, np.uint64, batch.num_rows).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], names=["doc_id", "fp"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, fp long")


def _pivots(max_bits: int) -> tuple[int, list[list[int]]]:
    """The base pivot and, for each group, pivots that differ from it in the group's bits only."""
    rng = np.random.default_rng(SEED)
    word = lambda: int.from_bytes(rng.bytes(8), "little")
    base = word()
    masks = [sum(1 << int(b) for b in part) for part in np.array_split(np.arange(_BITS), max_bits + 2)]
    return base, [[base ^ (word() & m) for _ in range(_PIVOTS_PER_GROUP)] for m in masks]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _distance(fp: Column, pivot: int) -> Column:
    return F.bit_count(fp.bitwiseXOR(F.lit(_signed(pivot)))).cast("tinyint")


def links(fps: DataFrame, max_bits: int) -> DataFrame:
    """``(a, b)`` links that connect all distinct fingerprints within ``max_bits`` differing bits.

    Pairs that share a key are compared through their pivot distances.  Under a
    key with many fingerprints that would make too many pairs, so its members
    meet at midpoints instead: two fingerprints within ``2 r`` bits are both
    within ``r`` bits of a common one.  Each member is linked to the smallest at
    each midpoint, which gives the same components without listing all pairs.
    """
    base, groups = _pivots(max_bits)
    table = F.array(_distance(F.col("fp"), base), *[_distance(F.col("fp"), p) for g in groups for p in g])
    relative = lambda g: [F.col("d")[1 + g * _PIVOTS_PER_GROUP + i] - F.col("d")[0] for i in range(_PIVOTS_PER_GROUP)]
    keys = F.array(*[
        F.xxhash64(F.lit(i), *relative(a), *relative(b)) for i, (a, b) in enumerate(combinations(range(len(groups)), 2))
    ])
    keyed = fps.select("fp", table.alias("d")).select("fp", "d", F.explode(keys).alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1")
    shared = keyed.join(sizes, "key")
    few, many = shared.where(F.col("count") <= _PAIRED), shared.where(F.col("count") > _PAIRED)

    left = few.select("key", F.col("fp").alias("a"), F.col("d").alias("da"))
    right = few.select("key", F.col("fp").alias("b"), F.col("d").alias("db"))
    apart = F.array_max(F.zip_with("da", "db", lambda x, y: F.abs(x - y)))
    pairs = (
        left.join(right, "key").where("a < b").where(apart <= max_bits)
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b")
    )
    return pairs.union(_through_midpoints(many.select("fp").distinct(), max_bits))


def _through_midpoints(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links of fingerprints within ``max_bits`` bits of each other, through common midpoints."""
    radius = max_bits // 2
    flips = [0, *(sum(1 << b for b in bits) for r in range(1, radius + 1) for bits in combinations(range(_BITS), r))]
    spots = F.transform(F.array(*[F.lit(_signed(f)) for f in flips]), lambda f: F.col("fp").bitwiseXOR(f))
    if max_bits % 2:  # one side of an odd distance reaches one bit further
        far = F.array(*[F.lit(_signed(1 << b)) for b in range(_BITS)])
        near = fps.select("fp", F.explode(spots).alias("spot"), F.lit(True).alias("near"))
        more = near.select("fp", F.explode(F.transform(far, lambda f: F.col("spot").bitwiseXOR(f))).alias("spot"))
        near_spots = near.groupBy("spot").agg(F.min("fp").alias("b"))
        return more.join(near_spots, "spot").where("fp != b").select(F.col("fp").alias("a"), "b").distinct()
    at = fps.select("fp", F.explode(spots).alias("spot"))
    least = at.groupBy("spot").agg(F.min("fp").alias("b"), F.count("*").alias("n")).where("n > 1")
    return at.join(least, "spot").where("fp != b").select(F.col("fp").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, doc_id: str, text: str, shingle: int, max_bits: int) -> DataFrame:
    """``(doc_id, fp, component_id)`` of every row.

    Rows whose fingerprints are connected by steps of at most ``max_bits``
    differing bits share a component, named by its smallest ``doc_id``.  Equal
    texts share a fingerprint and meet once, however many copies there are.
    Texts without words have fingerprint 0 and are linked like any other.
    """
    spark = docs.sparkSession
    marked = write_table(fingerprints(docs, doc_id, text, shingle), job_dir(spark, "fingerprints"))
    classes = marked.groupBy("fp").agg(F.min("doc_id").alias("least"))
    edges = links(classes.select("fp"), max_bits)
    joined = components(edges)  # node, root
    roots = classes.join(joined, classes["fp"] == joined["node"], "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root")
    )
    named = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    by_fp = roots.join(named, "root").select("fp", "component_id")
    return marked.join(by_fp, "fp").select("doc_id", "fp", "component_id")
