"""Language identification with bit-sliced Bloom filters of byte n-grams.

One Bloom filter per language, stored side by side: position ``p`` of every
filter is one machine word whose bit ``l`` belongs to language ``l``.  Looking
up an n-gram reads a few words and ANDs them, which returns the set of all
languages that contain it.  A text's n-grams are counted per language, each
count is corrected for the share of n-grams its filter accepts by chance, and
the language with the largest corrected count wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsscope.llm.texts import Shared, byte_slices

UNDETERMINED = "und"
GRAM = 4  # bytes
HASHES = 3
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_PLANE_LANGUAGES = 64
#: ASCII other than letters becomes a blank; letters arrive in lower case.
_LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


def _padded(text: Column) -> Column:
    return F.concat(F.lit("  "), F.lower(text), F.lit("  "))


def _grams(data: np.ndarray) -> np.ndarray:
    """The n-gram starting at every byte but the last ones, as a number."""
    letters = _LETTERS[data].astype(np.uint32)
    grams = np.zeros(max(0, len(data) - GRAM + 1), np.uint32)
    for i in range(GRAM):
        grams = (grams << np.uint32(8)) | letters[i : i + len(grams)]
    return grams


@dataclass
class LanguageFilters:
    """Bit-sliced filters: ``planes[i]`` holds the bits of languages ``64*i ..``."""

    languages: list[str]  # most frequent first: the winner of ties
    planes: list[np.ndarray]
    chance: np.ndarray  # of each language: share of foreign n-grams that its filter accepts

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, owners: np.ndarray) -> LanguageFilters:
        """``grams[i]`` belongs to ``languages[owners[i]]``; about 16 positions per n-gram of the largest."""
        largest = int(np.bincount(owners, minlength=1).max()) if len(owners) else 1
        bits = max(12, int(np.ceil(np.log2(16 * largest + 1))))
        planes, chance = [], np.zeros(len(languages))
        for first in range(0, len(languages), _PLANE_LANGUAGES):
            here = languages[first : first + _PLANE_LANGUAGES]
            kind = np.uint8 if len(here) <= 8 else np.uint64
            plane = np.zeros(1 << bits, kind)
            for i in range(len(here)):
                own = grams[owners == first + i]
                for at in cls._positions(own, bits):
                    plane[at] |= kind(1 << i)
                chance[first + i] = np.mean((plane >> kind(i)) & kind(1)) ** HASHES
            planes.append(plane)
        return cls(languages, planes, chance)

    @staticmethod
    def _positions(grams: np.ndarray, bits: int) -> Iterator[np.ndarray]:
        wide = grams.astype(np.uint64) + np.uint64(1)
        for m in _MULTIPLIERS:
            yield ((wide * m) >> np.uint64(64 - bits)).astype(np.int64)

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each text in a buffer: the index of its language and the share of its n-grams known there."""
        grams = _grams(data)
        starts = np.minimum(offsets[:-1], len(grams))
        ends = np.clip(offsets[1:] - GRAM + 1, starts, len(grams))
        total = np.maximum(ends - starts, 1)
        counts = np.zeros((len(starts), len(self.languages)))
        bits = int(np.log2(len(self.planes[0]))) if self.planes else 0
        at = list(self._positions(grams, bits)) if self.planes else []
        for p, plane in enumerate(self.planes):
            found = plane[at[0]]
            for more in at[1:]:
                found = found & plane[more]
            kind = plane.dtype.type
            for i in range(min(_PLANE_LANGUAGES, len(self.languages) - p * _PLANE_LANGUAGES)):
                running = np.concatenate([[0], np.cumsum((found >> kind(i)) & kind(1), dtype=np.int64)])
                counts[:, p * _PLANE_LANGUAGES + i] = running[ends] - running[starts]
        share = (counts / total[:, None] - self.chance) / (1 - self.chance)
        best = share.argmax(axis=1)
        return best, np.clip(share[np.arange(len(best)), best], 0, 1)


def train_filters(
    docs: DataFrame, text: str, lang: str, min_rate: float = 2e-6, min_share: float = 0.5
) -> LanguageFilters:
    """Learn the filters from labelled texts.

    N-grams of all rows are counted per language.  A language's filter takes
    the n-grams that make up at least ``min_rate`` of its own n-grams, so at
    most ``1 / min_rate`` reach the driver per language, and whose rate is at
    least ``min_share`` of their highest rate in any language.  Rows without
    a text or language are left out.
    """
    rows = docs.select(_padded(F.col(text)).alias("t"), F.col(lang).alias("l")).where("t is not null and l is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[str, dict[int, int]] = {}
        for batch in batches:
            labels = np.array(batch.column(1).to_pylist(), object)
            for start, stop, data, offsets in byte_slices(batch.column(0)):
                grams = _grams(data)
                for label in set(labels[start:stop]):
                    use = np.zeros(len(data) + 1, np.int32)
                    for i in np.flatnonzero(labels[start:stop] == label):
                        a, b = offsets[i], offsets[i + 1] - GRAM + 1
                        use[a] += 1
                        use[max(a, b)] -= 1
                    keys, n = np.unique(grams[np.cumsum(use)[: len(grams)] > 0], return_counts=True)
                    known = merged.setdefault(label, {})
                    for k, v in zip(keys.tolist(), n.tolist()):
                        known[k] = known.get(k, 0) + v
        for label, known in merged.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(known)), pa.array(list(known), pa.int64()), pa.array(list(known.values()), pa.int64())],
                names=["l", "gram", "n"],
            )

    counts = rows.mapInArrow(count, "l string, gram long, n long").groupBy("l", "gram").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    totals = counts.groupBy("l").agg(F.sum("n").alias("total"))
    rates = counts.join(F.broadcast(totals), "l").withColumn("rate", F.col("n") / F.col("total"))
    top = rates.groupBy("gram").agg(F.max("rate").alias("top"))
    kept = (
        rates.where(F.col("rate") >= min_rate).join(top, "gram")
        .where(F.col("rate") >= min_share * F.col("top")).select("l", "gram").toPandas()
    )
    languages = [r["l"] for r in totals.orderBy(F.desc("total"), "l").collect()]
    counts.unpersist()
    index = {name: i for i, name in enumerate(languages)}
    owners = kept["l"].map(index).to_numpy(np.int64) if len(kept) else np.zeros(0, np.int64)
    return LanguageFilters.build(languages, kept["gram"].to_numpy(np.int64), owners)


def identify(docs: DataFrame, filters: LanguageFilters, text: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every row plus ``lang_pred`` and ``score``.

    ``score`` is the share (0 to 1) of the text's n-grams that the predicted
    language knows.  A null text or one without any letter gives ``und`` and 0,
    as does every text if no language was learned; a text whose n-grams are all
    unknown gives the most frequent language and 0.
    """
    shared = Shared(docs.sparkSession, filters)
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*keep, F.when(has_letter, _padded(F.col(text))).alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keep).schema)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            best = np.full(batch.num_rows, len(names) - 1)
            score = np.zeros(batch.num_rows)
            if model.languages:
                for start, stop, data, offsets in byte_slices(batch.column(len(keep))):
                    best[start:stop], score[start:stop] = model.predict(data, offsets)
                best[np.asarray(batch.column(len(keep)).is_null())] = len(names) - 1
            score[best == len(names) - 1] = 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array(names[best], pa.string()), pa.array(score)],
                names=[*keep, "lang_pred", "score"],
            )

    return rows.mapInArrow(label, f"{schema}, lang_pred string, score double")
