"""Scores texts with a context-mixing language model and a word-frequency baseline.

Both are learned from the corpus.  Every task learns the text model on its own
documents and sends its counts in slices; counts of a slice are summed by
streaming tasks, and only the finished tables, whose size is fixed, reach the
driver.  Word counts are exact: frequent words travel in a bounded table, all
others are counted in a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsscope.llm.context_mixing import ContextMixer
from tsscope.llm.text_model import END, GAPS, RARE, TextModel, tokens
from tsscope.llm.texts import Shared
from tsscope.plans.workspace import job_dir, write_table

_SLICE = 1 << 19  # counts
_BLOCK = 1 << 20  # bytes
#: Words that make up this share of all tokens or more are known to every task: at most 1,000,000.
FREQUENT = 1e-6


def _blocks(column: pa.Array) -> Iterator[tuple[list[bytes], list[int]]]:
    """Tokens of whole texts, about ``_BLOCK`` bytes at a time, and how many each text has."""
    found, sizes, room = [], [], _BLOCK
    for value in column:
        text = value.as_py()
        own = tokens(text)
        found += own
        sizes.append(len(own))
        room -= len(text or b"")
        if room <= 0:
            yield found, sizes
            found, sizes, room = [], [], _BLOCK
    if sizes:
        yield found, sizes


def train_model(docs: DataFrame, text: str, untrained: TextModel) -> TextModel:
    """The model learned from all texts; weights are averaged by the tokens each task has seen."""
    shared = Shared(docs.sparkSession, untrained)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = None, 0
        for batch in batches:
            for found, _ in _blocks(batch.column(0)):
                model = model or shared.value.with_parts(*(m.started() for m in shared.value.parts))
                model.learn(found)
                seen += len(found)
        if model:
            part = TaskContext.get().partitionId()
            small = np.concatenate([[1], *(a.ravel() for m in model.parts for a in (m.weights, m.observed))]) * seen
            slices = (m.counts[i : i + _SLICE] for m in model.parts for i in range(0, len(m.counts), _SLICE))
            for number, values in enumerate(chain([small], slices)):
                yield pa.RecordBatch.from_pydict({"slice": [number], "part": [part], "counts": [values.tobytes()]}, schema=arrow)

    arrow = pa.schema([("slice", pa.int32()), ("part", pa.int32()), ("counts", pa.binary())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, values in zip(batch.column(0).to_pylist(), batch.column(2)):
                new = np.frombuffer(values.as_buffer(), np.float32 if number else np.float64)
                sums[number] = sums[number] + new if number in sums else new
        for number, total in sums.items():
            yield pa.RecordBatch.from_pydict({"slice": [number], "part": [0], "counts": [total.tobytes()]}, schema=arrow)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in add(batches):
            if batch.column(0)[0].as_py():
                stretch, seen = ContextMixer.predictions(np.frombuffer(batch.column(2)[0].as_buffer(), np.float32))
                batch = batch.set_column(2, "counts", pa.array([stretch.tobytes() + seen.tobytes()], pa.binary()))
            yield batch

    schema = "slice int, part int, counts binary"
    counted = docs.select(F.col(text).cast("binary")).mapInArrow(learn, schema)
    few = counted.repartition(F.col("slice"), F.col("part") % 4).mapInArrow(add, schema)  # two levels: no task reads all parts
    sums = {r["slice"]: r["counts"] for r in few.repartition("slice").mapInArrow(finish, schema).collect()}
    if not sums:  # nothing to learn from
        sums = {0: np.concatenate([[1], *(a.ravel() for m in untrained.parts for a in (m.weights, m.observed))]).tobytes()}
        sums[1] = bytes(3 * sum(int(m.starts[-1]) for m in untrained.parts))
    small = np.frombuffer(sums.pop(0))
    small = small[1:] / small[0]
    slots = [np.frombuffer(sums.pop(i), np.uint8) for i in sorted(sums)]
    stretch = np.concatenate([x[: len(x) // 3 * 2].view(np.float16) for x in slots])
    seen = np.concatenate([x[len(x) // 3 * 2 :] for x in slots])
    done, slot = [], 0
    for m in untrained.parts:
        weights, observed, small = np.split(small, [m.weights.size, m.weights.size + m.observed.size])
        part = slice(slot, slot := slot + int(m.starts[-1]))
        done.append(m.finished(weights, observed, stretch[part], seen[part]))
    return untrained.with_parts(*done)


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """``(word, n)`` over the tokens of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flushed() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for value in batch.column(0):
                counts.update(tokens(value.as_py()))
                if len(counts) > 300_000:
                    yield flushed()
        yield flushed()

    return docs.select(F.col(text).cast("binary")).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, text: str, learn_from: Column, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every row and how likely its text is, in log10.

    ``score`` is the text model's probability of the text with A-Z in lower
    case.  ``base_score`` adds up word probabilities ``(c + 1) / (N + V + 1)``
    over ``n_tokens`` tokens, the words and one end: ``c`` counts a token in the
    rows where ``learn_from`` holds, ``N`` (``train_tokens``) all, ``V`` the
    different ones.  ``n_known`` tokens have ``c > 0``.  Null texts count as
    empty; repeated rows each get a row.
    """
    spark = docs.sparkSession
    training = docs.where(learn_from)
    words = write_table(count_words(training, text), job_dir(spark, "word-counts"))
    word = ~F.col("word").isin(*[F.lit(bytearray(g)) for g in GAPS])
    counted = words.agg(*[F.coalesce(x, F.lit(0)) for x in (
        F.sum("n"), F.sum(F.when(word, F.col("n"))), F.count(F.when(word, 1)), F.sum(F.when(F.col("word") == F.lit(bytearray(END)), F.col("n"))),
    )])
    everything, total, different, ends = counted.first()
    frequent = words.where((F.col("n") >= max(2, FREQUENT * everything)) & (F.col("word") != F.lit(bytearray(END)))).toPandas()
    frequent = frequent.assign(word=frequent["word"].map(bytes)).sort_values("word")
    often = frequent["n"].to_numpy(np.int64)
    untrained = TextModel(frequent["word"].tolist(), often, ends, everything - ends - int(often.sum()))
    model = Shared(spark, train_model(training, text, untrained))
    # of each numbered token: whether it is a word, whether it is known, and its part of the base score
    is_word = np.array([True, False, *(w not in GAPS for w in frequent["word"])])
    times = np.concatenate([[ends, 0], often])
    is_known, likely = is_word & (times > 0), np.where(is_word, np.log10(times + 1), 0)

    rows = docs.select(*keep, F.monotonically_increasing_id().alias("_row"), F.col(text).cast("binary").alias("_text"))
    kept = rows.select(*keep).schema
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    width = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(width).to_pylist()
            own, rare_row, rare_word, rare_n = [], [], [], []
            for found, sizes in _blocks(batch.column(width + 1)):
                ids, rare = model.value.numbered(found)
                starts = np.cumsum([0, *sizes[:-1]])
                add = [np.add.reduceat(x, starts) for x in (is_word[ids].astype(int), is_known[ids].astype(int), likely[ids], model.value.score(ids, rare))]
                at = np.cumsum(np.concatenate([[0], np.add.reduceat((ids == RARE).astype(int), starts)]))
                for i, number in enumerate(numbers[len(own) : len(own) + len(sizes)]):
                    # a gap can be too seldom to have a number
                    words_of = Counter(w for w in rare[at[i] : at[i + 1]] if w not in GAPS)
                    own.append((int(add[0][i]) + words_of.total(), int(add[1][i]), float(add[2][i]), float(add[3][i])))
                    rare_row += [number] * len(words_of)
                    rare_word += words_of
                    rare_n += words_of.values()
            n, sure, base, scores = zip(*own) if own else ((), (), (), ())
            # a text's own row carries a word that cannot occur, so it joins nothing
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:width], batch.column(width), pa.array([b" %d" % x for x in numbers], pa.binary()),
                pa.array(n, pa.int64()), pa.array(sure, pa.int64()), pa.array(base, pa.float64()), pa.array(scores, pa.float64()),
            ], names=names)
            for i in range(0, len(rare_row), 100_000):
                part = slice(i, i + 100_000)
                size = len(rare_row[part])
                yield pa.RecordBatch.from_arrays([
                    *[pa.nulls(size, c.type) for c in batch.columns[:width]], pa.array(rare_row[part], pa.int64()),
                    pa.array(rare_word[part], pa.binary()), pa.array(rare_n[part], pa.int64()), pa.nulls(size, pa.int64()),
                    pa.nulls(size, pa.float64()), pa.nulls(size, pa.float64()),
                ], names=names)

    names = [*keep, "_row", "word", "_n", "_sure", "_base", "_score"]
    scored = rows.mapInArrow(run, f"{fields}, _row long, word binary, _n long, _sure long, _base double, _score double")
    count = F.coalesce("n", F.lit(0))
    joined = scored.join(words, "word", "left")
    own = F.col("_score").isNotNull()
    result = joined.groupBy("_row").agg(
        *[F.max(f"`{c}`").alias(c) for c in keep], F.max(F.when(own, F.col("_n"))).alias("n_tokens"),
        F.sum(F.when(own, F.col("_sure")).when(count > 0, F.col("_n")).otherwise(0)).alias("n_known"),
        F.sum(F.when(own, F.col("_base")).otherwise(F.col("_n") * F.log10(count + 1))).alias("_sum"), F.max("_score").alias("score"),
    )
    base = F.col("_sum") - F.col("n_tokens") * math.log10(total + different + 1)
    return result.select(*keep, "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
