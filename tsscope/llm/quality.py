"""Text quality by a byte-level convolutional network in numpy.

Learned filters slide over the bytes of overlapping chunks that cover the whole
text.  Each chunk keeps every filter's largest response; the text is described
by the mean and the maximum of these over its chunks, and a small dense layer
turns them into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsscope.llm.texts import Shared, byte_slices

WIDTH = 8  # bytes a filter sees
STRIDE = 2
CHUNK = 128  # windows per chunk; chunks overlap by the filter's width less the stride


class ByteConvNet:
    """``filters[j, b]`` is what byte ``b`` at place ``j`` of a window adds to each filter's response."""

    def __init__(self, filters: int = 16, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.weights = {
            "filters": rng.normal(0, 0.3, (WIDTH, 256, filters)).astype(np.float32),
            "hidden": rng.normal(0, 0.3, (2 * filters, hidden)).astype(np.float32),
            "hidden_bias": np.zeros(hidden, np.float32),
            "out": rng.normal(0, 0.3, hidden).astype(np.float32),
            "out_bias": np.zeros(1, np.float32),
        }

    def _responses(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        total = self.weights["filters"][0][data[starts]]
        for j in range(1, WIDTH):
            total += self.weights["filters"][j][data[starts + j]]
        return total

    @staticmethod
    def _windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts of all windows, the first window of each chunk and each text's first chunk."""
        count = np.maximum(1, -(-np.diff(offsets) // STRIDE))
        first = np.concatenate([[0], np.cumsum(count)])
        starts = (np.arange(first[-1]) - np.repeat(first[:-1], count)) * STRIDE + np.repeat(offsets[:-1], count)
        chunks = -(-count // CHUNK)
        first_chunk = np.concatenate([[0], np.cumsum(chunks)])
        within = np.arange(first_chunk[-1]) - np.repeat(first_chunk[:-1], chunks)
        return starts, within * CHUNK + np.repeat(first[:-1], chunks), first_chunk

    def _features(self, peaks: np.ndarray, first_chunk: np.ndarray) -> np.ndarray:
        mean = np.add.reduceat(peaks, first_chunk[:-1]) / np.diff(first_chunk)[:, None]
        return np.concatenate([mean, np.maximum.reduceat(peaks, first_chunk[:-1])], axis=1)

    def _dense(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w = self.weights
        hidden = np.maximum(features @ w["hidden"] + w["hidden_bias"], 0)
        return hidden, 1 / (1 + np.exp(-np.clip(hidden @ w["out"] + w["out_bias"], -30, 30)))

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of good quality of each text in a buffer."""
        padded = np.concatenate([data, np.zeros(WIDTH + STRIDE, np.uint8)])
        starts, chunk_starts, first_chunk = self._windows(offsets)
        peaks = np.empty((len(chunk_starts), self.weights["filters"].shape[2]), np.float32)
        step = 512  # chunks at a time
        for i in range(0, len(chunk_starts), step):
            part = chunk_starts[i : i + step]
            end = chunk_starts[i + step] if i + step < len(chunk_starts) else len(starts)
            peaks[i : i + step] = np.maximum.reduceat(self._responses(padded, starts[part[0] : end]), part - part[0])
        return self._dense(self._features(np.tanh(peaks), first_chunk))[1]

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.01) -> None:
        """Minimises the log loss with Adam; gradients reach the winning windows only."""
        rng = np.random.default_rng(1)
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items()}
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            for i in range(0, len(order), batch):
                chosen = order[i : i + batch]
                step += 1
                gradients = self._gradients([texts[c] for c in chosen], labels[chosen])
                for name, g in gradients.items():
                    m, v = moments[name]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    scale = rate * (1 - epoch / epochs) / (1 - 0.9**step)
                    self.weights[name] -= scale * m / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)

    def _gradients(self, texts: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
        data = np.frombuffer(b"".join(texts) + bytes(WIDTH + STRIDE), np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        starts, chunk_starts, first_chunk = self._windows(offsets)
        responses = self._responses(data, starts)
        top = np.maximum.reduceat(responses, chunk_starts)
        peaks = np.tanh(top)
        features = self._features(peaks, first_chunk)
        hidden, p = self._dense(features)
        w, n = self.weights, len(texts)
        d_out = (p - labels).astype(np.float32) / n
        d_hidden = np.outer(d_out, w["out"]) * (hidden > 0)
        d_features = d_hidden @ w["hidden"].T
        filters = top.shape[1]
        chunks = np.diff(first_chunk)
        owner = np.repeat(np.arange(n), chunks)
        d_peaks = (d_features[:, :filters] / chunks[:, None])[owner]
        d_peaks += d_features[owner, filters:] * (peaks == features[owner, filters:])
        d_peaks *= 1 - peaks**2
        chunk_of = np.repeat(np.arange(len(chunk_starts)), np.diff(np.append(chunk_starts, len(starts))))
        won, which = np.nonzero(responses == top[chunk_of])
        _, one = np.unique(chunk_of[won] * filters + which, return_index=True)  # the first of equal windows
        won, which = won[one], which[one]
        d_filters = np.zeros_like(w["filters"])
        for j in range(WIDTH):
            np.add.at(d_filters[j], (data[starts[won] + j], which), d_peaks[chunk_of[won], which])
        return {
            "filters": d_filters + 1e-5 * w["filters"], "hidden": features.T @ d_hidden, "hidden_bias": d_hidden.sum(0),
            "out": hidden.T @ d_out, "out_bias": d_out.sum(keepdims=True),
        }


def train_quality(docs: DataFrame, doc_id: str, text: str, label: str, sample: int = 3000, sample_bytes: int = 1 << 24) -> ByteConvNet:
    """Fit the network on at most ``sample`` labelled rows of at most ``sample_bytes`` bytes together.

    The rows are those with the smallest hashes of their ids, so the sample is
    the same on every run.  Rows without a text or label are left out.  Without
    any rows the network stays untrained.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(label).isNotNull() & (F.octet_length(text) <= sample_bytes // 16))
    order = F.xxhash64(doc_id)
    # the hashes alone settle the sample, so only its texts are moved
    last = labelled.select(order.alias("h")).orderBy("h").limit(sample).agg(F.max("h")).first()[0]
    rows = labelled.where(order <= F.lit(last)).select(
        order.alias("h"), F.col(text).cast("binary").alias("t"), F.col(label).cast("float").alias("y")
    ).orderBy("h").limit(sample).toPandas()
    rows = rows[rows["t"].map(len).cumsum() <= sample_bytes]
    net = ByteConvNet()
    if len(rows):
        net.fit([bytes(t) for t in rows["t"]], rows["y"].to_numpy(np.float32))
    return net


def score_quality(docs: DataFrame, net: ByteConvNet, text: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every row plus ``score`` (0 to 1); null and empty texts share one score."""
    shared = Shared(docs.sparkSession, net)
    rows = docs.select(*keep, F.col(text).alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keep).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for start, stop, data, offsets in byte_slices(batch.column(len(keep)), 2 << 20):
                scores[start:stop] = shared.value.score(data, offsets)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(scores)], names=[*keep, "score"])

    return rows.mapInArrow(run, f"{schema}, score double")
