"""Packing of tokenised documents into training sequences of several lengths.

Documents are cut into full long windows first.  What remains of each is
routed to the shortest tier that holds it, each tier is packed, and the gaps of
long windows are filled from shorter tiers; the last gap is filled by cutting a
document.  Sequences are numbered in steps that hold equally many tokens.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of the byte-level BPE vocabulary.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's special token, one id wherever it stands in a text.
_SPECIAL, _SPECIAL_ID = "<|endoftext|>", 50256
#: Blanks next to each other or to a no-break one can be a token across words.
_BLANKS = ("  ", "\xa0")
_REMEMBERED = 400_000  # words


class WordEncoder(dict):
    """Token ids of texts as little-endian 32-bit integers, remembering the ids of each word.

    The vocabulary never joins a word to the blank-separated word before it, so
    a text's ids are those of its words, each with its leading blank.  Texts
    with runs of blanks or the special token are encoded whole.
    """

    def __init__(self, ranks_file: str):
        super().__init__()
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={_SPECIAL: _SPECIAL_ID})

    def ids(self, text: str) -> bytes:
        ids = self._encoding.encode(text, allowed_special="all") if _SPECIAL in text else self._encoding.encode_ordinary(text)
        return array("I", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = found = array("I", self._encoding.encode_ordinary(" " + word)).tobytes()
        return found

    def encode(self, text: str) -> bytes:
        if _SPECIAL in text or any(blanks in text for blanks in _BLANKS):
            return self.ids(text)
        first, *rest = text.split(" ")
        return self.ids(first) + b"".join(map(self.__getitem__, rest))


class TierPacker:
    """Packs pieces of documents into sequences whose lengths are the tiers.

    ``tiers`` are ascending powers of two.  Waiting pieces hold at most a few
    sequences per tier, whatever the number of documents.
    """

    def __init__(self, tiers: tuple[int, ...], step_tokens: int):
        self.tiers = tiers
        self.waiting = {t: deque() for t in tiers}
        self.tokens = dict.fromkeys(tiers, 0)
        self.step_tokens = step_tokens
        self.done: list[tuple] = []  # (doc, start, ids, doc_tokens, sequence, offset, tier, step)
        self.sequences = 0
        self.in_step = dict.fromkeys(tiers, 0)
        self.steps = dict.fromkeys(tiers, 0)

    def _write(self, pieces: list[tuple], tier: int) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.done.append((doc, start, ids, total, self.sequences, offset, tier, self.steps[tier]))
            offset += len(ids) // 4
        self.sequences += 1
        self.in_step[tier] += tier
        if self.in_step[tier] >= self.step_tokens:
            self.in_step[tier] = 0
            self.steps[tier] += 1

    def add(self, doc, ids: bytes) -> None:
        longest, total = self.tiers[-1], len(ids) // 4
        full = total // longest * longest
        for start in range(0, full, longest):
            self._write([(doc, start, ids[4 * start : 4 * (start + longest)], total)], longest)
        if total > full:
            tier = next(t for t in self.tiers if t >= total - full)
            self.waiting[tier].append((doc, full, ids[4 * full :], total))
            self.tokens[tier] += total - full
            if self.tokens[tier] >= 4 * tier and sum(self.tokens.values()) >= 2 * longest:
                self._fill(tier)

    def _take(self, tier: int, room: int) -> tuple:
        """The first piece of a tier, cut to the room; the rest waits in the tier that fits it."""
        doc, start, ids, total = self.waiting[tier].popleft()
        size = len(ids) // 4
        self.tokens[tier] -= size
        if size > room:
            rest = next(t for t in self.tiers if t >= size - room)
            self.waiting[rest].appendleft((doc, start + room, ids[4 * room :], total))
            self.tokens[rest] += size - room
            ids = ids[: 4 * room]
        return doc, start, ids, total

    def _fill(self, tier: int) -> None:
        """One sequence of ``tier`` tokens: its own pieces while they fit, then shorter tiers', then a cut one."""
        pieces, room = [], tier
        while room:
            fitting = [t for t in reversed(self.tiers) if self.waiting[t] and len(self.waiting[t][0][2]) // 4 <= room]
            own = [t for t in fitting if t <= tier]
            source = own[0] if own else next((t for t in self.tiers if self.waiting[t]), None)
            if source is None:
                break
            pieces.append(self._take(source, room))
            room -= len(pieces[-1][2]) // 4
        self._write(pieces, tier if not room else self.tiers[-1])

    def finish(self) -> None:
        """Pack what still waits: full sequences of the longest tier that can be filled, then one padded one."""
        while left := sum(self.tokens.values()):
            self._fill(max((t for t in self.tiers if t <= left), default=self.tiers[-1]))


def pack(
    docs: DataFrame, doc_id: str, text: str, tokenizer_dir: str | None = None,
    tiers: tuple[int, ...] = (128, 256, 512, 1024), end_id: int = 0, step_tokens: int = 1 << 16,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    ``start`` and ``length`` count the document's tokens, which end with
    ``end_id``; ``ids`` and their CRC-32 are the piece's little-endian 32-bit
    ids; ``sequence_id`` and ``offset`` say where it lies, ``tier`` is the
    sequence's full length and ``step`` numbers groups of sequences with
    ``step_tokens`` tokens.  Every id lies in exactly one piece.  Each task
    packs its own documents, so texts are not shuffled and at most one sequence
    per task is padded.  Null and empty texts hold just the closing id.  Without
    ``with_ids`` the ids themselves stay null, for plans and statistics.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier", "step"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
        packer, first = TierPacker(tiers, step_tokens), TaskContext.get().partitionId() << 40
        end = np.array([end_id], "<u4").tobytes()

        def written() -> pa.RecordBatch:
            doc, start, ids, total, sequence, offset, tier, step = zip(*packer.done) if packer.done else [()] * 8
            packer.done = []
            columns = [
                pa.array(doc, batch_kind), pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array(ids if with_ids else [None] * len(ids), pa.binary()), pa.array([zlib.crc32(x) for x in ids], pa.int64()), pa.array(total, pa.int64()),
                pa.array([first + s for s in sequence], pa.int64()), pa.array(offset, pa.int64()), pa.array(tier, pa.int32()),
                pa.array([first + s for s in step], pa.int64()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=names)

        batch_kind = None
        for batch in batches:
            batch_kind = batch.schema[0].type
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc, encoder.encode(value.as_py() or "") + end)
                if len(packer.done) >= 4096:
                    yield written()
        if batch_kind is not None:
            packer.finish()
            yield written()

    schema = (
        f"doc_id {kind}, start long, length long, ids binary, ids_crc32 long, doc_tokens long, sequence_id long, "
        "offset long, tier int, step long"
    )
    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(run, schema)
