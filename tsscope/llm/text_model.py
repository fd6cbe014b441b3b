"""A language model of texts: frequent words as symbols of their own, all others spelled out.

A text is cut at single spaces; every other whitespace byte is a token of its
own and one end closes the text, so the tokens give back the text.  A frequent
token is predicted after the words before it.  A rare one is predicted as
``RARE`` and then spelled byte by byte after the bytes before it in the word.
"""

from __future__ import annotations

import copy
import zlib
from collections import Counter
from itertools import repeat

import numpy as np

from tsscope.llm.context_mixing import ContextMixer, hashed
from tsscope.llm.texts import LOWER_ASCII

#: Tokens that are no words: between two spaces, and whitespace other than the space.
GAPS = (b"", b"\t", b"\n", b"\v", b"\f", b"\r")
#: Closes a text; no token holds a space.
END = b" "
RARE = 1  # the end is 0
#: The last word among this many most frequent ones tells the language or topic.
_COMMON = 64
_WORD_SLOTS, _BYTE_SLOTS = (20, 21, 21), (17, 19, 19, 20)
_STOP = 255  # closes a spelled word; UTF-8 never has it
_RATIO = 0xD1342543DE82EF95


def tokens(text: bytes | None) -> list[bytes]:
    """A text's tokens with A-Z in lower case, its end included (null counts as empty)."""
    text = (text or b"").translate(LOWER_ASCII)
    for gap in GAPS[1:]:
        text = text.replace(gap, b" " + gap + b" ")
    found = text.split(b" ")
    found.append(END)
    return found


def _spelled(words: list[bytes]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Bytes of the words, each word closed, the contexts of every byte, and where the words start."""
    data = np.frombuffer(b"".join(w + b"\xff" for w in words), np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(sizes) - sizes
    at, word = np.arange(len(data)), np.repeat(starts, sizes)
    last = [np.where(at - i >= word, data[np.maximum(at - i, 0)], 254).astype(np.uint64) for i in range(1, 5)]
    orders, value = [], np.zeros(len(data), np.uint64)
    for i, byte in enumerate(last):
        value = value | (byte << np.uint64(8 * i))
        orders.append(hashed(value))
    # the whole word so far, as a polynomial in an odd number modulo 2**64
    powers = np.multiply.accumulate(np.concatenate([[1], np.full(int(sizes.max(initial=1)), _RATIO, np.uint64)]).astype(np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashed(data + np.uint64(1)) * powers[at - word], dtype=np.uint64)])
    return data.astype(np.int64), [*orders[1:], hashed(sums[at] - sums[word])], starts


class TextModel:
    """Learns texts in blocks; ``vocabulary`` are the frequent tokens and ``frequency`` how often they occur."""

    def __init__(self, vocabulary: list[bytes], frequency: np.ndarray, ends: int, rare: int):
        self.numbers = {END: 0} | {word: i for i, word in enumerate(vocabulary, RARE + 1)}
        self.words = ContextMixer(np.concatenate([[ends, rare], frequency]), _WORD_SLOTS)
        self.common = np.zeros(len(vocabulary) + 2, bool)
        self.common[2 + np.argsort(-frequency, kind="stable")[:_COMMON]] = True
        self.common[[2 + i for i, w in enumerate(vocabulary) if w in GAPS]] = False
        self.vocabulary = vocabulary
        self.spelled = np.arange(len(vocabulary) + 2) <= RARE  # tokens whose letters were learned
        letters = np.zeros(256)
        letters[_STOP] = len(vocabulary)
        np.add.at(letters, np.frombuffer(b"".join(vocabulary), np.uint8), 1)
        self.bytes = ContextMixer(letters, _BYTE_SLOTS)

    def with_parts(self, words: ContextMixer, letters: ContextMixer) -> TextModel:
        new = copy.copy(self)
        new.words, new.bytes, new.spelled = words, letters, self.spelled.copy()
        return new

    @property
    def parts(self) -> tuple[ContextMixer, ContextMixer]:
        return self.words, self.bytes

    def numbered(self, found: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
        """Each token's number, and the rare tokens in order."""
        numbers = np.fromiter(map(self.numbers.get, found, repeat(RARE)), np.int64, len(found))
        return numbers, [found[i] for i in np.flatnonzero(numbers == RARE)]

    def _contexts(self, numbers: np.ndarray, rare: list[bytes]) -> list[np.ndarray]:
        """The last very frequent word, the word before each token and the two words before it, within its text."""
        named = numbers.astype(np.uint64)
        named[numbers == RARE] = np.fromiter(map(zlib.crc32, rare), np.uint64, len(rare)) + np.uint64(1 << 32)
        one = np.concatenate([np.zeros(1, np.uint64), named[:-1]])
        two = np.where(one == 0, np.uint64(0), np.concatenate([np.zeros(1, np.uint64), one[:-1]]))
        first = hashed(one)
        at = np.arange(len(numbers))
        common = np.where(one == 0, at, np.where(self.common[np.concatenate([[0], numbers[:-1]])], at, 0))
        topic = one[np.maximum.accumulate(common)]
        return [hashed(topic + np.uint64(1 << 40)), first, hashed(first ^ (two + np.uint64(1)))]

    def learn(self, found: list[bytes]) -> None:
        """Learn whole texts, given as their tokens one after another."""
        numbers, rare = self.numbered(found)
        self.words.learn(numbers, self._contexts(numbers, rare), np.ones(len(numbers)))
        # frequent words show how words are spelled, too: each counts once
        new = np.unique(numbers[~self.spelled[numbers]])
        self.spelled[new] = True
        counts = Counter(rare) + Counter(self.vocabulary[i - RARE - 1] for i in new)
        if counts:
            data, contexts, starts = _spelled(list(counts))
            times = np.fromiter(counts.values(), np.int64, len(counts))
            self.bytes.learn(data, contexts, np.repeat(times, np.diff(np.append(starts, len(data)))))

    def score(self, numbers: np.ndarray, rare: list[bytes]) -> np.ndarray:
        """Log10 probability of each token of whole texts."""
        total = self.words.score(numbers, self._contexts(numbers, rare))
        if rare:
            place = {word: i for i, word in enumerate(dict.fromkeys(rare))}
            data, contexts, starts = _spelled(list(place))
            spelled = np.add.reduceat(self.bytes.score(data, contexts), starts)
            total[numbers == RARE] += spelled[np.fromiter(map(place.get, rare), np.int64, len(rare))]
        return total
