"""Vectorised access to the words of many texts at once, for functions that run inside Spark tasks.

A word is a maximal run of characters other than space and the control characters
U+0009 to U+000D, unchanged: case and punctuation count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 20


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64); ``salt`` picks another function."""
    h = h ^ np.uint64((salt * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) & (2**64 - 1))
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 77) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, up to ``n``."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        p = np.full(n + 1, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range ``values[start:end]`` of 64-bit values, whatever the ranges' lengths."""
    power, inverse = _powers(max(_CHUNK, 1 << len(values).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span ``data[start:end]``; starts must not decrease."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, low + _CHUNK, "right")))
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = range_hashes(_BYTE_VALUES[data[low:low + int(e[-1])]], s, e)
        at = to
    return out


@dataclass
class TextBlock:
    """The UTF-8 bytes of consecutive texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte starts and ends of all words, and for each text the range of its words."""
        solid = ~_SPACES[self.data]
        before = np.empty_like(solid)
        before[1:] = solid[:-1]
        edges = self.offsets[:-1][self.offsets[:-1] < len(solid)]
        before[edges] = False
        after = np.empty_like(solid)
        after[:-1] = solid[1:]
        after[self.offsets[1:][self.offsets[1:] > 0] - 1] = False
        starts = np.flatnonzero(solid & ~before)
        ends = np.flatnonzero(solid & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def text_blocks(texts: pa.Array, max_bytes: int = 3 << 20) -> Iterator[TextBlock]:
    """Cut a column of texts into blocks of about ``max_bytes``; a longer text is a block of its own.

    A null text counts as an empty one.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield TextBlock(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes ``start, start + 1, ...`` of every span, one span after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive elements; the last ``length - 1`` starts have none."""
    n = len(hashes)
    if n < length:
        return np.zeros(0, np.uint64)
    out = np.zeros(n - length + 1, np.uint64)
    for i in range(length):
        out = (out + hashes[i:n - length + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


@dataclass
class Shingles:
    """The different runs of five words in each text.

    A text of fewer words has one shingle of all of them; a text without words has none.
    """

    text: np.ndarray
    value: np.ndarray


def shingles(block: TextBlock, length: int = 5) -> Shingles:
    starts, ends, bounds = block.words()
    words = span_hashes(block.data, starts, ends)
    sizes = np.diff(bounds)
    values = np.concatenate([sequence_hashes(words, length), np.zeros(min(length - 1, len(words)), np.uint64)])
    text = np.repeat(np.arange(len(block)), sizes)
    whole = np.arange(len(words)) + length <= np.repeat(bounds[1:], sizes)
    for short in np.flatnonzero((sizes > 0) & (sizes < length)):
        values[bounds[short]] = sequence_hashes(words[bounds[short]:bounds[short + 1]], int(sizes[short]))[0]
        whole[bounds[short]] = True
    text, values = text[whole], values[whole]
    order = np.argsort((text.astype(np.uint64) << np.uint64(42)) | (values >> np.uint64(22)), kind="stable")
    text, values = text[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return Shingles(text[new], values[new])
