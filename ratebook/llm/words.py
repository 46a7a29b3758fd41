"""Words and word shingles of Arrow string columns as numpy arrays.

A word is a maximal run of bytes other than space and the control characters 09-0D. UTF-8 never uses these bytes
inside a longer character, so texts are cut without decoding them. Words, lines and shingles are compared by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in blocks of about this many bytes (a longer text is a block of its own).
BLOCK_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit values."""
    with np.errstate(over="ignore"):
        return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed * 1_000_003)) * _STEP) | np.uint64(1)


SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = random_words(256, 1)
FOLDED = _BYTE.copy()
FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_PLACE = random_words(5, 2)


@dataclass
class Words:
    """The words of a block of texts, in order. ``doc`` is the text's number within the block."""

    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # text i is data[offsets[i]:offsets[i + 1]]
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """First word of each text, and the number of words at the end."""
        return np.searchsorted(self.start, self.offsets)


def blocks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of the first text, the bytes and the offsets of each block; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + BLOCK_BYTES, side="right")) - 1)
        yield at, data[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
        at = to


def hash_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray = _BYTE) -> np.ndarray:
    """Hash of each of the byte runs ``data[start:end]``; runs are in order and do not overlap or lie empty."""
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    length = end - start
    first = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(first, length)
    values = table[data[place + np.repeat(start, length)]]
    values *= random_powers(int(length.max()))[place]
    return mix(np.add.reduceat(values, first) + length.astype(np.uint64) * _STEP)


def random_powers(n: int) -> np.ndarray:
    """A fixed odd multiplier for each of ``n`` places."""
    global _POWERS
    if len(_POWERS) < n:
        _POWERS = random_words(2 * n, 3)
    return _POWERS


_POWERS = random_words(64, 3)


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False, between: np.ndarray = SPACE) -> Words:
    """Cut a block into words; ``fold_case`` hashes A-Z as a-z, ``between`` tells which bytes separate words."""
    word = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(between[data], out=word[1:-1])
    change = word[1:] != word[:-1]
    change[offsets] |= word[offsets] & word[offsets + 1]  # one text ends in a word and the next begins with one
    at = np.flatnonzero(change)
    is_start = word[at + 1]
    start = at[is_start]
    end = at[word[at]]
    doc = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, offsets, start, end, doc, hash_runs(data, start, end, FOLDED if fold_case else _BYTE))


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``size``-word windows of each text, and the bounds of each text's windows.

    A text with fewer words has one window, which holds them all; a text without words has none.
    """
    first = words.first
    count = np.diff(first)
    windows = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    bounds = np.concatenate(([0], np.cumsum(windows)))
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], windows)
    padded = np.concatenate((words.hash, np.zeros(size, dtype=np.uint64)))
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        total += padded[at + k] * _PLACE[k]
    for i in np.flatnonzero((count > 0) & (count < size)):
        own = words.hash[first[i] : first[i + 1]]
        total[bounds[i]] = np.sum(own * _PLACE[: len(own)]) + np.uint64(len(own))
    return mix(total), bounds
