"""Vectorised work on the words of many texts at once.

Functions here run inside Spark tasks on Arrow batches. A word is a maximal run of
bytes other than space, tab, line feed, vertical tab, form feed and carriage
return, so texts of every language are read as their UTF-8 bytes. Hashes are
64-bit, the same on every machine, and depend on nothing but the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_IS_LETTER = np.ones(256, dtype=bool)
_IS_LETTER[:128] = [chr(c).isalpha() for c in range(128)]
_IS_TERM = np.ones(256, dtype=bool)
_IS_TERM[:128] = [chr(c).isalnum() for c in range(128)]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(name: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base ("up") or of its inverse ("down")."""
    if len(_powers[name]) < n:
        steps = np.full(max(n, 1 << 20), _BASE if name == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each ``values[start:end]``, equal for equal spans wherever they lie."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power("up", n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", n + 1)[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive values, one for each start."""
    starts = np.arange(max(0, len(values) - size + 1))
    return span_hashes(values, starts, starts + size)


def window_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values, one for each start."""
    count, width = len(values) - size + 1, 1
    if count <= 0:
        return values[:0]
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:count], values[size - width : size - width + count])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indexes of the spans ``start, start + 1, ...``, one span after another."""
    total = np.cumsum(lengths)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(starts - (total - lengths), lengths)


def pieces(batch: pa.RecordBatch, column: str = "text", limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that each part holds about ``limit`` bytes of text, or one row, and under 65,536 rows."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        done = sizes[at - 1] if at else 0
        end = min(at + 0xFFFF, max(at + 1, int(np.searchsorted(sizes, done + limit, "right"))))
        yield batch.slice(at, end - at)
        at = end


def column_pieces(column: pa.Array, limit: int = 1 << 21) -> Iterator[pa.Array]:
    """The same for a single column of texts."""
    return (part["text"] for part in pieces(pa.RecordBatch.from_arrays([column], ["text"]), limit=limit))


class Texts:
    """The bytes of a column of texts and where each text begins; a null text is empty."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = column.buffers()[2]
        first, last = (int(offsets[0]), int(offsets[-1])) if len(column) else (0, 0)
        self.data = np.frombuffer(data, np.uint8)[first:last] if data is not None else np.zeros(0, np.uint8)
        self.offsets = offsets - first if len(column) else np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words:
    """The words of several texts: their byte spans, hashes and the slice that each text has.

    ``first[i]:first[i + 1]`` are the words of text ``i``. With ``letters``, only ASCII
    letters and all other alphabets belong to words, so punctuation is left out; with
    ``terms``, so do ASCII digits.
    """

    def __init__(self, texts: Texts, lower: bool = False, letters: bool = False, terms: bool = False):
        data = _LOWER[texts.data] if lower else texts.data
        inside = (_IS_TERM if terms else _IS_LETTER if letters else _IS_WORD)[data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        filled = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        starts[filled] = inside[filled]
        last = texts.offsets[1:][np.diff(texts.offsets) > 0] - 1
        ends[last] = inside[last]
        self.data = data
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, texts.offsets)
        self.hashes = span_hashes(_BYTE[data], self.starts, self.ends)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start (as word number) and hash of every run of ``size`` words within one text."""
        hashes = gram_hashes(self.hashes, size)
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.hashes))
        starts = np.flatnonzero(left[: len(hashes)] >= size)
        return starts, hashes[starts]


def word_hashes(words: list[str]) -> np.ndarray:
    """The hashes that :class:`Words` gives these words."""
    return Words(Texts(pa.array(words, pa.string()))).hashes


class Lookup:
    """Finds which of many hashes belong to a small fixed set of keys."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(np.asarray(keys, np.uint64))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.keys >> np.uint64(44)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that hold a key, and the number of that key in ``keys``."""
        if not len(self.keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.maybe[(hashes >> np.uint64(44)).astype(np.int64)])
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[key] == hashes[at]
        return at[same], key[same]


def byte_values(data: np.ndarray) -> np.ndarray:
    """A random 64-bit value for each byte, to be hashed by :func:`gram_hashes`."""
    return _BYTE[data]
