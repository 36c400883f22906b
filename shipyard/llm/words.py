"""Words of whole Arrow batches as numpy arrays, without a Python object per word.

A word is a run of bytes other than the space and the control characters 9 to 13, so other
Unicode spaces belong to words.  Hashes are 64 bits and depend on the bytes only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes that are worked on at once in a task; a longer text is worked on alone.
PART_BYTES = 4 << 20
#: The same for work that holds many arrays with an entry per byte or word at a time.
SMALL_PART = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random value for every byte.
BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)


def parts(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(_offsets(batch.column(column))[1:] - _offsets(batch.column(column))[:-1])
        begin = 0
        while begin < len(sizes):
            done = sizes[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, done + limit, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (null: empty)."""
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = _offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _inverse(base: np.uint64) -> np.uint64:
    return np.uint64(pow(int(base), -1, 1 << 64))


class RunHasher:
    """Hashes of runs ``values[start:end]``, equal for equal runs wherever they stand."""

    def __init__(self, values: np.ndarray) -> None:
        n = len(values)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * powers(_ODD, n), out=self.sums[1:])
        self.back = powers(_inverse(_ODD), n + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return RunHasher(values).of(starts, ends)


@dataclass
class Words:
    """Word spans of some texts: ``first[i]:first[i + 1]`` are the words of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Words:
        data, offsets = text_bytes(texts)
        if lower:
            data = LOWER[data]
        word = ~SPACE[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = word
        before[offsets] = False
        after = np.zeros(len(data) + 1, bool)
        after[:-1] = word
        after[offsets] = False
        starts = np.flatnonzero(word & ~before[:-1])
        ends = np.flatnonzero(word & ~after[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        return run_hashes(BYTE[self.data], self.starts, self.ends)

    def owner(self) -> np.ndarray:
        """Which text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def grams(self, n: int) -> np.ndarray:
        """Where runs of n words of one text begin, as word numbers."""
        room = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.starts))
        return np.flatnonzero(room >= n)

    def joined(self, keep: np.ndarray | None = None) -> tuple[bytes, np.ndarray]:
        """The (kept) words with one space after each, and where each word begins; one entry more ends the last."""
        starts, lengths = self.starts, self.ends - self.starts
        if keep is not None:
            starts, lengths = starts[keep], lengths[keep]
        at = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths + 1, out=at[1:])
        out = np.full(at[-1], 0x20, np.uint8)
        byte, word = np.arange(at[-1] - len(lengths)), np.repeat(np.arange(len(lengths)), lengths)
        out[byte + word] = self.data[byte + (starts - at[:-1] + np.arange(len(lengths)))[word]]
        return out.tobytes(), at
