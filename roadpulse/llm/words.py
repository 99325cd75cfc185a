"""Whole batches of texts as word and shingle hashes, without a Python loop per word.

A word is a run of characters other than blank and the controls 9 to 13. Texts
stay UTF-8: those separators are single bytes there, so words are found on the
bytes. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 500_000

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64; kept for the usual slice size only."""
    if len(_powers.get(base, ())) >= n:
        return _powers[base][:n]
    out = np.full(max(n, SLICE_BYTES + SLICE_BYTES // 8), base, np.uint64)
    out[0] = 1
    np.multiply.accumulate(out, out=out)
    if n <= SLICE_BYTES + SLICE_BYTES // 8:
        _powers[base] = out
    return out[:n]


@dataclass
class Words:
    """Words of consecutive texts: text i has the words bounds[i] to bounds[i + 1]."""

    first: int  #: row of the first text in its batch
    data: np.ndarray  #: the texts' bytes
    texts: np.ndarray  #: byte offsets of the texts, one more than texts
    starts: np.ndarray  #: byte offset of each word
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; lower: A-Z count as a-z."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((_LOWER if lower else _BYTES)[self.data] * _power(_BASE, len(self.data)), out=total[1:])
        return mixed((total[self.ends] - total[self.starts]) * _power(_INVERSE, len(self.data))[self.starts])

    def windows(self, size: int) -> np.ndarray:
        """The first word of each run of `size` words that lies within one text."""
        whole = np.maximum(np.diff(self.bounds) - size + 1, 0)
        return np.repeat(self.bounds[:-1] - (np.cumsum(whole) - whole), whole) + np.arange(whole.sum())


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of words[i : i + size] for every i that leaves room, in order of words."""
    n = max(len(words) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= np.uint64(_BASE)
        out += words[k : k + n]
    return mixed(out)


def word_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[Words]:
    """The words of a text column, a few whole texts at a time."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        part, at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        inside = ~_SEPARATOR[part]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = at[(at > 0) & (at < len(part))]  # texts meet without a separator
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(begins)
        yield Words(first, part, at, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, at))
        first = last
