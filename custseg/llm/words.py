"""Words of whole columns of text as arrays, for use inside Spark tasks.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. Texts arrive as Arrow arrays; the
functions here find all words of a slice at once with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken in slices of about this many bytes, so that memory does not depend on the batch.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a fixed one-to-one mapping)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: text i has words offsets[i] to offsets[i + 1]."""

    data: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self, data: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit number for each word that depends on its bytes alone."""
        data = self.data if data is None else data
        powers = _powers(_BASE, len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[:-1], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * _powers(_INVERSE, len(data) + 1)[self.starts])

    def distinct(self, data: np.ndarray | None = None) -> pa.DictionaryArray:
        """The words as bytes, each different one held once."""
        data = self.data if data is None else data
        edges = np.zeros(len(data) + 1, np.int8)
        edges[self.starts] += 1
        edges[self.ends] -= 1
        letters = data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]
        bounds = np.concatenate([[0], np.cumsum(self.ends - self.starts, dtype=np.int64)])
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(letters.tobytes())]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.starts), buffers).dictionary_encode()


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64."""
    known = _POWERS.get(int(base))
    if known is None or len(known) < count:
        size = max(count, 2 * SLICE_BYTES)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if size == 2 * SLICE_BYTES:
            _POWERS[int(base)] = known
    return known[:count]


def sequence_hashes(numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit number for each stretch of numbers that depends on its members and their order alone."""
    sums = np.zeros(len(numbers) + 1, np.uint64)
    np.cumsum(numbers * _powers(_BASE, len(numbers) + 1)[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(numbers) + 1)[starts])


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about size bytes of text each; a longer text stands alone."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(total, total[first] + size, "right")) - 1)
        yield first, last
        first = last


def find_words(texts: pa.Array, between: np.ndarray = _SPACE) -> Words:
    """The words of all texts; a null text has none.

    between says of each byte value whether it stands between words.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = texts.buffers()
    text_starts = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[text_starts[0] : text_starts[-1]]
    text_starts = text_starts - text_starts[0]

    inside = ~between[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    borders = text_starts[(text_starts > 0) & (text_starts < len(data))]
    first[borders] = inside[borders]
    last[borders - 1] = inside[borders - 1]
    starts = np.flatnonzero(first)
    return Words(data, text_starts, np.searchsorted(starts, text_starts), starts, np.flatnonzero(last) + 1)
