"""Words, shingles and character trigrams of many texts at once, as NumPy arrays.

Texts come as Arrow string columns. Each helper works on the UTF-8 bytes of a slice of rows, so the
cost per byte is a few array operations and memory stays near ``SLICE_BYTES`` times a small factor
(a longer single text is a slice of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
# An odd multiplier for polynomial hashes modulo 2**64, and its inverse.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[str, np.ndarray] = {}

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass
class Texts:
    """UTF-8 bytes of consecutive rows; row i holds ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array) -> Iterator[tuple[int, int, Texts]]:
    """Cuts a string column into runs of rows of about SLICE_BYTES; null texts count as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def lowered(texts: Texts) -> Texts:
    """The same texts with A-Z in lower case."""
    return Texts(_LOWER[texts.data], texts.offsets)


def _power(name: str, base: int, n: int) -> np.ndarray:
    known = _powers.get(name)
    if known is None or len(known) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if n <= 8 * SLICE_BYTES:
            _powers[name] = known
    return known[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_spans(texts: Texts, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end bytes of the longest runs where ``inside`` holds, and for each row the index
    of its first word (with the total at the end). No word crosses a row."""
    n = len(inside)
    breaks = np.zeros(n + 1, dtype=bool)
    breaks[texts.offsets] = True
    before = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | breaks[:n]))
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | breaks[1:])) + 1
    return starts, ends, np.searchsorted(starts, texts.offsets)


def word_hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes."""
    n = len(texts.data)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((texts.data.astype(np.uint64) + np.uint64(1)) * _power("up", _BASE, n), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power("down", _INVERSE, n + 1)[starts])


def shingle_hashes(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` white-space separated words, A-Z in lower case, and for each
    row the index of its first hash (with the total at the end).

    A row of fewer words has one hash, of all its words; a row without words has none.
    """
    texts = lowered(texts)
    starts, ends, rows = word_spans(texts, ~WHITE_SPACE[texts.data])
    words = word_hashes(texts, starts, ends)
    n, counts = len(words), np.diff(rows)
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    values, valid = np.zeros(n, dtype=np.uint64), np.zeros(n, dtype=bool)
    if n >= size:
        whole = sum(words[j : n - size + 1 + j] * factors[j] for j in range(size))
        values[: n - size + 1] = whole
        row_end = np.repeat(rows[1:], counts)
        valid = np.arange(n) + size <= row_end
    for m in range(1, size):
        first = rows[:-1][counts == m]
        values[first] = sum(words[first + j] * factors[j] for j in range(m)) + np.uint64(m)
        valid[first] = True
    kept = np.concatenate([[0], np.cumsum(valid)])
    return mixed(values[valid]), kept[rows]


def trigram_buckets(texts: Texts, bits: int) -> np.ndarray:
    """For each byte, the bucket of the trigram it is the middle of, out of 2**bits; the ends of a
    row count as line feeds."""
    padded = np.full(len(texts.data) + 2, 10, dtype=np.uint32)
    padded[1:-1] = texts.data
    left, right = padded[:-2].copy(), padded[2:].copy()
    filled = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    left[filled] = 10
    right[texts.offsets[1:][np.diff(texts.offsets) > 0] - 1] = 10
    codes = (left << np.uint32(16)) | (padded[1:-1] << np.uint32(8)) | right
    return (codes * np.uint32(2654435761)) >> np.uint32(32 - bits)
