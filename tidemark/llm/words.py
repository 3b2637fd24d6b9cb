"""Words and word shingles of a whole Arrow column of texts, as 64-bit hashes.

The hashes come from numpy operations over the column's UTF-8 bytes, so that no
Python code runs for single words. A word's hash depends on its bytes alone:
with S the running sum of ``code[byte] * P**position``, the sum over a word,
times ``P**-start``, is a polynomial of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Texts are taken in blocks of about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_STEPS = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

_BYTES = np.arange(256, dtype=np.uint8)
#: A to Z as a to z; every other byte as it is.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
WHITE_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
#: Everything in ASCII but letters and digits.
PUNCTUATION = (_BYTES < 128) & ~(
    ((_BYTES >= 48) & (_BYTES <= 57)) | ((LOWER >= 97) & (LOWER <= 122))
)


class Runs(NamedTuple):
    """Values of several texts in one array; text i has ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (splitmix64's last steps)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int, _kept: dict[int, np.ndarray] = {}) -> np.ndarray:
    """``base**0 .. base**(n - 1)`` modulo 2**64."""
    if base not in _kept or len(_kept[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        _kept[base] = np.multiply.accumulate(steps)
    return _kept[base][:n]


def text_bytes(column: pa.Array) -> Runs:
    """The UTF-8 bytes of a string column, without a copy; null counts as empty."""
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return Runs(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return Runs(np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0])


def blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, Runs]]:
    """The column's texts in blocks of about ``most`` bytes: the first row's number, and the bytes."""
    data, bounds = text_bytes(column)
    row, last = 0, len(bounds) - 1
    while row < last:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, "right")) - 1)
        yield row, Runs(data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


def word_spans(texts: Runs, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end byte and per-text bounds of all words between ``separators``."""
    inside = ~separators[texts.values]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = texts.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, texts.bounds)


def running_sums(data: np.ndarray) -> np.ndarray:
    """The running sum S that all hashes of strings in ``data`` come from."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
    """Hashes of ``data[start:end]`` for all pairs of ``starts`` and ``ends``; ``sums`` are those of ``data``, if known."""
    sums = running_sums(data) if sums is None else sums
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data) + 1)[starts])


def window_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all strings of ``size`` bytes, as ``span_hashes`` has them."""
    return mix((sums[size:] - sums[:-size]) * powers(_INVERSE, len(sums) - size))


def word_hashes(texts: Runs, separators: np.ndarray = WHITE_SPACE) -> Runs:
    """Hashes of all words, A-Z taken as a-z."""
    starts, ends, bounds = word_spans(texts, separators)
    return Runs(span_hashes(LOWER[texts.values], starts, ends), bounds)


def shingle_hashes(words: Runs, size: int = SHINGLE_WORDS) -> Runs:
    """Hashes of all runs of ``size`` words; a text with fewer words has them as its one shingle."""
    counts = np.diff(words.bounds)
    n = len(words.values)
    left = np.repeat(words.bounds[1:], counts) - np.arange(n)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        part = words.values[k:] * _STEPS[k]
        part[left[: n - k] <= k] = 0
        total[: n - k] += part
    whole = left >= size
    whole[words.bounds[:-1][(counts > 0) & (counts < size)]] = True
    return Runs(mix(total)[whole], np.concatenate([[0], np.cumsum(whole)])[words.bounds])
