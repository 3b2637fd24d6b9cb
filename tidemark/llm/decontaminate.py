"""Documents that hold passages of a benchmark, found by SimHash and confirmed exactly.

For each benchmark item, every run of as many words in a document (a window) is a
candidate. A window and an item have 128-bit SimHash fingerprints over their
words. The fingerprints' 16 blocks of 8 bits are indexed with all their
one-bit neighbours: two fingerprints within 31 bits agree in some block but for
one bit, so the lookup finds every item within that radius. The weighted Jaccard
similarity of the five-word shingles then decides.

A window that is similar enough must hold most of an item's shingles. Windows
that don't hold enough shingles of any item, by a bitmap of fixed size, can't
match, so no fingerprints are made for them.

A document can also be a longer item without some of its words. It is then compared
as a whole with the longer items that share enough of its shingles.

Documents are read where they lie, without a shuffle. The benchmark is taken in
parts of a bounded size, each of which goes to all executors.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import load
from tidemark.llm.words import PUNCTUATION, SHINGLE_WORDS, Runs, blocks, mix, shingle_hashes, text_bytes, word_hashes

MIN_SIMILARITY = 0.75
#: Fingerprints within this many of 128 bits are candidates; 16 blocks with one bit of
#: freedom each guarantee to find them all.
RADIUS = 31
BLOCKS = 16
#: Benchmark items that are sent to the executors at once.
ITEMS_AT_ONCE = 20_000
_BITMAP_BITS = 24
_SCHEMA = "doc_id long, item_id long, similarity double, first_word long, n_words long, differing_bits long"


def _signs(words: np.ndarray) -> np.ndarray:
    """128 votes of +1 or -1 for each word."""
    pair = np.stack([words, mix(words + np.uint64(0x9E3779B97F4A7C15))], axis=1)
    bits = np.unpackbits(pair.view(np.uint8), axis=1)
    return bits.astype(np.int32) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    """The 16 blocks of each row of summed votes."""
    return np.packbits(sums > 0, axis=1)


class _Index:
    """The benchmark items of one part: their fingerprints by size and block, and their shingles."""

    def __init__(self, ids: list[int], words: Runs, shingles: Runs):
        sizes = np.diff(words.bounds)
        self.ids, self.words = ids, words
        self.sizes, self.lengths = np.unique(sizes), sizes
        self.prints = np.stack(
            [_fingerprints(_signs(words.values[a:b]).sum(axis=0)[None])[0] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        )
        self.shingles = [Counter(shingles.values[a:b].tolist()) for a, b in zip(shingles.bounds[:-1], shingles.bounds[1:])]
        flips = np.concatenate([[0], 1 << np.arange(8)]).astype(np.uint8)
        near = self.prints[:, :, None] ^ flips
        keys = self._keys(sizes[:, None, None], np.arange(BLOCKS)[None, :, None], near)
        order = np.argsort(keys, axis=None, kind="stable")
        self.keys = keys.ravel()[order]
        self.items = np.repeat(np.arange(len(sizes)), BLOCKS * len(flips))[order]
        self.counts = np.diff(shingles.bounds)
        order = np.argsort(shingles.values)
        self.sorted, self.holders = shingles.values[order], np.repeat(np.arange(len(sizes)), self.counts)[order]
        self.bitmap = np.zeros(1 << _BITMAP_BITS, bool)
        self.bitmap[shingles.values >> np.uint64(64 - _BITMAP_BITS)] = True

    @staticmethod
    def _keys(size, block, value) -> np.ndarray:
        return (np.asarray(size, np.int64) * BLOCKS + block) * 256 + value

    def within_radius(self, size: int, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of ``prints``, items of ``size`` words, and the differing bits of every pair within RADIUS."""
        keys = self._keys(size, np.arange(BLOCKS)[None], prints).ravel()
        low = np.searchsorted(self.keys, keys, "left")
        n = np.searchsorted(self.keys, keys, "right") - low
        row = np.repeat(np.arange(len(keys)) // BLOCKS, n)
        item = self.items[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        pairs = np.unique(row * len(self.ids) + item)
        row, item = pairs // len(self.ids), pairs % len(self.ids)
        bits = np.bitwise_count(prints[row] ^ self.prints[item]).sum(axis=1)
        near = bits <= RADIUS
        return row[near], item[near], bits[near]

    def longer_items(self, n_words: int, shingles: np.ndarray) -> np.ndarray:
        """Items of more than ``n_words`` words that a whole document with these shingles can match."""
        distinct = np.unique(shingles)
        low = np.searchsorted(self.sorted, distinct, "left")
        n = np.searchsorted(self.sorted, distinct, "right") - low
        holders = self.holders[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        common = np.minimum(np.bincount(holders, minlength=len(self.ids)), len(shingles))
        return np.flatnonzero((self.lengths > n_words) & (common >= MIN_SIMILARITY * self.counts))

    def matches(self, words: np.ndarray, shingles: np.ndarray) -> Iterator[tuple]:
        """The best window of one document for each item that it holds."""
        held = self.bitmap[shingles >> np.uint64(64 - _BITMAP_BITS)]
        if not held.any():
            return
        counts = np.concatenate([[0], np.cumsum(held)])
        best: dict[int, tuple] = {}
        for size in self.sizes[self.sizes <= len(words)].tolist():
            n = max(size - SHINGLE_WORDS + 1, 1)
            if size < SHINGLE_WORDS and size < len(words):
                starts = np.arange(len(words) - size + 1)  # too short for the bitmap
            else:
                starts = np.flatnonzero(counts[n:] - counts[:-n] >= MIN_SIMILARITY * n)
            for at in range(0, len(starts), 4096):
                some = starts[at : at + 4096]
                low, high = some[0], some[-1] + size
                if high - low > 8 * (len(some) + size):
                    sums = np.stack([_signs(words[s : s + size]).sum(axis=0) for s in some])
                else:
                    votes = np.zeros((high - low + 1, 8 * BLOCKS), np.int32)
                    np.cumsum(_signs(words[low:high]), axis=0, out=votes[1:])
                    sums = votes[some - low + size] - votes[some - low]
                for row, item, bits in zip(*(x.tolist() for x in self.within_radius(size, _fingerprints(sums)))):
                    start = int(some[row])
                    similarity = self._similarity(words[start : start + size], item)
                    if similarity >= MIN_SIMILARITY:
                        found = (similarity, -start, size, bits)
                        best[item] = max(best.get(item, found), found)
        if len(words) < self.sizes[-1] and counts[-1] >= MIN_SIMILARITY * len(shingles):
            for item in self.longer_items(len(words), shingles).tolist():
                similarity = self._similarity(words, item)
                if similarity >= MIN_SIMILARITY:
                    own = _fingerprints(_signs(words).sum(axis=0)[None])[0]
                    best[item] = (similarity, 0, len(words), int(np.bitwise_count(own ^ self.prints[item]).sum()))
        for item, (similarity, start, size, bits) in best.items():
            yield self.ids[item], similarity, -start, size, bits

    def _similarity(self, words: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity; a shingle weighs as often as it occurs."""
        window = Counter(shingle_hashes(Runs(words, np.array([0, len(words)]))).values.tolist())
        common = (window & self.shingles[item]).total()
        return common / (window.total() + self.shingles[item].total() - common)


def _words(texts: Runs) -> Runs:
    """Words of letters and digits, so that marks or capitals don't hide a passage."""
    data = texts.values.copy()
    capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    data[1:][capital] += 32  # accented Latin letters, as UTF-8 has them
    return word_hashes(Runs(data, texts.bounds), PUNCTUATION)


def _searcher(items: list) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A scan of documents for ``items``, rows of (id, text)."""
    ids, texts = [r[0] for r in items], [r[1] for r in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(text_bytes(pa.array(texts, pa.large_string())))
        full = np.flatnonzero(np.diff(words.bounds))
        if not len(full):
            return
        words = Runs(words.values, np.append(words.bounds[:-1][full], len(words.values)))
        index = _Index([ids[i] for i in full], words, shingle_hashes(words))
        for batch in batches:
            rows = []
            for row, block in blocks(batch.column(1)):
                words = _words(block)
                shingles = shingle_hashes(words)
                for k in range(len(words.bounds) - 1):
                    own = (r[k] for r in (words.bounds, words.bounds[1:], shingles.bounds, shingles.bounds[1:]))
                    a, b, c, d = own
                    if a < b:
                        for found in index.matches(words.values[a:b], shingles.values[c:d]):
                            rows.append((batch.column(0)[row + k].as_py(), *found))
            names = [x.split()[0] for x in _SCHEMA.split(", ")]
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    return search


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each document and benchmark item that it holds.

    ``similarity`` (0.75 or more) is that of the most similar window, which starts
    at ``first_word`` (from 0) and has ``n_words`` words: as many as the item, or the
    whole document if that is shorter. Words are runs of letters
    and digits; capitals count as small letters, accented Latin ones included. An empty benchmark gives no
    rows. Items with a null id or without words match nothing, and neither do documents with a null or empty text; a document with a
    null id is returned with that. Rows that repeat an item count once; rows that
    repeat a document are returned for each. Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    parts = -(-items.count() // ITEMS_AT_ONCE) or 1
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = []
    for k in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k)
        found.append(texts.mapInArrow(_searcher([tuple(r) for r in own.collect()]), _SCHEMA))
    return reduce(DataFrame.unionByName, found).withColumnRenamed("doc_id", id_col)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All benchmark passages in all documents."""
    return benchmark_passages(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
