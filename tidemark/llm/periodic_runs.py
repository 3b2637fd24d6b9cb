"""Periodic runs: stretches of words that repeat with a short period, and texts without the repeats.

A run is a stretch of words with smallest period q (words q apart are equal) that is at
least twice q and at least MIN_WORDS long, and that no neighbouring word extends. All
runs of a text are found from its suffix tree and that of its reversal, both built by
Ukkonen's algorithm. A walk round a tree leaves the depth of the branching between
neighbouring leaves; the least depth between two leaves is then the length that their
suffixes have in common, in constant time. Every run holds a Lyndon word of its period
(a word smaller than all of its proper suffixes) in one of two opposite orders of the
words, and the longest Lyndon word at each place ends before the next smaller suffix.
So two candidates a place are extended to both sides and measured.

A run lies wholly within six-word strings that the text has twice or more: its first
period comes back one period later. Only such stretches go into the trees; their ends
are marked with symbols that occur once, which no run can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidemark.llm.words import blocks, mix, powers

MIN_WORDS = 12
_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
#: A run of MIN_WORDS or more repeats at least this many words in a row.
_REPEATED = MIN_WORDS // 2


class Levels:
    """Least values of an array over any range, from those over ranges of 1, 2, 4, ... places."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while len(self.rows[-1]) > (step := 1 << (len(self.rows) - 1)):
            self.rows.append(np.minimum(self.rows[-1][:-step], self.rows[-1][step:]))

    def least(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The least value of ``[first, end)`` for all pairs; no range may be empty."""
        level = np.frexp(end - first)[1] - 1
        found = np.empty(len(first), self.rows[0].dtype)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.rows[k][first[at]], self.rows[k][end[at] - (1 << k)])
        return found

    def next_smaller(self) -> np.ndarray:
        """For each place the next one with a smaller value, or the array's length."""
        values = self.rows[0]
        place = np.arange(1, len(values) + 1)
        for k in range(len(self.rows) - 1, -1, -1):
            inside = np.flatnonzero(place + (1 << k) <= len(values))
            inside = inside[self.rows[k][place[inside]] > values[inside]]
            place[inside] += 1 << k
        return place


class SuffixTree:
    """The suffix tree of a sequence of small numbers whose last one occurs once."""

    def __init__(self, symbols: np.ndarray):
        text = symbols.tolist()
        base = max(text) + 1
        child: dict[int, int] = {}  # by node * base + first symbol of the edge
        first, end, link, depth, suffix = [0], [0], [0], [0], [-1]
        node = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                key = node * base + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(first)
                    parent = node
                else:
                    if suffix[below] < 0:
                        size = end[below] - first[below]
                        if length >= size:
                            node, edge, length = below, edge + size, length - size
                            continue
                    split = first[below] + length
                    if text[split] == symbol:
                        if unlinked:
                            link[unlinked] = node
                        length += 1
                        break
                    parent = child[key] = len(first)
                    first.append(first[below])
                    end.append(split)
                    link.append(0)
                    depth.append(depth[node] + length)
                    suffix.append(-1)
                    first[below] = split
                    child[parent * base + text[split]] = below
                    child[parent * base + symbol] = len(first)
                first.append(i)
                end.append(0)
                link.append(0)
                depth.append(0)
                suffix.append(i - waiting + 1)
                if unlinked:
                    link[unlinked] = parent
                unlinked = parent if below is not None else 0
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        keys = np.fromiter(child.keys(), np.int64, len(child))
        self._below = np.fromiter(child.values(), np.int64, len(child))
        self._parent, self._symbol = np.divmod(keys, base)
        self._last, self._depth, self._suffix = text[-1], depth, suffix
        order, shared = self._walk(self._symbol)
        self.rank = np.empty(len(text), np.int64)
        self.rank[order] = np.arange(len(text))
        self._shared = Levels(np.array(shared))

    def _walk(self, symbol: np.ndarray) -> tuple[list[int], list[int]]:
        """The suffixes in order of their leaves, and what each has in common with the one before."""
        sort = np.lexsort((-symbol, self._parent))
        bounds = np.searchsorted(self._parent[sort], np.arange(len(self._suffix) + 1)).tolist()
        below, depth, suffix = self._below[sort].tolist(), self._depth, self._suffix
        order, shared = [], []
        nodes, branched = [0], [0]
        while nodes:
            node, low = nodes.pop(), branched.pop()
            if suffix[node] >= 0:
                order.append(suffix[node])
                shared.append(low)
            else:
                a, b = bounds[node], bounds[node + 1]
                nodes += below[a:b]
                branched += [depth[node]] * (b - a - 1)
                branched.append(low)
        return order, shared

    def opposite_rank(self) -> np.ndarray:
        """The suffixes' ranks if all symbols but the last were ordered the other way round."""
        order, _ = self._walk(np.where(self._symbol == self._last, -self._symbol.max() - 1, -self._symbol))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        return rank

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b`` have in common; ``a`` and ``b`` differ."""
        a, b = self.rank[a], self.rank[b]
        return self._shared.least(np.minimum(a, b) + 1, np.maximum(a, b) + 1)


def find_runs(symbols: np.ndarray, least: int = MIN_WORDS) -> np.ndarray:
    """All runs of a sequence of numbers from 1 on: rows of start, length and period, sorted."""
    n = len(symbols)
    if n < 2:
        return np.zeros((0, 3), np.int64)
    tree = SuffixTree(np.append(symbols, 0))
    back = SuffixTree(np.append(symbols[::-1], 0))
    found = []
    for rank in (tree.rank, tree.opposite_rank()):
        here = np.arange(n)
        after = Levels(rank).next_smaller()[:n]
        left = np.zeros(n, np.int64)
        left[1:] = back.common(n - here[1:], n - after[1:])
        start, end = here - left, after + tree.common(here, after)
        found.append(np.stack([start, end - start, after - here], axis=1))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(least, 2 * runs[:, 2])]
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _repeated(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which words lie in a string of _REPEATED words that their own text has twice or more."""
    n = len(words)
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    steps = powers(0x9E3779B97F4A7C15, _REPEATED)
    strings = mix(text + np.uint64(1))
    for k, step in enumerate(steps):
        strings[: n - k] += words[k:].astype(np.uint64) * step
    whole = np.flatnonzero(np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n) >= _REPEATED)
    order = whole[np.argsort(strings[whole], kind="stable")]
    same = np.flatnonzero(strings[order[1:]] == strings[order[:-1]])
    edges = np.zeros(n + 1, np.int64)
    starts = np.unique(np.concatenate([order[same], order[same + 1]]))
    edges[starts] += 1
    edges[starts + _REPEATED] -= 1
    return np.cumsum(edges[:-1]) > 0


def _runs_within(words: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """All runs of one text, given which of its words lie in repeated strings."""
    at = np.flatnonzero(repeated)
    _, symbols = np.unique(words[at], return_inverse=True)
    # One symbol of its own after each stretch but the last.
    gaps = np.flatnonzero(np.diff(at) > 1) + 1
    symbols = np.insert(symbols + 1, gaps, symbols.max() + 2 + np.arange(len(gaps)))
    runs = find_runs(symbols)
    runs[:, 0] = np.insert(at, gaps, -1)[runs[:, 0]]
    return runs


def _searched(batch: pa.RecordBatch, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for row, texts in blocks(batch.column(1)):
        data, places = texts.values.tobytes(), texts.bounds.tolist()
        # Splitting bytes cuts at ASCII white space alone.
        split = [data[a:b].split() for a, b in zip(places, places[1:])]
        known: dict[bytes, int] = {}
        bounds = np.concatenate([[0], np.cumsum([len(words) for words in split])])
        numbers = (known.setdefault(word, len(known)) for words in split for word in words)
        words = np.fromiter(numbers, np.int64, bounds[-1])
        repeated = _repeated(words, bounds)
        runs, kept = [], []
        for i, own in enumerate(split):
            a, b = bounds[i], bounds[i + 1]
            found = _runs_within(words[a:b], repeated[a:b]) if repeated[a:b].any() else np.zeros((0, 3), np.int64)
            if len(found):
                edges = np.zeros(b - a + 1, np.int64)
                np.add.at(edges, found[:, 0] + found[:, 2], 1)
                np.add.at(edges, found[:, 0] + found[:, 1], -1)
                own = [own[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in found.tolist()])
            kept.append(b" ".join(own).decode())
        ids = batch.column(0).slice(row, len(split))
        yield pa.RecordBatch.from_arrays([ids, pa.array(runs, schema.field(1).type), pa.array(kept, schema.field(2).type)], schema=schema)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs, and its text with one period left of each run.

    Columns: ``doc_id`` as it is, ``runs`` (structs of ``start``, ``length`` and ``period``
    in words, by start and period) and ``collapsed``: the words that no run holds after its
    first period, joined by single blanks. Words are what ASCII white space parts. A null
    or empty text has no runs and an empty ``collapsed``; rows with null or repeated ids
    are answered one by one, and other columns are ignored. Nothing is shuffled. A task
    needs about a kilobyte for each word that lies in repeated strings of one text.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    more = StructType.fromDDL(f"runs {_RUNS}, collapsed string")
    schema = StructType([StructField("doc_id", rows.schema["doc_id"].dataType), *more])
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = [("doc_id", batch.schema.field(0).type), ("runs", run_type), ("collapsed", pa.string())]
            yield from _searched(batch, pa.schema(fields))

    return rows.mapInArrow(search, schema)


def run_digests(runs: DataFrame) -> DataFrame:
    """One row of numbers and digests per document of ``periodic_runs``.

    ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (length over period
    in thousandths) of the longest run, the first one among equals, null without runs;
    SHA-256 digests of all runs, one ``start,length,period`` a line, and of the collapsed text.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("by"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = runs.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), lines.alias("lines"), "collapsed")
    return rows.select(
        *("doc_id", "n_runs", "longest.start", "longest.length", "longest.period"),
        F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
