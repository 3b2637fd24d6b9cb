"""Bytes of documents that lie in long strings which occur more than once.

Two equal strings of 200 bytes start equal suffixes of the corpus, and equal
suffixes stand side by side once all are sorted. Suffixes are named by hashes of
their leading bytes, range-partitioned by sampled splitters, sorted in each bucket
token by token, and compared with their neighbours, across the buckets' borders too.
Ties are ordered by place, so a string with very many copies spreads over buckets.

Only some suffixes need sorting. In every string of 200 bytes, the run of 128 bytes
with the smallest hash is an anchor; equal strings have it at the same place. So
the suffixes at anchors are sorted first. If all that surrounds an anchor occurs
elsewhere, every string with this anchor is repeated. If only the anchor does, its
strings are sorted in small groups in the same way, and then one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import load
from tidemark.llm.words import Runs, blocks, mix, running_sums, span_hashes, window_hashes
from tidemark.session import run_path, stage

LENGTH = 200
#: Longer anchors have fewer chance copies whose surroundings differ, but there are more of them.
_ANCHOR = 128
#: Anchors that one string of LENGTH bytes chooses from.
_CHOICE = LENGTH - _ANCHOR + 1
_HALF = LENGTH // 2
#: Strings with neighbouring starts that are compared together.
_GROUP = 16
#: Up to this many ids are broadcast, so that only their texts are shuffled; with more, all texts are.
BROADCAST_IDS = 2_000_000


def _sliding(values: np.ndarray, best: np.ufunc, size: int) -> np.ndarray:
    """The best of each run of ``size`` values."""
    done, wide = 1, values
    while done * 2 <= size:
        wide = best(wide[:-done], wide[done:])
        done *= 2
    return best(wide[: len(values) - size + 1], wide[size - done :])


def anchors(texts: Runs, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place in the block, and hash of every anchor."""
    n = len(texts.values)
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 3
    hashes = window_hashes(sums, _ANCHOR)
    lowest = _sliding(hashes, np.minimum, _CHOICE)
    owner = np.repeat(np.arange(len(texts.bounds) - 1), np.diff(texts.bounds))
    lowest[owner[: len(lowest)] != owner[LENGTH - 1 :]] = 0  # strings that run over a text's end
    edge = np.zeros(_CHOICE - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), np.maximum, _CHOICE) == hashes)
    return owner[chosen], chosen, hashes[chosen]


def _strings(place: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last start of the strings of a text of ``size`` bytes that hold the anchor at ``place``."""
    return np.maximum(place - _CHOICE + 1, 0), np.minimum(place, size - LENGTH)


def _batch(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    as_arrow = {k: v if isinstance(v, pa.Array) else pa.array(v.view(np.int64)) for k, v in columns.items()}
    return pa.RecordBatch.from_arrays([*as_arrow.values()], [*as_arrow])


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in blocks(batch.column(2)):
            sums = running_sums(texts.values)
            owner, place, anchor = anchors(texts, sums)
            first, size = texts.bounds[owner], np.diff(texts.bounds)[owner]
            low, high = _strings(place - first, size)
            around = span_hashes(texts.values, first + low, first + high + LENGTH, sums)
            around = mix(around + (place - first - low).astype(np.uint64))
            ids = (batch.column(k).take(pa.array(owner + row)) for k in (0, 1))
            yield _batch(dict(zip(("id", "text_hash"), ids)) | {"token_a": anchor, "token_b": around, "low": low, "high": high, "align": (place - first) % _GROUP})


def _ranges(owner: np.ndarray, low: np.ndarray, high: np.ndarray, align: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Each text's starts from low to high in ranges of ``size`` starts, as distinct (owner, low, high, first)."""
    first = low - (low - align) % size
    counts = (high - first) // size + 1
    k = np.repeat(np.arange(len(low)), counts)
    first = first[k] + size * (np.arange(len(k)) - np.repeat(np.cumsum(counts) - counts, counts))
    low, high = np.maximum(first, low[k]) - first, np.minimum(first + size - 1, high[k]) - first
    # One number for each range; the first start can lie up to ``size`` before its text.
    width = int(first.max(initial=0)) + size + 1
    ranges = np.unique(((owner[k] * width + first + size) * size + low) * size + high)
    ranges, high = np.divmod(ranges, size)
    ranges, low = np.divmod(ranges, size)
    owner, first = np.divmod(ranges, width)
    first -= size
    return owner, first + low, first + high, first


def _string_rows(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Splits the given strings of each text into groups of ``size``.

    ``token_a`` names what all strings of a full group have in common and ``token_b``
    all of their bytes. Single strings are named by their halves.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = [np.asarray(batch.column(k).flatten()) for k in (3, 4, 5)]
            counts = np.asarray(pc.list_value_length(batch.column(3)))
            ends = np.concatenate([[0], np.cumsum(counts)])
            for row, texts in blocks(batch.column(2)):
                n = len(texts.bounds) - 1
                own = slice(ends[row], ends[row + n])
                owner, low, high, first = _ranges(np.repeat(np.arange(n), counts[row : row + n]), *(g[own] for g in given), size)
                at, data = texts.bounds[owner], texts.values
                sums = running_sums(data)
                if size == 1:
                    tokens = span_hashes(data, at + low, at + low + _HALF, sums), span_hashes(data, at + low + _HALF, at + low + LENGTH, sums)
                else:
                    around = span_hashes(data, at + low, at + high + LENGTH, sums) + (low - first).astype(np.uint64)
                    tokens = span_hashes(data, at + first + size - 1, at + first + LENGTH, sums), mix(around)
                ids = (batch.column(k).take(pa.array(owner + row)) for k in (0, 1))
                columns = dict(zip(("id", "text_hash", "token_a", "token_b"), (*ids, *tokens)))
                yield _batch(columns | {"low": low, "high": high, "align": first % _GROUP})

    return split


_ROWS = "id long, text_hash long, token_a long, token_b long, low long, high long, align long"


def with_texts(texts: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """Join texts with lists for some of them; texts whose id has no list are not shuffled."""
    key, ids = ["id", "text_hash"], lists.select("id").distinct()
    if ids.count() > BROADCAST_IDS:
        return texts.join(lists.hint("merge"), key, how)
    listed = texts.join(F.broadcast(ids), "id", "left_semi").join(lists.hint("merge"), key, how)
    if how == "inner":
        return listed
    return listed.unionByName(texts.join(F.broadcast(ids), "id", "left_anti"), allowMissingColumns=True)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks each row of a sorted bucket that equals a neighbour.

    ``shared`` marks rows with a neighbour's ``token_a``, ``repeated`` those with both of
    its tokens, and ``first`` the first row with its tokens. ``border`` marks the
    bucket's first and last row, which may also equal a row of the next bucket.
    """
    held, before = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        # The last row waits for the one after it.
        held = batch.slice(batch.num_rows - 1)
        if batch.num_rows > 1:
            yield _marked(batch, batch.num_rows - 1, before)
            before = batch.slice(batch.num_rows - 2, 1)
    if held is not None:
        yield _marked(held, 1, before)


def _marked(batch: pa.RecordBatch, n: int, before: pa.RecordBatch | None) -> pa.RecordBatch:
    """The first ``n`` rows with their marks; without a row after them, they end the bucket."""
    last = n == batch.num_rows
    like_before, like_next, alike = np.ones(n, bool), np.full(n, not last), []
    for name in ("token_a", "token_b"):
        own = np.asarray(batch.column(name))
        like_before[1:] &= own[1:n] == own[: n - 1]
        like_before[0] &= before is not None and before.column(name)[0].as_py() == own[0]
        if not last:
            like_next &= own[1:] == own[:-1]
        alike.append(like_before | like_next)
    border = np.zeros(n, bool)
    border[0] = before is None
    border[-1] |= last
    flags = [pa.array(x) for x in (*alike, ~like_before, border)]
    return pa.RecordBatch.from_arrays([*batch.slice(0, n).columns, *flags], [*batch.schema.names, "shared", "repeated", "first", "border"])


def _compared(rows: DataFrame, keep: str) -> DataFrame:
    """Sort all rows by their tokens and mark equal ones; returns those for which ``keep`` holds."""
    order = ["token_a", "token_b", "id", "text_hash", "low"]
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    marked = dealt.mapInArrow(_neighbours, f"{_ROWS}, shared boolean, repeated boolean, first boolean, border boolean")
    marked = stage(marked.filter(f"border OR {keep}"), run_path(rows.sparkSession, "suffixes"))
    # Two rows a bucket at most: the tokens that lie on both sides of a border.
    for mark, tokens in (("shared", ["token_a"]), ("repeated", ["token_a", "token_b"])):
        borders = marked.filter("border").groupBy(*tokens).count().filter("count > 1").select(*tokens, F.lit(True).alias("across"))
        marked = marked.join(F.broadcast(borders), tokens, "left").withColumn(mark, F.col(mark) | F.coalesce("across", F.lit(False))).drop("across")
    return marked.filter(keep)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``(id, text_hash, spans)`` of all texts ``(id, text_hash, text)`` with repeated strings; spans are (start, end)."""
    key = ["id", "text_hash"]
    rows, found = texts.mapInArrow(_anchor_rows, _ROWS), []
    for size in (_GROUP, 1):
        shared = _compared(rows, "shared")
        found.append(shared.filter("repeated").select(*key, "low", "high"))
        # What isn't repeated as a whole is split, with one copy of all that it may be equal to in part.
        parts = shared.filter("NOT repeated").select("token_a").distinct()
        parts = shared.filter("first").join(parts, "token_a", "left_semi")
        lists = parts.groupBy(*key).agg(*(F.collect_list(c).alias(c) for c in ("low", "high", "align")))
        lists = stage(lists, run_path(texts.sparkSession, "parts"))
        rows = with_texts(texts, lists, "inner").mapInArrow(_string_rows(size), _ROWS)
    found.append(_compared(rows, "repeated").select(*key, "low", "high"))
    span = F.struct(F.col("low").alias("start"), (F.col("high") + LENGTH).alias("end"))
    spans = reduce(DataFrame.unionByName, found).groupBy(*key).agg(F.collect_set(span).alias("spans"))
    return stage(spans, run_path(texts.sparkSession, "spans"))


def _cut(texts: Runs, owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, Runs]:
    """Removed bytes and maximal removed runs of each text, and the bytes that remain."""
    data, bounds = texts
    size, first = np.diff(bounds), bounds[:-1]
    # How many spans begin less how many end at each byte; their running sum is how many cover it.
    edges = np.bincount(first[owner] + start, minlength=len(data) + 1) - np.bincount(first[owner] + end, minlength=len(data) + 1)
    gone = np.cumsum(edges[:-1]) > 0
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    borders = first[(first > 0) & (first < len(data))]
    begins[borders] = gone[borders]
    left = bounds - np.concatenate([[0], np.cumsum(gone)])[bounds]
    runs = np.diff(np.searchsorted(np.flatnonzero(begins), bounds))
    return size - np.diff(left), runs, Runs(data[~gone], left)


def _kept(text: Column, spans: Column) -> Column:
    """What remains of each text: its bytes, and the number and bytes of the removed spans."""

    @F.arrow_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        counts = np.asarray(pc.fill_null(pc.list_value_length(spans), 0))
        ends, given = np.concatenate([[0], np.cumsum(counts)]), spans.flatten()
        start, end = (np.asarray(given.field(k)).astype(np.int64) for k in ("start", "end"))
        names, kinds, parts = ["n_removed", "n_spans", "kept"], (pa.int64(), pa.int64(), pa.binary()), []
        for row, some in blocks(texts):
            n = len(some.bounds) - 1
            own = slice(ends[row], ends[row + n])
            removed, runs, kept = _cut(some, np.repeat(np.arange(n), counts[row : row + n]), start[own], end[own])
            data = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(kept.bounds.astype(np.int32)), pa.py_buffer(kept.values)])
            parts.append(pa.StructArray.from_arrays([pa.array(removed), pa.array(runs), data], names))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(list(zip(names, kinds))))

    return cut(text, spans)


def without_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the bytes covered by a 200-byte string that also starts elsewhere.

    All copies go, the first too, and a string may overlap its copy. Columns:
    ``(id_col, n_bytes, n_removed, n_spans, kept)``, ``kept`` being binary, because a cut may
    split a character. A null text counts as empty. Repeated rows are copies of each
    other; null ids are returned as they are. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("id"), F.xxhash64(text).alias("text_hash")
    given = docs.select(F.col(id_col).alias("own"), *key, text.alias("text"))
    texts = given.select("id", "text_hash", "text")
    both = with_texts(given, repeated_spans(texts), "left")
    rows = both.select("own", F.octet_length("text").cast("long").alias("n_bytes"), _kept(F.col("text"), F.col("spans")).alias("x"))
    return rows.select(F.col("own").alias(id_col), "n_bytes", "x.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is repeated, and a digest of the rest."""
    rows = without_repeated_bytes(load(spark, folder, "documents"))
    return rows.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
