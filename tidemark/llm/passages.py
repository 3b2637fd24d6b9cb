"""Passages that stand in more than one place: all strings of 120 bytes with an earlier copy.

Of each text's 60-byte strings, those with the smallest gear hash among 61 neighbours
are anchors (winnowing). Each 120-byte string has 61 such strings and so holds an
anchor, the same one in all its copies. Each anchor's surroundings are compared with
those of its first copy, byte by byte. Strings that differ there may still have
another copy if their anchors are frequent; these are looked up by their own digests.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import load
from tidemark.llm.words import Runs, blocks, span_hashes
from tidemark.session import run_path, stage

#: Shorter passages stay: single sentences and notices recur in independent texts.
MIN_PASSAGE = 120
#: Length of an anchor; longer ones have fewer chance copies, but there are more of them.
ANCHOR = 60
#: So many bytes on each side of an anchor can belong to a string of MIN_PASSAGE bytes around it.
MARGIN = MIN_PASSAGE - ANCHOR
#: Up to this many ids are broadcast to find their texts; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000

_GEAR = np.random.default_rng(5).integers(1, 1 << 32, 256, dtype=np.uint32)
_ANCHORS = "doc_id long, start int, digest long"
_COMPARED = "doc_id long, start int, end int, first_doc long, digest binary"


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``size`` neighbouring values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash of each string of ANCHOR bytes, which sees the last 32 of them."""
    rolling = _GEAR[data]
    for shift in (1, 2, 4, 8, 16):
        rolling[shift:] += rolling[:-shift] << np.uint32(shift)
    return rolling[ANCHOR - 1 :].astype(np.int64)


def anchor_starts(texts: Runs) -> np.ndarray:
    """Where anchors start in the texts' bytes."""
    width = MARGIN + 1
    if len(texts.values) < MIN_PASSAGE:
        return np.zeros(0, np.int64)
    hashes = _hashes(texts.values)
    lowest = _sliding(hashes, width, np.minimum)
    # Strings of MIN_PASSAGE bytes that reach into the next text don't count.
    for edge in texts.bounds[1:-1].tolist():
        lowest[max(edge - MIN_PASSAGE + 1, 0) : edge] = -1
    around = np.full(len(lowest) + 2 * (width - 1), -1)
    around[width - 1 : width - 1 + len(lowest)] = lowest
    return np.flatnonzero(_sliding(around, width, np.maximum) == hashes)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in blocks(batch.column(1)):
            starts = anchor_starts(texts)
            owners = np.searchsorted(texts.bounds, starts, "right") - 1
            digests = span_hashes(texts.values, starts, starts + ANCHOR)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row + owners)),
                    pa.array((starts - texts.bounds[owners]).astype(np.int32)),
                    pa.array(digests.view(np.int64)),
                ],
                ["doc_id", "start", "digest"],
            )


def _equal_spans(mine: np.ndarray, theirs: np.ndarray, shift: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far ``mine`` equals ``theirs``, moved by ``shift``, around the anchors at ``starts``."""
    low = max(int(starts[0]) - MARGIN, shift, 0)
    high = max(min(int(starts[-1]) + MIN_PASSAGE, len(mine), len(theirs) + shift), low)
    differ = np.flatnonzero(mine[low:high] != theirs[low - shift : high - shift]) + low
    edges = np.concatenate([[low - 1], differ, [high]])
    after = np.minimum(np.searchsorted(edges, starts), len(edges) - 1)
    return edges[after - 1] + 1, edges[after]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages shared with an anchor's first copy, and digests of strings that may have another copy.

    A string is looked up by its digest if it differs from the first copy of its own
    anchor, the one with the smallest hash in it, and if that anchor stands in two
    other places at least. All copies of a string have the same anchor, so this
    holds for all or none of those that differ.
    """
    for batch in batches:
        spans, others = [], []
        for r in batch.to_pylist():
            data, doc = np.frombuffer(r["data"], np.uint8), r["doc_id"]
            if len(data) < MIN_PASSAGE:
                continue
            # How far each frequent anchor equals its first copy; no string around other anchors is looked up.
            low, high = np.zeros(len(data), np.int64), np.full(len(data), len(data))
            for copy in r["copies"]:
                theirs, shifts = np.frombuffer(copy["theirs"], np.uint8), defaultdict(list)
                for x in copy["anchors"]:
                    if x["start"] < len(data):
                        shifts[x["start"] - x["first"] + copy["first_low"]].append((x["start"], x["frequent"]))
                for shift, found in shifts.items():
                    apart = doc != copy["first_doc"] or shift - copy["first_low"] >= MIN_PASSAGE
                    starts, frequent = np.array(sorted(found)).T
                    a, b = _equal_spans(data, theirs, shift, starts)
                    low[starts[frequent > 0]], high[starts[frequent > 0]] = a[frequent > 0], b[frequent > 0]
                    if apart:
                        equal = {(x, y) for x, y in zip(a.tolist(), b.tolist()) if y - x >= MIN_PASSAGE}
                        spans.extend((doc, x, y, copy["first_doc"], None) for x, y in equal)
            if low.any() or high.min() < len(data):
                hashes = _hashes(data)
                own = _sliding(hashes << 31 | np.arange(len(hashes)), MARGIN + 1, np.minimum) & ((1 << 31) - 1)
                starts = np.arange(len(own))
                starts = starts[(starts < low[own]) | (starts + MIN_PASSAGE > high[own])]
                ends = starts + MIN_PASSAGE
                halves = [span_hashes(x, starts, ends) for x in (data, data ^ np.uint8(85))]
                others.append((np.full(len(starts), doc), starts, ends, np.stack(halves, axis=1)))
        names = [x.split()[0] for x in _COMPARED.split(", ")]
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
        columns = list(zip(*spans)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)
        if others:
            docs, starts, ends, digests = (np.concatenate(x) for x in zip(*others))
            digests = pa.Array.from_buffers(pa.binary(16), len(docs), [None, pa.py_buffer(digests.tobytes())])
            columns = [pa.array(docs, pa.int64()), pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(docs), pa.int64()), digests.cast(pa.binary())], names)


def _copies(places: DataFrame) -> DataFrame:
    """Rows whose digest stands earlier too, with the ``first`` place that has it; ``frequent`` if there are three."""
    place = F.struct("doc_id", "start")
    firsts = places.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n"))
    firsts = firsts.filter("first < last").select("digest", "first", (F.col("n") > 2).alias("frequent"))
    return places.join(firsts, "digest").filter(place > F.col("first"))


def _with_texts(texts: DataFrame, copies: DataFrame) -> DataFrame:
    """One row per document: its bytes, and its anchors by the document of their first copy, with the bytes there."""
    ids = copies.select(F.explode(F.array("doc_id", "first_doc")).alias("doc_id")).distinct()
    n = ids.count()
    data = texts.join(F.broadcast(ids) if n <= BROADCAST_IDS else ids, "doc_id", "left_semi")
    if data.select("doc_id").count() > n:
        data = data.distinct()  # rows that repeat an id would multiply in the joins
    data = data.select("doc_id", F.col("text").cast("binary").alias("data"))

    theirs = copies.join(data.withColumnRenamed("doc_id", "first_doc"), "first_doc")
    length = F.col("first_high") - F.col("first_low") + MIN_PASSAGE
    part = F.substring("data", F.col("first_low") + 1, length).alias("theirs")
    theirs = theirs.select("doc_id", F.struct("first_doc", "first_low", "anchors", part).alias("copy"))
    return theirs.groupBy("doc_id").agg(F.collect_list("copy").alias("copies")).join(data, "doc_id")


def _joined(spans: Column) -> Column:
    """Sorted spans (start, end, first_doc), neighbours and overlapping ones made one."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"), last["first_doc"].alias("first_doc"))
        touches = (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= span["start"])
        return F.when(touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))).otherwise(
            F.concat(done, F.array(span))
        )

    return F.aggregate(spans, F.array().cast("array<struct<start:int,end:int,first_doc:bigint>>"), add)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document with passages that stand earlier too: ``(id_col, n_repeated, passages)``.

    ``passages`` lists ``(start, end, first_doc)``: byte places in the UTF-8 text, and
    the document that has the first copy of the passage's start. They cover every
    string of MIN_PASSAGE bytes with a copy in a document of a smaller id, or earlier
    in the same document without overlap. ``n_repeated`` counts their bytes.
    Cutting them from the texts leaves each passage once. Null and empty texts have
    none, and rows with a null id are left out, since they can't be named. A repeated
    row counts as a copy only if its id differs. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts = texts.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    anchors = _copies(texts.mapInArrow(_anchors, _ANCHORS)).groupBy("doc_id", F.col("first.doc_id").alias("first_doc"))
    copies = anchors.agg(
        F.collect_set(F.struct("start", F.col("first.start").alias("first"), "frequent")).alias("anchors"),
        F.greatest(F.min("first.start") - MARGIN, F.lit(0)).alias("first_low"),
        F.max("first.start").alias("first_high"),
    )
    copies = stage(copies, run_path(spark, "anchors"))
    compared = stage(_with_texts(texts, copies).mapInArrow(_compared, _COMPARED), run_path(spark, "compared"))
    others = _copies(compared.filter("digest IS NOT NULL").select("doc_id", "start", "end", "digest"))
    apart = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") - F.col("first.start") >= MIN_PASSAGE)
    others = others.filter(apart).select("doc_id", "start", "end", F.col("first.doc_id").alias("first_doc"))
    spans = compared.filter("digest IS NULL").select("doc_id", "start", "end", "first_doc").unionByName(others)
    found = spans.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end", "first_doc"))).alias("spans"))
    found = found.select("doc_id", _joined(F.col("spans")).alias("passages"))
    total = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return found.select(F.col("doc_id").alias(id_col), total.alias("n_repeated"), "passages")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages in all documents."""
    return repeated_passages(load(spark, folder, "documents"))
