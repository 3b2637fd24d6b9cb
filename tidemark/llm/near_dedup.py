"""Near-duplicate documents: a similarity join over sets of word shingles.

A document's set holds its distinct five-word shingles, A-Z in lower case. Two
documents are linked when the sets' Jaccard similarity is 0.75 or more, and
linked documents form groups. Candidates come from chosen-path trees
(Christiani and Pagh, "Set similarity search beyond MinHash"): a tree sends a
document down the path that its minwise tokens choose, so similar documents
often share a node. Small nodes are compared exhaustively. Large ones branch
again, in more trees the deeper they lie, until missing a link is very unlikely.
Every link is confirmed on the full sets.

A comparison returns links that hold a group together, not all of its pairs, so
results grow with the documents and not with the square of a group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import load
from tidemark.llm.words import Runs, blocks, mix, shingle_hashes, word_hashes
from tidemark.session import run_path, stage

MIN_SIMILARITY = 0.75
#: Chance that a pair at the least similarity shares no node at one depth of the trees.
MISSED = 1e-5
#: Minwise hash functions: the source of the trees' branches and of the sketches.
MINWISE = 64
#: Documents that one task compares exhaustively; a larger node branches again.
LEAF_DOCUMENTS = 2048
#: Similar sets agree in at least so many of their 64 minwise tokens. A pair at similarity
#: 0.75 has fewer about once in 170 million times.
SAME_TOKENS = 27
#: Up to this many ids are broadcast to find their texts; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000

_FACTORS = np.random.default_rng(23).integers(1, 1 << 63, MINWISE, dtype=np.uint64) | np.uint64(1)
_PROFILE = "id long, n_shingles long, set_a long, set_b long, sketch binary, minwise array<int>"


def _distinct(runs: Runs) -> Runs:
    """Each text's distinct values, sorted."""
    parts = [np.unique(runs.values[a:b]) for a, b in zip(runs.bounds[:-1], runs.bounds[1:])]
    return Runs(np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])]))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: the set's size, a 128-bit digest of it, its minwise tokens and a byte of each as a sketch."""
    for batch in batches:
        for row, texts in blocks(batch.column(1)):
            sets = _distinct(shingle_hashes(word_hashes(texts)))
            counts = np.diff(sets.bounds)
            some = counts > 0
            minwise = np.zeros((len(counts), MINWISE), np.uint64)
            if some.any():
                at = sets.bounds[:-1][some]
                for k, factor in enumerate(_FACTORS):
                    x = sets.values * factor
                    minwise[some, k] = np.minimum.reduceat(x ^ (x >> np.uint64(32)), at)
            tokens = mix(minwise)
            sketches = np.ascontiguousarray(tokens.astype(np.uint8))
            numbers = [counts, _sums(mix(sets.values), sets.bounds), _sums(mix(sets.values ^ _FACTORS[0]), sets.bounds)]
            lists = pa.ListArray.from_arrays(
                np.arange(0, tokens.size + 1, MINWISE, dtype=np.int32),
                (tokens >> np.uint64(32)).astype(np.uint32).view(np.int32).ravel(),
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, len(counts)),
                    *(pa.array(np.ascontiguousarray(x).view(np.int64)) for x in numbers),
                    pa.array([x.tobytes() for x in sketches], pa.binary()),
                    lists,
                ],
                ["id", "n_shingles", "set_a", "set_b", "sketch", "minwise"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in blocks(batch.column(1)):
            sets = _distinct(shingle_hashes(word_hashes(texts)))
            shingles = pa.ListArray.from_arrays(sets.bounds.astype(np.int32), sets.values.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(sets.bounds) - 1), shingles], ["id", "shingles"]
            )


def _reached(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[list[tuple[int, int]]]:
    """The links that hold each group of 0..n-1 together; ``near(u, rest)`` marks u's neighbours in ``rest``.

    Each number is compared with all that no group has reached yet, so no link between
    groups is missed, and a group of m numbers gives m - 1 links.
    """
    rest = np.arange(n)
    while len(rest) > 1:
        waiting, rest, links = [int(rest[0])], rest[1:], []
        while waiting and len(rest):
            u = waiting.pop()
            hit = near(u, rest)
            if hit.any():
                found = rest[hit].tolist()
                links += [(u, v) for v in found]
                waiting += found
                rest = rest[~hit]
        if links:
            yield links


def _lists(column: pa.ListArray) -> Iterator[pa.StructArray]:
    bounds = column.offsets.to_numpy()
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield column.values.slice(a, b - a)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each node that their sketches and sizes may link, as sorted ids."""
    for batch in batches:
        found = []
        for docs in _lists(batch.column(0)):
            ids, sizes = (docs.field(k).to_numpy() for k in (0, 1))
            sketches = np.frombuffer(b"".join(docs.field(2).to_pylist()), np.uint8).reshape(-1, MINWISE)

            def near(u: int, rest: np.ndarray) -> np.ndarray:
                same = np.count_nonzero(sketches[rest] == sketches[u], axis=1) >= SAME_TOKENS
                low, high = np.minimum(sizes[rest], sizes[u]), np.maximum(sizes[rest], sizes[u])
                return same & (low >= high * MIN_SIMILARITY)

            for links in _reached(len(ids), near):
                found.append(np.sort(ids[[links[0][0], *(v for _, v in links)]]))
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64()))], ["ids"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``(a, b)`` between the documents of each set of candidates, by their full sets."""
    for batch in batches:
        pairs = [np.zeros((0, 2), np.int64)]
        for docs in _lists(batch.column(0)):
            ids, shingles = docs.field(0).to_numpy(), docs.field(1)
            bounds = shingles.offsets.to_numpy()
            sizes = np.diff(bounds)
            known, sets = np.unique(shingles.values.to_numpy()[bounds[0] : bounds[-1]], return_inverse=True)
            bounds = bounds - bounds[0]
            held = np.zeros(len(known), bool)
            # The shingles of the documents that are still to be reached, and whose they are.
            values, owners, left = sets, np.repeat(np.arange(len(ids)), sizes), len(ids)

            def near(u: int, rest: np.ndarray) -> np.ndarray:
                nonlocal values, owners, left
                if len(rest) < left:
                    still = np.zeros(len(ids), bool)
                    still[rest] = True
                    kept = still[owners]
                    values, owners, left = values[kept], owners[kept], len(rest)
                own = sets[bounds[u] : bounds[u + 1]]
                held[own] = True
                common = np.bincount(owners[held[values]], minlength=len(ids))[rest]
                held[own] = False
                return common * 100 >= (sizes[rest] + sizes[u] - common) * round(100 * MIN_SIMILARITY)

            pairs += [ids[np.array(links)] for links in _reached(len(ids), near)]
        a, b = np.concatenate(pairs).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _confirmed(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """The links among each row's ``ids``, written to the shared folder."""
    spark = candidates.sparkSession
    members = candidates.select(F.xxhash64("ids").alias("part"), F.explode("ids").alias("id"))
    ids = members.select("id").distinct()
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    found = texts.join(F.broadcast(ids) if few else ids, "id", "left_semi")
    sets = found.mapInArrow(_sets, "id long, shingles array<long>").dropDuplicates(["id"])
    docs = members.join(sets, "id").groupBy("part").agg(F.collect_list(F.struct("id", "shingles")).alias("docs"))
    return stage(docs.select("docs").mapInArrow(_links, "a long, b long"), run_path(spark, "links"))


def _nodes(depth: int) -> Column:
    """The nodes that a document reaches at ``depth``, one for each tree.

    The first level takes another minwise function in each tree; below it the node's own
    number picks the function, so all documents of a node are split alike. Two documents
    share a node with probability ``similarity ** depth``; the number of trees makes up for
    it, with a margin because all trees draw on the same functions.
    """
    trees = math.ceil(math.log(MISSED) / math.log1p(-((MIN_SIMILARITY - 0.05 * (depth > 1)) ** depth)))

    def token(number: Column) -> Column:
        return F.element_at("minwise", (F.pmod(number, F.lit(MINWISE)) + 1).cast("int"))

    def path(tree: Column) -> Column:
        top = F.xxhash64(tree, token(tree))
        if depth == 1:
            return top
        levels = F.sequence(F.lit(2), F.lit(depth))
        return F.aggregate(levels, top, lambda node, k: F.xxhash64(node, token(F.xxhash64(node, k))))

    return F.transform(F.sequence(F.lit(1), F.lit(trees)), path)


def _labelled(docs: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Add each document's ``label``: the smallest id of its group so far."""
    if groups is None:
        return docs.withColumn("label", F.col("id"))
    joined = docs.join(groups, F.col("id") == groups["node"], "left")
    return joined.withColumn("label", F.coalesce("component", "id")).drop("node", "component")


def _search(texts: DataFrame, classes: DataFrame) -> DataFrame | None:
    """Groups ``(node, component)`` of all classes that are linked with another one."""
    spark = classes.sparkSession
    links: list[DataFrame] = []
    groups = None
    docs, depth = classes.withColumn("label", F.col("id")), 1
    while True:
        members = docs.withColumn("place", F.explode(_nodes(depth))).drop("minwise")
        large = members.groupBy("place").agg(F.count("*").alias("n")).filter(F.col("n") > LEAF_DOCUMENTS)
        large = stage(large, run_path(spark, "large"))
        # A large node is dealt into parts that a task can compare. Each tree deals anew, which
        # joins most copies; links that lie across parts are found further down.
        part = F.pmod(F.xxhash64("place", "id"), F.ceil(F.col("n") * 2 / LEAF_DOCUMENTS))
        parts = members.join(large, "place", "left").withColumn("part", F.coalesce(part, F.lit(0)))
        parts = parts.groupBy("place", "part").agg(
            F.collect_list(F.struct("id", "n_shingles", "sketch")).alias("docs"),
            F.min("label").alias("low"),
            F.max("label").alias("high"),
        )
        candidates = parts.filter("low < high").select("docs").mapInArrow(_candidates, "ids array<long>").distinct()
        found = _confirmed(texts, stage(candidates, run_path(spark, "candidates")))
        if not found.isEmpty():
            links.append(found)
            groups = connected_components(reduce(DataFrame.unionByName, links), "a", "b")
        if large.isEmpty():
            return groups
        # Only large nodes that still hold documents of different groups branch again.
        inside = _labelled(members.select("id", "place").join(large, "place"), groups)
        mixed = inside.groupBy("place").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
        again = members.select("id", "place").join(mixed, "place", "left_semi").select("id").distinct()
        docs = stage(_labelled(classes.join(again, "id", "left_semi"), groups), run_path(spark, "crowded"))
        if docs.isEmpty():
            return groups
        depth += 1


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``(id_col, n_shingles, component_id, kept)``.

    ``component_id`` is the smallest id that the document reaches over links, its
    own included, and ``kept`` marks the document that carries it. A text with
    fewer than five words has all its words as its one shingle. Null texts and
    texts without words have no shingles and stay alone. A null id can't name a
    group: such a row is compared with nothing, gets a null ``component_id`` and is
    kept. Rows that repeat an id share its group; if their texts differ, any one of
    these stands for the id. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profiles = stage(texts.mapInArrow(_profiles, _PROFILE), run_path(spark, "profiles"))
    alike = ["set_a", "set_b", "n_shingles"]
    classes = (
        profiles.filter("n_shingles > 0 AND id IS NOT NULL")
        .groupBy(*alike)
        .agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("sketch", "minwise")))
    )
    classes = stage(classes, run_path(spark, "classes"))
    labels = _labelled(classes.select(*alike, "id"), _search(texts, classes))
    labels = labels.select(*alike, F.col("label").alias("component_id"))
    rows = profiles.select("id", *alike).join(labels, alike, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return rows.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_duplicate_groups(load(spark, folder, "documents"))
