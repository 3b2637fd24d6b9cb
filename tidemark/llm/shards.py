"""Sharding by size: shards of nearly equal bytes, with equal texts always together.

Karmarkar-Karp differencing: every bundle of texts starts as a partial partition
with all its bytes in one part. The two partial partitions with the largest spread
are combined in opposite order, the largest part of one with the smallest of the
other, until one is left. A bundle is one large group of equal texts, or all small
groups with the same hash, so their number is bounded at any size of the input.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import load
from tidemark.session import run_path, stage

#: A group of equal texts with more than this share of all bytes is a bundle of its own.
LARGE_SHARE = 1 / 32_768
#: Bundles that all other groups are dealt to.
SMALL_BUNDLES = 8_192
#: Documents that are numbered in one task, about.
NUMBERED_ROWS = 200_000


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size, by Karmarkar-Karp differencing."""
    if not sizes:
        return []
    parts = range(shards)
    heap: list[tuple[int, int, list[int]]] = []
    made: list[tuple[int, int, list[int], list[int]]] = []

    def push(sums: list[int], left: int, right: int, from_left: list[int], from_right: list[int]) -> None:
        order = sorted(parts, key=sums.__getitem__, reverse=True)
        made.append((left, right, [from_left[i] for i in order], [from_right[i] for i in order]))
        ordered = [sums[i] for i in order]
        heapq.heappush(heap, (ordered[-1] - ordered[0], len(made) - 1, ordered))

    forward, backward = list(parts), list(reversed(parts))
    for i, size in enumerate(sizes):
        push([size] + [0] * (shards - 1), i, -1, forward, forward)
    while len(heap) > 1:
        _, a, x = heapq.heappop(heap)
        _, b, y = heapq.heappop(heap)
        push([p + q for p, q in zip(x, reversed(y))], a, b, forward, backward)
    places = [0] * len(sizes)
    todo = [(len(made) - 1, forward)]  # a partition, and the shards of its ordered parts
    while todo:
        node, goes = todo.pop()
        left, right, from_left, from_right = made[node]
        if right < 0:
            places[left] = goes[from_left.index(0)]
            continue
        for child, came in ((left, from_left), (right, from_right)):
            todo.append((child, [to for _, to in sorted(zip(came, goes))]))
    return places


def balanced_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's shard, 0 to ``shards - 1``, and its place (``slot``) there, gapless from 0.

    A text's size is its UTF-8 bytes plus 1. A null text counts as an empty one, and
    equal texts stay together, so shards are only as even as the largest group of
    copies lets them be. Null or repeated ids get slots of their own.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("item"),
    )
    rows = stage(rows, run_path(spark, "sizes"))
    groups = rows.groupBy("item").agg(F.sum("size").alias("bytes"))
    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    large = stage(groups.filter(F.col("bytes") > (total or 0) * LARGE_SHARE), run_path(spark, "large"))
    by_hash = F.pmod(F.xxhash64("item"), F.lit(SMALL_BUNDLES)).cast("string")
    rows = rows.join(F.broadcast(large.select("item", F.col("item").alias("own"))), "item", "left")
    rows = rows.withColumn("bundle", F.coalesce("own", by_hash)).drop("own")
    bundles = rows.groupBy("bundle").agg(F.sum("size").alias("size")).orderBy("bundle").collect()
    places = difference([r["size"] for r in bundles], shards)
    dealt = spark.createDataFrame([(r["bundle"], p) for r, p in zip(bundles, places)], "bundle string, shard int")
    numbered = -(-count // NUMBERED_ROWS) or 1
    sharded = (
        rows.join(F.broadcast(dealt), "bundle")
        .withColumn("part", F.pmod(F.xxhash64("id", "item"), F.lit(numbered)))
        .select("id", "size", "text_crc32", "shard", "part")
    )
    sharded = stage(sharded, run_path(spark, "sharded"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = sharded.groupBy("shard", "part").count()
    firsts = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32")) - 1
    return sharded.withColumn("own", own).join(firsts, ["shard", "part"]).select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("own") + F.col("first")).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return balanced_shards(load(spark, folder, "documents"))
