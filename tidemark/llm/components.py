"""Connected components of a graph whose links stay spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_path, stage


def _nearest(links: DataFrame) -> DataFrame:
    """Give each node the smallest node among itself and its neighbours."""
    return links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Each linked node and the smallest node that it can reach: ``(node, component)``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014): both
    relink a node's neighbours to the smallest of them, which keeps components
    whole and ends with a star around each component's smallest node. A step is a
    grouped minimum and a join, so a node with very many links is summed up before
    the shuffle, and its links can be split in the join. Nodes without links are
    not returned; links of a node with itself, repeated links and nulls count for
    nothing.
    """
    spark = links.sparkSession
    kept = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
    kept = stage(kept.filter("u > v").distinct(), run_path(spark, "links"))
    state = None
    while True:
        both = kept.unionByName(kept.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_nearest(both), "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = large.filter("u > v").distinct()
        small = large.join(_nearest(large), "u")
        small = small.select(
            F.explode(F.array(F.struct("v", "low"), F.struct(F.col("u").alias("v"), "low"))).alias("x")
        ).select(F.col("x.v").alias("u"), F.col("x.low").alias("v"))
        kept = stage(small.filter("u > v").distinct(), run_path(spark, "links"))
        now = kept.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return kept.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        kept.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
