"""Idempotent storage for micro-batches and partition-level result updates.

Streaming jobs here keep their inputs and results as Parquet tables in the
shared folder. Every micro-batch is written under its own ``batch_id``
partition with dynamic overwrite, so a batch replayed after a failure replaces
its own files instead of adding rows twice. Results are updated by replacing
whole partitions, each rebuilt from the stored inputs alone: a partition that a
failed batch left deleted comes back when the batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import path_exists


def append_batch(df: DataFrame, path: str, part: str, batch_id: int) -> None:
    """Store one micro-batch under (``part``, ``batch_id``); a replay overwrites the same files."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part, "batch_id")
        .parquet(path)
    )


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    """All stored rows, or ``None`` before the first write."""
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).drop("batch_id")


def replace_parts(content: DataFrame, path: str, part: str) -> None:
    """Replace the partitions of ``path`` present in ``content`` with its rows.

    ``content`` must not be read from ``path``.
    """
    (
        content.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part)
        .parquet(path)
    )
