"""Stored results that are corrected without touching what is already written.

A result is a folder of rows, in one part for each version. Version 0 is the first run; a
later version holds only the cells that a correction changed (a pair's hour, or a
security), whole. A list of these cells is written last, which makes the version
count: a correction that fails half-way leaves nothing that readers see, and its
repetition takes the same place. Readers take each cell from its latest version, or from
the latest one up to a given version, so earlier results can be read again.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.lookup import bounded_broadcast
from tidemark.session import path_exists

_VERSION = "version"


def _changes(spark: SparkSession, path: str) -> DataFrame | None:
    place = os.path.join(path, "changes")
    return spark.read.parquet(place) if path_exists(spark, place) else None


def write_first(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write version 0 to a new ``path``."""
    if path_exists(rows.sparkSession, path):
        raise ValueError(f"there is a stored result at {path} already")
    rows.write.partitionBy(*partition_by).parquet(os.path.join(path, "rows", f"{_VERSION}=0"))


def write_changes(rows: DataFrame, cells: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write all ``rows`` of the changed ``cells`` as the next version; returns its number."""
    known = _changes(rows.sparkSession, path)
    version = 1 if known is None else known.agg(F.max(_VERSION)).first()[0] + 1
    part = f"{_VERSION}={version}"
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(os.path.join(path, "rows", part))
    # An empty list of cells is no version: nothing changed.
    cells.write.mode("overwrite").parquet(os.path.join(path, "changes", part))
    return version


def read_version(spark: SparkSession, path: str, cell: Sequence[str], version: int | None = None) -> DataFrame:
    """The stored rows as of ``version`` (the latest by default)."""
    rows = spark.read.parquet(os.path.join(path, "rows"))
    columns = [c for c in rows.columns if c != _VERSION]
    changes = _changes(spark, path)
    if changes is None:
        return rows.where(F.col(_VERSION) == 0).select(*columns)
    if version is not None:
        changes = changes.where(F.col(_VERSION) <= version)
    latest, _ = bounded_broadcast(changes.groupBy(*cell).agg(F.max(_VERSION).alias("latest")))
    return rows.join(latest, list(cell), "left").where(F.col(_VERSION) == F.coalesce("latest", F.lit(0))).select(*columns)
