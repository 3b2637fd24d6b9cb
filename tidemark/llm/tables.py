"""The text tables: ``documents``, ``benchmark`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
