"""Where jobs keep their written tables and checkpoints.

Written tables and stream checkpoints live under the shared folder that the
cluster names in ``spark.checkpoint.dir``: every executor can reach it, and it
outlives a lost executor. Nothing here falls back to a machine-local folder;
callers that run without that setting (tests, a laptop) set it themselves.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; raises if it is not set."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, "tables", "report")``."""
    return os.path.join(shared_dir(spark), "tidemark", *parts)


def job_path(spark: SparkSession, folder: str, *parts: str) -> str:
    """Where a job keeps its output for an input folder: each run replaces the one before."""
    return work_path(spark, "tables", hashlib.sha256(folder.encode()).hexdigest()[:16], *parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used path under the shared folder for one run of a job."""
    return work_path(spark, "runs", uuid.uuid4().hex, *parts)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` in the shared folder and return it read back.

    Cuts the lineage with one computation of ``df`` (a reliable RDD checkpoint
    of an uncached plan would compute it twice), and the staged copy survives
    executor loss.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
