"""Previous-row lookups over a keyed time series, split into time buckets.

``lag`` over a window partitioned by key alone sends a whole key to one task.
Here each key is cut into fixed-width time buckets; the first time of a bucket
takes its predecessor from a seed row holding the last time of the nearest
earlier non-empty bucket. Seeds come from a bucket-level table whose size is
bounded by the time span, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import bucket_of

DEFAULT_BUCKET_US = 6 * 3600 * 1_000_000


def previous_distinct_time(
    df: DataFrame, by: str, on: str, prev: str = "prev_time", bucket_us: int = DEFAULT_BUCKET_US
) -> DataFrame:
    """Distinct (``by``, ``on``) pairs, each with the key's previous distinct time in ``prev``.

    Rows with a null key or time are ignored. ``prev`` is null on a key's first time.
    """
    times = (
        df.select(by, on)
        .where(F.col(by).isNotNull() & F.col(on).isNotNull())
        .distinct()
        .withColumn("__b", bucket_of(on, bucket_us))
    )
    last_in_bucket = times.groupBy(by, "__b").agg(F.max(on).alias("__last"))
    # One row per key and non-empty bucket; the window is bounded by the time span.
    seeds = last_in_bucket.select(
        by,
        "__b",
        F.lag("__last").over(Window.partitionBy(by).orderBy("__b")).alias(on),
    ).where(F.col(on).isNotNull())
    rows = times.select(by, "__b", on, F.lit(1).alias("__real")).unionByName(
        seeds.select(by, "__b", on, F.lit(0).alias("__real"))
    )
    # The seed's time precedes every time of its bucket, so it sorts first.
    w = Window.partitionBy(by, "__b").orderBy(on, "__real")
    return (
        rows.select(by, on, "__real", F.lag(on).over(w).alias(prev))
        .where(F.col("__real") == 1)
        .drop("__real")
    )
