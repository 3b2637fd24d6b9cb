"""Exact medians of groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import run_path, stage

#: Rank error of the estimated quantiles is one in so many rows; they only place the cuts.
ACCURACY = 10_000


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """``(*keys, name)``: each group's median, the mean of the two middle values if their number is even.

    Estimated quantiles just around the middle cut each group into three parts.
    Counting the parts tells which of them hold the middle ranks, and only those are
    sorted: about one row in 2,500 of a large group. A poor estimate makes the sorted
    part larger, never the result wrong. Rows with a null key or value count for nothing.

    The cuts and the middle parts are stored first. Spark then knows their size, and if
    they are small it broadcasts them, so no group is gathered for a join.
    """
    spark = rows.sparkSession
    rows = rows.select(*keys, value).where(F.col(value).isNotNull())
    around = F.array(F.lit(0.5 - 2 / ACCURACY), F.lit(0.5 + 2 / ACCURACY))
    cuts = rows.groupBy(*keys).agg(F.percentile_approx(value, around, ACCURACY).alias("cuts"))
    cuts = stage(cuts, run_path(spark, "cuts"))
    low, high = F.col("cuts")[0], F.col("cuts")[1]
    part = F.when(F.col(value) < low, 0).when(F.col(value) <= high, 1).otherwise(2)
    placed = rows.join(cuts, list(keys)).select(*keys, value, part.alias("part"))

    group = Window.partitionBy(*keys)
    upto = group.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = placed.groupBy(*keys, "part").agg(F.count(F.lit(1)).alias("n"))
    parts = parts.select(
        *keys, "part", "n", (F.sum("n").over(upto) - F.col("n")).alias("before"), F.sum("n").over(group).alias("total")
    ).select("*", F.expr("(total - 1) div 2").alias("lower"), F.expr("total div 2").alias("upper"))
    middle = parts.where("before <= upper AND before + n > lower").select(*keys, "part", "before", "lower", "upper")
    middle = stage(middle, run_path(spark, "middle"))

    place = F.col("before") + F.row_number().over(Window.partitionBy(*keys, "part").orderBy(value)) - 1
    ranked = placed.join(middle, [*keys, "part"]).withColumn("place", place)
    return ranked.where("place IN (lower, upper)").groupBy(*keys).agg(F.avg(value).alias(name))
