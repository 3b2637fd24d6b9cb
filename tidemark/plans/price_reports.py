"""Reports on tick prices: hourly bars of converted prices, and prices far from their pair's others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import MICROS_PER_HOUR, epoch_micros, finite_or_null, ntz
from tidemark.operators import checks
from tidemark.operators.medians import exact_medians
from tidemark.plans import conversion
from tidemark.session import job_path, run_path, stage
from tidemark.sources.tables import load

MICROS_PER_MINUTE = MICROS_PER_HOUR // 60
#: A price is an outlier when its score is further from 0 than this.
MOST_SCORE = 3.5
#: Makes the median deviation of normally distributed prices comparable with a standard deviation.
NORMAL_SCALE = 0.6745


def price_bars(converted: DataFrame) -> DataFrame:
    """Open, high, low, close and time-weighted average of each pair's new price per clock hour.

    A price holds until the pair's next tick or the end of the hour, and nothing is
    carried in from the hour before. Ticks without a finite new price are left out, copies
    of a tick count once, and of ticks at one time only the greatest ``tick_id`` has weight.

    Ticks are put in order within a minute, and minutes within an hour, so the
    busiest pair spreads over as many tasks as it has minutes.
    """
    us = epoch_micros("timestamp")
    ticks = converted.select("ccy_pair", "tick_id", us.alias("us"), finite_or_null("new_price").alias("price"))
    ticks = ticks.where("price IS NOT NULL").withColumn("minute", F.expr(f"us div {MICROS_PER_MINUTE}"))
    minute = ["ccy_pair", "minute"]
    ticks = ticks.repartition(*minute).dropDuplicates([*minute, "us", "tick_id"])
    tick = F.struct("us", "tick_id", "price")
    instants = ticks.groupBy(*minute, "us").agg(
        F.min(tick).alias("first"),
        F.max(tick).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.count(F.lit(1)).alias("ticks"),
    )
    until = F.lead("us").over(Window.partitionBy(*minute).orderBy("us"))
    held = F.col("last.price") * ((until - F.col("us")) / F.lit(MICROS_PER_HOUR))
    minutes = instants.withColumn("held", held).groupBy(*minute).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("ticks").alias("ticks"),
        F.coalesce(F.sum("held"), F.lit(0.0)).alias("held"),
    )

    minutes = minutes.withColumn("hours", F.expr("minute div 60"))
    end = (F.col("hours") + 1) * MICROS_PER_HOUR
    following = F.lead("first.us").over(Window.partitionBy("ccy_pair", "hours").orderBy("minute"))
    rest = (F.coalesce(following, end) - F.col("last.us")) / F.lit(MICROS_PER_HOUR)
    bars = minutes.withColumn("held", F.col("held") + F.col("last.price") * rest).groupBy("ccy_pair", "hours").agg(
        F.sum("ticks").alias("ticks"),
        F.min("first").alias("first"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("last").alias("last"),
        F.sum("held").alias("held"),
    )
    span = (end - F.col("first.us")) / F.lit(MICROS_PER_HOUR)
    return bars.select(
        "ccy_pair",
        F.timestamp_add("HOUR", F.col("hours"), ntz("1970-01-01 00:00:00")).alias("hour"),
        "ticks",
        F.col("first.price").alias("open"),
        "high",
        "low",
        F.col("last.price").alias("close"),
        (F.col("held") / span).alias("twap"),
    )


def converted_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Convert all ticks and store the hourly bars; refuses a pair reference that repeats a code."""
    ticks, pair_ref, spots = (load(spark, folder, n) for n in ("price_ticks", "pair_ref", "spot_rates"))
    checks.require_empty(checks.check_unique_pair(pair_ref), "check_unique_pair")
    bars = price_bars(conversion.convert_prices(ticks, pair_ref, spots))
    return stage(bars, job_path(spark, folder, "converted_price_bars"))


def price_outliers(ticks: DataFrame) -> DataFrame:
    """Ticks whose price lies far from the median of their pair (as sent) and calendar day.

    The score is the distance in units of the median distance, which a few wild
    prices can't move. If more than half of a day's prices are the same, each
    other price is listed, without a score. Missing and infinite prices are ignored,
    and copies of a tick count once.
    """
    spark, group = ticks.sparkSession, ["ccy_pair", "day"]
    ticks = ticks.withColumn("day", F.to_date("timestamp")).where(finite_or_null("price").isNotNull())
    prices = ticks.select("tick_id", *group, "price").dropDuplicates(["tick_id"]).drop("tick_id")
    prices = stage(prices, run_path(spark, "prices"))
    medians = stage(exact_medians(prices, group, "price", "median_price"), run_path(spark, "medians"))
    distances = prices.join(medians, group).select(*group, F.abs(F.col("price") - F.col("median_price")).alias("distance"))
    spreads = medians.join(exact_medians(distances, group, "distance", "spread"), group)

    distance = F.col("price") - F.col("median_price")
    score = F.when(F.col("spread") > 0, F.lit(NORMAL_SCALE) * distance / F.col("spread"))
    far = F.when(F.col("spread") > 0, F.abs("score") > MOST_SCORE).otherwise(distance != 0)
    found = ticks.join(stage(spreads, run_path(spark, "spreads")), group).withColumn("score", score).where(far)
    columns = ["tick_id", "timestamp", "ccy_pair", "source", "price", "median_price", "spread", "score"]
    return found.select(*columns).dropDuplicates(["tick_id"])


def price_outlier_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks to look at before their prices are converted."""
    return price_outliers(load(spark, folder, "price_ticks"))
