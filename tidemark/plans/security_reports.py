"""Reports on security snaps: frozen prices, deviations ranked in their history, and peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import MICROS_PER_HOUR, bucket_of, finite_or_null, on_step
from tidemark.operators import series
from tidemark.operators.correlation import most_alike
from tidemark.operators.series import KEY, TIME, VALUE_COLUMNS, WINDOW
from tidemark.session import run_path, stage
from tidemark.sources.tables import load

#: Peers listed for each security, and the hours that two securities must have in common.
PEERS, COMMON_HOURS = 10, 100


def frozen_stretches(snaps: DataFrame, least: int = WINDOW) -> DataFrame:
    """Stretches of at least ``least`` snaps of one run that hold the same finite price.

    A repeated snap ends one run and starts the next (see :mod:`tidemark.operators.series`),
    so it can belong to a stretch on either side. Copies between its first and last are
    runs of their own and too short to matter.
    """
    places = series.positions(snaps, VALUE_COLUMNS)
    last_copy = F.when(F.col("copies") > 1, F.col("seq_first") + F.col("copies") - 1)
    rows = places.select(
        KEY,
        TIME,
        *(finite_or_null(c).alias(c) for c in VALUE_COLUMNS),
        F.explode(F.array_compact(F.array("seq_first", last_copy))).alias("run"),
    )
    w = Window.partitionBy(KEY).orderBy("run", TIME)

    def stretch(c: str):
        same = (F.lag("run").over(w) == F.col("run")) & (F.lag(c).over(w) == F.col(c))
        return F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1).alias(f"{c}_starts")

    rows = rows.select("*", *(stretch(c) for c in VALUE_COLUMNS))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = [
        F.struct(F.lit(c).alias("price_column"), F.col(c).alias("price"), F.sum(f"{c}_starts").over(upto).alias("stretch"))
        for c in VALUE_COLUMNS
    ]
    prices = rows.select(KEY, TIME, F.array(*numbered).alias("prices")).select(KEY, TIME, F.inline("prices"))
    found = prices.where("price IS NOT NULL").groupBy(KEY, "price_column", "stretch").agg(
        F.min(TIME).alias("frozen_from"),
        F.max(TIME).alias("frozen_to"),
        F.count(F.lit(1)).alias("snaps"),
        F.any_value("price").alias("price"),
    )
    return found.where(F.col("snaps") >= least).drop("stretch")


def frozen_price_stretches(spark: SparkSession, folder: str) -> DataFrame:
    """Securities whose price stood still for a whole window or longer."""
    return frozen_stretches(load(spark, folder, "security_snaps"))


def stdev_ranks(snaps: DataFrame) -> DataFrame:
    """Each window deviation with the number of the security's earlier ones, and of those below it.

    Values within a billionth of each other count as equal. A security's values are
    compared in one array, which is bounded by the hours that the series spans.
    """
    windows = series.snap_series(snaps, keep=[])
    values = [
        F.struct(F.lit(f"{c}_stdev").alias("stdev_column"), F.col(f"{c}_window").alias("stdev")) for c in VALUE_COLUMNS
    ]
    values = windows.select(KEY, TIME, F.inline(F.array(*values))).where("stdev IS NOT NULL")
    history = values.groupBy(KEY, "stdev_column").agg(F.sort_array(F.collect_list(F.struct(TIME, "stdev"))).alias("h"))
    history = history.withColumn("all", F.col("h.stdev"))
    rows = history.select(KEY, "stdev_column", "all", F.posexplode("h").alias("earlier", "value"))
    stdev = F.col("value.stdev")
    lower = F.size(F.filter(F.slice("all", F.lit(1), F.col("earlier")), lambda x: stdev - x > stdev * 1e-9))
    rows = rows.select(
        KEY,
        F.col(f"value.{TIME}").alias(TIME),
        "stdev_column",
        stdev.alias("stdev"),
        F.col("earlier").cast("long").alias("earlier_values"),
        lower.cast("long").alias("lower_values"),
    )
    share = F.when(F.col("earlier_values") > 0, F.col("lower_values") / F.col("earlier_values"))
    return rows.withColumn("share_lower", share)


def stdev_rank_in_history(spark: SparkSession, folder: str) -> DataFrame:
    """How unusual each rolling deviation was for its security at the time."""
    return stdev_ranks(load(spark, folder, "security_snaps"))


def hourly_returns(snaps: DataFrame) -> DataFrame:
    """Each security's logarithmic returns of ``mid`` between full hours: ``(id, times, values)``."""
    usable = snaps.where(on_step(TIME, "1970-01-01 00:00:00", MICROS_PER_HOUR) & (finite_or_null("mid") > 0))
    hours = series.collapse_copies(usable, ["mid"]).select(KEY, "mid", bucket_of(TIME, MICROS_PER_HOUR).alias("hour"))
    w = Window.partitionBy(KEY).orderBy("hour")
    before = F.when(F.lag("hour").over(w) == F.col("hour") - 1, F.lag("mid").over(w))
    returns = hours.select(KEY, "hour", F.log(F.col("mid") / before).alias("value"))
    returns = returns.where(finite_or_null("value").isNotNull())
    listed = returns.groupBy(F.col(KEY).alias("id")).agg(F.sort_array(F.collect_list(F.struct("hour", "value"))).alias("r"))
    return listed.select("id", F.col("r.hour").alias("times"), F.col("r.value").alias("values"))


def price_peers(snaps: DataFrame, peers: int = PEERS, common_hours: int = COMMON_HOURS) -> DataFrame:
    """For each security, the others whose hourly returns correlate best with its own."""
    returns = hourly_returns(snaps).where(F.size("times") >= common_hours)
    returns = stage(returns, run_path(snaps.sparkSession, "returns"))
    found = most_alike(returns, returns.count(), least=common_hours, peers=peers)
    return found.select(
        F.col("id").alias(KEY),
        F.col("rank").alias("peer_rank"),
        F.col("peer").alias("peer_id"),
        "correlation",
        F.col("common").alias("common_hours"),
    )


def security_price_peers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten securities that move most like each one."""
    return price_peers(load(spark, folder, "security_snaps"))
