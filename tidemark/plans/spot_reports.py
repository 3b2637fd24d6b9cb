"""Reports on the spot-rate feed: outages, ties, hourly fixings and start-of-day rates.

These size the gaps that make conversions fail, show where the as-of join must
break ties, and provide the rates a daily run starts from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import MICROS_PER_HOUR, hour_grid, micros_between, ntz
from tidemark.operators.asof import DEFAULT_BUCKET_US, asof_match
from tidemark.operators.sequence import previous_distinct_time


def spot_outages(spots: DataFrame, min_gap_us: int = MICROS_PER_HOUR) -> DataFrame:
    """Stretches longer than ``min_gap_us`` between consecutive distinct spot times of a pair."""
    prev = previous_distinct_time(spots, "ccy_pair", "timestamp", prev="gap_start")
    gaps = prev.select(
        "ccy_pair",
        "gap_start",
        F.col("timestamp").alias("gap_end"),
        micros_between("gap_start", "timestamp").alias("gap_us"),
    )
    return gaps.where(F.col("gap_us") > F.lit(min_gap_us))


def spot_ties(spots: DataFrame) -> DataFrame:
    """(pair, time) published under more than one ``rate_id``, with their rate range.

    Repeated identical rows count once; the first aggregate collapses them on
    the map side before the tie count is taken.
    """
    per_id = spots.groupBy("ccy_pair", "timestamp", "rate_id").agg(
        F.min("spot_mid_rate").alias("lo"), F.max("spot_mid_rate").alias("hi")
    )
    return (
        per_id.groupBy("ccy_pair", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("rates"),
            F.min("lo").alias("min_rate"),
            F.max("hi").alias("max_rate"),
        )
        .where(F.col("rates") > 1)
    )


def spot_rate_hourly_asof(
    spots: DataFrame,
    start: str | dt.datetime,
    end: str | dt.datetime,
    *,
    step_us: int = MICROS_PER_HOUR,
    tolerance_us: int = MICROS_PER_HOUR,
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """Per pair and hour ``H`` of [start, end], the latest spot row in [H - tolerance, H]."""
    hours = (
        spots.select("ccy_pair")
        .distinct()
        .select("ccy_pair", F.explode(hour_grid(start, end, step_us)).alias("hour"))
    )
    matched = asof_match(
        hours,
        _asof_spots(spots),
        by="ccy_pair",
        on="hour",
        tie_break=["rate_id"],
        payload=["spot_mid_rate"],
        match_time="spot_time",
        tolerance_us=tolerance_us,
        bucket_us=bucket_us,
    )
    return matched.select(
        "ccy_pair", "hour", F.col("match.spot_time").alias("spot_time"),
        F.col("match.spot_mid_rate").alias("spot_mid_rate"),
    )


def _asof_spots(spots: DataFrame) -> DataFrame:
    return spots.select("ccy_pair", F.col("timestamp").alias("hour"), "rate_id", "spot_mid_rate")


def spot_latest_before(spots: DataFrame, cutoff: str | dt.datetime) -> DataFrame:
    """Each pair's last spot row strictly before ``cutoff`` (greatest ``rate_id`` on ties)."""
    last = (
        spots.where(F.col("timestamp") < ntz(cutoff))
        .groupBy("ccy_pair")
        .agg(F.max(F.struct("timestamp", "rate_id", "spot_mid_rate")).alias("last"))
    )
    return last.select("ccy_pair", "last.timestamp", "last.rate_id", "last.spot_mid_rate")


def delay_band(delay_us: Column) -> Column:
    """Arrival-delay band: under_1h, 1h_to_6h, 6h_to_24h or over_24h."""
    h = MICROS_PER_HOUR
    return (
        F.when(delay_us < h, F.lit("under_1h"))
        .when(delay_us < 6 * h, F.lit("1h_to_6h"))
        .when(delay_us < 24 * h, F.lit("6h_to_24h"))
        .when(delay_us.isNotNull(), F.lit("over_24h"))
    )


def late_arrival_counts(ticks: DataFrame, spots: DataFrame, snaps: DataFrame) -> DataFrame:
    """Rows per input table and arrival-delay band (arrival time minus event time)."""
    parts = [
        ("price_ticks", ticks, "timestamp", "received_at"),
        ("spot_rates", spots, "timestamp", "loaded_at"),
        ("security_snaps", snaps, "snap_time", "loaded_at"),
    ]
    out = None
    for name, df, event, arrival in parts:
        counted = (
            df.select(delay_band(micros_between(event, arrival)).alias("delay_band"))
            .groupBy("delay_band")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "delay_band", "rows")
        )
        out = counted if out is None else out.unionByName(counted)
    return out
