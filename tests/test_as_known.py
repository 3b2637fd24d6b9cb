"""Results as they were known at an earlier time, on small rows built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tidemark.operators import series
from tidemark.operators.published import published_stdevs
from tidemark.plans import conversion
from tidemark.sources.schemas import PAIR_REF, PRICE_TICKS, SECURITY_SNAPS, SPOT_RATES

BASE = dt.datetime(2021, 11, 20)


def m(minutes):
    return BASE + dt.timedelta(minutes=minutes)


def test_rates_loaded_after_a_tick_never_match(spark):
    ref = spark.createDataFrame([("USDJPY", True, 10.0)], PAIR_REF)
    spots = [
        (1, m(0), "USDJPY", 110.0, m(0)),
        (2, m(10), "USDJPY", 111.0, m(90)),  # late
        (3, m(20), "USDJPY", None, m(20)),
        (4, m(20), "USDJPY", 112.0, m(50)),  # late, and wins the tie from then on
    ]
    ticks = [(i, m(t), "USDJPY", 50.0, "XV07", m(r)) for i, (t, r) in enumerate([(5, 5), (12, 12), (12, 95), (25, 25), (25, 50), (60, 60), (80, 80), (81, 99)])]
    ticks.append(ticks[4])
    rows = conversion.convert_prices_as_known(
        spark.createDataFrame(ticks, PRICE_TICKS), ref, spark.createDataFrame(spots, SPOT_RATES)
    ).collect()
    found = sorted((r.tick_id, r.spot_mid_rate) for r in rows)
    assert found == [(0, 110.0), (1, 110.0), (2, 111.0), (3, None), (4, 112.0), (4, 112.0), (5, 112.0), (6, 112.0), (7, None)]


@pytest.mark.parametrize("bucket_minutes", [1, 15, 240])
def test_random_arrivals(spark, bucket_minutes):
    rng = random.Random(bucket_minutes)

    def arrival(t):
        return m(t + rng.choice([-5, 0, 0, 0, 1, 10, 100]))

    spots = [(i, m(t), rng.choice(["A", "A", "B"]), float(i), arrival(t)) for i, t in enumerate(rng.choices(range(600), k=500))]
    ticks = [(i, m(t), rng.choice(["A", "A", "B", "C"]), 1.0, "", arrival(t)) for i, t in enumerate(rng.choices(range(700), k=900))]
    ref = spark.createDataFrame([("A", True, 1.0), ("B", True, 1.0)], PAIR_REF)
    tables = spark.createDataFrame(ticks, PRICE_TICKS), ref, spark.createDataFrame(spots, SPOT_RATES)
    found = conversion.convert_prices_as_known(*tables, bucket_us=bucket_minutes * 60_000_000).collect()
    assert len(found) == len(ticks)
    for r in found:
        known = [s for s in spots if s[2] == r.ccy_pair and s[4] <= r.received_at and r.timestamp - dt.timedelta(hours=1) <= s[1] <= r.timestamp]
        assert r.spot_mid_rate == (max(known, key=lambda s: (s[1], s[0]))[3] if known else None)


def test_late_snaps_show_up_in_later_runs_only(spark):
    def snap(name, hour, loaded=None, minute=0):
        at = BASE + dt.timedelta(hours=hour, minutes=minute)
        return (name, at, 100.0 + hour**2, 5.0, None, BASE + dt.timedelta(hours=hour if loaded is None else loaded, minutes=minute))

    rows = [snap("late", h, 35 if h == 15 else None) for h in range(-10, 40)]
    rows += [snap("split", h) for h in range(-30, 40)] + [snap("split", 5, 20, minute=30)]
    rows += [snap("copy", h) for h in range(-30, 40)] + [snap("copy", 10)] + [snap("new", h, 30) for h in range(20, 40)]
    snaps = spark.createDataFrame(rows, SECURITY_SNAPS)
    start, end = BASE, BASE + dt.timedelta(hours=39)
    found = published_stdevs(snaps, start, end).toPandas()
    # All runs at once, each one with the snaps that it saw under keys of its own.
    hours = [start + dt.timedelta(hours=h) for h in range(40)]
    seen = [(f"{r[0]}|{at}", *r[1:]) for at in hours for r in rows if r[5] <= at + dt.timedelta(minutes=10)]
    run = F.split("security_id", r"\|")
    expected = (
        series.snap_series(spark.createDataFrame(seen, SECURITY_SNAPS))
        .withColumns({"run": run[1].cast("timestamp_ntz"), "security_id": run[0]})
        .withColumn("upto", F.when(F.col("snap_time") <= F.col("run"), F.col("snap_time")))
        .groupBy("security_id", F.col("run").alias("snap_time"))
        .agg(*(F.max_by(f"{c}_filled", "upto").alias(f"{c}_stdev") for c in series.VALUE_COLUMNS))
    )
    assert_same_rows(found, expected.toPandas())
