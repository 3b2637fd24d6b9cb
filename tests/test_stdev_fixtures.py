"""Rolling stdev edge cases on small series built here.

``h`` is hours after 2021-11-20 00:00; the report covers h = 0..81. Unless
stated, bid = 100 + h, mid = 2 * bid and ask = 3 * bid, so a complete window of
20 consecutive hours has sample stdev sqrt(35) for bid.
"""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from tidemark.operators import checks, series
from tidemark.sources.schemas import SECURITY_SNAPS

BASE = dt.datetime(2021, 11, 20)
S = math.sqrt(35)
START, END = "2021-11-20 00:00:00", "2021-11-23 09:00:00"


def _rows():
    rows = []

    def add(sec, hours, bid=lambda h: 100 + h, null_bid=(), minutes=0, scale=lambda h: 100 + h):
        for h in hours:
            b = None if h in null_bid else float(bid(h))
            rows.append(
                (sec, BASE + dt.timedelta(hours=h, minutes=minutes), b, 2.0 * scale(h), 3.0 * scale(h), BASE)
            )

    add("full", range(-19, 82))
    add("short", range(0, 19))
    gap_bid = lambda h: 100 + h if h < 7 else 100 + 2 * h
    add("gap", list(range(-19, 6)) + list(range(7, 82)), bid=gap_bid, scale=gap_bid)
    add("seed", list(range(-60, -40)) + list(range(-5, -2)))
    add("future", range(90, 121))
    add("hole", range(0, 82), null_bid=(10,))
    add("flat", range(-19, 82), bid=lambda h: 100, scale=lambda h: 100)
    add("late", range(50, 82))
    add("dup", list(range(0, 82)) + [10])
    add("offgrid", range(0, 82), minutes=30)
    # Non-finite prices void the windows that hold them, like nulls.
    add("inf", range(0, 82), bid=lambda h: math.inf if h == 30 else 100 + h)
    return rows


@pytest.fixture(scope="module")
def report_df(spark):
    snaps = spark.createDataFrame(_rows(), SECURITY_SNAPS)
    return series.rolling_stdev_grid(series.snap_series(snaps), START, END).cache()


@pytest.fixture(scope="module")
def report(report_df):
    return report_df.toPandas()


def _col(report, sec, col="bid_stdev"):
    g = report[report.security_id == sec].sort_values("snap_time")
    return [(int((t - BASE).total_seconds() // 3600), v) for t, v in zip(g.snap_time, g[col])]


def _first_value_hour(report, sec, col="bid_stdev"):
    hours = [h for h, v in _col(report, sec, col) if v == v and v is not None]
    return hours[0] if hours else None


@pytest.mark.parametrize(
    "sec,first,value",
    [
        ("full", 0, S),
        ("short", None, None),
        ("seed", 0, S),
        ("future", None, None),
        ("hole", 30, S),
        ("flat", 0, 0.0),
        ("late", 69, S),
        ("offgrid", None, None),
        ("dup", 29, S),
        ("inf", 19, S),
    ],
)
def test_first_value_and_level(report, sec, first, value):
    assert _first_value_hour(report, sec) == first
    if value is not None:
        values = {round(v, 9) for _, v in _col(report, sec) if v == v and v is not None}
        assert round(value, 9) in values


def test_every_security_gets_every_hour(report):
    counts = report.groupby("security_id").size().to_dict()
    assert counts.pop("dup") == 83
    assert set(counts.values()) == {82}


def test_gap_restarts_window_and_old_value_carries(report):
    vals = dict(_col(report, "gap"))
    assert all(math.isclose(vals[h], S) for h in range(0, 26))
    assert all(math.isclose(vals[h], 2 * S) for h in range(26, 82))


def test_columns_are_independent(report):
    assert _first_value_hour(report, "hole", "mid_stdev") == 19


def test_infinite_value_voids_twenty_windows(report):
    vals = dict(_col(report, "inf"))
    assert vals[29] == pytest.approx(S)
    # Windows 30..49 hold the infinity; the last good value carries.
    assert all(vals[h] == pytest.approx(S) for h in range(30, 50))


def test_checks_on_report(report_df):
    df = report_df
    assert [tuple(r) for r in checks.check_unique_snap(df).select("security_id", "copies").collect()] == [("dup", 2)]
    assert checks.check_increasing_time(df).count() == 1
    assert checks.check_non_negative(df).count() == 0
    # "late" has 13 values: a correct report that the observation-count check flags.
    flagged = {r.security_id for r in checks.check_min_observations(df).collect()}
    assert "late" in flagged and "full" not in flagged


def test_negative_value_is_reported(report_df):
    # Made-up corruption for the test: negate one value.
    first = (F.col("security_id") == "full") & (F.col("snap_time") == F.lit(BASE))
    bad = report_df.withColumn("bid_stdev", F.when(first, F.lit(-1.0)).otherwise(F.col("bid_stdev")))
    assert checks.check_non_negative(bad).count() == 1


def test_recurrence_matches_recomputed_windows(spark):
    rows = _rows()
    # Prices near a million that hardly move, and one spike of a million among small ones.
    rows += [("steady", BASE + dt.timedelta(hours=h), 1e6 + h % 3 * 0.01, 0.1, 5.0, BASE) for h in range(90)]
    rows += [("spike", BASE + dt.timedelta(hours=h), 1e6 if h == 30 else 100 + h % 7 * 0.01, 3.0, 4.0, BASE) for h in range(90)]
    snaps = spark.createDataFrame(rows, SECURITY_SNAPS)
    key = ["security_id", "snap_time"]
    out = series.recurrence_window(snaps).toPandas().merge(series.snap_series(snaps).toPandas(), on=key)
    assert len(out) == len({r[:2] for r in rows})
    prices = {r[:2]: r[2] for r in rows}
    for c in ("bid", "mid", "ask"):
        a, b = out[f"{c}_window"], out[f"{c}_recur"]
        assert (a.isna() == b.isna()).all()
        both = a.notna()
        assert ((a[both] - b[both]).abs() <= 1e-9 * a[both]).all()
        assert (b[both & (a == 0)] == 0).all()
    for row in out[out.security_id.isin(["spike", "steady"]) & out.bid_recur.notna()].itertuples():
        window = [prices[row.security_id, row.snap_time - dt.timedelta(hours=h)] for h in range(20)]
        assert row.bid_recur == pytest.approx(statistics.stdev(window), rel=1e-9)


def test_recurrence_computes_no_full_window(spark):
    plan = series.recurrence_window(spark.createDataFrame(_rows(), SECURITY_SNAPS))._jdf.queryExecution().executedPlan().toString()
    # One shuffle collapses copies, one brings a security together.
    assert "stddev_samp" not in plan and plan.count("Exchange") == 2


def test_run_summary_splits_at_repeated_snap(spark):
    snaps = spark.createDataFrame([r for r in _rows() if r[0] == "dup"], SECURITY_SNAPS)
    runs = series.snap_run_summary(series.snap_series(snaps)).orderBy("sequence_id").collect()
    assert [(r.sequence_id, r.snaps) for r in runs] == [(0, 11), (1, 72)]
