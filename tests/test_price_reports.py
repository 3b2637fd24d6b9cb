"""Bars, outliers, exact medians, frozen prices, ranked deviations and peers on small rows."""

from __future__ import annotations

import datetime as dt
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators import medians
from tidemark.operators.correlation import correlations, most_alike
from tidemark.plans import price_reports, security_reports

START = dt.datetime(2021, 11, 1)
SNAPS = "security_id string, snap_time timestamp_ntz, bid double, mid double, ask double, loaded_at timestamp_ntz"


def _snaps(spark, prices, security="A", start=START):
    """Hourly snaps with the same price in every column."""
    times = [start + dt.timedelta(hours=i) for i in range(len(prices))]
    return spark.createDataFrame([(security, t, p, p, p, t) for t, p in zip(times, prices)], SNAPS)


def test_bar_weighs_prices_by_the_time_they_hold(spark):
    at = lambda minute, second=0: dt.datetime(2021, 11, 22, 9, minute, second)
    rows = [
        (1, at(0), "AAABBB", 10.0),
        (1, at(0), "AAABBB", 10.0),  # a copy
        (2, at(15, 10), "AAABBB", 50.0),
        (3, at(15, 10), "AAABBB", 20.0),  # replaces tick 2 at once
        (4, at(15, 40), "AAABBB", 40.0),
        (5, at(59), "AAABBB", None),
        (6, at(59), "AAABBB", float("inf")),
        (7, dt.datetime(2021, 11, 22, 10), "AAABBB", 7.0),
    ]
    ticks = spark.createDataFrame(rows, "tick_id long, timestamp timestamp_ntz, ccy_pair string, new_price double")
    first, second = price_reports.price_bars(ticks).orderBy("hour").collect()
    assert first[:7] == ("AAABBB", dt.datetime(2021, 11, 22, 9), 4, 10.0, 50.0, 10.0, 40.0)
    assert first.twap == pytest.approx((10 * 910 + 20 * 30 + 40 * 2660) / 3600)
    assert second[1:] == (dt.datetime(2021, 11, 22, 10), 1, 7.0, 7.0, 7.0, 7.0, 7.0)


@pytest.mark.parametrize("accuracy", [10_000, 5])
def test_medians_are_exact_even_with_poor_cuts(spark, monkeypatch, accuracy):
    monkeypatch.setattr(medians, "ACCURACY", accuracy)
    rng = np.random.default_rng(3)
    groups = {"one": [4.0], "two": [1.0, 8.0], "same": [2.0] * 50, "ties": [1.0] * 30 + [5.0] * 30}
    groups |= {f"random {n}": rng.normal(size=n).round(2).tolist() for n in (99, 100, 3001)}
    rows = [(k, v) for k, values in groups.items() for v in [*values, None]]
    found = medians.exact_medians(spark.createDataFrame(rows, "k string, v double").repartition(7), ["k"], "v").collect()
    assert dict(map(tuple, found)) == pytest.approx({k: statistics.median(v) for k, v in groups.items()})


def test_outliers_of_a_day_without_spread_have_no_score(spark):
    t = dt.datetime(2021, 11, 22, 9)
    rows = [(i, t, "AAABBB", "X", 5.0) for i in range(5)] + [(9, t, "AAABBB", None, 5.1)] * 2 + [(10, t, "CCCDDD", "X", 1.0)]
    ticks = spark.createDataFrame(rows, "tick_id long, timestamp timestamp_ntz, ccy_pair string, source string, price double")
    assert [tuple(r) for r in price_reports.price_outliers(ticks).collect()] == [(9, t, "AAABBB", None, 5.1, 5.0, 0.0, None)]
    assert price_reports.price_outliers(ticks.limit(0)).isEmpty()


def test_frozen_stretches_end_at_copies_gaps_and_missing_prices(spark):
    snaps = _snaps(spark, [1.0] * 25 + [None] + [2.0] * 20 + [3.0] * 19)
    whole = security_reports.frozen_stretches(snaps).where("price_column = 'mid'").orderBy("frozen_from").collect()
    hour = lambda i: START + dt.timedelta(hours=i)
    assert [tuple(r)[2:] for r in whole] == [(hour(0), hour(24), 25, 1.0), (hour(26), hour(45), 20, 2.0)]
    # The second copy of the snap at hour 3 starts a run, which the later snaps continue.
    copied = snaps.unionByName(snaps.where(F.col("snap_time") == hour(3)))
    found = security_reports.frozen_stretches(copied).where("price = 1 AND price_column = 'mid'").collect()
    assert [tuple(r)[2:] for r in found] == [(hour(3), hour(24), 22, 1.0)]


def test_deviations_are_ranked_among_earlier_ones_only(spark):
    rng = np.random.default_rng(5)
    snaps = _snaps(spark, (100 + rng.normal(size=60).cumsum()).tolist())
    rows = security_reports.stdev_ranks(snaps).where("stdev_column = 'ask_stdev'").orderBy("snap_time").collect()
    values = [r.stdev for r in rows]
    assert len(rows) == 41 and rows[0].share_lower is None
    for i, r in enumerate(rows):
        assert (r.earlier_values, r.lower_values) == (i, sum(v < r.stdev * (1 - 1e-9) for v in values[:i]))


def test_correlations_cover_only_common_columns():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(12, 300)) * 1e-3
    x[6:] += x[:6]
    x[rng.random(x.shape) < 0.2] = np.nan
    x[2, :150], x[3, 150:] = 0.0, np.nan  # 2 doesn't change where 3 has values
    x[4, :150] = 1e-3 + 1e-9 * rng.normal(size=150)  # nearly still there
    r, n = correlations(x, x, 100)
    expected = pd.DataFrame(x.T).corr(min_periods=100).to_numpy()
    expected[2, 3] = expected[3, 2] = np.nan
    np.testing.assert_allclose(r, expected, atol=1e-9)
    assert n[0, 1] == np.count_nonzero(~np.isnan(x[0]) & ~np.isnan(x[1]))


def test_peers_do_not_depend_on_blocks(spark):
    rng = np.random.default_rng(9)
    common = rng.normal(size=120)
    rows = [(f"S{i:02d}", list(range(120)), (common * (i % 5) + rng.normal(size=120)).tolist()) for i in range(23)]
    rows.append(("S99", *rows[4][1:]))  # a copy of S04 ties with it everywhere
    series = spark.createDataFrame(rows, "id string, times array<long>, values array<double>")
    one, many = (
        sorted(map(tuple, most_alike(series, len(rows), least=100, peers=3, block=b).collect())) for b in (1024, 5)
    )
    assert one == many and len(one) == 3 * len(rows)
    assert one[4 * 3][:4] == ("S04", 1, "S99", 1.0)
