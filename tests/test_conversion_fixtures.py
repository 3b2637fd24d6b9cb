"""Price conversion edge cases on small rows built here (all times on 2021-11-20)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidemark.operators import checks
from tidemark.plans import conversion
from tidemark.sources.schemas import PAIR_REF, PRICE_TICKS, SPOT_RATES

N, U = conversion.NO_SPOT, conversion.UNSUPPORTED


def t(hh, mm=0, ss=0, us=0):
    return dt.datetime(2021, 11, 20, hh, mm, ss, us)


REF = [
    ("USDJPY", True, 10.0),
    ("USDCHF", True, 100.0),
    ("EURGBP", False, None),
    ("NULFAC", True, None),
    ("ZERFAC", True, 0.0),
    ("NULFLG", None, 10.0),
]
SPOTS = [
    (1, t(9), "USDJPY", 110.0),
    (2, t(9, 30), "USDJPY", 111.0),
    (3, t(12), "USDJPY", 112.0),
    (4, t(12, 10), "USDJPY", None),
    (5, t(9), "EURGBP", 0.85),
    (6, t(9), "NULFAC", 1.0),
    (7, t(9), "ZERFAC", 1.0),
    (8, t(9), "NULFLG", 1.0),
    (9, t(9), "XXXYYY", 5.0),
    # Two rates published for the same pair and time: the greater rate id wins.
    (20, t(9), "TIEPAIR", 1.0),
    (21, t(9), "TIEPAIR", 2.0),
]
# (tick id, pair, time, price, expected spot, expected new price, expected comment)
CASES = [
    (1, "USDJPY", t(8, 59, 59), 50.0, None, None, N),
    (2, "USDJPY", t(9), 50.0, 110.0, 115.0, ""),
    (3, "USDJPY", t(9, 45), 50.0, 111.0, 116.0, ""),
    (4, "USDJPY", t(9, 45), 50.0, 111.0, 116.0, ""),
    (5, "USDJPY", t(10, 30), 50.0, 111.0, 116.0, ""),
    (6, "USDJPY", t(10, 30, 0, 1), 50.0, None, None, N),
    (7, "USDJPY", t(12, 15), 50.0, None, None, N),
    (8, "USDJPY", t(9, 45), None, 111.0, None, ""),
    (9, "USDCHF", t(9, 10), 50.0, None, None, N),
    (10, "EURGBP", t(9, 10), 2.0, 0.85, 2.0, ""),
    (11, "EURGBP", t(11), 2.0, None, 2.0, ""),
    (12, "XXXYYY", t(9, 10), 7.0, 5.0, None, U),
    (13, "NULFAC", t(9, 10), 50.0, 1.0, None, ""),
    (14, "ZERFAC", t(9, 10), 50.0, 1.0, math.inf, ""),
    (15, "NULFLG", t(9, 10), 50.0, 1.0, 6.0, U),
    (16, "EURGBP", t(9, 10), None, 0.85, None, ""),
    (17, "ZERFAC", t(9, 10), -50.0, 1.0, -math.inf, ""),
    (18, "ZERFAC", t(9, 10), 0.0, 1.0, None, ""),
    # Same code with stray white space and lower case: not the listed pair.
    (19, " usdjpy", t(9), 50.0, None, None, U),
    (22, "TIEPAIR", t(9, 5), 1.0, 2.0, None, U),
]


@pytest.fixture(scope="module")
def converted_df(spark):
    ticks = spark.createDataFrame(
        [(i, ts, p, price, "XV07", ts) for i, p, ts, price, *_ in CASES], PRICE_TICKS
    )
    # Tick 4 is a repeated delivery of tick 3's values under its own id; tick 3
    # itself is also delivered twice.
    ticks = ticks.unionByName(ticks.where("tick_id = 3"))
    ref = spark.createDataFrame(REF, PAIR_REF)
    spots = spark.createDataFrame([(i, ts, p, r, ts) for i, ts, p, r in SPOTS], SPOT_RATES)
    return conversion.convert_prices(ticks, ref, spots, bucket_us=20 * 60 * 1_000_000).cache()


@pytest.fixture(scope="module")
def converted(converted_df):
    return converted_df.toPandas()


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None
    if b is None:
        return False
    if math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=1e-12)


@pytest.mark.parametrize("case", CASES, ids=[str(c[0]) for c in CASES])
def test_edge_case(converted, case):
    tick_id, _, _, _, spot, new_price, comment = case
    rows = converted[converted.tick_id == tick_id]
    assert len(rows) == (2 if tick_id == 3 else 1)
    for _, row in rows.iterrows():
        assert _close(row.spot_mid_rate, spot)
        assert _close(row.new_price, new_price)
        assert row.comments == comment


def test_every_tick_kept(converted):
    assert len(converted) == len(CASES) + 1
    assert list(converted.columns) == conversion.CONVERTED_COLUMNS


def test_checks_flag_the_known_rows(converted_df):
    df = converted_df
    assert {r.tick_id for r in checks.check_passthrough(df).collect()} == {16}
    assert {r.tick_id for r in checks.check_unsupported(df).collect()} == {15}
    assert checks.check_missing_spot(df).count() == 0


def test_missing_spot_check_catches_wrong_comment(converted_df):
    # Made-up corruption for the test: blank the comment of a no-spot row.
    df = converted_df.withColumn(
        "comments", F.when(F.col("tick_id") == 1, F.lit("")).otherwise(F.col("comments"))
    )
    assert [r.tick_id for r in checks.check_missing_spot(df).collect()] == [1]


def test_repeated_pair_fails_the_gate(spark):
    ref = spark.createDataFrame(REF + [REF[0]], PAIR_REF)
    assert checks.check_unique_pair(ref).collect()[0].copies == 2
    with pytest.raises(checks.CheckFailed):
        checks.require_empty(checks.check_unique_pair(ref), "check_unique_pair")


def test_result_does_not_depend_on_bucket_width(spark):
    ticks = spark.createDataFrame(
        [(i, ts, p, price, "XV07", ts) for i, p, ts, price, *_ in CASES], PRICE_TICKS
    )
    ref = spark.createDataFrame(REF, PAIR_REF)
    spots = spark.createDataFrame([(i, ts, p, r, ts) for i, ts, p, r in SPOTS], SPOT_RATES)
    results = []
    for minutes in (1, 7, 60, 24 * 60):
        df = conversion.convert_prices(ticks, ref, spots, bucket_us=minutes * 60 * 1_000_000)
        rows = df.select("tick_id", "spot_mid_rate", "comments").collect()
        results.append(sorted(map(tuple, rows), key=lambda r: r[0]))
    assert all(r == results[0] for r in results)
