"""CSV deliverables round-trip exactly; text times parse or fail."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.sources import csv
from tidemark.sources.schemas import CONVERTED_PRICES, PAIR_REF
from tidemark.sources.text_times import parse_text_times

NBSP = " "


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_converted_prices_round_trip(spark):
    ts = dt.datetime(2021, 11, 20, 9, 0, 0, 123456)
    rows = [
        (1, ts, f" AB{NBSP}", 1.5, 'route,"x"\nnext' + "y" * 5000, ts, True, 10.0, 2.0, 2.15, ""),
        (2, ts, "CDEFGH", None, None, ts, None, None, None, None, "ccy_pair not supported"),
        (3, ts, "ZERFAC", -5.0, "XV07", ts, True, 0.0, 1.0, -math.inf, ""),
        (4, ts, "ZERFAC", 5.0, "XV07", ts, True, 0.0, 1.0, math.inf, ""),
    ]
    df = spark.createDataFrame(rows, CONVERTED_PRICES)
    path = os.path.join(_scratch(), "out")
    csv.write_csv(df, path, order_by=["timestamp"])
    back = csv.read_csv(spark, path, CONVERTED_PRICES)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(
        map(tuple, df.collect()), key=lambda r: r[0]
    )


def test_deliverable_is_compressed_and_in_order(spark):
    path = os.path.join(_scratch(), "out")
    csv.write_csv(spark.range(3000).selectExpr("(id * 7) % 3000 AS n", "'XV07' AS source").repartition(4), path, order_by=["n"])
    numbers = []
    for name in sorted(glob.glob(os.path.join(path, "part-*.csv.gz"))):
        with gzip.open(name, "rt") as f:
            header, *lines = f.read().splitlines()
        assert header == "n,source"
        numbers += [int(line.split(",")[0]) for line in lines]
    assert numbers == list(range(3000))


def test_pair_ref_csv_with_crlf(spark):
    path = os.path.join(_scratch(), "ref.csv")
    with open(path, "w", newline="") as f:
        f.write("ccy_pair,convert_price,conversion_factor\r\n")
        f.write("AUDCAD,True,100.0\r\nAUDCHF,False,\r\n AUDX ,,10.5\r\n")
    got = csv.read_pair_ref_csv(spark, path).collect()
    assert [tuple(r) for r in got] == [
        ("AUDCAD", True, 100.0),
        ("AUDCHF", False, None),
        (" AUDX ", None, 10.5),
    ]
    assert csv.read_pair_ref_csv(spark, path).schema == PAIR_REF


def test_text_times_parse_to_the_microsecond(spark):
    df = spark.createDataFrame([("2021-11-20 13:00:00.000001",), (None,)], "t string")
    got = parse_text_times(df, ["t"]).collect()
    assert got[0].t == dt.datetime(2021, 11, 20, 13, 0, 0, 1)
    assert got[1].t is None
    assert parse_text_times(df, ["t"]).schema["t"].dataType.typeName() == "timestamp_ntz"


def test_unparsable_text_fails(spark):
    # Made-up malformed time for the test.
    df = spark.createDataFrame([("2021-11-20T13:00",)], "t string")
    with pytest.raises(Exception):
        parse_text_times(df, ["t"]).collect()


def test_reader_turns_nan_into_null(spark, sf0001):
    from tidemark.sources.tables import load

    ticks = load(spark, sf0001, "price_ticks")
    assert ticks.where(F.isnan("price")).count() == 0
