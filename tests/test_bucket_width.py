"""Buckets of the as-of join follow the busiest key, and any width gives the same matches."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.frames import assert_same_rows
from tidemark.functions import bucket_of
from tidemark.operators.asof import DEFAULT_BUCKET_US, asof_join, bucket_width

BASE = dt.datetime(2021, 11, 20)


@pytest.fixture(scope="module")
def sides(spark):
    rng = random.Random(3)

    def rows(n):
        # Half of the rows of the busy key lie in one minute.
        busy = [("busy", BASE + dt.timedelta(seconds=rng.uniform(0, rng.choice([60, 7200]))), i) for i in range(n)]
        return busy + [("quiet", BASE + dt.timedelta(minutes=17 * i), i) for i in range(20)]

    left = spark.createDataFrame(rows(3000), "k string, t timestamp_ntz, i long")
    right = spark.createDataFrame(rows(2000), "k string, t timestamp_ntz, r long")
    return left.cache(), right.cache()


def test_no_bucket_holds_more_rows_than_allowed(sides):
    left, right = sides
    assert bucket_width(left, right, by="k", on="t") == DEFAULT_BUCKET_US
    for most in (10, 100, 1000):
        width = bucket_width(left, right, by="k", on="t", max_rows=most)
        keys = left.select("k", "t").unionByName(right.select("k", "t"))
        assert width < DEFAULT_BUCKET_US and keys.groupBy("k", bucket_of("t", width)).count().agg({"count": "max"}).first()[0] <= most


def test_repeats_do_not_narrow_buckets(spark):
    same = spark.createDataFrame([("k", BASE)] * 5000, "k string, t timestamp_ntz")
    assert bucket_width(same, same, by="k", on="t", max_rows=100) == DEFAULT_BUCKET_US


@pytest.mark.parametrize("tolerance_us", [None, 3_600_000_000, 500_000])
def test_narrow_buckets_give_the_same_matches(sides, tolerance_us):
    left, right = sides

    def joined(width):
        return asof_join(left, right, by="k", on="t", tie_break=["r"], tolerance_us=tolerance_us, bucket_us=width).toPandas()

    assert_same_rows(joined(1_000_000), joined(DEFAULT_BUCKET_US))
