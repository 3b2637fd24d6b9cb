"""Continuing the rolling statistics from a stored state, on small series built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tidemark.operators import series
from tidemark.operators.continuing import continued_series, late_securities
from tidemark.plans import continued_reports
from tidemark.sources.schemas import SECURITY_SNAPS

BASE = dt.datetime(2021, 11, 20)


def _snaps(rng, security, hours, odd):
    rows = []
    for h in hours:
        if rng.random() < odd:
            continue
        minutes = 30 if rng.random() < odd / 4 else 0
        bid = None if rng.random() < odd / 2 else rng.uniform(90, 110)
        rows += [(security, BASE + dt.timedelta(hours=h, minutes=minutes), bid, rng.uniform(1, 2), 5.0, BASE)] * (2 if rng.random() < odd / 3 else 1)
    return rows


@pytest.fixture(scope="module")
def parts(spark):
    """Three deliveries of snaps; some of the second and third are late."""
    rng = random.Random(7)
    parts = [[], [], []]
    for i in range(40):
        rows = _snaps(rng, f"S{i}", range(rng.randint(0, 60), rng.randint(70, 150)), rng.choice([0, 0.02, 0.1]))
        for row in rows:
            hour = (row[1] - BASE).total_seconds() / 3600
            own = 0 if hour < 70 else 1 if hour < 110 else 2
            if i % 4 == 0 and rng.random() < 0.05:
                own = min(own + 1, 2)
            parts[own].append(row)
    parts[0] += _snaps(rng, "only before", range(30), 0)
    parts[2] += _snaps(rng, "only after", range(115, 150), 0)
    return [spark.createDataFrame(p, SECURITY_SNAPS).cache() for p in parts]


def test_state_equals_that_of_the_whole_history(spark, parts, tmp_path):
    one, two, three = parts
    paths = [str(tmp_path / f"state{i}") for i in range(3)]
    continued_reports.store_state(one, paths[0])
    ranges = [("2021-11-22 22:00:00", "2021-11-24 13:00:00"), ("2021-11-24 14:00:00", "2021-11-27 00:00:00")]
    known = one
    for i, new in enumerate((two, three)):
        report = continued_reports.continue_report(spark, paths[i], paths[i + 1], new, known, *ranges[i])
        known = known.unionByName(new)
        whole = series.snap_series(known)
        assert_same_rows(report.toPandas(), series.rolling_stdev_grid(whole, *ranges[i]).toPandas())
        assert_same_rows(spark.read.parquet(paths[i + 1]).toPandas(), series.state_snapshot(whole).toPandas())


def test_history_is_read_for_late_securities_only(spark, parts):
    one, two, _ = parts
    state = series.state_snapshot(series.snap_series(one)).cache()
    late = late_securities(state, two).cache()
    names = {r.security_id for r in late.collect()}
    assert names and all(int(n[1:]) % 4 == 0 for n in names)
    # History that fails when it is read, but for late securities.
    poisoned = one.withColumn("bid", F.when(F.col("security_id").isin(*names), F.col("bid")).otherwise(F.raise_error(F.lit("read"))))
    assert continued_series(state, two, poisoned, late).count() > 0


def test_nothing_new_keeps_the_state(spark, parts):
    state = series.state_snapshot(series.snap_series(parts[0])).cache()
    nothing = parts[0].limit(0)
    again = series.state_snapshot(continued_series(state, nothing, nothing, late_securities(state, nothing)))
    assert_same_rows(again.toPandas(), state.toPandas())
