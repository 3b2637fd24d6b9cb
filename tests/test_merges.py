"""Merging late rows into stored results, on small rows built here."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.frames import assert_same_rows
from tidemark.plans import conversion, incremental, stdev_jobs
from tidemark.plans.versions import read_version, write_first
from tidemark.sources.schemas import PAIR_REF, PRICE_TICKS, SECURITY_SNAPS, SPOT_RATES

BASE = dt.datetime(2021, 11, 20)


def h(hours, minutes=0):
    return BASE + dt.timedelta(hours=hours, minutes=minutes)


def _files(path):
    """All data files below a folder with their sizes and times."""
    found = {}
    for folder, _, names in os.walk(path):
        for name in names:
            if name.endswith(".parquet"):
                status = os.stat(os.path.join(folder, name))
                found[os.path.join(folder, name)] = (status.st_size, status.st_mtime_ns)
    return found


def test_late_rates_change_only_their_cells(spark, tmp_path):
    ref = spark.createDataFrame([("A", True, 1.0), ("B", True, 1.0)], PAIR_REF)
    ticks = spark.createDataFrame([(i, h(i // 4, i % 4 * 15), p, 1.0, "", h(9)) for i in range(40) for p in "AB"] * 2, PRICE_TICKS)
    early = [(i, h(i), p, float(i), h(i)) for i in range(10) for p in "AB" if i != 5]
    # One rate fills a gap; the other one is older than the rate that its ticks have.
    late = [(100, h(5), "A", 50.0, h(20)), (0, h(8), "B", 1.0, h(20))]
    path = str(tmp_path / "converted")
    first = incremental.store_conversion(spark, ticks, ref, spark.createDataFrame(early, SPOT_RATES), path).toPandas()
    files = _files(path)
    whole = spark.createDataFrame(early + late, SPOT_RATES)
    merged = incremental.merge_late_rates(spark, path, ref, whole, spark.createDataFrame(late, SPOT_RATES))
    columns = conversion.CONVERTED_COLUMNS
    assert_same_rows(merged.select(*columns).toPandas(), conversion.convert_prices(ticks, ref, whole).toPandas())
    assert files.items() <= _files(path).items()
    changed = spark.read.parquet(os.path.join(path, "rows", "version=1"))
    # The rate at 5:00 serves ticks up to 6:00, where a newer rate takes over.
    assert {(r.ccy_pair, r.timestamp.hour) for r in changed.collect()} == {("A", 5)} and changed.count() == 8
    assert_same_rows(read_version(spark, path, incremental.PAIR_HOUR, 0).toPandas(), first)
    with pytest.raises(ValueError):
        write_first(ticks, path)


def test_late_snaps_change_only_their_securities(spark, tmp_path):
    def snap(name, hour):
        return (name, h(hour), 100.0 + hour**2, 5.0, None, h(hour))

    early = [snap(name, hour) for name in ("hole", "same", "other") for hour in range(-30, 80) if name != "hole" or hour != 40]
    # The snap after the range changes nothing in it.
    late = [snap("hole", 40), snap("same", 100), snap("new", 3)]
    path, log = str(tmp_path / "report"), str(tmp_path / "log")
    incremental.store_report(spark, spark.createDataFrame(early, SECURITY_SNAPS), path)
    files = _files(path)
    whole = spark.createDataFrame(early + late, SECURITY_SNAPS)
    late_snaps = spark.createDataFrame(late, SECURITY_SNAPS)
    merged = incremental.merge_late_snaps(spark, path, whole, late_snaps, log_path=log, reported_before=h(50).isoformat(sep=" "))
    assert_same_rows(merged.select(*stdev_jobs.REPORT_COLUMNS).toPandas(), stdev_jobs.rolling_stdev_report_of(whole).toPandas())
    assert files.items() <= _files(path).items()
    changed = spark.read.parquet(os.path.join(path, "rows", "version=1"))
    assert {r.security_id for r in changed.collect()} == {"hole", "new"}
    changes = spark.read.parquet(log).orderBy("snap_time").collect()
    # The hole kept the value of 39:00 until a new window was complete at 60:00.
    assert [(r.security_id, r.stdev_column, r.snap_time, r.restated) for r in changes] == [
        ("hole", "bid_stdev", h(x), x < 50) for x in range(40, 60)
    ]
    assert all(r.change == r.new_stdev - r.old_stdev for r in changes)
    # Merging the same snaps again changes nothing.
    again = incremental.merge_late_snaps(spark, path, whole, late_snaps)
    assert again.count() == merged.count() and spark.read.parquet(os.path.join(path, "rows")).where("version > 1").count() == 0
