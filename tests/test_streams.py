"""Streaming jobs on small rows built here: late rows rewrite earlier output across a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd

from tests.frames import assert_same_rows
from tidemark.operators import series
from tidemark.plans import conversion
from tidemark.session import shared_dir
from tidemark.sources.schemas import PAIR_REF, PRICE_TICKS, SECURITY_SNAPS, SPOT_RATES
from tidemark.streaming import conversion_stream, snap_streams
from tidemark.streaming.store import replace_parts

BASE = dt.datetime(2021, 11, 20)


def h(hours, minutes=0):
    return BASE + dt.timedelta(hours=hours, minutes=minutes)


def _write(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(folder, "*"))


def _lose_parts(root):
    """Move result partitions away."""
    for name in os.listdir(os.path.join(root, "result")):
        if "=" in name:
            os.rename(os.path.join(root, "result", name), os.path.join(root, f"lost-{name}"))


def test_late_rate_updates_written_match(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ticks_in, spots_in = os.path.join(run, "ticks"), os.path.join(run, "spots")
    ref = spark.createDataFrame([("USDJPY", True, 10.0), ("EURGBP", False, None)], PAIR_REF)
    ticks = [
        (1, h(9, 45), "USDJPY", 50.0, "XV07", h(9, 45)),
        (2, h(10, 0), "EURGBP", 2.0, "XV07", h(10, 0)),
        (3, h(11, 0), "USDJPY", 50.0, "XV07", h(11, 0)),
    ]
    spots = [(1, h(9), "USDJPY", 110.0, h(9))]
    late_spots = [(2, h(9, 30), "USDJPY", 111.0, h(12)), (3, h(10, 30), "USDJPY", 112.0, h(12))]
    _write(spark, ticks, PRICE_TICKS, ticks_in, "a")
    _write(spark, spots, SPOT_RATES, spots_in, "a")
    root, checkpoint = os.path.join(run, "store"), os.path.join(run, "checkpoint")

    def start():
        return conversion_stream.convert_prices_stream(
            _stream(spark, PRICE_TICKS, ticks_in), _stream(spark, SPOT_RATES, spots_in), ref, root, checkpoint
        )

    start().awaitTermination()
    first = {r.tick_id: r.spot_mid_rate for r in conversion_stream.read_result(spark, root).collect()}
    assert first == {1: 110.0, 2: None, 3: None}

    # As a batch would leave it that failed after deleting partitions and before replacing them.
    _lose_parts(root)
    _write(spark, late_spots, SPOT_RATES, spots_in, "b")
    start().awaitTermination()
    final = conversion_stream.read_result(spark, root)
    batch = conversion.convert_prices(
        spark.createDataFrame(ticks, PRICE_TICKS),
        ref,
        spark.createDataFrame(spots + late_spots, SPOT_RATES),
    )
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, batch.collect()))
    assert {r.tick_id: r.spot_mid_rate for r in final.collect()} == {1: 111.0, 2: None, 3: 112.0}


def test_parts_are_replaced_without_a_second_copy(spark):
    def copies():
        return {folder for folder, _, files in os.walk(shared_dir(spark)) if files}

    path, before = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "result"), copies()
    replace_parts(spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "part long, x string"), path, "part")
    replace_parts(spark.createDataFrame([(2, "d"), (3, "e")], "part long, x string"), path, "part")
    assert {(r.part, r.x) for r in spark.read.parquet(path).collect()} == {(1, "a"), (2, "d"), (3, "e")}
    assert copies() == before


def _forget_last_commit(checkpoint, aside):
    """Leave the checkpoint as a stop between a batch's output and its commit would."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.rename(os.path.join(commits, name), os.path.join(aside, name))


def test_late_snaps_change_report_and_alerts_across_restarts(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    snaps_in, root, checkpoint = (os.path.join(run, n) for n in ("snaps", "results", "checkpoint"))

    def snap(sec, hours, bid=None, minutes=0):
        price = 100.0 + hours * hours if bid is None else bid
        return (sec, h(hours, minutes), price, 1e6 + hours % 3 / 100, 7.0, h(hours))

    # A: a hole that a late snap fills. B: a gap that stays. C: a late copy. D: a late half-hour snap.
    # E: missing and infinite prices. F: its first snap comes last.
    deliveries = [
        [snap("A", x) for x in range(24) if x != 12] + [snap("B", x) for x in (0, 2)] + [snap("C", x) for x in range(21)],
        [snap("A", x) for x in range(24, 30)] + [snap("D", x) for x in range(30)] + [snap("F", x) for x in range(1, 25)],
        [snap("A", 12), snap("C", 20), snap("D", 5, minutes=30), snap("F", 0)],
        [snap("E", x, float("nan") if x == 3 else float("inf") if x == 30 else None) for x in range(60)] + [snap("C", 21), snap("A", 31)],
    ]
    arrived = []
    for i, rows in enumerate(deliveries):
        _write(spark, rows, SECURITY_SNAPS, snaps_in, f"delivery{i}")
        arrived += rows
        snap_streams.snap_stream(_stream(spark, SECURITY_SNAPS, snaps_in), root, checkpoint).awaitTermination()
        if i == 2:
            _forget_last_commit(checkpoint, run)
        whole = series.snap_series(spark.createDataFrame(arrived, SECURITY_SNAPS))
        report = snap_streams.read_report(spark, root, "2021-11-20 00:00:00", "2021-11-23 00:00:00")
        assert_same_rows(
            report.toPandas(), series.rolling_stdev_grid(whole, "2021-11-20 00:00:00", "2021-11-23 00:00:00").toPandas()
        )
        assert_same_rows(snap_streams.read_gap_alerts(spark, root).toPandas(), series.gap_alerts(whole).toPandas())
    alerts = {(r.security_id, r.snap_time) for r in snap_streams.read_gap_alerts(spark, root).collect()}
    assert ("A", h(13)) not in alerts and {("A", h(31)), ("B", h(2)), ("C", h(20))} <= alerts


def test_batch_in_order_reads_no_history(spark):
    class State:
        def __init__(self, value=None):
            self.value, self.rows, self.reads = value, [], 0

        def update(self, value):
            self.value = value

        def appendList(self, rows):
            self.rows += rows

        def get(self):
            self.reads += 1
            return self.value if self.value else iter(self.rows)

    processor = snap_streams.RollingSnaps()
    processor.latest, processor.snaps = State(), State()
    processor.latest.get = lambda: processor.latest.value

    def send(*hours):
        times = pd.to_datetime([h(x) for x in hours])
        rows = pd.DataFrame({"snap_time": times, "bid": [float(x) for x in hours], "mid": 1.0, "ask": None})
        return pd.concat(processor.handleInputRows(("A",), iter([rows]), None))

    for x in range(40):
        assert len(send(x)) == 1
    assert processor.snaps.reads == 0 and len(processor.latest.value[1]) == 19
    assert len(send(30)) == 10 and processor.snaps.reads == 1
