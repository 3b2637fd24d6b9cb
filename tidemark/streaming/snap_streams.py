"""Streaming jobs over hourly snaps: the rolling stdev report and contiguity alerts.

Snaps arrive as a stream, late ones included. Spark's state store keeps two things
for each security: the values that its next windows still need, and all of its
snaps. Snaps that arrive in order use the first alone, so an hourly batch costs
the same however long the history is. A late snap reads the security's own
snaps back and gives every snap from its time on a new result, as if it had arrived in order.

Each micro-batch's results are stored under its id: one row per snap that is new or
changed. Nothing is rewritten; the latest row of a snap counts. Readers put these on the
hourly grid, or list the gaps. State and progress live in the stream checkpoint, and a
batch replayed after a restart gives the same rows again and replaces its own files.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidemark.functions import MICROS_PER_HOUR, micros_between
from tidemark.operators import series
from tidemark.operators.series import KEY, TIME, VALUE_COLUMNS, WINDOW

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: What a security's next windows need: its last snap's time, the run's last values, the results so far.
LATEST = "last_time long, " + ", ".join(
    [*(f"{c}_window array<double>" for c in VALUE_COLUMNS), *(f"{c}_stdev double" for c in VALUE_COLUMNS)]
)
SNAP = "snap_time long, " + ", ".join(f"{c} double" for c in VALUE_COLUMNS)
RESULT = f"{KEY} string, {TIME} timestamp_ntz, prev_time timestamp_ntz, copies long, " + ", ".join(
    f"{c}_filled double" for c in VALUE_COLUMNS
)


def roll(times: np.ndarray, copies: np.ndarray, values: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run lengths and latest window deviations of one series of distinct snaps.

    ``values`` has one column per price, NaN where it is missing; ``before`` holds the
    deviations from before the first snap.
    """
    place = np.arange(len(times))
    opens = np.append(True, np.diff(times) != MICROS_PER_HOUR)
    repeated = np.append(False, copies[:-1] > 1)
    # A repeated snap ends one run and starts the next.
    start = np.maximum.accumulate(np.maximum(np.where(opens, place, 0), np.where(repeated, place - 1, 0)))
    length = place - start + 1
    found = np.full(values.shape, np.nan)
    if len(times) >= WINDOW:
        frames = np.lib.stride_tricks.sliding_window_view(values, WINDOW, axis=0)
        # Distances from a window's first value keep equal prices at exactly 0.
        found[WINDOW - 1 :] = (frames - frames[..., :1]).std(axis=-1, ddof=1)
        found[length < WINDOW] = np.nan
    filled = np.vstack([before, found])
    last = np.maximum.accumulate(np.where(np.isnan(filled), 0, np.arange(len(filled))[:, None]), axis=0)
    return length, np.take_along_axis(filled, last, axis=0)[1:]


class RollingSnaps(StatefulProcessor):
    """Keeps one security's rolling deviations current, and emits each snap that is new or changed."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", LATEST)
        self.snaps = handle.getListState("snaps", SNAP)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(rows)
        times = new[TIME].to_numpy("datetime64[us]").astype(np.int64)
        values = new[list(VALUE_COLUMNS)].to_numpy(float)
        values = np.where(np.isfinite(values), values, np.nan)
        first, latest = times.min(), self.latest.get()
        before = np.full(len(VALUE_COLUMNS), np.nan)
        known = []
        if latest is not None and first <= latest[0]:
            known = np.array([tuple(s) for s in self.snaps.get()], dtype=object).reshape(-1, 1 + len(VALUE_COLUMNS))
        elif latest is not None:
            before = np.array(latest[1 + len(VALUE_COLUMNS) :], dtype=float)
            window = np.array(latest[1 : 1 + len(VALUE_COLUMNS)], dtype=float).T
            ago = MICROS_PER_HOUR * np.arange(len(window) - 1, -1, -1)
            known = np.column_stack([(latest[0] - ago).astype(object), window])
        self.snaps.appendList([(int(t), *v) for t, v in zip(times, values.tolist())])
        if len(known):
            times = np.concatenate([known[:, 0].astype(np.int64), times])
            values = np.concatenate([known[:, 1:].astype(float), values])

        times, rows, copies = np.unique(times, return_index=True, return_counts=True)
        values = values[rows]
        length, filled = roll(times, copies, values, before)
        kept = 1 if copies[-1] > 1 else min(int(length[-1]), WINDOW - 1)
        self.latest.update((int(times[-1]), *values[-kept:].T.tolist(), *filled[-1].tolist()))

        changed = times >= first
        at = times.astype("datetime64[us]")
        result = pd.DataFrame({KEY: key[0], TIME: at, "prev_time": np.append(np.datetime64("NaT"), at[:-1]), "copies": copies})
        yield result.assign(**{f"{c}_filled": filled[:, i] for i, c in enumerate(VALUE_COLUMNS)})[changed]

    def close(self) -> None:
        pass


def snap_stream(snaps: DataFrame, root: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Keep every snap's rolling deviations and predecessor current under ``root`` as snaps stream in.

    Sets the session's state store to RocksDB, which state of this kind needs.
    With ``available_now`` the query processes what is available and stops.
    """
    snaps.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    results = (
        snaps.where(F.col(KEY).isNotNull() & F.col(TIME).isNotNull())
        .select(KEY, TIME, *VALUE_COLUMNS)
        .groupBy(KEY)
        .transformWithStateInPandas(RollingSnaps(), outputStructType=RESULT, outputMode="Update", timeMode="None")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(root, f"batch={batch_id}"))

    writer = results.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_snaps(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct snap as it stands after the last stored batch, with its place in the series."""
    stored = spark.read.schema(f"{RESULT}, batch long").parquet(root)
    kept = [c for c in stored.columns if c not in (KEY, TIME, "batch")]
    by_time = Window.partitionBy(KEY).orderBy(TIME)
    delta = micros_between("prev_time", TIME)
    return (
        stored.groupBy(KEY, TIME)
        .agg(*[F.max_by(c, "batch").alias(c) for c in kept])
        .select("*", F.row_number().over(by_time).alias("idx"), F.lead(TIME).over(by_time).alias("next_time"), delta.alias("delta_us"))
        .withColumn("broken", F.coalesce(F.col("delta_us") != MICROS_PER_HOUR, F.lit(False)))
    )


def read_report(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    """The hourly rolling stdev report over [start, end] from the stream's results."""
    return series.rolling_stdev_grid(current_snaps(spark, root), start, end)


def read_gap_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per contiguity break; alerts that a late snap made obsolete are gone."""
    return series.gap_alerts(current_snaps(spark, root))
