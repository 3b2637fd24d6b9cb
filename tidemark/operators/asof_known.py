"""As-of join on two time axes: the latest right row at or before a time, of those known by another time.

A left row asks at time T with what was known at R; a right row has a time t and became
known at L. Its match is the latest right row with t <= T and L <= R. Neither order of
the rows alone answers that, so the rows are cut into cells of one key and one time
bucket, which spreads a busy key over many tasks, and each cell is answered by itself.

A cell also needs right rows from before its bucket. All left rows of the cell know
the rows that became known before its earliest R, so the latest one of these is enough. Only
rows that became known later than that are passed on one by one: the late ones.

Within a cell, the least L over any 1, 2, 4, ... rows in time order tells in a few
steps how far back the first known row lies. Many cells are answered together by the
same array operations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import bucket_of, epoch_micros
from tidemark.operators.asof import DEFAULT_BUCKET_US
from tidemark.operators.lookup import bounded_broadcast
from tidemark.session import run_path, stage

#: Rows that one task answers at once, on average.
ROWS_AT_ONCE = 200_000
_CELL = ["__key", "__bucket"]


def _latest_known(cell: np.ndarray, time: np.ndarray, tie: np.ndarray, known: np.ndarray, asks: np.ndarray) -> np.ndarray:
    """For each row that asks, the place of its match among all rows, or -1."""
    # At equal times the rows that ask come last, after the greatest tie-break.
    order = np.lexsort((tie, asks, time, cell))
    cell, known, asks = cell[order], known[order], asks[order]
    right, left = np.flatnonzero(~asks), np.flatnonzero(asks)
    end = np.searchsorted(right, left)
    first = np.searchsorted(right, np.searchsorted(cell, cell[left]))
    least = [known[right]]
    while len(least[-1]) > (step := 1 << (len(least) - 1)):
        least.append(np.minimum(least[-1][:-step], least[-1][step:]))
    for k in range(len(least) - 1, -1, -1):
        back = np.flatnonzero(end - (1 << k) >= first)
        back = back[least[k][end[back] - (1 << k)] > known[left[back]]]
        end[back] -= 1 << k
    found = np.full(len(order), -1)
    hit = end > first
    found[order[left[hit]]] = order[right[end[hit] - 1]]
    return found[np.sort(order[left])]


def asof_known(
    left: DataFrame,
    right: DataFrame,
    *,
    by: str,
    on: str,
    left_known: str,
    right_known: str,
    tie_break: str,
    payload: Sequence[str],
    tolerance_us: int,
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """Every ``left`` row, repeats kept, with the ``payload`` of its match, null without one.

    The match is the right row of the same ``by`` with the greatest ``on`` in
    ``[left.on - tolerance, left.on]``, then the greatest ``tie_break``, among those
    with ``right_known <= left_known``. It is a row that is picked, so a null payload stays
    null. ``payload`` columns are doubles; times and ``tie_break`` are never null on the right.
    Left rows with a null key or time have no match.
    """
    payload = list(payload)
    asked = left.select(by, on, left_known).dropna().distinct().select(
        F.col(by).alias("__key"), bucket_of(on, bucket_us).alias("__bucket"), epoch_micros(on).alias("time"), epoch_micros(left_known).alias("known")
    )
    rights = right.select(
        F.col(by).alias("__key"),
        bucket_of(on, bucket_us).alias("__bucket"),
        epoch_micros(on).alias("time"),
        epoch_micros(right_known).alias("known"),
        F.col(tie_break).alias("tie"),
        *payload,
    ).where(F.col("__key").isNotNull()).distinct()

    # One row per key and bucket of the time span, stored because it is used four times.
    cells = asked.groupBy(*_CELL).agg(F.min("known").alias("earliest"), F.count(F.lit(1)).alias("rows"))
    cells, count = bounded_broadcast(stage(cells, run_path(left.sparkSession, "cells")))
    reach = -(-tolerance_us // bucket_us)
    before = (
        rights.withColumn("__bucket", F.explode(F.sequence(F.col("__bucket") + 1, F.col("__bucket") + reach)))
        .join(cells, _CELL)
        .withColumn("late", F.col("known") > F.col("earliest"))
    )
    columns = ["time", "known", "tie", *payload]
    latest = before.where("NOT late").groupBy(*_CELL).agg(F.max(F.struct("time", "tie", "known", *payload)).alias("row"))
    rights = (
        rights.join(cells, _CELL, "left_semi")
        .unionByName(before.where("late").select(*_CELL, *columns))
        .unionByName(latest.select(*_CELL, *(F.col(f"row.{c}") for c in columns)))
    )
    events = rights.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)), allowMissingColumns=True)

    total = cells.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    together = max(total // ROWS_AT_ONCE, min(count, left.sparkSession.sparkContext.defaultParallelism), 1)
    types = ", ".join(f"{c} double" for c in payload)

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy(bool)
        cell = pd.factorize(pd.MultiIndex.from_frame(rows[_CELL]))[0]
        found = _latest_known(cell, rows["time"].to_numpy(), rows["tie"].fillna(0).to_numpy(np.int64), rows["known"].to_numpy(), asks)
        result = rows.loc[asks, ["__key", "time", "known"]].reset_index(drop=True)
        match = rows.iloc[found].reset_index(drop=True)
        fits = (found >= 0) & (match["time"].to_numpy() >= result["time"].to_numpy() - tolerance_us)
        return result.assign(**{c: match[c].where(fits) for c in payload})

    matches = (
        events.withColumn("__together", F.pmod(F.xxhash64(*_CELL), F.lit(together)))
        .groupBy("__together")
        .applyInPandas(answer, f"__key string, time long, known long, {types}")
        .dropna(how="all", subset=payload)
        .select("__key", F.col("time").alias("__time"), F.col("known").alias("__known"), *payload)
    )
    same = (
        (left[by] == F.col("__key")) & (epoch_micros(left[on]) == F.col("__time")) & (epoch_micros(left[left_known]) == F.col("__known"))
    )
    # Matches grow with the left side: a merge join can spill, and its skewed partitions are split.
    return left.join(matches.hint("merge"), same, "left").drop("__key", "__time", "__known")
