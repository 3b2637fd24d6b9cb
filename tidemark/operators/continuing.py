"""Rolling statistics continued from a stored state instead of the whole history.

The state has one row per security (see :func:`tidemark.operators.series.state_snapshot`):
its last snap, the values of the current run that the next windows still
need, and the latest rolling values. Those values lie one step apart up to the last
snap, so the state is turned back into a few snaps, the new ones follow them, and the
same windows run over both. What lies before them is carried along on the first one.

A snap that is not later than its security's last one changes values already
given. Only securities with such a late snap are computed again from their stored snaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import MICROS_PER_HOUR, interval
from tidemark.operators.lookup import bounded_broadcast
from tidemark.operators.series import KEY, TIME, VALUE_COLUMNS, WINDOW, snap_series

RUN_BEFORE = "run_before"


def late_securities(state: DataFrame, new: DataFrame) -> DataFrame:
    """Securities with a new snap at or before the last one that their state knows."""
    first = new.groupBy(KEY).agg(F.min(TIME).alias("first_new"))
    return first.join(state.select(KEY, "last_snap_time"), KEY).where("first_new <= last_snap_time").select(KEY)


def snaps_of_state(
    state: DataFrame, *, values: Sequence[str] = VALUE_COLUMNS, step_us: int = MICROS_PER_HOUR
) -> DataFrame:
    """The last snaps of each security's run, rebuilt from its state.

    The first one also carries ``<c>_before`` (the rolling values so far) and
    ``run_before`` (how many rows of the run came before it); both are null on the others.
    """
    stored = F.size(f"{values[0]}_window")
    snaps = state.select("*", F.posexplode(F.arrays_zip(*[F.col(f"{c}_window").alias(c) for c in values])).alias("place", "snap"))
    back = (stored - 1 - F.col("place")).cast("int")
    oldest = F.col("place") == 0
    return snaps.select(
        KEY,
        (F.col("last_snap_time") - back * interval(step_us)).alias(TIME),
        *[F.col(f"snap.{c}").alias(c) for c in values],
        F.when(oldest, F.col("run_length") - stored).alias(RUN_BEFORE),
        *[F.when(oldest, F.col(f"{c}_stdev")).alias(f"{c}_before") for c in values],
    )


def continued_series(
    state: DataFrame,
    new: DataFrame,
    earlier: DataFrame,
    late: DataFrame,
    *,
    values: Sequence[str] = VALUE_COLUMNS,
    window: int = WINDOW,
    step_us: int = MICROS_PER_HOUR,
) -> DataFrame:
    """The snap series of ``new`` rows after ``state``, as if the whole history had been read.

    ``earlier`` are the stored snaps behind the state; they are read only for the
    securities in ``late`` (from :func:`late_securities`). From each security's last
    stored snap on, all columns but ``idx`` and ``seq_first`` equal those of the series over all snaps.
    """
    late, _ = bounded_broadcast(late)
    columns = [KEY, TIME, *values]
    resumed = snaps_of_state(state.join(late, KEY, "left_anti"), values=values, step_us=step_us)
    again = earlier.join(late, KEY, "left_semi").select(*columns)
    snaps = resumed.unionByName(again.unionByName(new.select(*columns)), allowMissingColumns=True)

    carried = [RUN_BEFORE, *[f"{c}_before" for c in values]]
    series = snap_series(snaps, values=values, keep=carried, window=window, step_us=step_us)
    running = Window.partitionBy(KEY).orderBy(TIME).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = series.select(*[c for c in series.columns if c not in carried], *[F.first(c).over(running).alias(c) for c in carried])
    # The first row's run goes on from before; later runs start anew.
    before = F.when(F.col("run_len") == F.col("idx"), F.coalesce(RUN_BEFORE, F.lit(0))).otherwise(0)
    series = series.withColumns(
        {"run_len": F.col("run_len") + before}
        | {f"{c}_filled": F.coalesce(f"{c}_filled", f"{c}_before") for c in values}
    )
    return series.drop(*carried)
