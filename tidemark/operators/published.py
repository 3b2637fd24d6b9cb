"""What each hourly run of the rolling statistics showed at the time, without repeating the runs.

A run sees only the snaps loaded by then. The 20 snaps of a window are always the
same ones, each one step after the other, so a window's value never changes: it
only becomes visible, when the last of its snaps is loaded, and may vanish, when a
snap that lies between them is loaded and breaks the run. So every window is computed
once, with the time span in which runs see it. Each run shows the latest window that it sees.

Once a window that nothing breaks is visible, no earlier window is shown any more. That
bounds the runs for which a window has to compete: for snaps in order, one run each.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import MICROS_PER_HOUR, as_datetime, epoch_micros, finite_or_null, interval, micros, ntz
from tidemark.operators.series import KEY, TIME, VALUE_COLUMNS, WINDOW, collapse_copies

RUN_DELAY_US = 10 * 60 * 1_000_000


def visible_windows(
    snaps: DataFrame, *, values: Sequence[str] = VALUE_COLUMNS, window: int = WINDOW, step_us: int = MICROS_PER_HOUR
) -> DataFrame:
    """One row per complete window and value column.

    Columns: key, ``at`` (microseconds of its last snap), ``name``, ``stdev``, and the
    span ``seen_from <= t < seen_to`` of loading times in which it is visible
    (microseconds; ``seen_to`` is null if it stays).
    """
    rows = collapse_copies(snaps, [*values, "loaded_at"]).select(
        "*", epoch_micros(TIME).alias("at"), epoch_micros("loaded_at").alias("loaded")
    )
    # Snaps less than a step before this one break the way from its predecessor.
    between = Window.partitionBy(KEY).orderBy("at").rangeBetween(-(step_us - 1), -1)
    rows = rows.select("*", F.min("loaded").over(between).alias("split"), F.pmod("at", F.lit(step_us)).alias("offset"))
    chain = Window.partitionBy(KEY, "offset").orderBy("at")
    whole, inner = chain.rowsBetween(1 - window, 0), chain.rowsBetween(2 - window, -1)
    unbroken = (F.lag("at", window - 1).over(chain) == F.col("at") - (window - 1) * step_us) & (
        # A repeated snap ends its run, unless it is the first or the last of the window.
        F.coalesce(F.max("copies").over(inner), F.lit(1)) == 1
    )
    stdevs = [
        F.struct(
            F.lit(c).alias("name"),
            F.when(F.count(finite_or_null(c)).over(whole) == window, F.stddev_samp(finite_or_null(c)).over(whole)).alias("stdev"),
        )
        for c in values
    ]
    found = rows.select(
        KEY,
        "at",
        unbroken.alias("unbroken"),
        F.max("loaded").over(whole).alias("seen_from"),
        F.min("split").over(chain.rowsBetween(2 - window, 0)).alias("seen_to"),
        F.array(*stdevs).alias("stdevs"),
    )
    found = found.where("unbroken").select(KEY, "at", "seen_from", "seen_to", F.inline("stdevs"))
    return found.where(F.col("stdev").isNotNull() & (F.col("seen_to").isNull() | (F.col("seen_from") < F.col("seen_to"))))


def published_stdevs(
    snaps: DataFrame,
    start: str | dt.datetime,
    end: str | dt.datetime,
    *,
    delay_us: int = RUN_DELAY_US,
    values: Sequence[str] = VALUE_COLUMNS,
    window: int = WINDOW,
    step_us: int = MICROS_PER_HOUR,
) -> DataFrame:
    """What the runs for ``start``, ``start + step``, ... up to ``end`` showed, each ``delay_us`` later.

    One row per run and key of which the run saw a snap: the key, the run's time and
    ``<c>_stdev``, null if no complete window was visible up to that time.
    """
    first_us = micros(as_datetime(start) - dt.datetime(1970, 1, 1))
    last_run = micros(as_datetime(end) - as_datetime(start)) // step_us

    def run_at(us: Column) -> Column:
        """Number of the first run whose time is at or after ``us``."""
        return F.ceil((us - first_us) / step_us)

    windows = visible_windows(snaps, values=values, window=window, step_us=step_us)
    windows = windows.withColumn("first", F.greatest(F.lit(0), run_at(F.col("at")), run_at(F.col("seen_from") - delay_us)))
    later = Window.partitionBy(KEY, "name").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    overtaken = F.min(F.when(F.col("seen_to").isNull(), F.col("first"))).over(later)
    last = F.least(F.lit(last_run), run_at(F.col("seen_to") - delay_us) - 1, overtaken - 1)
    shown = windows.select("*", last.alias("last")).where("first <= last")
    shown = shown.select(KEY, F.explode(F.sequence("first", "last")).alias("run"), "at", "name", "stdev")

    seen = snaps.where(F.col(KEY).isNotNull() & F.col(TIME).isNotNull()).groupBy(KEY).agg(F.min("loaded_at").alias("loaded_at"))
    seen = seen.select(KEY, F.greatest(F.lit(0), run_at(epoch_micros("loaded_at") - delay_us)).alias("first"))
    runs = seen.where(F.col("first") <= last_run).select(KEY, F.explode(F.sequence("first", F.lit(last_run).cast("long"))).alias("run"))

    def latest(c: str) -> Column:
        own = F.col("name") == c
        return F.max_by(F.when(own, F.col("stdev")), F.when(own, F.col("at"))).alias(f"{c}_stdev")

    rows = runs.unionByName(shown, allowMissingColumns=True).groupBy(KEY, "run").agg(*map(latest, values))
    return rows.select(KEY, (ntz(start) + F.col("run").cast("int") * interval(step_us)).alias(TIME), *[f"{c}_stdev" for c in values])
