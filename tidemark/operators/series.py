"""Gap-aware rolling statistics over keyed hourly series, and their hourly grid.

Row semantics (per key, rows ordered by time; identical repeated rows are
adjacent and the first copy comes first):

* a row starts a new *run* unless it is exactly one step after the previous row,
  so a repeated row (zero delta) and an off-step row both start runs;
* a row's *window value* in a column is the sample standard deviation of that
  column over the row and the ``window - 1`` rows before it in its run; it is
  null when the run is shorter or any of those values is null, NaN or infinite;
* a row's *filled value* is the latest non-null window value at or before it,
  at any age.

Repeated rows are collapsed first (partial aggregation, so a hot group of copies
is reduced on the map side) and everything is computed on distinct (key, time)
rows carrying a ``copies`` count. On that form, the first copy of a row continues
the previous run, every further copy starts a run of its own, and the run that
the next row continues begins at the last copy. Copies are expanded again only
where a result has one row per input row.

All windows are partitioned by the key and ordered by time, so they share one
shuffle and one sort; a key's rows are bounded by the time span of the series.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import (
    MICROS_PER_HOUR,
    finite_or_null,
    interval,
    micros_between,
    ntz,
    on_step,
)

VALUE_COLUMNS = ("bid", "mid", "ask")
WINDOW = 20

KEY, TIME = "security_id", "snap_time"


def _w(key: str = KEY, time: str = TIME) -> Window:
    return Window.partitionBy(key).orderBy(time)


def _running(key: str = KEY, time: str = TIME) -> Window:
    return _w(key, time).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def collapse_copies(
    snaps: DataFrame, keep: Sequence[str], key: str = KEY, time: str = TIME
) -> DataFrame:
    """One row per (key, time) with ``copies``; rows sharing key and time are identical."""
    return snaps.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, time).agg(
        F.count(F.lit(1)).alias("copies"), *[F.any_value(c).alias(c) for c in keep]
    )


def snap_series(
    snaps: DataFrame,
    *,
    values: Sequence[str] = VALUE_COLUMNS,
    keep: Sequence[str] = ("loaded_at",),
    window: int = WINDOW,
    step_us: int = MICROS_PER_HOUR,
    key: str = KEY,
    time: str = TIME,
) -> DataFrame:
    """Distinct snaps with run bookkeeping, window values and filled values.

    Columns: key, time, ``copies``, the value columns as read, ``keep``, and
    ``idx`` (position among distinct times), ``prev_time``, ``next_time``,
    ``delta_us``, ``broken`` (first copy breaks contiguity), ``run_len`` (rows
    of the first copy's run up to it), ``seq_first`` (run number of the first
    copy), ``<c>_window`` and ``<c>_filled`` for each value column.
    """
    run, frame = _running(key, time), _w(key, time).rowsBetween(-(window - 1), Window.currentRow)
    window_cols = []
    for c in values:
        v = finite_or_null(c)
        window_cols += [
            F.count(v).over(frame).alias(f"__{c}_n"),
            F.stddev_samp(v).over(frame).alias(f"__{c}_sd"),
        ]
    s2 = positions(snaps, [*values, *keep], *window_cols, step_us=step_us, key=key, time=time)
    for c in values:
        full = (F.col("run_len") >= window) & (F.col(f"__{c}_n") == window)
        s2 = s2.withColumn(f"{c}_window", F.when(full, F.col(f"__{c}_sd")))
    s3 = s2.select(
        "*",
        *[F.last(f"{c}_window", ignorenulls=True).over(run).alias(f"{c}_filled") for c in values],
    )
    return s3.drop(*[f"__{c}_{x}" for c in values for x in ("n", "sd")])


def positions(
    snaps: DataFrame,
    keep: Sequence[str],
    *more: Column,
    step_us: int = MICROS_PER_HOUR,
    key: str = KEY,
    time: str = TIME,
) -> DataFrame:
    """Distinct snaps with their place in the series and in its runs, before any statistics.

    These are the columns of :func:`snap_series` up to ``seq_first``; ``more``
    are window expressions to compute alongside.
    """
    w, run = _w(key, time), _running(key, time)
    before = _w(key, time).rowsBetween(Window.unboundedPreceding, -1)
    s1 = collapse_copies(snaps, keep, key, time).select(
        "*",
        F.row_number().over(w).alias("idx"),
        F.lag(time).over(w).alias("prev_time"),
        F.lead(time).over(w).alias("next_time"),
    ).withColumn("delta_us", micros_between("prev_time", time))
    s1 = s1.withColumn(
        "broken", F.col("delta_us").isNotNull() & (F.col("delta_us") != F.lit(step_us))
    )

    starts = F.max(F.when(F.col("broken") | (F.col("idx") == 1), F.col("idx"))).over(run)
    repeated = F.max(F.when(F.col("copies") >= 2, F.col("idx"))).over(before)
    breaks = F.col("broken").cast("long") + F.col("copies") - 1
    s2 = s1.select(
        "*",
        starts.alias("__start"),
        repeated.alias("__rep"),
        (F.sum(breaks).over(run) - (F.col("copies") - 1)).alias("seq_first"),
        *more,
    )
    return s2.withColumn(
        "run_len", F.col("idx") - F.greatest("__start", F.coalesce("__rep", F.lit(0))) + 1
    ).drop("__start", "__rep")


def expand_copies(df: DataFrame, copies: str = "copies", name: str = "copy") -> DataFrame:
    """One row per copy, numbered from 1 in ``name``."""
    return df.withColumn(name, F.explode(F.sequence(F.lit(1), F.col(copies).cast("int"))))


def window_per_snap(series: DataFrame, values: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Window values at every input row; further copies of a row have none."""
    rows = expand_copies(series)
    return rows.select(
        KEY, TIME, *[F.when(F.col("copy") == 1, F.col(f"{c}_window")).alias(f"{c}_stdev") for c in values]
    )


def filled_per_snap(series: DataFrame, values: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Filled values at every input row; every copy carries the first copy's value."""
    rows = expand_copies(series)
    return rows.select(KEY, TIME, *[F.col(f"{c}_filled").alias(f"{c}_stdev") for c in values])


def snap_runs(series: DataFrame, values: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Every input row with ``delta_us``, ``contiguity_broken`` and ``sequence_id``."""
    rows = expand_copies(series)
    first = F.col("copy") == 1
    return rows.select(
        KEY,
        TIME,
        *values,
        "loaded_at",
        F.when(first, F.col("delta_us")).otherwise(F.lit(0).cast("long")).alias("delta_us"),
        F.when(first, F.col("broken")).otherwise(F.lit(True)).alias("contiguity_broken"),
        (F.col("seq_first") + F.col("copy") - 1).alias("sequence_id"),
    )


def snap_run_summary(series: DataFrame) -> DataFrame:
    """One row per run: first and last time and number of rows.

    The first copy of each distinct row joins run ``seq_first``; the last copy
    of a repeated row opens run ``seq_first + copies - 1``, which later rows may
    continue; copies in between are runs of one row. Only the first two kinds
    need grouping, and the grouping key refines the existing partitioning, so
    no further shuffle is needed.
    """
    members = series.select(
        KEY,
        TIME,
        F.explode(
            F.array(
                F.col("seq_first"),
                F.when(F.col("copies") >= 2, F.col("seq_first") + F.col("copies") - 1),
            )
        ).alias("sequence_id"),
    ).where(F.col("sequence_id").isNotNull())
    grouped = members.groupBy(KEY, "sequence_id").agg(
        F.min(TIME).alias("run_start"), F.max(TIME).alias("run_end"), F.count(F.lit(1)).alias("snaps")
    )
    singles = series.where(F.col("copies") >= 3).select(
        KEY,
        F.explode(
            F.sequence(F.col("seq_first") + 1, F.col("seq_first") + F.col("copies") - 2)
        ).alias("sequence_id"),
        F.col(TIME).alias("run_start"),
        F.col(TIME).alias("run_end"),
        F.lit(1).cast("long").alias("snaps"),
    )
    return grouped.unionByName(singles)


def grid_fill(
    series: DataFrame,
    fills: dict[str, Column],
    start: str | dt.datetime,
    end: str | dt.datetime,
    *,
    step_us: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Put distinct snaps on the grid ``start, start + step, ..., end`` per key.

    A snap is *eligible* for grid point ``H`` when it lies exactly on a grid
    point in [start, H], or is the key's last snap before ``start`` (the seed).
    For every key and ``H`` there is one row per copy of a snap exactly at
    ``H`` (one row if none). Each output column of ``fills`` is the latest
    non-null value of its expression over the eligible snaps at or before ``H``.

    Instead of joining a keys-by-hours grid, each eligible snap is exploded over
    the grid points up to the next eligible snap; the first snap of each key also
    emits the empty grid points before any eligible snap. The work stays in the
    partitions of the windows that built ``series``: no join and no shuffle.
    """
    start_c, end_c, step = ntz(start), ntz(end), interval(step_us)
    t = F.col(TIME)
    on_grid = (t >= start_c) & (t <= end_c) & on_step(t, start, step_us)
    seed = (t < start_c) & (F.col("next_time").isNull() | (F.col("next_time") >= start_c))
    eligible = on_grid | seed
    w, run = _w(), _running()

    rows = series.select(
        KEY,
        TIME,
        "idx",
        "copies",
        on_grid.alias("__on_grid"),
        eligible.alias("__eligible"),
        *[expr.alias(f"__v_{name}") for name, expr in fills.items()],
    ).where(F.col("__eligible") | (F.col("idx") == 1))
    rows = rows.select(
        "*",
        F.lead(TIME).over(w).alias("__next"),
        *[
            F.last(F.when(F.col("__eligible"), F.col(f"__v_{n}")), ignorenulls=True)
            .over(run)
            .alias(f"__c_{n}")
            for n in fills
        ],
    )
    own_to = F.coalesce(F.least(end_c, F.col("__next") - step), end_c)
    own_from = F.greatest(t, start_c)
    prefix_base = F.when(F.col("__eligible"), t).otherwise(F.col("__next"))
    prefix_to = F.coalesce(F.least(end_c, prefix_base - step), end_c)
    spans = F.array(
        F.struct(F.lit(True).alias("own"), own_from.alias("lo"), own_to.alias("hi")),
        F.struct(F.lit(False).alias("own"), start_c.alias("lo"), prefix_to.alias("hi")),
    )
    spanned = (
        rows.select("*", F.explode(spans).alias("__span"))
        .where(
            ((F.col("__span.own") & F.col("__eligible")) | (~F.col("__span.own") & (F.col("idx") == 1)))
            & (F.col("__span.lo") <= F.col("__span.hi"))
        )
        .select("*", F.explode(F.sequence("__span.lo", "__span.hi", step)).alias("__h"))
    )
    own_hour = F.col("__span.own") & F.col("__on_grid") & (F.col("__h") == t)
    repeated = F.when(own_hour, F.col("copies")).otherwise(F.lit(1)).cast("int")
    out = spanned.select("*", F.explode(F.sequence(F.lit(1), repeated)).alias("__k"))
    return out.select(
        KEY,
        F.col("__h").alias(TIME),
        *[F.when(F.col("__span.own"), F.col(f"__c_{n}")).alias(n) for n in fills],
    )


def rolling_stdev_grid(
    series: DataFrame,
    start: str | dt.datetime,
    end: str | dt.datetime,
    *,
    values: Sequence[str] = VALUE_COLUMNS,
    step_us: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Filled rolling standard deviations on the hourly grid (see :func:`grid_fill`)."""
    fills = {f"{c}_stdev": F.col(f"{c}_filled") for c in values}
    return grid_fill(series, fills, start, end, step_us=step_us)


def price_grid(
    series: DataFrame,
    start: str | dt.datetime,
    end: str | dt.datetime,
    *,
    values: Sequence[str] = VALUE_COLUMNS,
    step_us: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Last finite bid, mid and ask of eligible snaps on the hourly grid, per column."""
    fills = {c: finite_or_null(c) for c in values}
    return grid_fill(series, fills, start, end, step_us=step_us)


def latest_before(series: DataFrame, start: str | dt.datetime, columns: Sequence[str]) -> DataFrame:
    """Each key's last distinct snap strictly before ``start``."""
    start_c = ntz(start)
    t = F.col(TIME)
    last = (t < start_c) & (F.col("next_time").isNull() | (F.col("next_time") >= start_c))
    return series.where(last).select(KEY, TIME, *columns)


def state_snapshot(
    series: DataFrame,
    cutoff: str | dt.datetime | None = None,
    *,
    values: Sequence[str] = VALUE_COLUMNS,
    window: int = WINDOW,
) -> DataFrame:
    """Per key, what is needed to continue the rolling statistics after ``cutoff``.

    The last snap at or before ``cutoff`` (of all, without one), its run length (a repeated last snap
    starts a run of one), the run's last ``window - 1`` values per column (oldest
    first, non-finite as null) and the filled values.
    """
    keep = window - 1
    tail = _w().rowsBetween(-(keep - 1), Window.currentRow)
    run_length = F.when(F.col("copies") >= 2, F.lit(1).cast("long")).otherwise(F.col("run_len"))
    take = F.least(F.lit(keep).cast("long"), run_length).cast("int")
    windows = []
    for c in values:
        recent = F.transform(
            F.collect_list(F.struct(finite_or_null(c).alias("v"))).over(tail), lambda s: s["v"]
        )
        windows.append(recent.alias(f"__{c}_recent"))
    last = F.col("next_time").isNull()
    if cutoff is not None:
        last = (F.col(TIME) <= ntz(cutoff)) & (last | (F.col("next_time") > ntz(cutoff)))
    rows = series.select("*", run_length.alias("run_length"), *windows).where(last)
    return rows.select(
        KEY,
        F.col(TIME).alias("last_snap_time"),
        "run_length",
        *[F.slice(F.col(f"__{c}_recent"), -take, take).alias(f"{c}_window") for c in values],
        *[F.col(f"{c}_filled").alias(f"{c}_stdev") for c in values],
    )


def recurrence_window(
    snaps: DataFrame,
    *,
    values: Sequence[str] = VALUE_COLUMNS,
    window: int = WINDOW,
) -> DataFrame:
    """Window standard deviations carried from row to row by stored running statistics.

    Subtracting the value that leaves a window would keep its rounding error for
    good, so nothing is subtracted. Rows are cut into blocks of ``window`` rows. A
    window is then the end of one block and the start of the next: as it moves on, the
    new value is added to the statistics of the start, and those of the end are
    the ones stored one row further on. The two are merged for each row:

        m2 = m2_end + m2_start + (mean_start - mean_end)**2 * n_end * n_start / window

    Means are kept as distances from the block's least value, which keeps their digits
    when prices are large and steady. Result columns ``<c>_recur`` are null where a
    window is incomplete: in the first rows of a run, and after a missing value.
    """
    w = _w()
    rows = positions(snaps, list(values)).withColumn("__block", F.floor((F.col("idx") - 1) / window))
    block = Window.partitionBy(KEY, "__block")
    growing = block.orderBy(TIME).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shrinking = block.orderBy(F.desc(TIME)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("*", *[F.min(finite_or_null(c)).over(block).alias(f"__{c}_base") for c in values])
    for side, frame in (("start", growing), ("end", shrinking)):
        found = []
        for c in values:
            v = finite_or_null(c) - F.col(f"__{c}_base")
            found += [
                F.count(v).over(frame).alias(f"__{c}_{side}_n"),
                F.avg(v).over(frame).alias(f"__{c}_{side}_mean"),
                (F.var_pop(v).over(frame) * F.count(v).over(frame)).alias(f"__{c}_{side}_m2"),
            ]
        rows = rows.select("*", *found)
    kept = ("base", "end_n", "end_mean", "end_m2")
    rows = rows.select(
        "*", *[F.lag(f"__{c}_{x}", window - 1).over(w).alias(f"__{c}_old_{x}") for c in values for x in kept]
    )

    def merged(c: str) -> Column:
        def of(name: str) -> Column:
            return F.col(f"__{c}_{name}")

        n, old_n = of("start_n"), of("old_end_n")
        apart = (of("start_mean") - of("old_end_mean")) + (of("base") - of("old_base"))
        both = of("start_m2") + of("old_end_m2") + apart * apart * n * old_n / window
        # A block's last row has its whole window in the block.
        whole = F.col("idx") % window == 0
        m2 = F.when(whole, F.when(n == window, of("start_m2"))).otherwise(F.when(n + old_n == window, both))
        return F.when(F.col("run_len") >= window, F.sqrt(m2 / (window - 1)))

    return rows.select(KEY, TIME, "copies", *[merged(c).alias(f"{c}_recur") for c in values])


def gap_alerts(series: DataFrame) -> DataFrame:
    """One alert per row that breaks hourly contiguity: the previous row's time and the gap.

    A repeated row alerts once per extra copy, with a gap of zero.
    """
    broken = series.where(F.col("broken") | (F.col("copies") >= 2))
    rows = expand_copies(broken)
    first = F.col("copy") == 1
    return rows.where(~first | F.col("broken")).select(
        KEY,
        F.when(first, F.col("prev_time")).otherwise(F.col(TIME)).alias("prev_snap_time"),
        TIME,
        F.when(first, F.col("delta_us")).otherwise(F.lit(0).cast("long")).alias("gap_us"),
    )
