"""Keep stored results current when late input arrives, without rebuilding them.

A result is stored in versions (see :mod:`tidemark.plans.versions`): converted prices by
pair and tick hour, the stdev report by security. A merge

1. finds what late rows can touch: (pair, hour) cells within the tolerance
   after a late spot rate, or securities with late snaps;
2. recomputes only those rows against the complete input;
3. compares the stored and recomputed rows of each cell by an order-free fingerprint, and
4. writes only the cells that changed, as a new version. Files already written stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import MICROS_PER_HOUR, bucket_of, interval, ntz
from tidemark.operators import checks
from tidemark.operators.lookup import bounded_broadcast
from tidemark.plans import conversion, stdev_jobs
from tidemark.plans.versions import read_version, write_changes, write_first
from tidemark.session import job_path, run_path, stage
from tidemark.sources.tables import load

# Spot rates loaded at or before this time go into the first pass.
RATES_LOADED_BY = "2021-11-22 00:00:00"
# Snaps loaded at or before this time go into the first pass.
SNAPS_LOADED_BY = "2021-11-21 12:00:00"
# A value counts as changed if it differs by more than this share of the larger one.
MIN_CHANGE = 1e-6

HOUR = "hour_part"
# What a correction replaces as a whole.
PAIR_HOUR, SECURITY = ["ccy_pair", HOUR], ["security_id"]


def _fingerprint(df: DataFrame, cell: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per cell: row count and the sum of row hashes (independent of row order)."""
    # The hash skips nulls, so it also gets where they are.
    h = F.xxhash64(*columns, *(F.isnull(c) for c in columns)).cast("decimal(38,0)")
    return df.groupBy(*cell).agg(F.count(F.lit(1)).alias("__n"), F.sum(h).alias("__h"))


def _changed_cells(before: DataFrame, after: DataFrame, cell: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The cells whose rows differ, stored because they are read several times."""
    old = _fingerprint(before, cell, columns).withColumnsRenamed({"__n": "__old_n", "__h": "__old_h"})
    same = F.col("__old_n").eqNullSafe(F.col("__n")) & F.col("__old_h").eqNullSafe(F.col("__h"))
    changed = old.join(_fingerprint(after, cell, columns), list(cell), "full_outer").where(~same).select(*cell)
    return stage(changed, run_path(before.sparkSession, "changed"))


# Price conversion.


def with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn(HOUR, bucket_of("timestamp", MICROS_PER_HOUR))


def store_conversion(
    spark: SparkSession, ticks: DataFrame, pair_ref: DataFrame, spots: DataFrame, path: str
) -> DataFrame:
    """First pass: convert with the rates at hand and store the result by tick hour."""
    checks.require_empty(checks.check_unique_pair(pair_ref), "check_unique_pair")
    converted = with_hour(conversion.convert_prices(ticks, pair_ref, spots))
    write_first(converted.hint("rebalance", HOUR), path, [HOUR])
    return read_version(spark, path, PAIR_HOUR)


def merge_late_rates(
    spark: SparkSession,
    path: str,
    pair_ref: DataFrame,
    spots: DataFrame,
    late: DataFrame,
    tolerance_us: int = conversion.DEFAULT_TOLERANCE_US,
) -> DataFrame:
    """Merge late spot rates into a stored conversion; ``spots`` is the complete rate table.

    A rate at time ``t`` can only change ticks of its pair in ``[t, t + tolerance]``,
    so only those (pair, hour) cells are recomputed.
    """
    cells = late.select(
        "ccy_pair",
        F.explode(
            F.sequence(
                bucket_of("timestamp", MICROS_PER_HOUR),
                bucket_of(F.col("timestamp") + interval(tolerance_us), MICROS_PER_HOUR),
            )
        ).alias(HOUR),
    ).distinct()
    # One row per pair and hour of the time span at most.
    cells, _ = bounded_broadcast(cells)
    touched = read_version(spark, path, PAIR_HOUR).join(cells, PAIR_HOUR, "left_semi")
    recomputed = stage(
        with_hour(conversion.convert_prices(touched.select(*conversion.TICK_COLUMNS), pair_ref, spots)),
        run_path(spark, "recomputed"),
    )
    changed = _changed_cells(touched, recomputed, PAIR_HOUR, conversion.CONVERTED_COLUMNS)
    small, _ = bounded_broadcast(changed)
    write_changes(recomputed.join(small, PAIR_HOUR, "left_semi"), changed, path, [HOUR])
    return read_version(spark, path, PAIR_HOUR)


def convert_fx_prices_merge_late_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Convert with the rates loaded by a cut-off, store, then merge the later-loaded rates."""
    path = run_path(spark, "merge_late_rates", "converted")
    ticks, pair_ref, spots = (load(spark, folder, n) for n in ("price_ticks", "pair_ref", "spot_rates"))
    loaded_by = F.col("loaded_at") <= ntz(RATES_LOADED_BY)
    store_conversion(spark, ticks, pair_ref, spots.where(loaded_by), path)
    merged = merge_late_rates(spark, path, pair_ref, spots, spots.where(~loaded_by))
    return merged.select(*conversion.CONVERTED_COLUMNS)


# Rolling standard deviation report.


def store_report(spark: SparkSession, snaps: DataFrame, path: str) -> DataFrame:
    """First pass: build the report from the snaps at hand and store it."""
    write_first(stdev_jobs.rolling_stdev_report_of(snaps), path)
    return read_version(spark, path, SECURITY)


def report_changes(before: DataFrame, after: DataFrame, reported_before: str) -> DataFrame:
    """Values that differ between two versions of a report, one row per security, hour and column.

    A value changed if one version lacks it, or if the two differ by more than a
    millionth of the larger one. Hours before ``reported_before`` had been reported
    already, so their changes are restatements.
    """

    def values(report: DataFrame, name: str) -> DataFrame:
        # Rows repeated for copies of a snap are identical.
        columns = F.array(*(F.struct(F.lit(c).alias("stdev_column"), F.col(c).alias(name)) for c in checks.STDEV_COLUMNS))
        return report.select(*stdev_jobs.REPORT_COLUMNS).distinct().select("security_id", "snap_time", F.inline(columns))

    old, new = F.col("old_stdev"), F.col("new_stdev")
    changed = F.abs(new - old) > F.greatest(F.abs(new), F.abs(old)) * MIN_CHANGE
    return (
        values(before, "old_stdev")
        .join(values(after, "new_stdev"), ["security_id", "snap_time", "stdev_column"], "full_outer")
        .where((old.isNull() != new.isNull()) | changed)
        .withColumn("change", new - old)
        .withColumn("restated", F.col("snap_time") < ntz(reported_before))
    )


def merge_late_snaps(
    spark: SparkSession,
    path: str,
    snaps: DataFrame,
    late: DataFrame,
    log_path: str | None = None,
    reported_before: str = SNAPS_LOADED_BY,
) -> DataFrame:
    """Merge late snaps into a stored report; ``snaps`` is the complete snap table.

    Only securities with late snaps are recomputed, from all of their snaps; new
    securities and new copies of repeated snaps add rows. With a ``log_path``, the
    values that change are logged there first (see :func:`report_changes`).
    """
    affected = late.select("security_id").distinct()
    before = read_version(spark, path, SECURITY).join(affected, "security_id", "left_semi")
    recomputed = stage(
        stdev_jobs.rolling_stdev_report_of(snaps.join(affected, "security_id", "left_semi")), run_path(spark, "recomputed")
    )
    if log_path:
        stage(report_changes(before, recomputed, reported_before), log_path)
    changed = _changed_cells(before, recomputed, SECURITY, stdev_jobs.REPORT_COLUMNS)
    small, _ = bounded_broadcast(changed)
    write_changes(recomputed.join(small, SECURITY, "left_semi"), changed, path)
    return read_version(spark, path, SECURITY)


def _merged_report(spark: SparkSession, folder: str, log_path: str | None = None) -> DataFrame:
    path = run_path(spark, "merge_late_snaps", "report")
    snaps = load(spark, folder, "security_snaps")
    loaded_by = F.col("loaded_at") <= ntz(SNAPS_LOADED_BY)
    store_report(spark, snaps.where(loaded_by), path)
    return merge_late_snaps(spark, path, snaps, snaps.where(~loaded_by), log_path=log_path)


def rolling_stdev_report_merge_late_snaps(spark: SparkSession, folder: str) -> DataFrame:
    """Build the report from snaps loaded by a cut-off, store it, then merge later snaps."""
    return _merged_report(spark, folder).select(*stdev_jobs.REPORT_COLUMNS)


def report_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Which values changed, and by how much, when late snaps were merged into the stored report."""
    path = job_path(spark, folder, "report_change_log")
    _merged_report(spark, folder, path)
    return spark.read.parquet(path)
