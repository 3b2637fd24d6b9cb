"""Rolling standard deviation jobs over a folder holding ``security_snaps``.

The report gives, for every security and every hour of a reporting range, the
standard deviation of bid, mid and ask over the latest 20 contiguous hourly
snaps, carried forward at any age (see :mod:`tidemark.operators.series`). Every
security in the table gets every hour, even one with no data in the range.

Each public function takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import MICROS_PER_HOUR, as_datetime, hour_grid, is_non_finite, micros, ntz, on_step
from tidemark.operators import checks, series
from tidemark.session import job_path
from tidemark.sources import csv
from tidemark.sources.schemas import STDEV_REPORT
from tidemark.sources.tables import load

# Reporting range of the hourly report, both ends included.
REPORT_START, REPORT_END = "2021-11-20 00:00:00", "2021-11-23 09:00:00"
# Whole snap history, both ends included.
HISTORY_START, HISTORY_END = "2021-10-25 00:00:00", "2021-11-26 23:00:00"
# The single hour looked up on request.
REQUESTED_HOUR = "2021-11-22 15:00:00"
# Security shown by the report preview, and its length.
PREVIEW_SECURITY, PREVIEW_ROWS = "SEC0000001", 50

REPORT_COLUMNS = STDEV_REPORT.fieldNames()


def _snaps(spark: SparkSession, folder: str, raw: bool = False) -> DataFrame:
    return load(spark, folder, "security_snaps", raw=raw)


def rolling_stdev_report_of(snaps: DataFrame, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """The hourly report over [start, end] as a lazy plan."""
    return series.rolling_stdev_grid(series.snap_series(snaps), start, end)


def run_stdev_report(
    spark: SparkSession,
    snaps: DataFrame,
    output: str,
    findings_path: str,
    start: str = REPORT_START,
    end: str = REPORT_END,
) -> DataFrame:
    """The report job: write the report, then record repeated-hour and negative findings."""
    rolling_stdev_report_of(snaps, start, end).write.mode("overwrite").parquet(output)
    stored = spark.read.parquet(output)
    checks.findings(
        {
            "check_unique_snap": checks.check_unique_snap(stored),
            "check_non_negative": checks.check_non_negative(stored),
        }
    ).write.mode("overwrite").parquet(findings_path)
    return stored


def rolling_stdev_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the report job over the reporting range and return the stored report."""
    out = job_path(spark, folder, "rolling_stdev_report")
    return run_stdev_report(
        spark, _snaps(spark, folder), os.path.join(out, "report"), os.path.join(out, "findings")
    )


def rolling_stdev_report_all_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The report over the whole snap history, written partitioned by day."""
    out = job_path(spark, folder, "rolling_stdev_report_all_hours")
    report = rolling_stdev_report_of(_snaps(spark, folder), HISTORY_START, HISTORY_END)
    report.withColumn("day", F.to_date("snap_time")).write.mode("overwrite").partitionBy("day").parquet(out)
    return spark.read.parquet(out).select(*REPORT_COLUMNS)


def stdev_at_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Every security's rolling standard deviations as they stand at one hour."""
    return rolling_stdev_report_of(_snaps(spark, folder), REQUESTED_HOUR, REQUESTED_HOUR)


def security_report_head(spark: SparkSession, folder: str) -> DataFrame:
    """First rows of one security's report, by time (a top-k preview)."""
    snaps = _snaps(spark, folder).where(F.col("security_id") == F.lit(PREVIEW_SECURITY))
    return rolling_stdev_report_of(snaps).orderBy("snap_time").limit(PREVIEW_ROWS)


def hourly_price_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Bid, mid and ask on the hourly grid, seeded before the range and filled per column."""
    return series.price_grid(series.snap_series(_snaps(spark, folder)), REPORT_START, REPORT_END)


def _report(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_stdev_report_of(_snaps(spark, folder))


def check_unique_snap(spark: SparkSession, folder: str) -> DataFrame:
    """Report (security, hour) pairs that occur more than once."""
    return checks.check_unique_snap(_report(spark, folder))


def check_increasing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows whose time does not increase within their security."""
    return checks.check_increasing_time(_report(spark, folder))


def check_min_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Report values on securities with fewer than 20 non-null values in that column."""
    return checks.check_min_observations(_report(spark, folder))


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows with a negative standard deviation."""
    return checks.check_non_negative(_report(spark, folder))


def report_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per security: report rows and non-null values per column."""
    return checks.report_value_counts(_report(spark, folder))


def export_report(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    """Write the report as a CSV deliverable ordered by security and time; return it read back."""
    csv.write_csv(report, path, order_by=["security_id", "snap_time"])
    return csv.read_csv(spark, path, STDEV_REPORT)


def export_stdev_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The report as a CSV deliverable, read back with its declared schema."""
    return export_report(spark, _report(spark, folder), job_path(spark, folder, "export_stdev_csv"))


def snap_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every snap with its delta, contiguity break and run number."""
    return series.snap_runs(series.snap_series(_snaps(spark, folder)))


def snap_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per contiguous run of each security."""
    return series.snap_run_summary(series.snap_series(_snaps(spark, folder)))


def rolling_stdev_per_snap(spark: SparkSession, folder: str) -> DataFrame:
    """20-snap window standard deviations at every snap, before filling."""
    return series.window_per_snap(series.snap_series(_snaps(spark, folder)))


def rolling_stdev_filled_per_snap(spark: SparkSession, folder: str) -> DataFrame:
    """Window standard deviations carried forward at any age, at every snap."""
    return series.filled_per_snap(series.snap_series(_snaps(spark, folder)))


def incremental_stdev_recurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Window standard deviations carried snap to snap by running statistics."""
    recur = series.recurrence_window(_snaps(spark, folder))
    rows = series.expand_copies(recur)
    return rows.select(
        "security_id",
        "snap_time",
        *[F.when(F.col("copy") == 1, F.col(f"{c}_recur")).alias(f"{c}_stdev") for c in series.VALUE_COLUMNS],
    )


def stdev_state_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Per-security state at the last report hour, enough to continue later."""
    return series.state_snapshot(series.snap_series(_snaps(spark, folder)), REPORT_END)


def latest_snap_before_start(spark: SparkSession, folder: str) -> DataFrame:
    """Each security's last snap before the reporting range (the seed)."""
    ser = series.snap_series(_snaps(spark, folder))
    return series.latest_before(ser, REPORT_START, ["bid", "mid", "ask", "loaded_at"])


def security_hour_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every security with every hour of the reporting range."""
    ids = _snaps(spark, folder).select("security_id").distinct()
    return ids.select("security_id", F.explode(hour_grid(REPORT_START, REPORT_END, MICROS_PER_HOUR)).alias("snap_time"))


def grid_snap_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How each security's snaps cover the hours of the reporting range."""
    distinct = series.collapse_copies(_snaps(spark, folder), [])
    t = F.col("snap_time")
    in_range = (t >= ntz(REPORT_START)) & (t <= ntz(REPORT_END))
    on_hour = in_range & on_step(t, REPORT_START, MICROS_PER_HOUR)
    hours = micros(as_datetime(REPORT_END) - as_datetime(REPORT_START)) // MICROS_PER_HOUR + 1
    per = distinct.groupBy("security_id").agg(
        F.count(F.when(on_hour, 1)).alias("hours_with_snap"),
        F.coalesce(F.sum(F.when(in_range & ~on_hour, F.col("copies"))), F.lit(0)).alias("off_grid_snaps"),
        F.coalesce(F.sum(F.when(on_hour, F.col("copies") - 1)), F.lit(0)).alias("repeated_snaps"),
    )
    return per.select(
        "security_id",
        "hours_with_snap",
        (F.lit(hours) - F.col("hours_with_snap")).cast("long").alias("missing_hours"),
        F.col("off_grid_snaps").cast("long").alias("off_grid_snaps"),
        F.col("repeated_snaps").cast("long").alias("repeated_snaps"),
    )


def distinct_securities(spark: SparkSession, folder: str) -> DataFrame:
    """Each security present in the snap table once."""
    return _snaps(spark, folder).select("security_id").distinct()


def duplicate_snaps(spark: SparkSession, folder: str) -> DataFrame:
    """(security, time) stored more than once, with the number of copies."""
    counted = series.collapse_copies(_snaps(spark, folder), [])
    return counted.where(F.col("copies") > 1).select("security_id", "snap_time", "copies")


def normalise_snap_values(spark: SparkSession, folder: str) -> DataFrame:
    """Snaps with NaN and infinite prices turned into nulls."""
    snaps = _snaps(spark, folder)
    return snaps.select(
        "security_id",
        "snap_time",
        *[F.when(~is_non_finite(c), F.col(c)).alias(c) for c in series.VALUE_COLUMNS],
        "loaded_at",
    )


def snap_value_quality_by_security(spark: SparkSession, folder: str) -> DataFrame:
    """Per security: repeats, off-hour times, null and non-finite values, first and last snap."""
    raw = _snaps(spark, folder, raw=True)
    distinct = series.collapse_copies(raw, list(series.VALUE_COLUMNS))
    n = F.col("copies")
    off_hour = ~on_step("snap_time", REPORT_START, MICROS_PER_HOUR)
    nulls = sum(F.col(c).isNull().cast("long") for c in series.VALUE_COLUMNS)
    non_finite = sum(is_non_finite(c).cast("long") for c in series.VALUE_COLUMNS)
    return distinct.groupBy("security_id").agg(
        F.sum(n).cast("long").alias("snaps"),
        F.sum(n - 1).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(off_hour, n)), F.lit(0)).cast("long").alias("off_hour_snaps"),
        F.sum(nulls * n).cast("long").alias("null_values"),
        F.sum(non_finite * n).cast("long").alias("non_finite_values"),
        F.min("snap_time").alias("first_snap"),
        F.max("snap_time").alias("last_snap"),
    )
