"""Rolling standard deviation reports over time: continued from the last run's state, and as once published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import ntz
from tidemark.operators import series
from tidemark.operators.continuing import continued_series, late_securities
from tidemark.operators.published import published_stdevs
from tidemark.plans.stdev_jobs import HISTORY_END, REPORT_COLUMNS, REPORT_END, REPORT_START
from tidemark.session import run_path, stage
from tidemark.sources.tables import load

# The first run takes snaps up to REPORT_END that were loaded by this time.
STATE_LOADED_BY = "2021-11-23 09:10:00"
# The second run reports from this hour on.
CONTINUED_START = "2021-11-23 10:00:00"


def store_state(snaps: DataFrame, path: str) -> DataFrame:
    """First run: store each security's state after its last snap."""
    return stage(series.state_snapshot(series.snap_series(snaps)), path)


def continue_report(
    spark: SparkSession,
    state_path: str,
    next_state_path: str,
    new: DataFrame,
    earlier: DataFrame,
    start: str,
    end: str,
) -> DataFrame:
    """A later run: report over [start, end] from the stored state and ``new`` snaps.

    ``start`` must lie after the last snap of every state. ``earlier`` snaps are read
    again only for securities with late snaps. The state after the last snap is
    stored at ``next_state_path`` for the run after this one; the earlier state stays, so a
    failed run can be repeated.
    """
    state = spark.read.parquet(state_path)
    late = stage(late_securities(state, new), run_path(spark, "continued", "late"))
    snaps = continued_series(state, new, earlier, late)
    stage(series.state_snapshot(snaps), next_state_path)
    return series.rolling_stdev_grid(snaps, start, end)


def rolling_stdev_continue_from_state(spark: SparkSession, folder: str) -> DataFrame:
    """Store the state as of the last report hour, then report the hours after it from that state."""
    snaps = load(spark, folder, "security_snaps")
    known = (F.col("snap_time") <= ntz(REPORT_END)) & (F.col("loaded_at") <= ntz(STATE_LOADED_BY))
    path = run_path(spark, "continued", "state")
    store_state(snaps.where(known), path)
    report = continue_report(
        spark, path, run_path(spark, "continued", "next_state"), snaps.where(~known), snaps.where(known), CONTINUED_START, HISTORY_END
    )
    return stage(report.select(*REPORT_COLUMNS), run_path(spark, "continued", "report"))


def stdev_as_published(spark: SparkSession, folder: str) -> DataFrame:
    """What each hourly run of the reporting range showed, from only the snaps loaded by then."""
    return published_stdevs(load(spark, folder, "security_snaps"), REPORT_START, REPORT_END)
