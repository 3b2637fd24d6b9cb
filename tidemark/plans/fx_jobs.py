"""FX jobs over a folder of tables: the conversion run and the reports built on it.

Each public function takes ``(spark, folder)``, where ``folder`` holds
``pair_ref``, ``price_ticks`` and ``spot_rates`` as Parquet, and returns a
DataFrame. Jobs that write their result (conversion, daily run, CSV export)
write under the session's shared checkpoint folder and return the table read
back, so later actions never recompute the plan.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import interval, ntz
from tidemark.operators import checks
from tidemark.operators.asof import bucket_width
from tidemark.plans import conversion, spot_reports
from tidemark.session import job_path, stage
from tidemark.sources import csv
from tidemark.sources.schemas import CONVERTED_PRICES
from tidemark.sources.tables import load

# Daily conversion run.
CONVERSION_DAY = "2021-11-22"
# Spot rates published before this are the start-of-day rates of that run.
START_OF_DAY_CUTOFF = "2021-11-22 00:00:00"
# Hourly fixings are taken over these hours, both included.
FIXING_START, FIXING_END = "2021-11-19 00:00:00", "2021-11-23 23:00:00"


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        load(spark, folder, "price_ticks"),
        load(spark, folder, "pair_ref"),
        load(spark, folder, "spot_rates"),
    )


def run_conversion(
    spark: SparkSession,
    ticks: DataFrame,
    pair_ref: DataFrame,
    spots: DataFrame,
    output: str,
    findings_path: str,
    **options,
) -> DataFrame:
    """The conversion job: gate, convert, write, then record findings.

    Fails before writing anything when a pair code is listed twice in the
    reference (it would multiply ticks). Writes the converted prices to
    ``output`` (replacing earlier output), then the rows failing the
    pass-through, unsupported and missing-spot checks to ``findings_path``
    with the check's name; findings never stop the run. Returns the written
    table. The as-of join's buckets are made narrow enough for the busiest pair.
    """
    checks.require_empty(checks.check_unique_pair(pair_ref), "check_unique_pair")
    options.setdefault("bucket_us", bucket_width(ticks, spots, by="ccy_pair", on="timestamp"))
    converted = conversion.convert_prices(ticks, pair_ref, spots, **options)
    converted.write.mode("overwrite").parquet(output)
    stored = spark.read.parquet(output)
    checks.row_findings(stored, checks.conversion_violations()).write.mode("overwrite").parquet(findings_path)
    return stored


def convert_fx_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every tick (see :mod:`tidemark.plans.conversion`) and store the result."""
    out = job_path(spark, folder, "convert_fx_prices")
    ticks, pair_ref, spots = _inputs(spark, folder)
    return run_conversion(
        spark, ticks, pair_ref, spots, os.path.join(out, "converted"), os.path.join(out, "findings")
    )


def convert_one_day(
    spark: SparkSession,
    ticks: DataFrame,
    pair_ref: DataFrame,
    spots: DataFrame,
    day: str | dt.date,
    root: str,
    tolerance_us: int = conversion.DEFAULT_TOLERANCE_US,
) -> DataFrame:
    """Convert the ticks of one calendar day into ``root/day=<day>``, replacing only that folder.

    Spot rates are read from ``tolerance`` before midnight on, so early ticks
    still find the previous evening's rates; both filters reach the Parquet scans.
    """
    day = dt.date.fromisoformat(str(day))
    lo, hi = dt.datetime.combine(day, dt.time()), dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    checks.require_empty(checks.check_unique_pair(pair_ref), "check_unique_pair")
    day_ticks = ticks.where((F.col("timestamp") >= ntz(lo)) & (F.col("timestamp") < ntz(hi)))
    day_spots = spots.where(
        (F.col("timestamp") >= ntz(lo) - interval(tolerance_us)) & (F.col("timestamp") < ntz(hi))
    )
    converted = conversion.convert_prices(day_ticks, pair_ref, day_spots, tolerance_us=tolerance_us)
    target = os.path.join(root, f"day={day.isoformat()}")
    converted.write.mode("overwrite").parquet(target)
    return spark.read.schema(CONVERTED_PRICES).parquet(target)


def convert_fx_prices_one_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily run for one day: that day's ticks, matched against all earlier spot rates."""
    ticks, pair_ref, spots = _inputs(spark, folder)
    return convert_one_day(spark, ticks, pair_ref, spots, CONVERSION_DAY, job_path(spark, folder, "daily"))


def convert_fx_prices_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Every converted price as it stood when its tick was stored, written as a table."""
    ticks, pair_ref, spots = _inputs(spark, folder)
    checks.require_empty(checks.check_unique_pair(pair_ref), "check_unique_pair")
    return stage(conversion.convert_prices_as_known(ticks, pair_ref, spots), job_path(spark, folder, "convert_fx_prices_as_known"))


def _converted(spark: SparkSession, folder: str) -> DataFrame:
    """The conversion as a lazy plan, without the gate or any write (for reports)."""
    ticks, pair_ref, spots = _inputs(spark, folder)
    return conversion.convert_prices(ticks, pair_ref, spots)


def asof_latest_spot(spark: SparkSession, folder: str) -> DataFrame:
    """Every tick with its as-of spot row (time, id, rate) from the preceding hour."""
    return conversion.asof_latest_spot(load(spark, folder, "price_ticks"), load(spark, folder, "spot_rates"))


def enrich_ticks_with_pair_ref(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks with their pair reference flags; unknown pairs kept with nulls."""
    return conversion.enrich_with_pair_ref(load(spark, folder, "price_ticks"), load(spark, folder, "pair_ref"))


def spot_age_per_tick(spark: SparkSession, folder: str) -> DataFrame:
    """Age of the last usable spot rate at each tick, at any age."""
    return conversion.spot_age(load(spark, folder, "price_ticks"), load(spark, folder, "spot_rates"))


def spot_staleness_by_pair_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs ranked by conversion risk in each hour."""
    return conversion.spot_staleness_by_pair_hour(*_inputs(spark, folder))


def recover_misspelt_pair_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks refused only for the spelling of their pair code, converted after all."""
    ticks, pair_ref, spots = _inputs(spark, folder)
    checks.require_empty(checks.check_unique_pair(pair_ref), "check_unique_pair")
    return conversion.recover_misspelt_pairs(ticks, pair_ref, spots)


def end_of_day_converted_price(spark: SparkSession, folder: str) -> DataFrame:
    """Last available new price of each pair on each day; refuses a pair reference that repeats a code."""
    ticks, pair_ref, spots = _inputs(spark, folder)
    checks.require_empty(checks.check_unique_pair(pair_ref), "check_unique_pair")
    return conversion.end_of_day_converted_price(conversion.convert_prices(ticks, pair_ref, spots))


def conversion_outcomes_by_pair_day(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion outcome counts per pair and day."""
    return conversion.conversion_outcomes_by_pair_day(_converted(spark, folder))


def unsupported_pair_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Tick pair codes missing from the pair reference, and whether cleanup would find them."""
    return conversion.unsupported_pair_codes(load(spark, folder, "price_ticks"), load(spark, folder, "pair_ref"))


def check_unique_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Pair codes listed more than once in the pair reference."""
    return checks.check_unique_pair(load(spark, folder, "pair_ref"))


def pair_ref_key_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Whether ``ccy_pair`` is a key of the pair reference."""
    return checks.pair_ref_key_unique(load(spark, folder, "pair_ref"))


def check_passthrough(spark: SparkSession, folder: str) -> DataFrame:
    """Converted pass-through rows whose new price is not exactly the price."""
    return checks.check_passthrough(_converted(spark, folder))


def check_unsupported(spark: SparkSession, folder: str) -> DataFrame:
    """Converted unsupported rows with a price or without the unsupported comment."""
    return checks.check_unsupported(_converted(spark, folder))


def check_missing_spot(spark: SparkSession, folder: str) -> DataFrame:
    """Converted rows lacking a spot rate that still carry a price or the wrong comment."""
    return checks.check_missing_spot(_converted(spark, folder))


def duplicate_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Tick ids delivered more than once, with their number of copies."""
    ticks = load(spark, folder, "price_ticks")
    return (
        ticks.groupBy("tick_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    )


def spot_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of more than an hour between a pair's consecutive spot times."""
    return spot_reports.spot_outages(load(spark, folder, "spot_rates"))


def spot_ties(spark: SparkSession, folder: str) -> DataFrame:
    """(pair, time) with more than one rate id."""
    return spot_reports.spot_ties(load(spark, folder, "spot_rates"))


def spot_rate_hourly_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly spot fixing per pair from the preceding hour."""
    return spot_reports.spot_rate_hourly_asof(load(spark, folder, "spot_rates"), FIXING_START, FIXING_END)


def spot_latest_before_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair's last spot row before the start of the daily run."""
    return spot_reports.spot_latest_before(load(spark, folder, "spot_rates"), START_OF_DAY_CUTOFF)


def late_arrival_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per input table and arrival-delay band."""
    return spot_reports.late_arrival_counts(
        load(spark, folder, "price_ticks"),
        load(spark, folder, "spot_rates"),
        load(spark, folder, "security_snaps"),
    )


def export_converted(spark: SparkSession, converted: DataFrame, path: str) -> DataFrame:
    """Write converted prices as a CSV deliverable in time order; return it read back."""
    csv.write_csv(converted, path, order_by=["timestamp"])
    return csv.read_csv(spark, path, CONVERTED_PRICES)


def export_converted_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The conversion as a CSV deliverable, ordered by tick time, read back with its schema."""
    stored = convert_fx_prices(spark, folder)
    return export_converted(spark, stored, job_path(spark, folder, "export_converted_csv"))

