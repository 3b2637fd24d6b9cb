"""Data-quality checks. Each returns the violating rows as a DataFrame.

A check never stops a job by itself: :func:`require_empty` raises with a count
and a small sample for the checks that must gate a run, and
:func:`findings` stacks several checks into one table naming the check.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.plans.conversion import NO_SPOT, UNSUPPORTED

STDEV_COLUMNS = ("bid_stdev", "mid_stdev", "ask_stdev")


class CheckFailed(ValueError):
    """A gating data-quality check found violating rows."""


def require_empty(violations: DataFrame, check: str, sample: int = 5) -> None:
    """Raise :class:`CheckFailed` when ``violations`` has rows; show a few of them."""
    rows = violations.limit(sample).collect()
    if rows:
        total = violations.count()
        shown = ", ".join(str(r.asDict()) for r in rows)
        raise CheckFailed(f"{check}: {total} violating rows, e.g. {shown}")


def findings(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Violating rows of several checks over the same table, with a ``check`` column first."""
    out = None
    for name, df in checks.items():
        tagged = df.select(F.lit(name).alias("check"), *df.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def row_findings(rows: DataFrame, violations: Mapping[str, Column]) -> DataFrame:
    """Rows that violate any of several conditions, once for each, with a ``check`` column first; one pass."""
    failed = F.array_compact(F.array(*(F.when(bad, F.lit(name)) for name, bad in violations.items())))
    return rows.select(F.explode(failed).alias("check"), *rows.columns)


# Price conversion.


def check_unique_pair(pair_ref: DataFrame) -> DataFrame:
    """Pair codes listed more than once (exact comparison), with their number of rows."""
    return (
        pair_ref.where(F.col("ccy_pair").isNotNull())
        .groupBy("ccy_pair")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def pair_ref_key_unique(pair_ref: DataFrame) -> DataFrame:
    """One row: row count, distinct non-null codes, and whether the code is a key."""
    return pair_ref.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ccy_pair").alias("distinct_pairs"),
        F.count("ccy_pair").alias("__non_null"),
    ).select(
        "rows",
        "distinct_pairs",
        ((F.col("rows") == F.col("distinct_pairs")) & (F.col("__non_null") == F.col("rows"))).alias(
            "is_unique"
        ),
    )


def conversion_violations() -> dict[str, Column]:
    """What is wrong with a converted row, by the name of the check; never null."""
    new, spot, convert, comment = (F.col(c) for c in ("new_price", "spot_mid_rate", "convert_price", "comments"))
    needs = F.coalesce(convert & spot.isNull(), F.lit(False))
    return {
        "check_passthrough": F.coalesce(~convert, F.lit(False)) & F.coalesce(new != F.col("price"), F.lit(True)),
        "check_unsupported": convert.isNull() & (new.isNotNull() | ~comment.eqNullSafe(F.lit(UNSUPPORTED))),
        "check_missing_spot": needs & (new.isNotNull() | ~comment.eqNullSafe(F.lit(NO_SPOT))),
    }


def check_passthrough(converted: DataFrame) -> DataFrame:
    """Pass-through rows whose new price is missing or differs from the price."""
    return converted.where(conversion_violations()["check_passthrough"])


def check_unsupported(converted: DataFrame) -> DataFrame:
    """Unsupported rows that carry a new price or lack the unsupported comment."""
    return converted.where(conversion_violations()["check_unsupported"])


def check_missing_spot(converted: DataFrame) -> DataFrame:
    """Convertible rows without a spot rate that carry a price or the wrong comment."""
    return converted.where(conversion_violations()["check_missing_spot"])


def conversion_violation_counts(converted: DataFrame) -> DataFrame:
    """One row with the number of violating rows of each conversion check, from one pass."""
    return converted.agg(*(F.count_if(bad).alias(name) for name, bad in conversion_violations().items()))


# Rolling standard deviation report.


def check_unique_snap(report: DataFrame) -> DataFrame:
    """(security, time) pairs that occur on more than one report row."""
    return (
        report.groupBy("security_id", "snap_time")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def check_increasing_time(report: DataFrame) -> DataFrame:
    """Rows whose time does not increase over the previous row of their security.

    In time order only a repeated time can fail, so a (security, time) with
    ``k`` rows yields ``k - 1`` rows; the counts are aggregated first and only
    the surplus is expanded.
    """
    repeated = check_unique_snap(report)
    return repeated.select(
        "security_id",
        "snap_time",
        F.explode(F.sequence(F.lit(2), F.col("copies").cast("int"))).alias("__n"),
    ).drop("__n")


def check_min_observations(report: DataFrame, minimum: int = 20) -> DataFrame:
    """Stdev values on securities with fewer than ``minimum`` non-null values in that column.

    All three counts come from one window over the security, then the columns
    are unpivoted, so the report is read and sorted once.
    """
    per_security = Window.partitionBy("security_id")
    counted = report.select(
        "security_id",
        "snap_time",
        *STDEV_COLUMNS,
        *[F.count(c).over(per_security).alias(f"__n_{c}") for c in STDEV_COLUMNS],
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("stdev_column"),
                F.col(c).isNotNull().alias("has"),
                F.col(f"__n_{c}").alias("non_null"),
            )
            for c in STDEV_COLUMNS
        ]
    )
    stacked = counted.select("security_id", "snap_time", F.explode(cells).alias("cell"))
    return stacked.where(F.col("cell.has") & (F.col("cell.non_null") < minimum)).select(
        "security_id", "snap_time", "cell.stdev_column", "cell.non_null"
    )


def _negative() -> Column:
    return reduce(Column.__or__, (F.coalesce(F.col(c) < 0, F.lit(False)) for c in STDEV_COLUMNS))


def check_non_negative(report: DataFrame) -> DataFrame:
    """Rows with a negative standard deviation in any column; zero and null pass."""
    return report.where(_negative())


def report_violation_counts(report: DataFrame, minimum: int = 20) -> DataFrame:
    """One row with the number of rows that each report check returns, from one pass.

    Rows are counted per hour, then per security, then over all.
    """
    hours = report.groupBy("security_id", "snap_time").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(_negative()).alias("negative"), *(F.count(c).alias(c) for c in STDEV_COLUMNS)
    )
    securities = hours.groupBy("security_id").agg(
        F.count_if(F.col("rows") > 1).alias("repeated"),
        F.sum(F.col("rows") - 1).alias("surplus"),
        F.sum("negative").alias("negative"),
        *(F.sum(c).alias(c) for c in STDEV_COLUMNS),
    )
    thin = sum(F.when(F.col(c) < minimum, F.col(c)).otherwise(0) for c in STDEV_COLUMNS)
    counts = {"check_unique_snap": "repeated", "check_increasing_time": "surplus", "check_min_observations": thin, "check_non_negative": "negative"}
    return securities.agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in counts.items()))


def report_value_counts(report: DataFrame) -> DataFrame:
    """Per security: report rows and non-null values in each stdev column."""
    return report.groupBy("security_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(c).alias(c.replace("_stdev", "_non_null")) for c in STDEV_COLUMNS],
    )
