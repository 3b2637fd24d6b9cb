"""FX price conversion: every tick gets its pair's recent spot rate and a converted price.

Rules, per tick:

* the pair reference row is found by exact ``ccy_pair`` equality (case and white
  space count); an unknown pair gets a null ``convert_price``;
* the spot rate is that of the latest spot row of the same pair with
  ``tick time - tolerance <= t <= tick time`` (greatest ``rate_id`` among rows
  tied at ``t``); when that row's rate is missing the tick has no rate, there is
  no fall-back to an earlier row;
* ``new_price`` is ``price`` for pass-through pairs (``convert_price`` false),
  else ``price / conversion_factor + spot_mid_rate``, null when an operand is
  null, and plus or minus infinity (by the price's sign) for a zero factor,
  null for 0/0;
* ``comments`` explains a missing conversion: the pair is not supported
  (``convert_price`` null), or a convertible pair found no spot rate.

The plan resolves spot rates once per distinct (pair, tick time) with the
bucketed as-of join, joins them back to the ticks, then attaches the pair
reference with a size-checked broadcast. The pair reference is joined last so its
columns are not carried through the shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import MICROS_PER_HOUR, micros_between, trim_space
from tidemark.operators.asof import DEFAULT_BUCKET_US, asof_join
from tidemark.operators.asof_known import asof_known
from tidemark.operators.lookup import MAX_BROADCAST_ROWS, bounded_broadcast, lookup_left_join
from tidemark.sources.schemas import CONVERTED_PRICES, PRICE_TICKS

# Comment strings written on rows that have no converted price.
UNSUPPORTED = "ccy_pair not supported"
NO_SPOT = "no preceding data for spot rates"

DEFAULT_TOLERANCE_US = MICROS_PER_HOUR

TICK_COLUMNS = PRICE_TICKS.fieldNames()
CONVERTED_COLUMNS = CONVERTED_PRICES.fieldNames()


def match_spot_rates(
    ticks: DataFrame,
    spots: DataFrame,
    *,
    tolerance_us: int | None = DEFAULT_TOLERANCE_US,
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """Ticks with ``spot_time``, ``rate_id`` and ``spot_mid_rate`` of their as-of spot row."""
    return asof_join(
        ticks,
        spots.select("ccy_pair", "timestamp", "rate_id", "spot_mid_rate"),
        by="ccy_pair",
        on="timestamp",
        tie_break=["rate_id"],
        payload=["spot_mid_rate"],
        match_time="spot_time",
        tolerance_us=tolerance_us,
        bucket_us=bucket_us,
    )


def converted_price(price: Column, factor: Column, spot: Column, convert: Column) -> Column:
    """``price`` when ``convert`` is false, else ``price / factor + spot``.

    A zero factor gives an infinity of the price's sign (null for a zero price)
    instead of a division error, whatever the session's ANSI setting.
    """
    inf = F.lit(float("inf"))
    quotient = (
        F.when(factor == 0, F.when(price > 0, inf).when(price < 0, -inf))
        .otherwise(F.try_divide(price, factor))
    )
    return F.when(convert == F.lit(False), price).otherwise(quotient + spot)


def conversion_comment(convert: Column, spot: Column) -> Column:
    return (
        F.when(convert.isNull(), F.lit(UNSUPPORTED))
        .when(convert & spot.isNull(), F.lit(NO_SPOT))
        .otherwise(F.lit(""))
    )


def convert_prices(
    ticks: DataFrame,
    pair_ref: DataFrame,
    spots: DataFrame,
    *,
    tolerance_us: int | None = DEFAULT_TOLERANCE_US,
    bucket_us: int = DEFAULT_BUCKET_US,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per tick, repeats kept, with the pair flags, spot rate, new price and comment.

    ``keep`` names further columns of ``ticks`` to pass through.
    """
    matched = match_spot_rates(ticks, spots, tolerance_us=tolerance_us, bucket_us=bucket_us)
    return priced(matched, pair_ref, max_broadcast_rows=max_broadcast_rows, keep=keep)


def convert_prices_as_known(
    ticks: DataFrame,
    pair_ref: DataFrame,
    spots: DataFrame,
    *,
    tolerance_us: int = DEFAULT_TOLERANCE_US,
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """The conversion as it stood when each tick was stored: only rates loaded by then can match.

    Ticks without a storing time have no rate.
    """
    matched = asof_known(
        ticks,
        spots.where(F.col("timestamp").isNotNull() & F.col("loaded_at").isNotNull()),
        by="ccy_pair",
        on="timestamp",
        left_known="received_at",
        right_known="loaded_at",
        tie_break="rate_id",
        payload=["spot_mid_rate"],
        tolerance_us=tolerance_us,
        bucket_us=bucket_us,
    )
    return priced(matched, pair_ref)


def priced(
    matched: DataFrame, pair_ref: DataFrame, *, max_broadcast_rows: int = MAX_BROADCAST_ROWS, keep: Sequence[str] = ()
) -> DataFrame:
    """Ticks that have their spot rate, with the pair flags, new price and comment."""
    enriched = lookup_left_join(
        matched, pair_ref.select("ccy_pair", "convert_price", "conversion_factor"), "ccy_pair",
        max_broadcast_rows,
    )
    convert, spot = F.col("convert_price"), F.col("spot_mid_rate")
    return enriched.select(
        *TICK_COLUMNS,
        *keep,
        "convert_price",
        "conversion_factor",
        "spot_mid_rate",
        converted_price(F.col("price"), F.col("conversion_factor"), spot, convert).alias("new_price"),
        conversion_comment(convert, spot).alias("comments"),
    )


def asof_latest_spot(ticks: DataFrame, spots: DataFrame, **kw) -> DataFrame:
    """Every tick with the time, id and rate of its as-of spot row (all null when none)."""
    return match_spot_rates(ticks, spots, **kw).select(
        "tick_id", "timestamp", "ccy_pair", "price", "spot_time", "rate_id", "spot_mid_rate"
    )


def enrich_with_pair_ref(ticks: DataFrame, pair_ref: DataFrame) -> DataFrame:
    """Ticks with their pair's ``convert_price`` and ``conversion_factor``; unknown pairs get nulls."""
    joined = lookup_left_join(
        ticks, pair_ref.select("ccy_pair", "convert_price", "conversion_factor"), "ccy_pair"
    )
    return joined.select(*TICK_COLUMNS, "convert_price", "conversion_factor")


def spot_age(ticks: DataFrame, spots: DataFrame, *, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Age in microseconds of the latest usable spot rate at or before each tick, at any age.

    Spot rows without a rate are skipped here, unlike in the conversion: the
    question is how stale the last usable rate is.
    """
    usable = spots.where(F.col("spot_mid_rate").isNotNull())
    matched = asof_join(
        ticks.select("tick_id", "timestamp", "ccy_pair"),
        usable.select("ccy_pair", "timestamp"),
        by="ccy_pair",
        on="timestamp",
        match_time="spot_time",
        tolerance_us=None,
        bucket_us=bucket_us,
    )
    return matched.select(
        "tick_id",
        "timestamp",
        "ccy_pair",
        "spot_time",
        micros_between("spot_time", "timestamp").alias("age_us"),
    )


def spot_staleness_by_pair_hour(
    ticks: DataFrame, pair_ref: DataFrame, spots: DataFrame, tolerance_us: int = DEFAULT_TOLERANCE_US
) -> DataFrame:
    """Share of each pair's ticks per hour whose last usable rate is older than the tolerance.

    A tick without any earlier rate is stale too. Within an hour, ``risk_rank`` ranks
    the pairs that need conversion, the stalest first; ties share a rank, and other
    pairs have none.
    """
    stale = F.coalesce(F.col("age_us") > tolerance_us, F.lit(True))
    second = F.date_part(F.lit("SECOND"), F.col("timestamp"))
    past_hour = F.make_dt_interval(F.lit(0), F.lit(0), F.minute("timestamp"), second)
    hours = (
        spot_age(ticks, spots)
        .groupBy("ccy_pair", (F.col("timestamp") - past_hour).alias("hour"))
        .agg(F.count(F.lit(1)).alias("ticks"), F.count_if(stale).alias("stale_ticks"))
        .withColumn("stale_share", F.col("stale_ticks") / F.col("ticks"))
    )
    convertible = pair_ref.where("convert_price").select("ccy_pair", F.lit(True).alias("needs")).distinct()
    needs = F.coalesce("needs", F.lit(False))
    rows = lookup_left_join(hours, convertible, "ccy_pair").withColumn("needs_conversion", needs)
    # One row per pair: an hour's window is as small as the list of pairs.
    by_risk = Window.partitionBy("hour", "needs_conversion").orderBy(F.desc("stale_share"))
    rank = F.when(F.col("needs_conversion"), F.rank().over(by_risk).cast("long"))
    return rows.withColumn("risk_rank", rank).drop("needs")


def recover_misspelt_pairs(ticks: DataFrame, pair_ref: DataFrame, spots: DataFrame) -> DataFrame:
    """Convert the ticks whose pair is listed only after trimming and upper-casing its code.

    ``ccy_pair`` stays as sent; ``clean_pair`` is the code that the conversion used.
    """
    codes, _ = bounded_broadcast(pair_ref.select("ccy_pair").distinct())
    misspelt = (
        ticks.join(codes, "ccy_pair", "left_anti")
        .withColumn("sent_pair", F.col("ccy_pair"))
        .withColumn("ccy_pair", F.upper(trim_space("ccy_pair")))
        .join(codes, "ccy_pair", "left_semi")
    )
    converted = convert_prices(misspelt, pair_ref, spots, keep=["sent_pair"])
    names = {"ccy_pair": "clean_pair", "sent_pair": "ccy_pair"}
    ordered = ["tick_id", "timestamp", "sent_pair", "ccy_pair", *CONVERTED_COLUMNS[3:]]
    return converted.select(*(F.col(c).alias(names.get(c, c)) for c in ordered))


def outcome(convert: Column, spot: Column) -> Column:
    """Conversion outcome label: unsupported, passed, no_spot or converted."""
    return (
        F.when(convert.isNull(), F.lit("unsupported"))
        .when(~convert, F.lit("passed"))
        .when(spot.isNull(), F.lit("no_spot"))
        .otherwise(F.lit("converted"))
    )


def conversion_outcomes_by_pair_day(converted: DataFrame) -> DataFrame:
    """Tick counts per pair as sent, calendar day and outcome."""
    return (
        converted.select(
            "ccy_pair",
            F.to_date("timestamp").alias("day"),
            outcome(F.col("convert_price"), F.col("spot_mid_rate")).alias("outcome"),
        )
        .groupBy("ccy_pair", "day", "outcome")
        .agg(F.count(F.lit(1)).alias("ticks"))
    )


def end_of_day_converted_price(converted: DataFrame) -> DataFrame:
    """Per pair and day, the latest tick with a new price (greatest ``tick_id`` on ties)."""
    last = (
        converted.where(F.col("new_price").isNotNull())
        .groupBy("ccy_pair", F.to_date("timestamp").alias("day"))
        .agg(F.max(F.struct("timestamp", "tick_id", "new_price")).alias("last"))
    )
    return last.select("ccy_pair", "day", "last.timestamp", "last.tick_id", "last.new_price")


def unsupported_pair_codes(ticks: DataFrame, pair_ref: DataFrame) -> DataFrame:
    """Tick pair codes absent from the pair reference, and whether trimming and upper-casing finds them."""
    codes, _ = bounded_broadcast(pair_ref.select("ccy_pair").distinct())
    unknown = (
        ticks.groupBy("ccy_pair")
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .join(codes, "ccy_pair", "left_anti")
    )
    cleaned = codes.select(F.col("ccy_pair").alias("__listed"), F.lit(True).alias("__hit"))
    joined = unknown.join(
        cleaned, F.upper(trim_space("ccy_pair")) == F.col("__listed"), "left"
    )
    return joined.select(
        "ccy_pair", "ticks", "first_seen", "last_seen",
        F.coalesce(F.col("__hit"), F.lit(False)).alias("listed_after_cleanup"),
    )
