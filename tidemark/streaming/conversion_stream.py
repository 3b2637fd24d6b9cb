"""Continuous FX price conversion over streams of ticks and spot rates.

Ticks and spot rates arrive as two streams, in any order and late. Each
micro-batch is stored (ticks and rates, by hour and batch), then only the hours
that the batch can affect are converted again, from the stored ticks and all rates
received so far, and the result partitions of those hours are replaced.
A rate at time ``t`` affects ticks of its pair in ``[t, t + tolerance]``, so a
late rate updates exactly the rows whose match it changes. After all input has
been processed the result equals the batch conversion of the whole tables.

Progress lives in the stream checkpoint; stored batches are keyed by batch id,
so a batch replayed after a restart overwrites its own files and no row is
lost or written twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import MICROS_PER_HOUR, bucket_of, interval, nan_to_null
from tidemark.operators import checks
from tidemark.operators.lookup import bounded_broadcast
from tidemark.plans import conversion
from tidemark.sources.schemas import PRICE_TICKS, SPOT_RATES
from tidemark.streaming.store import append_batch, read_store, replace_parts

HOUR = "hour_part"
SPOT_COLUMNS = SPOT_RATES.fieldNames()


def _hour(df: DataFrame) -> DataFrame:
    return df.withColumn(HOUR, bucket_of("timestamp", MICROS_PER_HOUR))


def process_batch(
    batch: DataFrame, batch_id: int, pair_ref: DataFrame, root: str, tolerance_us: int
) -> None:
    """Store one micro-batch and bring the converted prices up to date."""
    spark = batch.sparkSession
    batch = batch.persist()
    new_ticks = batch.where(F.col("kind") == "tick").select("tick.*")
    new_spots = batch.where(F.col("kind") == "spot").select("spot.*")
    append_batch(_hour(new_ticks), os.path.join(root, "ticks"), HOUR, batch_id)
    append_batch(_hour(new_spots), os.path.join(root, "spots"), HOUR, batch_id)

    reach = -(-tolerance_us // MICROS_PER_HOUR)
    spot_hours = new_spots.select(
        F.explode(
            F.sequence(
                bucket_of("timestamp", MICROS_PER_HOUR),
                bucket_of(F.col("timestamp") + interval(tolerance_us), MICROS_PER_HOUR),
            )
        ).alias(HOUR)
    )
    # At most one row per hour of the time span.
    hours, _ = bounded_broadcast(_hour(new_ticks).select(HOUR).unionByName(spot_hours).distinct())
    ticks = read_store(spark, os.path.join(root, "ticks")) or _hour(new_ticks).where(F.lit(False))
    ticks = ticks.join(hours, HOUR, "left_semi")
    rate_hours = hours.select(F.explode(F.sequence(F.col(HOUR) - reach, F.col(HOUR))).alias(HOUR)).distinct()
    spots = read_store(spark, os.path.join(root, "spots")) or _hour(new_spots).where(F.lit(False))
    spots = spots.join(rate_hours, HOUR, "left_semi")
    converted = conversion.convert_prices(
        ticks.select(*conversion.TICK_COLUMNS), pair_ref, spots.select(*SPOT_COLUMNS), tolerance_us=tolerance_us
    )
    replace_parts(_hour(converted), os.path.join(root, "result"), HOUR)
    batch.unpersist()


def convert_prices_stream(
    ticks: DataFrame,
    spots: DataFrame,
    pair_ref: DataFrame,
    root: str,
    checkpoint: str,
    *,
    tolerance_us: int = conversion.DEFAULT_TOLERANCE_US,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the conversion over streaming ``ticks`` and ``spots``; results go to ``root/result``.

    Fails before starting when a pair code is listed twice in ``pair_ref``.
    With ``available_now`` the query processes what is available and stops.
    """
    checks.require_empty(checks.check_unique_pair(pair_ref), "check_unique_pair")
    tick_type = F.struct(*[F.col(c) for c in PRICE_TICKS.fieldNames()])
    spot_type = F.struct(*[F.col(c) for c in SPOT_COLUMNS])
    ticks = ticks.withColumn("price", nan_to_null("price"))
    spots = spots.withColumn("spot_mid_rate", nan_to_null("spot_mid_rate"))
    tick_events = ticks.select(F.lit("tick").alias("kind"), tick_type.alias("tick"))
    spot_events = spots.select(F.lit("spot").alias("kind"), spot_type.alias("spot"))
    events = tick_events.unionByName(spot_events, allowMissingColumns=True)
    writer = (
        events.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(df, batch_id, pair_ref, root, tolerance_us)
        )
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_result(spark: SparkSession, root: str) -> DataFrame:
    """The converted prices kept by the stream."""
    return spark.read.parquet(os.path.join(root, "result")).select(*conversion.CONVERTED_COLUMNS)
