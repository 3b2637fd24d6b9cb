"""Declared schemas of the input tables and of the job outputs.

Inputs are always read with these schemas, never inferred, so a file whose types
drift fails at the scan instead of silently changing the results.
"""

from __future__ import annotations

from pyspark.sql import types as T

PAIR_REF = T.StructType(
    [
        T.StructField("ccy_pair", T.StringType()),
        T.StructField("convert_price", T.BooleanType()),
        T.StructField("conversion_factor", T.DoubleType()),
    ]
)

PRICE_TICKS = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("ccy_pair", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

SPOT_RATES = T.StructType(
    [
        T.StructField("rate_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("ccy_pair", T.StringType()),
        T.StructField("spot_mid_rate", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

SECURITY_SNAPS = T.StructType(
    [
        T.StructField("security_id", T.StringType()),
        T.StructField("snap_time", T.TimestampNTZType()),
        T.StructField("bid", T.DoubleType()),
        T.StructField("mid", T.DoubleType()),
        T.StructField("ask", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CONVERTED_PRICES = T.StructType(
    PRICE_TICKS.fields
    + [
        T.StructField("convert_price", T.BooleanType()),
        T.StructField("conversion_factor", T.DoubleType()),
        T.StructField("spot_mid_rate", T.DoubleType()),
        T.StructField("new_price", T.DoubleType()),
        T.StructField("comments", T.StringType()),
    ]
)

STDEV_REPORT = T.StructType(
    [
        T.StructField("security_id", T.StringType()),
        T.StructField("snap_time", T.TimestampNTZType()),
        T.StructField("bid_stdev", T.DoubleType()),
        T.StructField("mid_stdev", T.DoubleType()),
        T.StructField("ask_stdev", T.DoubleType()),
    ]
)

TABLES = {
    "pair_ref": PAIR_REF,
    "price_ticks": PRICE_TICKS,
    "spot_rates": SPOT_RATES,
    "security_snaps": SECURITY_SNAPS,
}
