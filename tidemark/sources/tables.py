"""Readers for the four input tables.

Each reader scans Parquet with a declared schema and, unless asked for the raw
values, turns NaN into null in the double columns: the jobs treat NaN as missing,
exactly like null. Infinities are kept here; the rolling statistics null them
themselves, because some reports must still show them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import nan_to_null
from tidemark.sources import schemas


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema, doubles: tuple[str, ...], raw: bool) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    if raw:
        return df
    return df.select(*[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in df.columns])


def read_pair_ref(spark: SparkSession, path: str) -> DataFrame:
    """Currency pair reference: ``ccy_pair``, ``convert_price``, ``conversion_factor``."""
    return _read(spark, path, schemas.PAIR_REF, ("conversion_factor",), raw=False)


def read_price_ticks(spark: SparkSession, path: str, raw: bool = False) -> DataFrame:
    """Price ticks; ``price`` NaN becomes null unless ``raw``."""
    return _read(spark, path, schemas.PRICE_TICKS, ("price",), raw)


def read_spot_rates(spark: SparkSession, path: str, raw: bool = False) -> DataFrame:
    """Spot rates; ``spot_mid_rate`` NaN becomes null unless ``raw``."""
    return _read(spark, path, schemas.SPOT_RATES, ("spot_mid_rate",), raw)


def read_security_snaps(spark: SparkSession, path: str, raw: bool = False) -> DataFrame:
    """Hourly snaps; NaN in ``bid``, ``mid`` and ``ask`` becomes null unless ``raw``."""
    return _read(spark, path, schemas.SECURITY_SNAPS, ("bid", "mid", "ask"), raw)


def load(spark: SparkSession, folder: str, name: str, raw: bool = False) -> DataFrame:
    """Read table ``name`` from ``folder/<name>.parquet``."""
    path = table_path(folder, name)
    if name == "pair_ref":
        return read_pair_ref(spark, path)
    readers = {
        "price_ticks": read_price_ticks,
        "spot_rates": read_spot_rates,
        "security_snaps": read_security_snaps,
    }
    return readers[name](spark, path, raw=raw)
