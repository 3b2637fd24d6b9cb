"""Parse times that arrive as text, before anything is ordered or compared by them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import nan_to_null

TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def parse_text_times(df: DataFrame, columns: Sequence[str], fmt: str = TEXT_TIME_FORMAT) -> DataFrame:
    """Replace each text column in ``columns`` by its ``TIMESTAMP_NTZ`` value.

    Text that does not parse fails the job, whatever the session's ANSI
    setting, instead of silently becoming null; null text stays null.
    """
    out = df
    for c in columns:
        text = F.col(c)
        parsed = F.to_timestamp_ntz(text, F.lit(fmt))
        failed = F.raise_error(F.concat(F.lit(f"unparsable time in {c}: "), text))
        out = out.withColumn(
            c, F.when(text.isNull() | parsed.isNotNull(), parsed).otherwise(failed.cast("timestamp_ntz"))
        )
    return out


SNAPS_WITH_TEXT_TIMES = T.StructType(
    [
        T.StructField("security_id", T.StringType()),
        T.StructField("snap_time", T.StringType()),
        T.StructField("bid", T.DoubleType()),
        T.StructField("mid", T.DoubleType()),
        T.StructField("ask", T.DoubleType()),
        T.StructField("loaded_at", T.StringType()),
    ]
)


def read_snaps_with_text_times(spark: SparkSession, path: str, fmt: str = TEXT_TIME_FORMAT) -> DataFrame:
    """Read snaps whose times are text, parse both times, and read NaN prices as null."""
    text = spark.read.schema(SNAPS_WITH_TEXT_TIMES).parquet(path)
    parsed = parse_text_times(text, ["snap_time", "loaded_at"], fmt)
    return parsed.select(
        "security_id",
        "snap_time",
        *[nan_to_null(c).alias(c) for c in ("bid", "mid", "ask")],
        "loaded_at",
    )
