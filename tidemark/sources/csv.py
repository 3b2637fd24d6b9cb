"""CSV deliverables and CSV inputs, with options that make a round trip exact.

Spark's CSV defaults trim white space, cut timestamps to milliseconds and read
an empty quoted string back as null. The deliverable options below keep
leading and trailing white space (no-break space included), write timestamps to
the microsecond, quote embedded delimiters, quotes and line breaks, write
infinities in a form the reader accepts, and mark null with ``\\N`` so that an
empty string stays an empty string. Files are compressed with gzip, since the same
rows take several times their Parquet size as plain text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.sources.schemas import PAIR_REF

NULL_MARK = "\\N"
#: Rows of one part file at most: fields may hold line breaks, so one task reads a whole file.
FILE_ROWS = 1_000_000

_COMMON = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARK,
}

_READ = {**_COMMON, "multiLine": "true", "positiveInf": "Infinity", "negativeInf": "-Infinity", "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write ``df`` as gzipped CSV with a header, replacing earlier output at ``path``.

    With ``order_by`` the rows are range-partitioned and sorted, so the part
    files, read in name order, hold the rows in that order.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").options(**_COMMON, compression="gzip", maxRecordsPerFile=FILE_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a deliverable written by :func:`write_csv` with a declared schema."""
    return spark.read.schema(schema).options(**_READ).csv(path)


def read_pair_ref_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the pair reference from its CSV form: header, CRLF or LF lines, empty as null.

    The schema is declared (text, boolean, double); codes keep their white space.
    """
    return (
        spark.read.schema(PAIR_REF)
        .options(
            header="true",
            escape='"',
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            mode="FAILFAST",
        )
        .csv(path)
    )
