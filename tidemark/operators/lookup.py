"""Left equi-join of facts to a small dimension table, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension above this many rows is joined with a shuffle instead of a broadcast.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """``(broadcast(df), rows)`` when ``df`` has at most ``max_rows`` rows, else ``(df, rows)``.

    Counting runs one small job over the dimension; it proves the bound before
    the table is shipped to every executor.
    """
    rows = df.count()
    return (F.broadcast(df) if rows <= max_rows else df), rows


def lookup_left_join(
    facts: DataFrame, dim: DataFrame, key: str, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Every fact row with the columns of each dimension row whose ``key`` equals its own.

    Comparison is exact (case and white space count) and null keys match each
    other. A fact with no match appears once with nulls; a key repeated in the
    dimension repeats the fact once per dimension row.
    """
    small, _ = bounded_broadcast(dim.withColumnRenamed(key, "__dim_key"), max_rows)
    joined = facts.join(small, facts[key].eqNullSafe(small["__dim_key"]), "left")
    return joined.drop("__dim_key")
