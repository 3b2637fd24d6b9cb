"""Backward as-of join: for each left key and time, the latest right row at or before it.

Spark has no public as-of join, so this composes one from a union and a running
window, arranged so that no single task ever holds a whole key:

1. The right side is reduced to one row per (key, time): the greatest by the
   tie-break columns. Partial aggregation collapses repeated rows and ties on the
   map side, before anything is shuffled.
2. Both sides get a time *bucket* (``bucket_us`` wide). The running window is
   partitioned by (key, bucket), so a key that holds a large share of the rows
   is split across many tasks instead of landing in one.
3. A row whose match lies in an earlier bucket gets it from a *seed*. With a
   tolerance, each bucket's latest right row is offered to the few buckets after
   it that the tolerance reaches, so seeds come from the right side alone.
   Without one, they are the latest right row before each bucket that the left
   side touches. Either way they come from a bucket-level table (one row per key
   and bucket, bounded by the time span, not by the data volume).
4. Seeds, right rows and left rows are unioned and one ``last(..., ignorenulls)``
   running window per (key, bucket) picks the match. At equal times right rows
   sort before left rows, so an equal timestamp matches.

With a tolerance the match is nulled when it is older than the tolerance; it is
a row that is picked, not a value, so a null payload in the latest row stays null
instead of falling back to an earlier row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import bucket_of, interval, micros

DEFAULT_BUCKET_US = 15 * 60 * 1_000_000
#: Rows of one key and bucket that :func:`bucket_width` allows for.
MAX_BUCKET_ROWS = 5_000_000
#: With a tolerance of more buckets than this, seeds come from a running window instead of offers.
MAX_OFFERS = 64

_B, _T, _S, _M = "__bucket", "__time", "__side", "__match"


def bucket_width(
    left: DataFrame,
    right: DataFrame,
    *,
    by: str,
    on: str,
    widest_us: int = DEFAULT_BUCKET_US,
    max_rows: int = MAX_BUCKET_ROWS,
) -> int:
    """The widest bucket, by halves of ``widest_us``, of which no key fills one with more than ``max_rows`` rows.

    Rows are counted per key and bucket, and again with narrower buckets until they
    fit; rows that share key and time collapse in the join and can't be parted. Tables so
    small that Spark's own estimate of their size rules out a fuller bucket aren't read.
    """
    keys = left.select(by, on).unionByName(right.select(by, on))
    # Distinct keys and times take more than a byte each, however well they are compressed.
    if keys._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < max_rows:
        return widest_us
    keys = keys.dropna()

    def fullest_bucket(rows: DataFrame, width: int) -> int:
        return rows.groupBy(by, bucket_of(on, width)).count().agg(F.max("count")).first()[0] or 0

    # Repeats count once, as in the join. Finding them shuffles all keys, so it waits until all rows together are too many.
    if fullest_bucket(keys, widest_us) <= max_rows:
        return widest_us
    width = widest_us
    while width > 1:
        fullest = fullest_bucket(keys.distinct(), width)
        if fullest <= max_rows:
            break
        width = max(width >> max((fullest // max_rows).bit_length(), 1), 1)
    return width


def latest_right_per_time(
    right: DataFrame, by: str, on: str, tie_break: Sequence[str], payload: Sequence[str]
) -> DataFrame:
    """One right row per (``by``, ``on``): the greatest ``tie_break``, with its payload."""
    aggs = _greatest_by(list(tie_break), payload)
    if not aggs:
        return right.select(by, on).distinct()
    return right.groupBy(by, on).agg(*aggs)


def _greatest_by(order: list[str], payload: Sequence[str]) -> list[Column]:
    """Aggregates giving the fields of the row with the greatest ``order`` columns.

    With one ordering column, ``max_by`` keeps fixed-width buffers and so runs as
    a hash aggregate; several ordering columns need a struct and a sort aggregate.
    """
    rest = [p for p in payload if p not in order]
    if not order:
        return [F.any_value(c).alias(c) for c in rest]
    if len(order) == 1:
        (o,) = order
        return [F.max(o).alias(o)] + [F.max_by(c, o).alias(c) for c in rest]
    best = F.max(F.struct(*order, *rest))
    return [best[c].alias(c) for c in order + rest]


def asof_match(
    left_keys: DataFrame,
    right: DataFrame,
    *,
    by: str,
    on: str,
    tie_break: Sequence[str] = (),
    payload: Sequence[str] = (),
    match_time: str = "match_time",
    tolerance_us: int | None = None,
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """Match each distinct (``by``, ``on``) of ``left_keys`` to the latest right row.

    ``left_keys`` must hold the columns ``by`` and ``on``; repeated keys are
    collapsed first. ``right`` must hold ``by``, ``on``, ``tie_break`` and
    ``payload``. The result has one row per distinct left key with the columns
    ``by``, ``on`` and a struct ``match`` of ``match_time``, the tie-break
    columns and the payload; ``match`` is null when no right row qualifies.

    The match is the right row of the same key with the greatest time ``t`` such
    that ``t <= on`` and, with a tolerance, ``on - tolerance <= t``; among rows
    tied at ``t``, the greatest tie-break. Right rows with a null key or time
    never match; left keys with a null time get a null match.
    """
    tol = None if tolerance_us is None else micros(tolerance_us)
    keys = left_keys.select(by, on).where(F.col(by).isNotNull() & F.col(on).isNotNull()).distinct()
    best = latest_right_per_time(
        right.where(F.col(by).isNotNull() & F.col(on).isNotNull()), by, on, tie_break, payload
    )
    fields = [F.col(on).alias(match_time)] + [
        F.col(c) for c in list(tie_break) + [p for p in payload if p not in tie_break]
    ]
    rights = best.select(
        by,
        F.col(on).alias(_T),
        bucket_of(on, bucket_us).alias(_B),
        F.struct(*fields).alias(_M),
    )
    match_type = rights.schema[_M].dataType
    lefts = keys.select(by, F.col(on).alias(_T), bucket_of(on, bucket_us).alias(_B))

    if tol is None or tol > MAX_OFFERS * bucket_us:
        seeds = _bucket_seeds(lefts, rights, by, match_type)
    else:
        seeds = _offered_seeds(rights, by, match_type, -(-tol // bucket_us))

    unioned = (
        rights.select(by, _B, _T, F.lit(0).alias(_S), _M)
        .unionByName(seeds.select(by, _B, F.col(f"{_M}.{match_time}").alias(_T), F.lit(0).alias(_S), _M))
        .unionByName(lefts.select(by, _B, _T, F.lit(1).alias(_S), F.lit(None).cast(match_type).alias(_M)))
    )
    running = (
        Window.partitionBy(by, _B)
        .orderBy(_T, _S)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = unioned.select(
        by, _T, _S, F.last(_M, ignorenulls=True).over(running).alias(_M)
    ).where(F.col(_S) == 1)
    m = F.col(_M)
    if tol is not None:
        m = F.when(F.col(f"{_M}.{match_time}") >= F.col(_T) - interval(tol), m)
    return matched.select(by, F.col(_T).alias(on), m.alias("match"))


def _last_per_bucket(rights: DataFrame, by: str, match_type) -> DataFrame:
    """The latest right row of each (key, bucket)."""
    # Right times are unique per key here, so the latest time identifies the row.
    time_field, *rest = match_type.fieldNames()
    return (
        rights.select(by, _B, f"{_M}.*")
        .groupBy(by, _B)
        .agg(F.max(time_field).alias(time_field), *(F.max_by(c, time_field).alias(c) for c in rest))
        .select(by, _B, F.struct(time_field, *rest).alias(_M))
    )


def _offered_seeds(rights: DataFrame, by: str, match_type, reach: int) -> DataFrame:
    """Each bucket's latest right row, once for each of the next ``reach`` buckets."""
    steps = F.explode(F.sequence(F.lit(1), F.lit(reach))) if reach else F.explode(F.array().cast("array<int>"))
    return (
        _last_per_bucket(rights, by, match_type)
        .select(by, _B, _M, steps.alias("__step"))
        .select(by, (F.col(_B) + F.col("__step")).alias(_B), _M)
    )


def _bucket_seeds(lefts: DataFrame, rights: DataFrame, by: str, match_type) -> DataFrame:
    """For each (key, bucket) that the left side touches, the latest right row in an earlier bucket."""
    left_buckets = lefts.select(by, _B).distinct().select(
        by, _B, F.lit(0).alias(_S), F.lit(None).cast(match_type).alias(_M)
    )
    right_buckets = _last_per_bucket(rights, by, match_type).select(by, _B, F.lit(1).alias(_S), _M)
    # Per key this window sees at most two rows per bucket of the time span.
    running = (
        Window.partitionBy(by)
        .orderBy(_B, _S)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        left_buckets.unionByName(right_buckets)
        .select(by, _B, _S, F.last(_M, ignorenulls=True).over(running).alias(_M))
        .where((F.col(_S) == 0) & F.col(_M).isNotNull())
        .select(by, _B, _M)
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    by: str,
    on: str,
    tie_break: Sequence[str] = (),
    payload: Sequence[str] = (),
    match_time: str = "match_time",
    tolerance_us: int | None = None,
    bucket_us: int = DEFAULT_BUCKET_US,
    prefix: str = "",
) -> DataFrame:
    """Left as-of join: every ``left`` row, repeats kept, with the fields of its match.

    The match is resolved once per distinct (``by``, ``on``) by :func:`asof_match`
    and joined back on those two columns, so repeated left rows cost one window
    row and a hot group of copies is split by adaptive skew-join handling rather
    than sitting in one window partition. Match fields are added as columns named
    ``prefix + field``; all are null when there is no match.
    """
    matches = asof_match(
        left,
        right,
        by=by,
        on=on,
        tie_break=tie_break,
        payload=payload,
        match_time=match_time,
        tolerance_us=tolerance_us,
        bucket_us=bucket_us,
    )
    fields = matches.schema["match"].dataType.fieldNames()
    # Left rows without a match get their nulls from the left join, so these needn't be shuffled.
    flat = matches.where(F.col("match").isNotNull()).select(
        F.col(by).alias("__by"),
        F.col(on).alias("__on"),
        *[F.col(f"match.{f}").alias(prefix + f) for f in fields],
    )
    # The match table grows with the left side, so it is never broadcast: a
    # merge join can spill, and adaptive execution splits a partition that a hot
    # group of repeated left rows makes too large.
    cond: Column = (left[by] == flat["__by"]) & (left[on] == flat["__on"])
    return left.join(flat.hint("merge"), cond, "left").drop("__by", "__on")
