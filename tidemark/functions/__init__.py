"""Column-level helpers: time arithmetic on ``TIMESTAMP_NTZ`` and missing-value rules."""

from tidemark.functions.columns import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    as_datetime,
    bucket_of,
    epoch_micros,
    finite_or_null,
    hour_grid,
    interval,
    is_non_finite,
    micros,
    micros_between,
    nan_to_null,
    ntz,
    on_step,
    trim_space,
)

__all__ = [
    "MICROS_PER_HOUR",
    "MICROS_PER_SECOND",
    "as_datetime",
    "bucket_of",
    "epoch_micros",
    "finite_or_null",
    "hour_grid",
    "interval",
    "is_non_finite",
    "micros",
    "micros_between",
    "nan_to_null",
    "ntz",
    "on_step",
    "trim_space",
]
