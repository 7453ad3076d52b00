"""Column expressions shared by the operators; all run inside Spark's codegen."""

from .columns import (
    EPOCH,
    EPOCH_SECONDS,
    event_time,
    flag,
    logistic,
    nan_if_null,
    safe_ratio,
    seeded_unit,
    seeded_bucket,
    smoothed_rate,
)

__all__ = [
    "EPOCH",
    "EPOCH_SECONDS",
    "event_time",
    "flag",
    "logistic",
    "nan_if_null",
    "safe_ratio",
    "seeded_bucket",
    "seeded_unit",
    "smoothed_rate",
]
