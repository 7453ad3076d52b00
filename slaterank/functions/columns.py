"""Small column-expression builders.

Everything here returns a ``Column`` made of built-in functions, so the
expressions are compiled by whole-stage codegen and never leave the JVM.
Divisions are guarded because Spark's ANSI mode raises on division by zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start of day 0 of the log (UTC): ``ts`` counts seconds from here.
EPOCH = "2026-03-02 00:00:00"
EPOCH_SECONDS = 1_772_409_600


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(ts: str | Column = "ts") -> Column:
    """The search's second as a timestamp: day-0 start plus ``ts`` seconds."""
    return F.timestamp_seconds(F.lit(EPOCH_SECONDS) + _col(ts))


def flag(c: str | Column) -> Column:
    """1 where the boolean is true, 0 where false or null."""
    return F.when(_col(c), F.lit(1)).otherwise(F.lit(0))


def smoothed_rate(successes: Column, trials: Column, prior_successes: float, prior_trials: float) -> Column:
    """Beta-smoothed rate ``(successes + a) / (trials + b)``."""
    return (successes.cast("double") + F.lit(float(prior_successes))) / (
        trials.cast("double") + F.lit(float(prior_trials))
    )


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, null when ``den`` is null or zero."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double")
    )


def nan_if_null(c: Column) -> Column:
    """Replace a null double with NaN (an average over nothing)."""
    return F.coalesce(c.cast("double"), F.lit(float("nan")))


def logistic(x: Column) -> Column:
    """The logistic function 1 / (1 + e^-x)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def _seeded_hash(seed: int, salt: str, *keys: str | Column) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[_col(k) for k in keys])


def seeded_unit(seed: int, salt: str, *keys: str | Column) -> Column:
    """A number in [0, 1) that depends only on the seed, the salt and the keys.

    Unlike ``rand``, it does not change with partitioning or row order.
    """
    return F.pmod(_seeded_hash(seed, salt, *keys), F.lit(1 << 52)).cast("double") / F.lit(
        float(1 << 52)
    )


def seeded_bucket(seed: int, salt: str, n_buckets: int, *keys: str | Column) -> Column:
    """A bucket in [0, n_buckets) that depends only on the seed, the salt and the keys."""
    return F.pmod(_seeded_hash(seed, salt, *keys), F.lit(int(n_buckets))).cast("int")
