"""What the click model knows about a shown listing: five numbers per row.

:func:`item_statistics` counts outcomes per listing, :func:`user_history` counts
them per user up to each second, and the price functions look at one page.
:func:`build_features` puts them together.

An account with a large share of the log would fill one task if its rows were
summed in a single window. They are therefore reduced to one row per user and
second, summed inside (user, day) blocks, and only the blocks' totals are
carried from day to day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import flag, smoothed_rate

# Model features, in the order the click model reads them.
FEATURE_COLS = ["item_ctr", "item_book_rate", "user_prior_ctr", "price_rank", "price_ratio_search"]

# Beta priors (successes, trials) of the smoothed rates.
ITEM_CTR_PRIOR = (2.0, 40.0)
ITEM_BOOK_PRIOR = (1.0, 80.0)
USER_CTR_PRIOR = (1.0, 20.0)

# Seconds per block of the user-history prefix sum.
HISTORY_BLOCK_SECONDS = 86_400


def item_counts(train: DataFrame) -> DataFrame:
    """Rows, clicks and bookings per ``item_id``; null outcomes count as rows."""
    return train.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(flag("clicked")).cast("long").alias("clicks"),
        F.sum(flag("booked")).cast("long").alias("bookings"),
    )


def rates_from_counts(counts: DataFrame) -> DataFrame:
    """Add ``item_ctr`` and ``item_book_rate`` to per-item counts."""
    return counts.withColumns(
        {
            "item_ctr": smoothed_rate(F.col("clicks"), F.col("n"), *ITEM_CTR_PRIOR),
            "item_book_rate": smoothed_rate(F.col("bookings"), F.col("n"), *ITEM_BOOK_PRIOR),
        }
    )


def item_statistics(train: DataFrame) -> DataFrame:
    """Smoothed click rate and per-impression booking rate per listing.

    ``item_ctr = (clicks + 2) / (n + 40)``; ``item_book_rate = (bookings + 1) / (n + 80)``.
    Explore and exploit rows pool, and ``ips_weight`` is ignored.
    """
    return rates_from_counts(item_counts(train)).select("item_id", "item_ctr", "item_book_rate")


def with_item_features(log: DataFrame, item_stats: DataFrame, cold_col: str | None = None) -> DataFrame:
    """Attach ``item_ctr`` and ``item_book_rate``; unseen listings get the prior rates.

    The statistics are joined without a broadcast hint: adaptive execution
    broadcasts them when their measured size is small and keeps a shuffle
    join, with skew splitting, when the catalog is large.
    """
    stats = item_stats.select(
        "item_id", "item_ctr", "item_book_rate", F.lit(True).alias("_has_item_stats")
    )
    out = log.drop("item_ctr", "item_book_rate").join(stats, "item_id", "left")
    out = out.withColumns(
        {
            "item_ctr": F.coalesce(F.col("item_ctr"), F.lit(ITEM_CTR_PRIOR[0] / ITEM_CTR_PRIOR[1])),
            "item_book_rate": F.coalesce(
                F.col("item_book_rate"), F.lit(ITEM_BOOK_PRIOR[0] / ITEM_BOOK_PRIOR[1])
            ),
        }
    )
    if cold_col is not None:
        out = out.withColumn(cold_col, F.col("_has_item_stats").isNull())
    return out.drop("_has_item_stats")


def user_history(log: DataFrame, block_seconds: int = HISTORY_BLOCK_SECONDS) -> DataFrame:
    """One row per ``(user_id, ts)`` with the user's rows and clicks in earlier seconds.

    Columns: ``user_id, ts, prior_rows, prior_clicks``. Work per window
    partition is bounded by the seconds in one block, whatever the user's volume.
    """
    per_second = log.groupBy("user_id", "ts").agg(
        F.count(F.lit(1)).alias("n"), F.sum(flag("clicked")).alias("c")
    )
    return history_from_counts(per_second, block_seconds)


def history_from_counts(per_second: DataFrame, block_seconds: int = HISTORY_BLOCK_SECONDS) -> DataFrame:
    """Prefix sums over per-(user, second) counts ``user_id, ts, n, c``.

    Returns ``user_id, ts, prior_rows, prior_clicks`` where the priors cover
    the user's strictly earlier seconds. ``ts`` is integer seconds, or a
    timestamp, which is ordered by its microseconds ("earlier" then means an
    earlier microsecond).
    """
    ts_type = per_second.schema["ts"].dataType
    if isinstance(ts_type, (T.TimestampType, T.TimestampNTZType)):
        t, unit = F.unix_micros(F.col("ts").cast("timestamp")), 1_000_000
    else:
        t, unit = F.col("ts").cast("long"), 1
    per_second = per_second.withColumn("_t", t).withColumn(
        "block", F.floor(F.col("_t") / F.lit(block_seconds * unit)).cast("long")
    )
    in_block = Window.partitionBy("user_id", "block").orderBy("_t").rangeBetween(
        Window.unboundedPreceding, -1
    )
    # Rows without a time join nothing; leaving them out here lets both uses below share one exchange.
    per_second = per_second.where("user_id IS NOT NULL AND block IS NOT NULL").withColumns(
        {
            "n_in_block": F.coalesce(F.sum("n").over(in_block), F.lit(0)),
            "c_in_block": F.coalesce(F.sum("c").over(in_block), F.lit(0)),
        }
    )
    per_block = per_second.groupBy("user_id", "block").agg(
        F.sum("n").alias("block_n"), F.sum("c").alias("block_c")
    )
    before = Window.partitionBy("user_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select(
        "user_id",
        "block",
        F.coalesce(F.sum("block_n").over(before), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("block_c").over(before), F.lit(0)).alias("c_before"),
    )
    return per_second.join(per_block, ["user_id", "block"]).select(
        "user_id",
        "ts",
        (F.col("n_before") + F.col("n_in_block")).cast("long").alias("prior_rows"),
        (F.col("c_before") + F.col("c_in_block")).cast("long").alias("prior_clicks"),
    )


def user_prior_ctr_table(log: DataFrame, block_seconds: int = HISTORY_BLOCK_SECONDS) -> DataFrame:
    """``user_id, ts, user_prior_ctr`` for every distinct (user, second) of ``log``."""
    return user_history(log, block_seconds).select(
        "user_id",
        "ts",
        smoothed_rate(F.col("prior_clicks"), F.col("prior_rows"), *USER_CTR_PRIOR).alias("user_prior_ctr"),
    )


def with_user_history(
    log: DataFrame, block_seconds: int = HISTORY_BLOCK_SECONDS, history: DataFrame | None = None
) -> DataFrame:
    """Attach ``user_prior_ctr = (earlier clicks + 1) / (earlier rows + 20)``.

    "Earlier" means the same user's rows with ``ts <= ts - 1`` in ``log``
    (integer seconds; a timestamp ``ts`` is compared by microsecond); with no
    such rows the value is the prior, 0.05. ``ts`` must not be null.
    ``history`` is the log to look back on if ``log`` is only a part of it.
    """
    table = user_prior_ctr_table(log if history is None else history, block_seconds)
    return log.drop("user_prior_ctr").join(table, ["user_id", "ts"], "left")


def _page() -> Window:
    return Window.partitionBy("search_id")


def with_price_rank(log: DataFrame) -> DataFrame:
    """``price_rank = (rank - 1) / (n - 1)`` by price within the page, cheapest at 0.

    Ties share the lowest rank, a null price sorts first, a one-row page gets 0.
    """
    return log.withColumn("price_rank", F.percent_rank().over(_page().orderBy(F.col("price").asc_nulls_first())))


def with_price_ratio(log: DataFrame) -> DataFrame:
    """``price_ratio_search = price / mean page price`` over non-null prices.

    It is 1 when the mean is 0 and null when the price or the mean is null.
    """
    mean = F.avg("price").over(_page())
    ratio = (
        F.when(F.col("price").isNull() | mean.isNull(), F.lit(None).cast("double"))
        .when(mean == 0, F.lit(1.0))
        .otherwise(F.col("price") / mean)
    )
    return log.withColumn("price_ratio_search", ratio)


def build_features(
    log: DataFrame,
    item_stats: DataFrame,
    block_seconds: int = HISTORY_BLOCK_SECONDS,
    history: DataFrame | None = None,
) -> DataFrame:
    """Attach the five model features to every row of ``log``.

    User history must cover every earlier second, as at serving time: where
    ``log`` holds some days only, pass the whole log as ``history``. Pages must
    be whole in ``log``.
    """
    out = with_item_features(log, item_stats)
    out = with_user_history(out, block_seconds, history)
    return with_price_ratio(with_price_rank(out))
