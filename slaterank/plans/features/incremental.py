"""Item statistics maintained day by day in a stored table.

Each training day's counts per listing are upserted into the stored
counts; the store's ledger records merged days, so a rerun or a restart
after a stop never counts a day twice. After the last day the store equals
a full recomputation over the same days, whatever the merge order.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions import flag
from ...operators import signals as S
from ...operators.snapshots import SnapshotTable
from ...sources.outputs import output_folder
from ..common import CUT, impressions

COUNT_SCHEMA = "item_id long, n long, clicks long, bookings long"


def item_count_store(spark: SparkSession, path: str) -> SnapshotTable:
    return SnapshotTable(spark, path, ["item_id"], COUNT_SCHEMA)


def merge_day(store: SnapshotTable, log: DataFrame, day: int) -> bool:
    """Upsert one day's per-item counts; False when the day was merged before."""
    counts = S.item_counts(log.filter(F.col("day") == day))
    return store.upsert(counts, day, add=("n", "clicks", "bookings"))


def merge_days(store: SnapshotTable, log: DataFrame, days: list[int]) -> list[int]:
    """Merge ``days`` in order; return the days merged by this call.

    The pending days' counts come from one grouped scan of the log, kept
    while the days are merged one at a time.
    """
    done = store.applied()
    pending = [d for d in days if d not in done]
    if not pending:
        return []
    daily = (
        log.filter(F.col("day").isin(pending))
        .groupBy("day", "item_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(flag("clicked")).cast("long").alias("clicks"),
            F.sum(flag("booked")).cast("long").alias("bookings"),
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        merged = []
        for d in pending:
            counts = daily.filter(F.col("day") == d).drop("day")
            if store.upsert(counts, d, add=("n", "clicks", "bookings")):
                merged.append(d)
        return merged
    finally:
        daily.unpersist()


def incremental_item_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Merge training days 0..23 one at a time into the store and return its rates."""
    log = impressions(spark, folder, "item_statistics")
    store = item_count_store(spark, output_folder(spark, "item_count_store", folder))
    merge_days(store, log, list(range(CUT)))
    return S.rates_from_counts(store.read())
