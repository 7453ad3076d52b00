"""Continuous versions of the log jobs, on Structured Streaming.

Every job reads the impression log as a stream, drops redelivered copies,
and keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off, losing and repeating nothing. What it has to remember lies
on the executors' disks, not on their heap. Row outputs use Spark's
file sink (exactly-once through its commit log). Aggregates are kept in
Spark's state store and each micro-batch's updated rows are upserted into a
:class:`~slaterank.operators.snapshots.SnapshotTable` under the batch id,
so a replayed batch is never applied twice.

``run_*`` functions process what has arrived and return; ``read_*``
functions return the current result.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ..functions import EPOCH_SECONDS, event_time, flag, safe_ratio, smoothed_rate
from ..operators import propensity as P
from ..operators import quality as Q
from ..operators import signals as S
from ..operators.snapshots import SnapshotTable
from ..sources import IMPRESSION_COLUMNS, IMPRESSION_SCHEMA
from .source import deduplicated, impression_stream

# Late rows are accepted up to four days after their search.
EVENT_DELAY = "4 days"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
# Tasks that write one day's rows of a micro-batch, each to a file of its own.
WRITERS_PER_DAY = 8


def _finish(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {err}")


def _start(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query that keeps its state on local disk; a restarted one stays with the store it began with.

    Spark's default store holds every remembered key on the executors' heap.
    A query copies the session's settings when it starts, so they are put back.
    """
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _to_files(df: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, df.sparkSession)


def _to_batches(df: DataFrame, store: Callable[[DataFrame, int], None], checkpoint: str, mode: str) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    return _start(writer, df.sparkSession)


def _to_table(df: DataFrame, table: SnapshotTable, checkpoint: str) -> StreamingQuery:
    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, int(batch_id))

    return _to_batches(df, upsert, checkpoint, "update")


# Clean ingest -------------------------------------------------------------


INGESTED = StructType([*IMPRESSION_SCHEMA.fields, StructField("reason", StringType()), StructField("accepted", BooleanType())])


def run_clean_ingest(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Append first arrivals to ``log``: by day, those that break no rule below ``accepted=true``, others with a reason.

    One query writes both, so copies are looked for once. Rows are brought
    together by day first: otherwise each task would write a file for every day.
    """
    rows = Q.with_quarantine_reason(deduplicated(impression_stream(spark, source, max_files_per_trigger)))
    rows = rows.withColumn("accepted", F.col("reason").isNull())
    by_day = rows.repartition("day", F.pmod(F.hash("search_id"), F.lit(WRITERS_PER_DAY)))
    _finish(_to_files(by_day, os.path.join(out_dir, "log"), os.path.join(out_dir, "_checkpoints", "log"), ("accepted", "day")))


def read_clean_ingest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accepted rows so far."""
    return _ingested(spark, out_dir).filter("accepted").select(*IMPRESSION_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows so far that break a rule of the log, each with its ``reason``."""
    return _ingested(spark, out_dir).filter("NOT accepted").select(*IMPRESSION_COLUMNS, "reason")


def _ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(INGESTED).parquet(os.path.join(out_dir, "log"))


# Explore position CTR ------------------------------------------------------


def run_position_ctr(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Keep explore impressions, clicks and known outcomes per position."""
    rows = deduplicated(impression_stream(spark, source, max_files_per_trigger)).filter(F.col("is_explore"))
    agg = rows.groupBy("position").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.sum(flag("clicked")).cast("long").alias("clicks"),
        F.count("clicked").alias("known"),
    )
    table = SnapshotTable(spark, os.path.join(out_dir, "table"), ["position"], "position int, impressions long, clicks long, known long")
    _finish(_to_table(agg, table, os.path.join(out_dir, "_checkpoints", "agg")))


def read_position_ctr(spark: SparkSession, out_dir: str) -> DataFrame:
    table = SnapshotTable(spark, os.path.join(out_dir, "table"), ["position"], "position int, impressions long, clicks long, known long")
    return table.read().select(
        "position", safe_ratio(F.col("clicks"), F.col("known")).alias("ctr"), "impressions"
    )


# Item statistics -----------------------------------------------------------

ITEM_SCHEMA = "item_id long, n long, clicks long, bookings long"


def run_item_statistics(
    spark: SparkSession, source: str, out_dir: str, cut: int, max_files_per_trigger: int | None = None
) -> None:
    """Keep per-listing counts of training-day rows (day < ``cut``), however late they arrive."""
    rows = deduplicated(impression_stream(spark, source, max_files_per_trigger)).filter(F.col("day") < cut)
    agg = S.item_counts(rows)
    table = SnapshotTable(spark, os.path.join(out_dir, "table"), ["item_id"], ITEM_SCHEMA)
    _finish(_to_table(agg, table, os.path.join(out_dir, "_checkpoints", "agg")))


def read_item_statistics(spark: SparkSession, out_dir: str) -> DataFrame:
    table = SnapshotTable(spark, os.path.join(out_dir, "table"), ["item_id"], ITEM_SCHEMA)
    return S.rates_from_counts(table.read()).select("item_id", "item_ctr", "item_book_rate")


# Daily engagement ------------------------------------------------------------

DAY_SCHEMA = "day int, impressions long, clicks long, bookings long"
DAY_SEARCH_SCHEMA = "day int, searches long"


def run_daily_engagement(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Per event day: impressions, clicks and bookings, and distinct searches.

    The watermark is on the search's own time, four days behind, so rows up
    to four days late still update their day.
    """

    def stream() -> DataFrame:
        return impression_stream(spark, source, max_files_per_trigger).withColumn("event_time", event_time())

    rows = deduplicated(stream(), "event_time", EVENT_DELAY).groupBy("day").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.sum(flag("clicked")).cast("long").alias("clicks"),
        F.sum(flag("booked")).cast("long").alias("bookings"),
    )
    searches = (
        stream()
        .withWatermark("event_time", EVENT_DELAY)
        .dropDuplicatesWithinWatermark(["search_id"])
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    row_table = SnapshotTable(spark, os.path.join(out_dir, "rows"), ["day"], DAY_SCHEMA)
    search_table = SnapshotTable(spark, os.path.join(out_dir, "searches"), ["day"], DAY_SEARCH_SCHEMA)
    _finish(
        _to_table(rows, row_table, os.path.join(out_dir, "_checkpoints", "rows")),
        _to_table(searches, search_table, os.path.join(out_dir, "_checkpoints", "searches")),
    )


def read_daily_engagement(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = SnapshotTable(spark, os.path.join(out_dir, "rows"), ["day"], DAY_SCHEMA).read()
    searches = SnapshotTable(spark, os.path.join(out_dir, "searches"), ["day"], DAY_SEARCH_SCHEMA).read()
    return rows.join(searches, "day", "left").select(
        "day",
        F.coalesce(F.col("searches"), F.lit(0)).cast("long").alias("searches"),
        "impressions",
        "clicks",
        "bookings",
        safe_ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
    )


# User prior click rate -------------------------------------------------------

ARRIVAL_SCHEMA = "search_id long, item_id long, user_id long, ts long, clicked boolean"
SECOND_SCHEMA = "user_id long, ts long, n long, c long"


def _user_seconds(spark: SparkSession, out_dir: str) -> SnapshotTable:
    return SnapshotTable(spark, os.path.join(out_dir, "user_seconds"), ["user_id", "ts"], SECOND_SCHEMA)


def run_user_history(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Append first-arrival rows to ``arrivals`` and add their row and click counts to each (user, second).

    One query does both: a micro-batch's rows are written to a folder of their
    own, and counted from there. A replayed batch replaces its folder and is
    not counted again. Only keys of rows are remembered, for four days.
    """
    stream = impression_stream(spark, source, max_files_per_trigger).withColumn("event_time", event_time())
    rows = deduplicated(stream, "event_time", EVENT_DELAY).select("search_id", "item_id", "user_id", "ts", "clicked")
    table = _user_seconds(spark, out_dir)

    def store(batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(out_dir, "arrivals", f"batch={int(batch_id)}")
        batch.write.mode("overwrite").parquet(path)
        arrived = spark.read.schema(ARRIVAL_SCHEMA).parquet(path)
        if not arrived.isEmpty():
            counts = arrived.groupBy("user_id", "ts").agg(F.count("*").alias("n"), F.sum(flag("clicked")).cast("long").alias("c"))
            table.upsert(counts, int(batch_id), add=("n", "c"))

    _finish(_to_batches(rows, store, os.path.join(out_dir, "_checkpoints", "arrivals"), "append"))


def read_user_prior_ctr(spark: SparkSession, out_dir: str) -> DataFrame:
    """Prior click rate of every row so far: late history reaches every later search."""
    history = S.history_from_counts(_user_seconds(spark, out_dir).read())
    rows = spark.read.schema(ARRIVAL_SCHEMA).parquet(os.path.join(out_dir, "arrivals"))
    return rows.join(history, ["user_id", "ts"], "left").select(
        "search_id",
        "item_id",
        "user_id",
        "ts",
        smoothed_rate(F.col("prior_clicks"), F.col("prior_rows"), *S.USER_CTR_PRIOR).alias("user_prior_ctr"),
    )


# IPS weights ------------------------------------------------------------------


def run_ips_weights(
    spark: SparkSession,
    source: str,
    out_dir: str,
    curve: P.PropensityCurve,
    clip: float = P.DEFAULT_CLIP,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append each first-arrival row with its weight under a fixed curve."""
    rows = deduplicated(impression_stream(spark, source, max_files_per_trigger))
    weighted = P.add_ips_weights(rows, curve, clip).select("search_id", "item_id", "position", "clicked", "ips_weight")
    _finish(_to_files(weighted, os.path.join(out_dir, "rows"), os.path.join(out_dir, "_checkpoints", "rows")))


def read_ips_weights(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "rows"))


# Late arrivals -----------------------------------------------------------------

LATE_SCHEMA = "day int, rows long, late_rows long, max_delay_micros long"


def run_late_arrivals(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Per event day: rows, rows logged over an hour after their search, and the largest delay."""
    rows = deduplicated(impression_stream(spark, source, max_files_per_trigger))
    delay = F.unix_micros(F.col("logged_at")) - (F.lit(EPOCH_SECONDS) + F.col("ts")) * F.lit(1_000_000)
    agg = rows.withColumn("_delay", delay).groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(flag(F.col("_delay") > F.lit(3_600_000_000))).cast("long").alias("late_rows"),
        F.max("_delay").alias("max_delay_micros"),
    )
    table = SnapshotTable(spark, os.path.join(out_dir, "table"), ["day"], LATE_SCHEMA)
    _finish(_to_table(agg, table, os.path.join(out_dir, "_checkpoints", "agg")))


def read_late_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    table = SnapshotTable(spark, os.path.join(out_dir, "table"), ["day"], LATE_SCHEMA)
    return table.read().select(
        "day",
        "rows",
        "late_rows",
        F.floor(F.col("max_delay_micros") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )
