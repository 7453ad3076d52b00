"""What users did around a search: sessions, later bookings, and how many users there were.

Accounts differ widely: a reseller may hold a tenth of all requests. Its requests
are ordered within blocks of time, so that they are spread over tasks, and only
one row per block is carried on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .signals import HISTORY_BLOCK_SECONDS

SESSION_GAP_SECONDS = 1_800
WEEK_SECONDS = 604_800
SKETCH_LOG2_SIZE = 16


def session_starts(requests: DataFrame, gap: int = SESSION_GAP_SECONDS, block_seconds: int = HISTORY_BLOCK_SECONDS) -> DataFrame:
    """``user_id, ts, start_ts`` of every second in which a user searched.

    A session goes on while the next request comes at most ``gap`` seconds later.
    """
    seconds = requests.select("user_id", "ts").where("user_id is not null and ts is not null").distinct()
    seconds = seconds.withColumn("_block", F.floor(F.col("ts") / block_seconds))
    inside = Window.partitionBy("user_id", "_block").orderBy("ts")
    # The first second of a block is compared with the last one of the user's block before.
    seconds = seconds.withColumn("_before", F.lag("ts").over(inside))
    begins = F.when(F.col("ts") - F.col("_before") > gap, F.col("ts"))
    blocks = seconds.groupBy("user_id", "_block").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.max(begins).alias("_begun")
    )
    by_block = Window.partitionBy("user_id").orderBy("_block")
    idle = F.col("_first") - F.lag("_last").over(by_block)
    blocks = blocks.withColumn("_opens", F.when(F.coalesce(idle > gap, F.lit(True)), F.col("_first")))
    earlier = by_block.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_open", F.coalesce("_opens", F.max(F.coalesce("_begun", "_opens")).over(earlier)))
    begun = F.max(begins).over(inside)
    return seconds.withColumn("_begun_here", begun).join(blocks.select("user_id", "_block", "_open"), ["user_id", "_block"]).select(
        "user_id", "ts", F.coalesce("_begun_here", "_open").alias("start_ts")
    )


def search_sessions(requests: DataFrame, log: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session of a user, with what its pages showed and what came of them.

    ``requests`` has one row per search. Copies of an impression count once, and
    null outcomes as none. ``seconds_to_click`` leads to the first request with a click.
    """
    def shown(condition: str):
        return F.size(F.collect_set(F.when(F.expr(condition), F.col("item_id")))).cast("long")

    pages = log.groupBy("search_id").agg(
        shown("true").alias("impressions"), shown("clicked").alias("clicks"), shown("booked").alias("bookings")
    )
    outcomes = ["impressions", "clicks", "bookings"]
    placed = requests.select("search_id", "user_id", "city_id", "ts").join(pages, "search_id", "left")
    placed = placed.join(session_starts(requests, gap), ["user_id", "ts"])
    return placed.groupBy("user_id", "start_ts").agg(
        F.max("ts").alias("end_ts"),
        F.count("*").alias("searches"),
        F.count_distinct("city_id").alias("markets"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in outcomes],
        (F.min(F.when(F.col("clicks") > 0, F.col("ts"))) - F.col("start_ts")).alias("seconds_to_click"),
    )


def booking_labels(log: DataFrame, within: int = WEEK_SECONDS) -> DataFrame:
    """Every click with whether its user booked that listing within ``within`` seconds, and after how many.

    ``log`` has no copies. The label is null while the log ends before the time is
    over. Later searches can only fill in such nulls.
    """
    ends = log.agg(F.max("ts")).scalar()
    known = F.col("booked") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    later = Window.partitionBy("user_id", "item_id").orderBy(F.desc("ts")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    wait = F.min(F.when(known, F.col("ts"))).over(later) - F.col("ts")
    clicks = log.where("clicked or booked").withColumn("_wait", wait).where("clicked")
    in_time = F.when(F.col("_wait") <= within, F.col("_wait"))
    return clicks.select(
        "search_id",
        "item_id",
        "user_id",
        "ts",
        F.when(in_time.isNotNull(), True).when(F.col("ts") + within <= ends, False).alias("booked_in_week"),
        in_time.alias("seconds_to_booking"),
    )


def daily_searchers(requests: DataFrame) -> DataFrame:
    """``day, users``: a mergeable summary of each day's users, 64 KB at most however many they are."""
    return requests.where("day is not null").groupBy("day").agg(F.hll_sketch_agg("user_id", SKETCH_LOG2_SIZE).alias("users"))


def searchers_in_spans(summaries: DataFrame) -> DataFrame:
    """Distinct users between any two days that have a summary, within 2% of the exact count.

    Summaries are merged day by day from each first day on, so a span costs one merge.
    """
    firsts = summaries.select(F.col("day").alias("first_day"))
    spans = firsts.join(summaries.withColumnRenamed("day", "last_day"), F.col("first_day") <= F.col("last_day"))
    so_far = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.select(
        "first_day",
        "last_day",
        F.count("*").over(so_far).alias("days"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(so_far)).cast("double").alias("searchers"),
    )
