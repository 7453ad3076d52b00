"""Jobs about the log itself and the model features built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...functions import flag, safe_ratio, smoothed_rate
from ...operators import signals as S
from ...operators.split import split_counts
from ...sources import IMPRESSION_COLUMNS
from ...sources.outputs import output_folder, read_table, write_table
from ..common import CUT, impressions, listings, train_rows
from .incremental import incremental_item_statistics

__all__ = [
    "build_features",
    "cold_item_share",
    "feature_drift_by_split",
    "featured_log",
    "impression_log",
    "incremental_item_statistics",
    "item_cold_start",
    "item_statistics",
    "price_rank",
    "price_ratio",
    "serving_user_features",
    "temporal_split",
    "top_items_by_market",
    "user_prior_ctr",
    "user_skew_report",
]

FEATURE_OUTPUT = ["search_id", "user_id", "item_id", "day", *S.FEATURE_COLS]


def impression_log(spark: SparkSession, folder: str, stage: str = "experiment") -> DataFrame:
    """The log as stored, after checking the columns ``stage`` needs."""
    log = impressions(spark, folder, stage)
    extra = [c for c in log.columns if c not in IMPRESSION_COLUMNS]
    return log.select(*IMPRESSION_COLUMNS, *extra)


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct searches on training days (day < 24) and evaluation days."""
    return split_counts(impressions(spark, folder), CUT)


def item_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed click and booking rate per listing from training days."""
    log = impressions(spark, folder, "item_statistics")
    return S.item_statistics(train_rows(log))


def item_cold_start(spark: SparkSession, folder: str) -> DataFrame:
    """Item rates from day 0 only attached to every row; unseen listings are cold."""
    log = impressions(spark, folder, "item_statistics")
    stats = S.item_statistics(log.filter(F.col("day") < 1))
    return S.with_item_features(log, stats, cold_col="cold").select(
        "search_id", "item_id", "day", "item_ctr", "item_book_rate", "cold"
    )


def user_prior_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's smoothed click rate of its user over strictly earlier seconds."""
    log = impressions(spark, folder, "build_features")
    return S.with_user_history(log).select("search_id", "user_id", "item_id", "ts", "user_prior_ctr")


def price_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Price percentile of each row within its page, cheapest at 0."""
    log = impressions(spark, folder, "build_features")
    return S.with_price_rank(log).select("search_id", "item_id", "price", "price_rank")


def price_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's price over its page's mean price."""
    log = impressions(spark, folder, "build_features")
    return S.with_price_ratio(log).select("search_id", "item_id", "price", "price_ratio_search")


def featured_log(spark: SparkSession, folder: str) -> DataFrame:
    """The whole log with the five features, item rates fitted on training days."""
    log = impressions(spark, folder, "build_features")
    return S.build_features(log, S.item_statistics(train_rows(log)))


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    """The five model features on every row of the log."""
    return featured_log(spark, folder).select(*FEATURE_OUTPUT)


def feature_drift_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Count, nulls, mean, min and max of each feature on training and evaluation days."""
    feats = featured_log(spark, folder)
    side = F.when(F.col("day") < CUT, F.lit("train")).when(F.col("day") >= CUT, F.lit("eval"))
    aggs = []
    for i, f in enumerate(S.FEATURE_COLS):
        c = F.col(f)
        aggs += [
            F.count(c).alias(f"rows_{i}"),
            F.sum(flag(c.isNull())).cast("long").alias(f"nulls_{i}"),
            F.avg(c).alias(f"mean_{i}"),
            F.min(c).alias(f"min_{i}"),
            F.max(c).alias(f"max_{i}"),
        ]
    per_side = feats.select(side.alias("split"), *S.FEATURE_COLS).filter(F.col("split").isNotNull())
    summary = per_side.groupBy("split").agg(*aggs)
    rows = [
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f"rows_{i}").alias("rows"),
            F.col(f"nulls_{i}").alias("null_rows"),
            F.col(f"mean_{i}").alias("mean"),
            F.col(f"min_{i}").alias("min"),
            F.col(f"max_{i}").alias("max"),
        )
        for i, f in enumerate(S.FEATURE_COLS)
    ]
    return summary.select("split", F.inline(F.array(*rows)))


def cold_item_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per evaluation day, rows and distinct listings never seen on training days."""
    log = impressions(spark, folder, "item_statistics")
    seen = train_rows(log).select("item_id").distinct().withColumn("_seen", F.lit(True))
    rows = log.filter(F.col("day") >= CUT).join(seen, "item_id", "left")
    cold = F.col("_seen").isNull()
    return (
        rows.groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(flag(cold)).cast("long").alias("cold_rows"),
            F.count_distinct(F.when(cold, F.col("item_id"))).alias("cold_items"),
        )
        .withColumn("cold_share", safe_ratio(F.col("cold_rows"), F.col("rows")))
        .orderBy("day")
    )


def top_items_by_market(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ten listings with the highest training-day click rate in each market."""
    log = impressions(spark, folder, "item_statistics")
    stats = S.item_statistics(train_rows(log))
    catalog = listings(spark, folder).select("item_id", "city_id", "title")
    ranked = stats.join(catalog, "item_id").withColumn(
        "item_rank",
        F.row_number().over(
            Window.partitionBy("city_id").orderBy(F.col("item_ctr").desc(), F.col("item_id").asc())
        ),
    )
    return ranked.filter(F.col("item_rank") <= top).select(
        "city_id", "item_rank", "item_id", "item_ctr", "item_book_rate", "title"
    )


def serving_user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's click rate over the whole log, as served to their next search."""
    log = impressions(spark, folder, "build_features")
    a, b = S.USER_CTR_PRIOR
    return (
        log.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(flag("clicked")).cast("long").alias("clicks"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("user_prior_ctr", smoothed_rate(F.col("clicks"), F.col("rows"), a, b))
    )



def user_skew_report(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The heaviest users by rows, with their distinct seconds and largest day block.

    ``largest_block_seconds`` is the most distinct seconds a user has in one
    day: the row count of the biggest window partition of the user-history
    prefix sums, which is what bounds per-task work there.
    """
    log = impressions(spark, folder, "build_features")
    per_second = log.groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    per_block = per_second.groupBy(
        "user_id", F.floor(F.col("ts") / F.lit(S.HISTORY_BLOCK_SECONDS)).alias("block")
    ).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("seconds"))
    per_user = per_block.groupBy("user_id").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("seconds").cast("long").alias("seconds"),
        F.count(F.lit(1)).alias("days"),
        F.max("seconds").cast("long").alias("largest_block_seconds"),
    )
    total = per_user.agg(F.sum("rows")).scalar()
    leaders = per_user.orderBy(F.col("rows").desc(), F.col("user_id").asc()).limit(top)
    # The leaders are at most ``top`` rows, so this window is tiny.
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("user_id").asc()))
    return leaders.select(
        rank.alias("user_rank"),
        "user_id",
        "rows",
        (F.col("rows") / total).alias("share"),
        "seconds",
        "days",
        "largest_block_seconds",
    )
