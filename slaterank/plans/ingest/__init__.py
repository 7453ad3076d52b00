"""Jobs that ingest and audit raw logs: copies, broken rows and pages, traffic checks."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...functions import flag, safe_ratio
from ...operators import signals as S
from ...operators.slates import distinct_searches
from ...sources import IMPRESSION_COLUMNS, read_clean_schema_impressions, table_path
from ...sources.outputs import output_folder, read_table, write_table
from ..common import impressions, searches, train_rows

TRAINING_LOG_COLUMNS = [*IMPRESSION_COLUMNS, "ips_weight", *S.FEATURE_COLS]


def clean_log_folder(spark: SparkSession, folder: str) -> str:
    """Where the clean log of ``folder`` and its side tables are written."""
    return output_folder(spark, "clean_log", folder)


def explore_traffic_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: requests, explore requests, unknown assignments and the explore share."""
    s = distinct_searches(searches(spark, folder))
    return (
        s.groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(flag("is_explore")).cast("long").alias("explore"),
            F.sum(flag(F.col("is_explore").isNull())).cast("long").alias("unknown"),
        )
        .withColumn("explore_share", safe_ratio(F.col("explore"), F.col("requests") - F.col("unknown")))
        .orderBy("day")
    )


def top_users_by_searches(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The most active searchers, their share of requests and requests sharing a second."""
    s = distinct_searches(searches(spark, folder))
    per_second = s.groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    per_user = per_second.groupBy("user_id").agg(
        F.sum("n").alias("requests"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0))).alias("same_second"),
    )
    total = per_user.agg(F.sum("requests")).scalar()
    leaders = per_user.orderBy(F.col("requests").desc(), F.col("user_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("user_id").asc()))
    return leaders.select(
        rank.alias("user_rank"),
        "user_id",
        "requests",
        (F.col("requests") / total).alias("share"),
        F.col("same_second").cast("long").alias("same_second"),
    )


def zero_result_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Per request day: requests, those with a page, those without, and orphan pages."""
    requests = searches(spark, folder).select("search_id", "day").distinct()
    shown = impressions(spark, folder).select("search_id", F.col("day").alias("page_day")).distinct()
    has_page = shown.select("search_id").distinct().withColumn("_page", F.lit(True))
    per_request = requests.join(has_page, "search_id", "left")
    per_day = per_request.groupBy("day").agg(
        F.count_distinct("search_id").alias("requests"),
        F.count_distinct(F.when(F.col("_page"), F.col("search_id"))).alias("with_page"),
    )
    orphans = (
        shown.join(requests.select("search_id").distinct(), "search_id", "left_anti")
        .groupBy(F.col("page_day").alias("day"))
        .agg(F.count_distinct("search_id").alias("orphan_pages"))
    )
    return (
        per_day.join(orphans, "day", "left")
        .select(
            "day",
            "requests",
            "with_page",
            (F.col("requests") - F.col("with_page")).alias("no_page"),
            safe_ratio(F.col("requests") - F.col("with_page"), F.col("requests")).alias("no_page_share"),
            F.coalesce(F.col("orphan_pages"), F.lit(0)).cast("long").alias("orphan_pages"),
        )
        .orderBy("day")
    )
