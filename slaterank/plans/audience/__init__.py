"""Jobs about the people who search: their sessions, later bookings and numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ...operators import sessions as U
from ...operators.slates import distinct_searches
from ...sources.outputs import output_folder, read_table, write_table
from ..common import impressions, searches


def search_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's searches in sessions that end after 30 minutes without one, with impressions, clicks and bookings."""
    return U.search_sessions(distinct_searches(searches(spark, folder)), impressions(spark, folder))


def distinct_searchers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users in every span of days, from one small stored summary per day."""
    path = output_folder(spark, "daily_searchers", folder)
    return U.searchers_in_spans(store_daily_searchers(searches(spark, folder), path))


def store_daily_searchers(requests: DataFrame, path: str) -> DataFrame:
    """Store the summaries of the days in ``requests`` and return all stored ones.

    A day's summary replaces the one it had; summaries of other days stay as they are.
    """
    summaries = U.daily_searchers(requests)
    writer = summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(path)
    return read_table(requests.sparkSession, path, summaries.columns, schema=summaries.schema)
