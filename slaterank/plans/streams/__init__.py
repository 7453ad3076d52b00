"""Streaming jobs over a folder of tables: each processes what has arrived and returns its result.

Progress and outputs live under the session's shared folder, one folder per
job and input, so calling a job again continues from its checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from ... import streaming as ST
from ...sources import table_path
from ...sources.outputs import output_folder, read_table, write_table
from ..common import CUT, impressions, train_rows


def _dirs(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    return table_path(folder, "impressions"), output_folder(spark, f"streams/{name}", folder)


def streaming_clean_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log into a clean, day-partitioned table and a quarantine table."""
    source, out = _dirs(spark, "clean_ingest", folder)
    ST.run_clean_ingest(spark, source, out)
    return ST.read_clean_ingest(spark, out)


def streaming_position_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Explore click rate per position, kept up to date from the stream."""
    source, out = _dirs(spark, "position_ctr", folder)
    ST.run_position_ctr(spark, source, out)
    return ST.read_position_ctr(spark, out).orderBy("position")


def streaming_item_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed item rates over training-day rows, kept up to date from the stream."""
    source, out = _dirs(spark, "item_statistics", folder)
    ST.run_item_statistics(spark, source, out, CUT)
    return ST.read_item_statistics(spark, out)


def streaming_daily_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily searches, impressions, clicks and bookings by event day, late rows included."""
    source, out = _dirs(spark, "daily_engagement", folder)
    ST.run_daily_engagement(spark, source, out)
    return ST.read_daily_engagement(spark, out).orderBy("day")


def streaming_user_prior_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Each streamed row's user prior click rate over the history received so far."""
    source, out = _dirs(spark, "user_prior_ctr", folder)
    ST.run_user_history(spark, source, out)
    return ST.read_user_prior_ctr(spark, out)


def streaming_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: rows, rows logged over an hour late, and the largest delay."""
    source, out = _dirs(spark, "late_arrivals", folder)
    ST.run_late_arrivals(spark, source, out)
    return ST.read_late_arrivals(spark, out).orderBy("day")
