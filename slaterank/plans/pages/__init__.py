"""Jobs that build result pages from one's own searches and catalog."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ...operators import slates as SL
from ...sources.outputs import output_folder, read_table, write_table
from ..common import impressions, listings, searches

PAGE_COLUMNS = ["search_id", "item_id", "position", "grade", "expected_click", "expected_book"]


def assign_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """A stable traffic bucket (of 100) and explore flag (10%) for every search."""
    return SL.assign_traffic(searches(spark, folder), "search_id", 100, 0.1, SL.DEFAULT_SEED)


def candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing of each search's market."""
    return SL.candidates(searches(spark, folder), listings(spark, folder))


def relevance_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grades 2/1/0 of every candidate by quality rank within its search's market."""
    return SL.relevance_grades(searches(spark, folder), listings(spark, folder))


def select_slate(spark: SparkSession, folder: str) -> DataFrame:
    """Each search's top-20 page: cheapest first, or shuffled on explore searches."""
    pages = SL.select_slate(searches(spark, folder), listings(spark, folder), SL.DEFAULT_K, SL.DEFAULT_SEED)
    return pages.select("search_id", "item_id", "position")


def expected_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Expected and logged clicks and bookings of every logged page."""
    return SL.expected_engagement(impressions(spark, folder))


def engagement_model_check(spark: SparkSession, folder: str) -> DataFrame:
    """Logged versus expected click and booking rates per traffic type and position."""
    return SL.engagement_model_check(impressions(spark, folder)).orderBy("is_explore", "position")


def market_candidate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Searches, listings and candidate pairs per market."""
    return SL.market_candidate_counts(searches(spark, folder), listings(spark, folder))


def build_result_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Build top-20 pages with grades and expected engagement; written partitioned by day."""
    pages = SL.build_result_pages(searches(spark, folder), listings(spark, folder))
    path = os.path.join(output_folder(spark, "result_pages", folder), "pages")
    write_table(pages, path, ("day",))
    return read_table(spark, path, PAGE_COLUMNS, schema=pages.schema)
