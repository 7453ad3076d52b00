"""Defaults and table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.signals import item_statistics, with_item_features
from ..operators.split import DEFAULT_DAYS, DEFAULT_TRAIN_FRAC, train_cut
from ..sources import read_impressions, read_listings, read_searches, table_path

DAYS = DEFAULT_DAYS
TRAIN_FRAC = DEFAULT_TRAIN_FRAC
CUT = train_cut(DAYS, TRAIN_FRAC)


def impressions(spark: SparkSession, folder: str, stage: str | None = None) -> DataFrame:
    score = "prod_score" if stage == "metrics" else None
    return read_impressions(spark, table_path(folder, "impressions"), stage, score)


def searches(spark: SparkSession, folder: str) -> DataFrame:
    return read_searches(spark, table_path(folder, "searches"))


def listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_listings(spark, table_path(folder, "listings"))


def train_rows(log: DataFrame, cut: int = CUT) -> DataFrame:
    return log.filter(F.col("day") < cut)


def eval_rows(log: DataFrame, cut: int = CUT) -> DataFrame:
    return log.filter(F.col("day") >= cut)


def with_popularity(rows: DataFrame, log: DataFrame, cut: int = CUT) -> DataFrame:
    """Attach ``item_ctr``/``item_book_rate`` from training days; cold listings get the prior."""
    return with_item_features(rows, item_statistics(train_rows(log, cut)))
