"""Readers for the impression log, search requests and listing catalog.

Tables are Parquet. Readers return lazy DataFrames, so Spark prunes columns
and pushes filters such as ``day < 24`` down to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .schema import (
    IMPRESSION_SCHEMA,
    LISTING_SCHEMA,
    SEARCH_SCHEMA,
    require_columns,
    stage_columns,
)


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under folder ``base`` (``<base>/<name>.parquet``)."""
    return os.path.join(base, f"{name}.parquet")


def read_impressions(
    spark: SparkSession,
    path: str,
    stage: str | None = None,
    score_col: str | None = None,
) -> DataFrame:
    """Scan an impression log; with ``stage``, check the columns that stage needs.

    Rows come back as stored, copies included; extra columns pass through.
    """
    df = spark.read.parquet(path)
    if stage is not None:
        require_columns(df, stage_columns(stage, score_col))
    return df


def read_declared(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read ``path`` with a declared schema after checking the file's own schema.

    A missing or mistyped column fails here, naming the column, rather than
    as a Parquet conversion error during a later action.
    """
    found = spark.read.parquet(path)
    require_columns(found, schema.fieldNames(), {f.name: f.dataType for f in schema.fields})
    return spark.read.schema(schema).parquet(path)


def read_clean_schema_impressions(spark: SparkSession, path: str) -> DataFrame:
    """Impression log restricted to its fifteen declared columns, in declared order."""
    return read_declared(spark, path, IMPRESSION_SCHEMA)


def read_searches(spark: SparkSession, path: str) -> DataFrame:
    """Search requests with their declared columns."""
    return read_declared(spark, path, SEARCH_SCHEMA)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Listing catalog with its declared columns."""
    return read_declared(spark, path, LISTING_SCHEMA)
