"""Reading the impression log as a stream.

The log lands as Parquet files in arrival order. The stream uses the
declared schema (no inference) and bounds its de-duplication state with a
watermark: a redelivered copy arrives within a few days of the first, so a
key only has to be remembered for that long.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources import IMPRESSION_SCHEMA

KEYS = ["search_id", "item_id"]
# Copies of a row arrive at most three days after the first.
COPY_DELAY = "3 days"


def stream_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are, one file as a glob."""
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, f"[{name[0]}]{name[1:]}")
    return path


def impression_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The impression log at ``path`` (folder or file) as a stream with the declared schema."""
    reader = spark.readStream.schema(IMPRESSION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def deduplicated(stream: DataFrame, time_col: str = "logged_at", delay: str = COPY_DELAY) -> DataFrame:
    """Keep the first arrival of each ``(search_id, item_id)``; copies within ``delay`` are dropped."""
    return stream.withWatermark(time_col, delay).dropDuplicatesWithinWatermark(KEYS)
