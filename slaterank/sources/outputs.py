"""Writing job outputs so that a rerun replaces, never appends."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .workspace import job_folder


def input_tag(path: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    norm = os.path.normpath(path)
    return f"{os.path.basename(norm) or 'root'}-{hashlib.sha1(norm.encode()).hexdigest()[:10]}"


def output_folder(spark: SparkSession, job: str, source: str) -> str:
    """``<shared folder>/slaterank/<job>/<input tag>``."""
    return job_folder(spark, job, input_tag(source))


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing what an earlier run left there.

    Rows are first brought together by ``partition_by``, which leaves few files
    per value; large values are split over several tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(
    spark: SparkSession,
    path: str,
    columns: list[str] | None = None,
    fmt: str = "parquet",
    schema: str | StructType | None = None,
) -> DataFrame:
    """Read a table written by :func:`write_table`, optionally in a given column order.

    Text formats such as JSON need ``schema`` to read NaN and integer types back exactly,
    and partitioned tables need it because they have no files when they have no rows.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.select(*columns) if columns else df
