"""Corpus tables and intermediate results on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import table_path
from ..sources.workspace import job_folder


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Stored:
    """Tables written once below ``spark.checkpoint.dir`` and read again.

    Writing cuts the lineage: a lost executor costs a reread, not a rerun. Each
    instance has a folder of its own; :meth:`drop` removes one of its tables
    when later steps no longer read it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = job_folder(spark, job, uuid.uuid4().hex)
        self._paths: dict[int, str] = {}

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{len(self._paths)}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = path
        return table

    def drop(self, table: DataFrame) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths[id(table)])
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
