"""Jobs that train, apply and evaluate the click model, and the whole experiment."""

from __future__ import annotations

import hashlib
import os
import uuid
from dataclasses import asdict

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ...functions import flag
from ...operators import metrics as M
from ...operators import signals as S
from ...operators.ordering import value_ranks
from ...operators.split import split_counts
from ...sources import stage_columns, table_path
from ...sources.outputs import output_folder, read_table, write_table
from ..common import CUT, eval_rows, impressions, listings, searches, train_rows, with_popularity
from .backtest import backtest
from .experiment import SETTINGS_SCHEMA, ExperimentConfig, featured_log, run_experiment
from .serving import rank_markets

SCORED_COLUMNS = ["search_id", "item_id", "day", "grade", *S.FEATURE_COLS, "score"]
IMPORTANCE_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("importance", T.DoubleType()),
        T.StructField("trees", T.IntegerType()),
        T.StructField("train_rows", T.LongType()),
    ]
)


def _model_path(spark: SparkSession, folder: str, weighted: bool, cfg: ExperimentConfig) -> str:
    """Where the model for these settings and this state of the log is registered."""
    log = impressions(spark, folder, "experiment")
    row = F.xxhash64(*stage_columns("experiment")).cast("decimal(38,0)")
    state = tuple(map(str, log.agg(F.count("*"), F.sum(row)).first()))
    digest = hashlib.sha1(repr((asdict(cfg.model), cfg.cut, cfg.clip, state)).encode()).hexdigest()[:10]
    name = f"{'ips' if weighted else 'plain'}-{digest}"
    return os.path.join(output_folder(spark, "models", folder), name)


def _register(spark: SparkSession, model: PipelineModel, path: str, cfg: ExperimentConfig = ExperimentConfig()) -> None:
    """Save a model below ``path`` as the current one there, with the settings it was fitted with."""
    name = uuid.uuid4().hex
    model.write().save(os.path.join(path, name))
    # Registered last, so that a half-written model is never loaded.
    current = spark.createDataFrame([{"name": name, **cfg.settings()}], f"name string, {SETTINGS_SCHEMA}")
    current.write.mode("overwrite").parquet(os.path.join(path, "current"))


def _saved(spark: SparkSession, path: str) -> str | None:
    """Name of the model registered under ``path``, if there is one."""
    try:
        found = spark.read.parquet(os.path.join(path, "current")).first()
    except AnalysisException:
        return None
    return found["name"] if found else None


def tuned_model(spark: SparkSession, folder: str) -> tuple[PipelineModel, dict]:
    """The model that :func:`tune_reranker` saved for ``folder``, and its settings."""
    path = os.path.join(output_folder(spark, "models", folder), "tuned")
    settings = spark.read.parquet(os.path.join(path, "current")).first().asDict()
    return PipelineModel.load(os.path.join(path, settings.pop("name"))), settings


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """NDCG@10 and MRR of three orderings in the six days after days 12, 18 and 24, the model refitted each time."""
    log = impressions(spark, folder, "experiment")
    return backtest(log, (12, 18, 24), 6, output_folder(spark, "walk_forward_backtest", folder)).metrics


def ranking_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """The whole experiment with default parameters; returns the metrics table."""
    out = output_folder(spark, "experiment", folder)
    result = run_experiment(spark, table_path(folder, "impressions"), out, ExperimentConfig())
    return result.metrics


RESULT_SCHEMA = "section string, label string, metric string, value double"


__all__ = [
    "ExperimentConfig",
    "ranking_experiment",
    "run_experiment",
    "tuned_model",
    "walk_forward_backtest",
]
