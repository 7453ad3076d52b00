"""The whole counterfactual ranking experiment on an impression log.

Steps: check the log's columns; split by day; fit the propensity curve and
item statistics on training days; attach IPS weights and the five features
to the whole log (history before split); fit a weighted and an unweighted
click model on training rows; score held-out rows; compare four orderings.
Counts, curve, metrics and settings are written to an output folder,
replacing any earlier run.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...operators import metrics as M
from ...operators import model as ML
from ...operators import propensity as P
from ...operators import signals as S
from ...operators.split import DEFAULT_DAYS, DEFAULT_TRAIN_FRAC, split_counts, train_cut
from ...sources import read_impressions
from ...sources.outputs import read_table, write_table

# Columns the experiment keeps after features are built.
EXPERIMENT_COLUMNS = [
    "search_id", "user_id", "item_id", "position", "day", "is_explore", "grade", "prod_score", "clicked", "ips_weight",
    *S.FEATURE_COLS,
]


@dataclass(frozen=True)
class ExperimentConfig:
    """Run parameters; defaults reproduce the standard experiment."""

    days: int = DEFAULT_DAYS
    train_frac: float = DEFAULT_TRAIN_FRAC
    clip: float = P.DEFAULT_CLIP
    model: ML.RerankerParams = field(default_factory=ML.RerankerParams)
    k: int = 10

    @property
    def cut(self) -> int:
        return train_cut(self.days, self.train_frac)


    def settings(self) -> dict:
        """All parameters of a run, by name."""
        return {"cut": self.cut, "clip": self.clip, "k": self.k, "days": self.days, "train_frac": self.train_frac, **asdict(self.model)}


SETTINGS_SCHEMA = (
    "cut int, clip double, k int, days int, train_frac double, max_iter int, max_depth int, "
    "subsampling_rate double, step_size double, seed long, max_bins int"
)


@dataclass
class ExperimentResult:
    """Split sizes, the propensity curve, one metrics row per ordering, and the parameters that led to them."""

    counts: DataFrame
    curve: DataFrame
    metrics: DataFrame
    settings: DataFrame

    def to_dict(self) -> dict:
        """The three small tables as plain Python values."""
        return {
            "counts": {r["split"]: int(r["rows"]) for r in self.counts.collect()},
            "propensities": [r.asDict() for r in self.curve.orderBy("position").collect()],
            "metrics": {r["ordering"]: r.asDict() for r in self.metrics.collect()},
            "settings": self.settings.first().asDict(),
        }


RESULT_TABLES = ("counts", "curve", "metrics", "settings")


def result_schemas(k: int = 10) -> dict[str, str]:
    """Declared schemas of the result tables."""
    return {
        "counts": "split string, rows long",
        "curve": "position int, propensity double, impressions long",
        "metrics": f"ordering string, ndcg_at_{k} double, mrr double, ndcg_searches long, mrr_searches long",
        "settings": SETTINGS_SCHEMA,
    }


def write_results(result: ExperimentResult, path: str, fmt: str = "parquet") -> None:
    """Write counts, curve, metrics and settings as tables under ``path``, replacing earlier ones."""
    for name in RESULT_TABLES:
        write_table(getattr(result, name), os.path.join(path, name), fmt=fmt)


def read_results(spark: SparkSession, path: str, fmt: str = "parquet", k: int = 10) -> ExperimentResult:
    """Read the tables written by :func:`write_results` with their declared schemas."""
    schemas = result_schemas(k)
    return ExperimentResult(
        *(read_table(spark, os.path.join(path, name), fmt=fmt, schema=schemas[name]) for name in RESULT_TABLES)
    )


def featured_log(log: DataFrame, cfg: ExperimentConfig, first_day: int = 0) -> tuple[P.PropensityCurve, DataFrame]:
    """Curve from training days, and the log from ``first_day`` on with weights and features."""
    train = log.filter(F.col("day") < cfg.cut)
    curve = P.fit_propensity_curve(train)
    weighted = P.add_ips_weights(log.filter(F.col("day") >= first_day), curve, cfg.clip)
    featured = S.build_features(weighted, S.item_statistics(train), history=log)
    return curve, featured.select(*EXPERIMENT_COLUMNS)


def fit_models(train: DataFrame, cfg: ExperimentConfig, variants: tuple[bool, ...] = (True, False)) -> dict[bool, PipelineModel]:
    """Fit one click model per weighting variant; fits run as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=len(variants)) as pool:
        futures = {w: pool.submit(ML.train_reranker, ML.training_rows(train, w), w, cfg.model) for w in variants}
        return {w: f.result() for w, f in futures.items()}


def run_experiment(
    spark: SparkSession,
    log_path: str,
    out_dir: str | None = None,
    cfg: ExperimentConfig = ExperimentConfig(),
    fmt: str = "parquet",
) -> ExperimentResult:
    """Run the experiment on the log at ``log_path``; write results under ``out_dir``.

    A rerun with the same ``out_dir`` replaces the earlier tables.
    """
    log = read_impressions(spark, log_path, "experiment")
    curve, featured = featured_log(log, cfg)
    featured = featured.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = fit_models(featured.filter(F.col("day") < cfg.cut), cfg)
        held_out = ML.scoring_rows(featured.filter(F.col("day") >= cfg.cut))
        scored = ML.score(models[False], ML.score(models[True], held_out, "score_ips"), "score_plain")
        metrics = M.compare_orderings(scored, ["prod_score", "item_ctr", "score_plain", "score_ips"], cfg.k)
        metrics_rows = metrics.collect()
    finally:
        featured.unpersist()
    metrics = spark.createDataFrame(metrics_rows, metrics.schema)
    counts = split_counts(log, cfg.cut).select("split", "rows")
    settings = spark.createDataFrame([cfg.settings()], SETTINGS_SCHEMA)
    result = ExperimentResult(counts=counts, curve=curve.to_frame(spark), metrics=metrics, settings=settings)
    if out_dir is not None:
        write_results(result, out_dir, fmt)
        result = read_results(spark, out_dir, fmt, cfg.k)
    return result
