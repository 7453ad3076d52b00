"""Command-line entry points, for ``spark-submit`` or ``python -m slaterank``.

``experiment`` runs the whole ranking experiment on an impression log with
parameters from the command line and writes counts, curve, metrics and settings to an
output folder (replacing an earlier run). ``job`` runs one job of
:mod:`slaterank.plans` over a folder of tables and writes its result.
The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are those given to ``spark-submit``.
"""

from __future__ import annotations

import argparse
import importlib
import json
import os
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from .operators.model import RerankerParams

THEMES = ("bias", "features", "evaluation", "pages", "ingest", "modeling", "streams")


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function called ``name`` in one of the plan themes."""
    for theme in THEMES:
        module = importlib.import_module(f"slaterank.plans.{theme}")
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job '{name}'")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="slaterank", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    exp = sub.add_parser("experiment", help="run the whole ranking experiment")
    exp.add_argument("--log", required=True, help="impression log (Parquet file or folder)")
    exp.add_argument("--out", required=True, help="folder for counts, curve, metrics and settings")
    exp.add_argument("--days", type=int, default=30)
    exp.add_argument("--train-frac", type=float, default=0.8)
    exp.add_argument("--clip", type=float, default=0.05)
    exp.add_argument("--max-iter", type=int, default=30)
    exp.add_argument("--max-depth", type=int, default=5)
    exp.add_argument("--subsampling-rate", type=float, default=0.8)
    exp.add_argument("--step-size", type=float, default=0.1)
    exp.add_argument("--seed", type=int, default=7)
    exp.add_argument("--k", type=int, default=10, help="NDCG cutoff")
    exp.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    job = sub.add_parser("job", help="run one job over a folder of tables")
    job.add_argument("name")
    job.add_argument("--tables", required=True, help="folder with impressions/searches/listings.parquet")
    job.add_argument("--out", required=True, help="folder; the result goes to <out>/<job name>, replacing an earlier run")
    job.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    return p


def experiment_config(args: argparse.Namespace):
    from .plans.modeling.experiment import ExperimentConfig

    model = RerankerParams(
        max_iter=args.max_iter,
        max_depth=args.max_depth,
        subsampling_rate=args.subsampling_rate,
        step_size=args.step_size,
        seed=args.seed,
    )
    return ExperimentConfig(days=args.days, train_frac=args.train_frac, clip=args.clip, model=model, k=args.k)


def main(argv: Sequence[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"slaterank-{args.command}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.command == "experiment":
        from .plans.modeling.experiment import run_experiment

        result = run_experiment(spark, args.log, args.out, experiment_config(args), args.format)
        print(json.dumps(result.to_dict(), default=float, indent=2))
    else:
        out = find_job(args.name)(spark, args.tables)
        out.write.mode("overwrite").format(args.format).save(os.path.join(args.out, args.name))
    return 0


if __name__ == "__main__":
    sys.exit(main())
