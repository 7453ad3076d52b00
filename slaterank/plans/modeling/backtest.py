"""Backtest the click model over time: refit it at successive days, score the days after each.

Everything that a cut learns from counts is kept per day, so that one scan of
the log serves all cuts: click rates per position, rows, clicks and bookings per
listing. User history and price features don't depend on the cut at all.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ...functions import flag
from ...operators import metrics as M
from ...operators import model as ML
from ...operators import propensity as P
from ...operators import signals as S
from ...sources.outputs import read_table, write_table
from .experiment import SETTINGS_SCHEMA, ExperimentConfig

ORDERINGS = ["prod_score", "item_ctr", "score_ips"]
SCHEMAS = {
    "metrics": "cut int, ordering string, train_rows long, eval_rows long, ndcg_at_10 double, mrr double, ndcg_searches long, mrr_searches long",
    "curves": "cut int, position int, propensity double, impressions long",
    "settings": SETTINGS_SCHEMA,
}


@dataclass
class Backtest:
    """Per cut: metrics of each ordering, the propensity curve, and the run's parameters."""

    metrics: DataFrame
    curves: DataFrame
    settings: DataFrame


def _curve(daily: list[Row], cut: int) -> P.PropensityCurve | None:
    """The curve of all days before ``cut``, or none where these can't give one."""
    sums: dict[int, list[int]] = {}
    for row in daily:
        if row["day"] < cut:
            found = sums.setdefault(row["position"], [0, 0, 0])
            sums[row["position"]] = [a + b for a, b in zip(found, (row["clicks"], row["known"], row["rows"]))]
    rates = [Row(position=p, ctr=clicks / known if known else None, impressions=rows) for p, (clicks, known, rows) in sums.items()]
    try:
        return P.curve_from_rates(rates)
    except ValueError:
        return None


def backtest(log: DataFrame, cuts: tuple[int, ...], days: int, path: str, cfg: ExperimentConfig = ExperimentConfig()) -> Backtest:
    """Fit on the days before each cut and compare orderings on the ``days`` from it.

    The logged score and popularity are measured beside the weighted click
    model. A cut whose days before give no propensity curve has no rows. The
    results are written under ``path`` and replace earlier ones.
    """
    spark = log.sparkSession
    outcomes = [F.sum(flag("clicked")).alias("clicks"), F.count("clicked").alias("known"), F.count("*").alias("rows")]
    daily = log.where("is_explore").groupBy("day", "position").agg(*outcomes).collect()
    sizes = dict(log.groupBy("day").count().collect())
    items = log.groupBy("day", "item_id").agg(
        F.count("*").alias("n"), F.sum(flag("clicked")).alias("clicks"), F.sum(flag("booked")).alias("bookings")
    )
    items = items.persist(StorageLevel.MEMORY_AND_DISK)
    known = S.with_price_ratio(S.with_price_rank(S.with_user_history(log)))
    columns = ["search_id", "item_id", "position", "day", "grade", "prod_score", "clicked", *S.FEATURE_COLS[2:]]
    known = known.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)

    def run(cut: int, curve: P.PropensityCurve) -> list[tuple]:
        counts = items.where(F.col("day") < cut).groupBy("item_id").agg(*[F.sum(c).alias(c) for c in ("n", "clicks", "bookings")])
        rows = S.with_item_features(known.where(F.col("day") < cut + days), S.rates_from_counts(counts))
        train = P.add_ips_weights(rows.where(F.col("day") < cut), curve, cfg.clip)
        model = ML.train_reranker(train, True, cfg.model)
        scored = ML.score(model, ML.scoring_rows(rows.where(F.col("day") >= cut)), "score_ips")
        sides = [sum(n for day, n in sizes.items() if a <= day < b) for a, b in ((-(1 << 31), cut), (cut, cut + days))]
        return [(cut, r["ordering"], *sides, *r[1:]) for r in M.compare_orderings(scored, ORDERINGS, 10).collect()]

    curves = {cut: curve for cut in cuts if (curve := _curve(daily, cut))}
    try:
        with ThreadPoolExecutor(max_workers=len(cuts)) as pool:
            metrics = [row for rows in pool.map(run, curves, curves.values()) for row in rows]
    finally:
        known.unpersist()
        items.unpersist()
    found = {
        "metrics": metrics,
        "curves": [(cut, *row) for cut, curve in curves.items() for row in curve.rows],
        "settings": [replace(cfg, days=cut, train_frac=1.0).settings() for cut in curves],
    }
    for name, rows in found.items():
        write_table(spark.createDataFrame(rows, SCHEMAS[name]), os.path.join(path, name))
    return Backtest(*(read_table(spark, os.path.join(path, name), schema=schema) for name, schema in SCHEMAS.items()))
