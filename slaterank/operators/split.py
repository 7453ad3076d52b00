"""Time-based holdout: training days before the cut, evaluation days from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_DAYS = 30
DEFAULT_TRAIN_FRAC = 0.8


def train_cut(days: int = DEFAULT_DAYS, train_frac: float = DEFAULT_TRAIN_FRAC) -> int:
    """First evaluation day, ``int(days * train_frac)``; 24 for 30 days."""
    return int(days * train_frac)


def split_by_day(
    log: DataFrame,
    days: int = DEFAULT_DAYS,
    train_frac: float = DEFAULT_TRAIN_FRAC,
    cut: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """``(day < cut, day >= cut)`` with ``cut = int(days * train_frac)`` unless given.

    The cut comes from the parameters, not the data; a null day falls in neither side.
    """
    cut = train_cut(days, train_frac) if cut is None else cut
    return log.filter(F.col("day") < cut), log.filter(F.col("day") >= cut)


def split_counts(log: DataFrame, cut: int) -> DataFrame:
    """``split, rows, searches`` for 'train' and 'eval'; an empty side reports 0.

    Rows are first reduced to one row per (side, search), so distinct
    searches are counted after a map-side combine rather than via a global
    distinct over raw rows.
    """
    side = F.when(F.col("day") < cut, F.lit("train")).when(F.col("day") >= cut, F.lit("eval"))
    per_search = (
        log.select(side.alias("split"), "search_id")
        .filter(F.col("split").isNotNull())
        .groupBy("split", "search_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    aggs = []
    for name in ("train", "eval"):
        mine = F.col("split") == name
        aggs += [
            F.coalesce(F.sum(F.when(mine, F.col("n"))), F.lit(0)).cast("long").alias(f"rows_{name}"),
            F.count(F.when(mine & F.col("search_id").isNotNull(), F.lit(1))).alias(f"searches_{name}"),
        ]
    totals = per_search.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("split"),
            F.col(f"rows_{name}").alias("rows"),
            F.col(f"searches_{name}").alias("searches"),
        )
        for name in ("train", "eval")
    ]
    return totals.select(F.inline(F.array(*rows)))
