"""Jobs that measure orderings against graded relevance.

Orderings are score columns ranked within each page, score descending and
ties to the lower ``item_id``. Held-out jobs use evaluation days (day >= 24);
the popularity ordering ``item_ctr`` comes from training days only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions import flag, safe_ratio
from ...operators import metrics as M
from ..common import eval_rows, impressions, train_rows, with_popularity

SCORE = "prod_score"


def _metrics_log(spark: SparkSession, folder: str) -> DataFrame:
    log = impressions(spark, folder, "metrics")
    return log


def rerank(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with its rank within the page under ``prod_score``."""
    log = _metrics_log(spark, folder)
    return M.rerank(log, SCORE).select("search_id", "item_id", "position", "prod_score", "new_rank")


def search_dcg(spark: SparkSession, folder: str) -> DataFrame:
    """DCG@10, ideal DCG@10 and NDCG@10 of ``prod_score`` for every search."""
    return M.search_dcg(_metrics_log(spark, folder), SCORE, 10)


def ndcg_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Mean NDCG@10 of ``prod_score`` over held-out searches with a positive ideal DCG."""
    return M.ndcg_at_k_frame(eval_rows(_metrics_log(spark, folder)), SCORE, 10)


def mrr_top_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Mean reciprocal rank of the first grade-2 row under ``prod_score`` on held-out days."""
    return M.mrr_top_grade_frame(eval_rows(_metrics_log(spark, folder)), SCORE)


def _held_out_with_popularity(spark: SparkSession, folder: str) -> DataFrame:
    log = _metrics_log(spark, folder)
    return with_popularity(eval_rows(log), log)


def compare_orderings(spark: SparkSession, folder: str) -> DataFrame:
    """NDCG@10 and MRR of the logged, popularity and true-relevance orderings."""
    rows = _held_out_with_popularity(spark, folder)
    return M.compare_orderings(rows, ["prod_score", "item_ctr", "true_relevance"], 10)


def ndcg_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily NDCG@10 and MRR of ``prod_score``, each with its number of searches."""
    out = M.compare_orderings(_metrics_log(spark, folder), {"prod": SCORE}, 10, group_cols=("day",))
    return out.select("day", "ndcg_at_10", "ndcg_searches", "mrr", "mrr_searches").orderBy("day")


def ndcg_by_market_and_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """NDCG@10 of the order as shown, per market and traffic type, on held-out days."""
    rows = eval_rows(_metrics_log(spark, folder)).filter(F.col("is_explore").isNotNull())
    return M.ndcg_by_group(rows, -F.col("position"), ("city_id", "is_explore"), 10)


def rank_displacement(spark: SparkSession, folder: str) -> DataFrame:
    """How far re-ranking by item click rate moves rows from their shown position."""
    rows = M.rerank(_held_out_with_popularity(spark, folder), "item_ctr")
    top3 = (F.col("position") <= 3) & (F.col("new_rank") <= 3)
    return (
        rows.groupBy("position")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("new_rank").alias("mean_new_rank"),
            F.avg(F.abs(F.col("new_rank") - F.col("position"))).alias("mean_abs_shift"),
            F.avg(flag(top3).cast("double")).alias("kept_top3"),
        )
        .orderBy("position")
    )


def grade_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: searches, unjudged searches and searches NDCG and MRR can score."""
    log = _metrics_log(spark, folder)
    per_search = log.groupBy("day", "search_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("grade").alias("graded"),
        F.max("grade").alias("top"),
    )
    return (
        per_search.groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("searches"),
            F.sum(flag(F.col("graded") == 0)).cast("long").alias("unjudged"),
            F.sum(flag(F.col("top") > 0)).cast("long").alias("ndcg_eligible"),
            F.sum(flag(F.col("top") == 2)).cast("long").alias("mrr_eligible"),
            F.sum("n").alias("_rows"),
        )
        .select(
            "day",
            "searches",
            "unjudged",
            "ndcg_eligible",
            "mrr_eligible",
            safe_ratio(F.col("_rows"), F.col("searches")).alias("mean_page_size"),
        )
        .orderBy("day")
    )


def per_search_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per held-out search: NDCG@10 and first grade-2 reciprocal rank, logged and popularity."""
    rows = _held_out_with_popularity(spark, folder)
    return M.per_search_metrics(rows, {"prod": "prod_score", "ctr": "item_ctr"}, 10)


def ndcg_at_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """NDCG@k for k = 1..20 of the logged and popularity orderings on held-out days."""
    rows = _held_out_with_popularity(spark, folder)
    return M.ndcg_at_cutoffs(rows, ["prod_score", "item_ctr"], tuple(range(1, 21)))


def market_page_depth(spark: SparkSession, folder: str, page_size: int = 20, deep_after: int = 10) -> DataFrame:
    """Per market: pages, pages shorter than 20, mean depth, and how deep clicks go."""
    log = impressions(spark, folder)
    per_page = log.groupBy("city_id", "search_id").agg(
        F.max("position").alias("depth"),
        F.sum(flag("clicked")).alias("clicks"),
        F.max(F.when(F.col("clicked"), F.col("position"))).alias("deepest"),
        F.sum(flag(F.col("clicked") & (F.col("position") > deep_after))).alias("deep"),
    )
    return per_page.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(flag(F.col("depth") < page_size)).cast("long").alias("short_pages"),
        F.avg("depth").alias("mean_page_depth"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.max("deepest").alias("deepest_click"),
        safe_ratio(F.sum("deep"), F.sum("clicks")).alias("deep_click_share"),
    )
