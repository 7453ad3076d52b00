"""Rank whole markets for new searches with a trained click model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ...functions import flag, smoothed_rate
from ...operators import model as ML
from ...operators import signals as S
from ...operators.history import totals_before
from ...operators.slates import distinct_searches


def market_features(listings: DataFrame, item_stats: DataFrame) -> DataFrame:
    """``city_id, item_id`` of all listings with a price, with the features that every search of the market shares."""
    # A search's candidates are its whole market, so its price features are those of the market.
    market = listings.where(F.col("price").isNotNull()).select(F.col("city_id").alias("search_id"), "item_id", "price")
    priced = S.with_price_ratio(S.with_price_rank(market))
    return S.with_item_features(priced, item_stats).withColumnRenamed("search_id", "city_id").drop("price")


def rank_markets(
    model: PipelineModel, searches: DataFrame, listings: DataFrame, log: DataFrame, item_stats: DataFrame, top: int = 20
) -> DataFrame:
    """``search_id, position, item_id, score`` and the five features of each search's best ``top`` listings.

    The user's rate counts their rows of ``log`` before the search's second.
    Searches in a market whose users have equal rates get the same page, so a
    market is scored once per rate, not once per search. Repeated searches
    count once; those in a market without a priced listing get no page.
    """
    requests = distinct_searches(searches).select("search_id", "user_id", "city_id", "ts")
    before = totals_before(log, requests, "user_id", {"_n": F.lit(1), "_clicks": flag("clicked")})
    rate = smoothed_rate(F.col("_clicks"), F.col("_n"), *S.USER_CTR_PRIOR)
    requests = requests.join(before.select("user_id", "ts", rate.alias("user_prior_ctr")), ["user_id", "ts"])
    page = ["city_id", "user_prior_ctr"]
    candidates = requests.select(*page).distinct().join(market_features(listings, item_stats), "city_id")
    order = Window.partitionBy(*page).orderBy(F.desc("score"), "item_id")
    best = ML.score(model, candidates).withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
    return requests.join(best, page).select("search_id", "position", "item_id", "score", *S.FEATURE_COLS)
