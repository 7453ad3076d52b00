import pytest

from slaterank.operators import signals as S
from slaterank.plans.common import eval_rows, impressions, train_rows

JOBS = [
    "impression_log",
    "temporal_split",
    "item_statistics",
    "item_cold_start",
    "user_prior_ctr",
    "price_rank",
    "price_ratio",
    "build_features",
    "feature_drift_by_split",
    "cold_item_share",
    "top_items_by_market",
    "serving_user_features",
    "user_skew_report",
]


def test_features_of_some_days_equal_those_of_the_whole_log(spark, odd):
    log = impressions(spark, odd)
    stats = S.item_statistics(train_rows(log))
    columns = ["search_id", "item_id", *S.FEATURE_COLS]
    whole = eval_rows(S.build_features(log, stats)).select(columns)
    part = S.build_features(eval_rows(log), stats, history=log).select(columns)
    assert part.count() > 0
    assert part.exceptAll(whole).isEmpty() and whole.exceptAll(part).isEmpty()
