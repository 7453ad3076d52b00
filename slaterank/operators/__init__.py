"""DataFrame -> DataFrame operators of the ranking workflow."""

from .metrics import (
    compare_orderings,
    mrr_top_grade,
    mrr_top_grade_frame,
    ndcg_at_cutoffs,
    ndcg_at_k,
    ndcg_at_k_frame,
    per_search_metrics,
    rerank,
    search_dcg,
)
from .signals import (
    FEATURE_COLS,
    build_features,
    item_statistics,
    with_item_features,
    with_price_rank,
    with_price_ratio,
    with_user_history,
)
from .slates import (
    assign_traffic,
    build_result_pages,
    candidates,
    expected_engagement,
    grade_by_rank,
    market_candidate_counts,
    relevance_grades,
    select_slate,
)
from .split import split_by_day, split_counts, train_cut

__all__ = [
    "FEATURE_COLS",
    "assign_traffic",
    "build_features",
    "build_result_pages",
    "candidates",
    "compare_orderings",
    "expected_engagement",
    "grade_by_rank",
    "item_statistics",
    "market_candidate_counts",
    "mrr_top_grade",
    "mrr_top_grade_frame",
    "ndcg_at_cutoffs",
    "ndcg_at_k",
    "ndcg_at_k_frame",
    "per_search_metrics",
    "relevance_grades",
    "rerank",
    "search_dcg",
    "select_slate",
    "split_by_day",
    "split_counts",
    "train_cut",
    "with_item_features",
    "with_price_rank",
    "with_price_ratio",
    "with_user_history",
]
