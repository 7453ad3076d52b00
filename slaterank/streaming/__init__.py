"""Structured Streaming versions of the ingest, bias, feature and monitoring jobs."""

from .jobs import (
    read_clean_ingest,
    read_daily_engagement,
    read_ips_weights,
    read_item_statistics,
    read_late_arrivals,
    read_position_ctr,
    read_quarantine,
    read_user_prior_ctr,
    run_clean_ingest,
    run_daily_engagement,
    run_ips_weights,
    run_item_statistics,
    run_late_arrivals,
    run_position_ctr,
    run_user_history,
)
from .source import deduplicated, impression_stream

__all__ = [
    "deduplicated",
    "impression_stream",
    "read_clean_ingest",
    "read_daily_engagement",
    "read_ips_weights",
    "read_item_statistics",
    "read_late_arrivals",
    "read_position_ctr",
    "read_quarantine",
    "read_user_prior_ctr",
    "run_clean_ingest",
    "run_daily_engagement",
    "run_ips_weights",
    "run_item_statistics",
    "run_late_arrivals",
    "run_position_ctr",
    "run_user_history",
]
