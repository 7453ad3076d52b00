"""The physical plans keep the properties that matter on a large cluster."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from slaterank import operators as ops
from slaterank.operators import metrics as M
from slaterank.operators import signals as S


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _exchanges(plan: str) -> list[str]:
    return re.findall(r"Arguments: (hashpartitioning\([^)]*\)|SinglePartition|rangepartitioning\([^)]*\))", plan)


def test_all_orderings_share_one_exchange(spark, small):
    log = spark.read.parquet(f"{small}/impressions.parquet")
    df = log.withColumn("neg", -F.col("prod_score")).withColumn("rel", F.col("true_relevance"))
    plan = _plan(M.compare_orderings(df, ["prod_score", "neg", "rel"]))
    keyed = [e for e in _exchanges(plan) if e.startswith("hashpartitioning(search_id")]
    assert len(keyed) == 1, _exchanges(plan)


def test_user_history_windows_are_blocked(spark, small):
    log = spark.read.parquet(f"{small}/impressions.parquet")
    plan = _plan(S.with_user_history(log))
    # Window partitions: (user_id, block) over per-second rows, and user_id over per-block rows only.
    assert re.search(r"hashpartitioning\(user_id#\d+L, block#\d+L", plan)
    assert "Window" in plan


def test_filters_and_columns_reach_the_scan(spark, small):
    log = spark.read.parquet(f"{small}/impressions.parquet")
    plan = _plan(ops.item_statistics(log.filter("day < 24")))
    assert "PushedFilters: [IsNotNull(day), LessThan(day,24)]" in plan
    assert "ReadSchema: struct<day:int,item_id:bigint,clicked:boolean,booked:boolean>" in plan


def test_features_shuffle_the_wide_log_once_by_page(spark, small):
    log = spark.read.parquet(f"{small}/impressions.parquet")
    plan = _plan(ops.build_features(log, ops.item_statistics(log.filter("day < 24"))))
    assert len([e for e in _exchanges(plan) if e.startswith("hashpartitioning(search_id")]) == 1
