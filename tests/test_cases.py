"""Small hand-computed cases for the operators, built row by row in each test."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from slaterank import operators as ops
from slaterank.operators import metrics as M
from slaterank.operators import signals as S

LOG = (
    "search_id long, user_id long, day int, ts long, is_explore boolean, item_id long, "
    "position int, price double, clicked boolean, booked boolean, grade int"
)


def _curve_rows():
    # Explore rows: 4 per position 1..4 with 2, 1, 3 and 0 clicks; exploit rows at
    # positions 1..5 with clicks everywhere must not change the curve.
    clicks = {1: 2, 2: 1, 3: 3, 4: 0}
    rows, sid = [], 0
    for pos, c in clicks.items():
        for i in range(4):
            sid += 1
            rows.append((sid, 1, 0, 10, True, 100 + sid, pos, 1.0, i < c, False, 0))
    for pos in range(1, 6):
        sid += 1
        rows.append((sid, 2, 0, 10, False, 100 + sid, pos, 1.0, True, False, 0))
    return rows


def _feature_rows():
    # One user; searches 1 and 2 share second 100, search 3 is at 101.
    return [
        (1, 7, 0, 100, False, 10, 1, 10.0, True, True, 0),
        (1, 7, 0, 100, False, 11, 2, 10.0, False, False, 0),
        (1, 7, 0, 100, False, 12, 3, 40.0, False, False, 0),
        (2, 7, 0, 100, False, 10, 1, 7.0, True, False, 0),
        (3, 7, 0, 101, False, 13, 1, 5.0, False, False, 0),
    ]


def test_features_by_hand(spark):
    log = spark.createDataFrame(_feature_rows(), LOG)
    stats = ops.item_statistics(log.filter("search_id in (1, 2)"))
    got = {
        (r["search_id"], r["item_id"]): r
        for r in ops.build_features(log, stats).collect()
    }
    expected = {
        (1, 10): (4 / 42, 2 / 82, 1 / 20, 0.0, 0.5),
        (1, 11): (2 / 41, 1 / 81, 1 / 20, 0.0, 0.5),
        (1, 12): (2 / 41, 1 / 81, 1 / 20, 1.0, 2.0),
        (2, 10): (4 / 42, 2 / 82, 1 / 20, 0.0, 1.0),
        (3, 13): (2 / 40, 1 / 80, 3 / 24, 0.0, 1.0),
    }
    for key, values in expected.items():
        r = got[key]
        assert [r[c] for c in S.FEATURE_COLS] == pytest.approx(list(values), abs=1e-12)


def test_price_features_with_nulls_and_zero(spark):
    rows = [
        (1, 1, 0, 5, False, 1, 1, None, False, False, 0),
        (1, 1, 0, 5, False, 2, 2, 3.0, False, False, 0),
        (1, 1, 0, 5, False, 3, 3, 3.0, False, False, 0),
        (2, 1, 0, 6, False, 4, 1, 0.0, False, False, 0),
        (3, 1, 0, 7, False, 5, 1, None, False, False, 0),
    ]
    out = S.with_price_ratio(S.with_price_rank(spark.createDataFrame(rows, LOG)))
    got = {r["item_id"]: (r["price_rank"], r["price_ratio_search"]) for r in out.collect()}
    assert got == {1: (0.0, None), 2: (0.5, 1.0), 3: (0.5, 1.0), 4: (0.0, 1.0), 5: (0.0, None)}


def test_user_history_matches_a_plain_window(spark):
    # A busy user spread over several days with several searches per second,
    # and a quiet user; the blocked prefix sums must equal one range window.
    rows, sid = [], 0
    for user, seconds in ((1, [0, 0, 5, 86_399, 86_400, 86_400, 200_000, 300_000]), (2, [10, 90_000])):
        for ts in seconds:
            sid += 1
            for pos in range(1, 4):
                rows.append((sid, user, ts // 86_400, ts, False, sid * 10 + pos, pos, 1.0, (sid + pos) % 3 == 0, False, 0))
    rows.append((999, 1, 1, 86_400, False, 1, 1, 1.0, None, False, 0))
    log = spark.createDataFrame(rows, LOG)
    got = {(r["search_id"], r["item_id"]): r["user_prior_ctr"] for r in S.with_user_history(log, 3600).collect()}
    w = Window.partitionBy("user_id").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    naive = log.select(
        "search_id",
        "item_id",
        (
            (F.coalesce(F.sum(F.col("clicked").cast("int")).over(w), F.lit(0)) + 1.0)
            / (F.coalesce(F.count(F.lit(1)).over(w), F.lit(0)) + 20.0)
        ).alias("v"),
    )
    assert got == pytest.approx({(r["search_id"], r["item_id"]): r["v"] for r in naive.collect()})


def test_later_clicks_never_change_earlier_history(spark):
    log = spark.createDataFrame(_feature_rows(), LOG)
    flipped = log.withColumn("clicked", F.when(F.col("ts") == 101, F.lit(True)).otherwise(F.col("clicked")))
    before = sorted(S.with_user_history(log).select("search_id", "item_id", "user_prior_ctr").collect())
    after = sorted(S.with_user_history(flipped).select("search_id", "item_id", "user_prior_ctr").collect())
    assert before == after


METRIC = "search_id long, item_id long, grade int, s double"


def _pages(spark, *pages):
    rows = []
    for sid, grades in enumerate(pages, start=1):
        for i, g in enumerate(grades):
            rows.append((sid, i + 1, g, float(len(grades) - i)))
    return spark.createDataFrame(rows, METRIC)


@pytest.mark.parametrize(
    "pages, k, expected",
    [
        (([2, 1, 0],), 10, 1.0),
        (([0, 1, 2],), 10, 0.5868827),
        (([0, 0, 2],), 2, 0.0),
        (([2, 0], [0, 2]), 10, 0.815465),
        (([0, 0], [1, 0], [0, 2]), 10, 0.815465),
    ],
)
def test_ndcg_cases(spark, pages, k, expected):
    assert M.ndcg_at_k(_pages(spark, *pages), "s", k) == pytest.approx(expected, abs=1e-6)


def test_mrr_and_denominators(spark):
    assert M.mrr_top_grade(_pages(spark, [2, 0], [0, 2, 1]), "s") == pytest.approx(0.75)
    row = M.compare_orderings(_pages(spark, [0, 0], [1, 0], [0, 2]), ["s"]).first()
    assert (row["ndcg_searches"], row["mrr_searches"]) == (2, 1)
    assert row["mrr"] == pytest.approx(0.5)


def test_ties_go_to_the_lower_item(spark):
    df = spark.createDataFrame([(1, 1, 0, 1.0), (1, 2, 2, 1.0)], METRIC)
    assert M.ndcg_at_k(df, "s") == pytest.approx(0.630930, abs=1e-6)
    assert M.mrr_top_grade(df, "s") == pytest.approx(0.5)


def test_nan_ranks_first_and_null_last(spark):
    df = spark.createDataFrame([(1, 1, 0, 5.0), (1, 2, 0, float("nan")), (1, 3, 0, None)], METRIC)
    ranks = {r["item_id"]: r["new_rank"] for r in M.rerank(df, "s").collect()}
    assert ranks == {2: 1, 1: 2, 3: 3}


def test_nothing_to_average_is_nan(spark):
    assert math.isnan(M.ndcg_at_k(_pages(spark, [0, 0]), "s"))
    assert math.isnan(M.mrr_top_grade(_pages(spark, [0, 0]), "s"))
    empty = spark.createDataFrame([], METRIC)
    row = M.compare_orderings(empty, ["s"]).first()
    assert math.isnan(row["ndcg_at_10"]) and row["ndcg_searches"] == 0


def test_metrics_survive_repartitioning(spark, small):
    log = spark.read.parquet(f"{small}/impressions.parquet")
    a = M.compare_orderings(log, ["prod_score"]).first()
    b = M.compare_orderings(log.repartition(7, "item_id"), ["prod_score"]).first()
    assert a == b


def test_user_history_accepts_timestamps(spark):
    log = spark.createDataFrame(_feature_rows(), LOG)
    as_seconds = {(r["search_id"], r["item_id"]): r["user_prior_ctr"] for r in S.with_user_history(log).collect()}
    stamped = log.withColumn("ts", F.timestamp_seconds("ts"))
    as_stamps = {(r["search_id"], r["item_id"]): r["user_prior_ctr"] for r in S.with_user_history(stamped).collect()}
    assert as_stamps == as_seconds
