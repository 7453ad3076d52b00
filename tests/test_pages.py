import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from slaterank.operators import slates as SL
from slaterank.plans import pages, result_sql
from slaterank.plans.common import listings, searches

from compare import assert_same

SQL_JOBS = [
    "candidates",
    "relevance_grades",
    "expected_engagement",
    "engagement_model_check",
    "market_candidate_counts",
]


@pytest.mark.parametrize("name", SQL_JOBS)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    n = assert_same(getattr(pages, name)(spark, folder), result_sql()[name], folder)
    assert n > 0


def _collect(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_assign_traffic_is_stable_and_balanced(spark, root):
    folder = os.path.join(root, "sf0.1")
    out = pages.assign_traffic(spark, folder)
    s = searches(spark, folder)
    assert out.count() == s.select("search_id").distinct().count()
    shuffled = SL.assign_traffic(s.repartition(13).orderBy(F.rand(3)), "search_id", 100, 0.1, 7)
    assert _collect(out, ["search_id", "bucket", "is_explore"]) == _collect(
        shuffled, ["search_id", "bucket", "is_explore"]
    )
    n = out.count()
    explore = out.filter("is_explore").count()
    se = math.sqrt(n * 0.1 * 0.9)
    assert abs(explore - 0.1 * n) <= 4 * se
    counts = {r["bucket"]: r["count"] for r in out.groupBy("bucket").count().collect()}
    assert set(counts) <= set(range(100))
    se_b = math.sqrt(n * 0.01 * 0.99)
    assert all(abs(counts.get(b, 0) - n / 100) <= 4 * se_b for b in range(100))
    other_seed = SL.assign_traffic(s, "search_id", 100, 0.1, 8)
    assert _collect(other_seed, ["search_id", "bucket"]) != _collect(out, ["search_id", "bucket"])


def _brute_force_slates(spark, folder, k=20):
    s = searches(spark, folder).toPandas().drop_duplicates("search_id")
    l = listings(spark, folder).toPandas()
    return s, l


@pytest.mark.parametrize("which", ["small", "odd"])
def test_select_slate_against_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    got = pages.select_slate(spark, folder).toPandas()
    s, l = _brute_force_slates(spark, folder)
    market_size = l.groupby("city_id").size()
    by_market = {c: g for c, g in l.groupby("city_id")}
    got_pages = {sid: g for sid, g in got.groupby("search_id")}
    for row in s.itertuples():
        n = min(20, int(market_size.get(row.city_id, 0)))
        page = got_pages.get(row.search_id)
        if n == 0:
            assert page is None
            continue
        assert len(page) == n
        assert sorted(page.position) == list(range(1, n + 1))
        assert page.item_id.is_unique
        market = by_market[row.city_id]
        assert set(page.item_id) <= set(market.item_id)
        if row.is_explore is not True:
            ranked = market.assign(nulls=market.price.isna()).sort_values(["nulls", "price", "item_id"])
            expected = list(ranked.item_id[:n])
            assert list(page.sort_values("position").item_id) == expected
    assert set(got.search_id) <= set(s.search_id)
    again = pages.select_slate(spark, folder).toPandas()
    key = ["search_id", "position"]
    assert got.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_build_result_pages(spark, request, which):
    folder = request.getfixturevalue(which)
    got = pages.build_result_pages(spark, folder).toPandas()
    assert list(got.columns) == pages.PAGE_COLUMNS
    slates = pages.select_slate(spark, folder).toPandas()
    assert len(got) == len(slates)
    merged = got.merge(slates, on=["search_id", "item_id", "position"])
    assert len(merged) == len(got)
    l = listings(spark, folder).toPandas()
    l = l.sort_values(["city_id", "quality", "item_id"], ascending=[True, False, True])
    l["rel_rank"] = l.groupby("city_id").cumcount() + 1
    l["grade_expected"] = [2 if r <= 3 else 1 if r <= 10 else 0 for r in l.rel_rank]
    chk = got.merge(l[["item_id", "quality", "grade_expected"]], on="item_id")
    assert (chk.grade == chk.grade_expected).all()
    sig = lambda x: 1 / (1 + math.e ** (-x))
    exp_click = chk.position.astype(float) ** -0.65 * sig(1.5 * chk.quality - 1.2)
    assert ((chk.expected_click - exp_click).abs() < 1e-12).all()
    assert ((chk.expected_book - exp_click * sig(chk.quality - 2.2)).abs() < 1e-12).all()


def test_no_market_with_listings_gives_no_pages(spark, small, tmp_path):
    spark.read.parquet(f"{small}/searches.parquet").write.parquet(str(tmp_path / "searches.parquet"))
    spark.read.parquet(f"{small}/listings.parquet").limit(0).write.parquet(str(tmp_path / "listings.parquet"))
    assert pages.build_result_pages(spark, str(tmp_path)).count() == 0


def test_candidates_are_spread_over_tasks_by_market(spark, small):
    pairs = pages.candidates(spark, small).select(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"), "city_id")
    tasks = pairs.toPandas().sort_values("at").groupby("part")["city_id"]
    assert len(tasks) > 1
    assert all((cities != cities.shift()).sum() == cities.nunique() for _, cities in tasks)


def test_explore_pages_need_no_sort_over_pairs(spark, small):
    slates = pages.select_slate(spark, small)
    plan = slates._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(city_id" in plan and "windowspecdefinition(search_id" not in plan
