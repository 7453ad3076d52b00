"""Pages for new searches, backtests and significance, against DuckDB, numpy and each other."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from slaterank.operators import metrics as M
from slaterank.operators.signals import FEATURE_COLS
from slaterank.plans import modeling

PAGE_FEATURES = """
    WITH requests AS (SELECT DISTINCT search_id, user_id, city_id, ts FROM searches WHERE day >= 24),
    market AS (
        SELECT city_id, item_id, percent_rank() OVER (PARTITION BY city_id ORDER BY price) AS price_rank,
               price / avg(price) OVER (PARTITION BY city_id) AS ratio
        FROM listings WHERE price IS NOT NULL
    ), history AS (
        SELECT r.search_id, count(i.ts) AS n, count(*) FILTER (WHERE i.clicked) AS clicks
        FROM requests r LEFT JOIN impressions i ON i.user_id = r.user_id AND i.ts < r.ts GROUP BY r.search_id
    ), stats AS (
        SELECT item_id, count(*) AS n, count(*) FILTER (WHERE clicked) AS c, count(*) FILTER (WHERE booked) AS b
        FROM impressions WHERE day < 24 GROUP BY item_id
    )
    SELECT r.search_id, m.item_id, (coalesce(s.c, 0) + 2.0) / (coalesce(s.n, 0) + 40), (coalesce(s.b, 0) + 1.0) / (coalesce(s.n, 0) + 80),
           (h.clicks + 1.0) / (h.n + 20), m.price_rank, m.ratio
    FROM requests r JOIN market m USING (city_id) JOIN history h USING (search_id) LEFT JOIN stats s USING (item_id)
"""


PAGES = "search_id long, user_id long, item_id long, grade int, a double, b double"


def test_differences_allow_for_users_with_many_searches(spark):
    rng = np.random.default_rng(1)
    users = [1, 1, 1, 1, 2, 2, 3, 4]
    rows = [(s, u, i, int(rng.integers(0, 3)) if s else 0, *map(float, rng.random(2))) for s, u in enumerate(users) for i in range(6)]
    log = spark.createDataFrame(rows, PAGES)
    per = M.per_search_quality(log, {"a": "a", "b": "b"}).where("idcg > 0").toPandas()
    d = ((per["dcg_b"] - per["dcg_a"]) / per["idcg"]).to_numpy()
    groups = np.array(users)[per["search_id"]]
    error = np.sqrt(sum((d[groups == u] - d.mean()).sum() ** 2 for u in set(groups))) / len(d)
    (row,) = M.paired_differences(log, ["a", "b"]).collect()
    assert tuple(row) == ("b", "a", 7, 4, *map(pytest.approx, (d.mean(), error, d.mean() - 1.96 * error, d.mean() + 1.96 * error)))
    (single,) = M.paired_differences(log.where("user_id = 1"), ["a", "b"]).collect()
    assert single["std_error"] is None and single["low"] is None
    assert M.paired_differences(log.where("search_id = 0"), ["a", "b"]).count() == 0


def test_a_changed_price_leads_to_a_new_model(spark, tmp_path):
    # Listing ids near the end of the 64-bit range, whose plain sum would overflow.
    log = spark.range(8).select(
        *[F.lit(1).cast("long").alias(c) for c in ("search_id", "user_id", "ts")], (F.col("id") + (1 << 62)).alias("item_id"),
        F.lit(1).alias("day"), F.lit(1).alias("position"), F.lit(1).alias("grade"), F.lit(2.0).alias("price"), F.lit(1.0).alias("prod_score"),
        *[F.lit(True).alias(c) for c in ("clicked", "booked", "is_explore")],
    )
    paths = []
    for name, changed in (("a", log), ("a", log), ("b", log.withColumn("price", F.lit(3.0)))):
        changed.write.mode("overwrite").parquet(str(tmp_path / name / "impressions.parquet"))
        paths.append(os.path.basename(modeling._model_path(spark, str(tmp_path / name), True, modeling.ExperimentConfig())))
    assert paths[0] == paths[1] != paths[2]
