"""Position bias from ranked pages: small logs made here, brute force and DuckDB."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from slaterank.operators import exploit as X
from slaterank.plans import bias


def brute_click_model(rows, rounds):
    """The same model row by row."""
    position, item, clicked = map(np.array, zip(*rows))
    theta, gamma = np.full(position.max() + 1, 0.5), np.full(item.max() + 1, 0.5)
    for _ in range(rounds):
        t, g = theta[position], gamma[item]
        with np.errstate(invalid="ignore"):
            seen = np.where(clicked, 1, t * (1 - g) / (1 - t * g))
            liked = np.where(clicked, 1, g * (1 - t) / (1 - t * g))
        theta = np.bincount(position, seen) / np.maximum(np.bincount(position), 1)
        gamma = np.bincount(item, liked) / np.maximum(np.bincount(item), 1)
    return theta, gamma


def test_rounds_compute_many_listings_at_once(spark):
    log = spark.createDataFrame([(1, 1, True, False), (1, 2, False, False), (2, 1, False, False)], LOG)
    _, appeal = X.fit_click_model(log, lambda table: table.localCheckpoint(), rounds=3, every=2)
    plan = appeal._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "lambda" not in plan
    _, gamma = brute_click_model([(1, 1, True), (2, 1, False), (1, 2, False)], 3)
    assert {r["item_id"]: pytest.approx(r["attractiveness"]) for r in appeal.collect()} == {1: gamma[1], 2: gamma[2]}


LOG = "item_id long, position int, clicked boolean, is_explore boolean"


def test_swap_chain_stops_at_a_gap_and_ignores_explore_rows(spark):
    # Listing 1 is clicked on 2 of 2 rows at position 1 and on 1 of 2 at position 2.
    ranked = [(1, 1, True), (1, 1, True), (1, 2, True), (1, 2, False), (2, 3, True), (3, 4, True), (3, 5, True), (4, 2, None)]
    log = spark.createDataFrame([(*r, False) for r in ranked] + [(1, 2, True, True), (2, 2, True, True), (2, 2, True, None)], LOG)
    found = {r["position"]: (r["propensity"], r["impressions"], r["shared_listings"]) for r in X.swap_curve(spark, log).collect()}
    assert found == {1: (1.0, 2, 0), 2: (0.5, 3, 1), 3: (None, 1, 0), 4: (None, 1, 0), 5: (None, 1, 1)}


def test_no_ranked_rows_give_no_rows(spark):
    log = spark.createDataFrame([(1, 1, True, True)], LOG)
    curve, appeal = X.fit_click_model(log, lambda table: table)
    assert curve == [] and appeal.count() == 0
    assert X.swap_curve(spark, log).count() == 0
    assert X.propensity_by_market(log.withColumn("city_id", F.lit(1)).where("position > 1"), log.select(F.lit(1).alias("city_id"))).count() == 0
