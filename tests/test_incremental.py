import os

from pyspark.sql import functions as F

from slaterank.plans import features, result_sql
from slaterank.plans.features.incremental import item_count_store, merge_days

from compare import assert_same


def test_matches_full_recomputation(spark, odd):
    assert_same(features.incremental_item_statistics(spark, odd), result_sql()["incremental_item_statistics"], odd)
    # A second run merges nothing new and returns the same table.
    assert_same(features.incremental_item_statistics(spark, odd), result_sql()["incremental_item_statistics"], odd)


def test_restart_and_any_order(spark, small, tmp_path):
    log = spark.read.parquet(os.path.join(small, "impressions.parquet"))
    store = item_count_store(spark, str(tmp_path / "store"))
    assert merge_days(store, log, [5, 0, 3]) == [5, 0, 3]
    # A new handle on the same folder, as after a restart: merged days are skipped.
    again = item_count_store(spark, str(tmp_path / "store"))
    assert merge_days(again, log, list(range(24))) == [d for d in range(24) if d not in (5, 0, 3)]
    got = {r["item_id"]: (r["n"], r["clicks"], r["bookings"]) for r in again.read().collect()}
    full = (
        log.filter("day < 24")
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("clicked").cast("int")).alias("c"),
            F.sum(F.col("booked").cast("int")).alias("b"),
        )
        .collect()
    )
    assert got == {r["item_id"]: (r["n"], r["c"] or 0, r["b"] or 0) for r in full}
