import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from slaterank.operators.ordering import value_ranks
from slaterank.operators.signals import FEATURE_COLS
from slaterank.plans import modeling, result_sql
from slaterank.plans.modeling.experiment import ExperimentConfig

from compare import duck_rows

FEATURES_SQL = result_sql()["build_features"]


def _held_out_keys(folder):
    sql = f"""
        WITH f AS ({FEATURES_SQL})
        SELECT count(*) FROM f
        WHERE day >= 24 AND {' AND '.join(f'{c} IS NOT NULL' for c in FEATURE_COLS)}
    """
    return duck_rows(sql, folder)[1][0][0]


def _check_comparison(rows, folder):
    by = {r["ordering"]: r for r in rows}
    assert set(by) == {"prod_score", "item_ctr", "score_plain", "score_ips"}
    assert len({r["ndcg_searches"] for r in rows}) == 1
    assert len({r["mrr_searches"] for r in rows}) == 1
    for name in ("score_plain", "score_ips"):
        assert 0.0 < by[name]["ndcg_at_10"] <= 1.0
        assert 0.0 < by[name]["mrr"] <= 1.0
        assert by[name]["ndcg_at_10"] > by["prod_score"]["ndcg_at_10"]


def test_ranking_experiment_writes_results(spark, small):
    rows = modeling.ranking_experiment(spark, small).collect()
    _check_comparison(rows, small)
    from slaterank.sources.outputs import output_folder

    out = output_folder(spark, "experiment", small)
    counts = {r["split"]: r["rows"] for r in spark.read.parquet(f"{out}/counts").collect()}
    assert counts == {
        "train": spark.read.parquet(f"{small}/impressions.parquet").filter("day < 24").count(),
        "eval": spark.read.parquet(f"{small}/impressions.parquet").filter("day >= 24").count(),
    }
    assert spark.read.parquet(f"{out}/curve").count() > 0
    again = modeling.ranking_experiment(spark, small).collect()
    assert spark.read.parquet(f"{out}/metrics").count() == len(again) == 4


def test_experiment_fails_without_explore_traffic(spark, small, tmp_path):
    path = str(tmp_path / "no_explore.parquet")
    spark.read.parquet(f"{small}/impressions.parquet").withColumn("is_explore", F.lit(False)).write.parquet(path)
    with pytest.raises(ValueError):
        modeling.run_experiment(spark, path, None, ExperimentConfig())


def test_value_ranks_match_rank_window(spark):
    # Made-up scores with ties, including a heavily repeated value.
    values = [0.5] * 40 + [i / 7.0 for i in range(60)] + [0.25, 0.25, 1.0]
    df = spark.createDataFrame([(v,) for v in values], "score double")
    counts = df.groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    ranked, total = value_ranks(counts, "score", "n", ranges=8)
    expected = df.select("score", F.rank().over(Window.orderBy("score")).alias("rank")).distinct()
    assert total == len(values)
    got = sorted((r["score"], r["rank"]) for r in ranked.collect())
    assert got == sorted((r["score"], r["rank"]) for r in expected.collect())


@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_results_tables_round_trip(spark, tmp_path, fmt):
    from slaterank.plans.modeling.experiment import SETTINGS_SCHEMA, ExperimentResult, read_results, write_results

    # Made-up result tables, including a NaN metric.
    result = ExperimentResult(
        counts=spark.createDataFrame([("train", 10), ("eval", 3)], "split string, rows long"),
        curve=spark.createDataFrame([(1, 1.0, 5), (2, 0.25, 5)], "position int, propensity double, impressions long"),
        metrics=spark.createDataFrame(
            [("prod_score", 0.5, float("nan"), 2, 0)],
            "ordering string, ndcg_at_10 double, mrr double, ndcg_searches long, mrr_searches long",
        ),
        settings=spark.createDataFrame([ExperimentConfig(clip=0.1).settings()], SETTINGS_SCHEMA),
    )
    path = str(tmp_path / "results")
    write_results(result, path, fmt)
    write_results(result, path, fmt)
    back = read_results(spark, path, fmt).to_dict()
    assert back["counts"] == {"train": 10, "eval": 3}
    assert back["settings"] == ExperimentConfig(clip=0.1).settings()
    assert [(p["position"], p["propensity"]) for p in back["propensities"]] == [(1, 1.0), (2, 0.25)]
    m = back["metrics"]["prod_score"]
    assert m["ndcg_at_10"] == 0.5 and math.isnan(m["mrr"]) and m["mrr_searches"] == 0
