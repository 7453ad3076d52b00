import json

from slaterank import cli


def test_experiment_arguments_reach_the_config():
    args = cli.parser().parse_args(
        ["experiment", "--log", "l", "--out", "o", "--days", "10", "--clip", "0.1", "--max-iter", "8", "--seed", "3"]
    )
    cfg = cli.experiment_config(args)
    assert (cfg.days, cfg.cut, cfg.clip, cfg.model.max_iter, cfg.model.seed) == (10, 8, 0.1, 8, 3)
    assert cfg.model.max_depth == 5


def test_experiment_command(spark, small, tmp_path, capsys):
    out = str(tmp_path / "exp")
    assert cli.main(["experiment", "--log", f"{small}/impressions.parquet", "--out", out, "--max-iter", "5", "--max-depth", "3"]) == 0
    printed = json.loads(capsys.readouterr().out)
    assert set(printed["metrics"]) == {"prod_score", "item_ctr", "score_plain", "score_ips"}
    assert spark.read.parquet(f"{out}/metrics").count() == 4
