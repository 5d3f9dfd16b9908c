from __future__ import annotations

import pytest

from nearbite import cli
from nearbite.jobs import all_jobs
from nearbite.plans import training
from tests.runs import read_report


def run(spark, *argv) -> None:
    jobs = all_jobs()
    args = cli.build_parser(jobs).parse_args(map(str, argv))
    cli.run(spark, jobs[args.job], args)


def test_every_job_supports_help(capsys):
    parser = cli.build_parser(all_jobs())
    for argv in [[], *([name] for name in all_jobs())]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*argv, "--help"])
    assert "--radius-km" in capsys.readouterr().out


def test_options_map_to_parameter_fields(spark, tables, tmp_path):
    area_args = ["--latitude", -89.99, "--longitude", 0, "--radius-km", 1.2]
    run(spark, "nearby_restaurants", "--data", tables, "--output", tmp_path, *area_args)
    assert (
        "odd-pole"
        in next((tmp_path / "nearby_restaurants.csv").glob("part-*")).read_text()
    )


def test_writes_result_for_job_without_output_files(spark, run_of, tables, tmp_path):
    training_run = run_of(training.model_save_load)
    run(
        spark,
        "recommend_all_users",
        "--model",
        training_run.folder / "model",
        "--output",
        tmp_path,
        "--k",
        2,
    )
    assert read_report(tmp_path)["rows"] == {
        "result": 2 * training_run.frame.user_id.nunique()
    }


def test_shows_first_rows_when_output_is_omitted(spark, tables, capsys):
    run(
        spark,
        "table_profile",
        "--table",
        f"markets={tables / 'markets.parquet'}",
        "--tables",
        "markets",
    )
    assert "radius_km" in capsys.readouterr().out


def test_rejects_unknown_table():
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser(all_jobs()).parse_args(
            ["key_lookup", "--table", "revews=somewhere"]
        )


def test_writes_result_alongside_job_output_files(spark, tables, tmp_path):
    run(
        spark,
        "ratings_small_sample",
        "--data",
        tables,
        "--output",
        tmp_path,
        "--sample-size",
        3,
    )
    assert read_report(tmp_path)["rows"] == {"ratings_small": 3, "result": 3}
    assert spark.read.parquet(str(tmp_path / "result.parquet")).count() == 3


def test_split_and_model_use_separate_seeds():
    args = cli.build_parser(all_jobs()).parse_args(["als_train", "--seed", "1"])
    assert (args.seed, args.split_seed) == (1, 42)
