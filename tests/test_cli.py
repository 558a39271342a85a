"""Test running jobs from the command line."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from seasonloom.cli import build_parser, main
from seasonloom.jobs import discover_jobs
from seasonloom.plans.load.baselines import baseline_backtest
from seasonloom.plans.load.study import StudyConfig
from seasonloom.sources.csv_files import read_csv
from tests.helpers import assert_same_rows


def test_help_lists_all_jobs():
    help_words = build_parser().format_help().split()
    assert set(discover_jobs()) <= set(help_words)


@pytest.mark.parametrize(
    "arguments",
    [
        ["stream_load_long", "--data-dir", "x", "--every", "1 hour"],
        ["csv_to_scores", "--csv-dir", "x"],
        ["nothing"],
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments)


def test_options_populate_study_config(spark, data_sets, tmp_path):
    options = "--cutoff 2008-02-01 --horizon 48 --seasons day=24 week=168".split()
    main(
        [
            "baseline_backtest",
            "--data-dir",
            data_sets["odd"],
            "--output",
            f"{tmp_path}/scores",
            *options,
        ]
    )
    study = StudyConfig(
        cutoff=dt.date(2008, 2, 1), horizon=48, seasons=(("day", 24), ("week", 168))
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/scores"),
        baseline_backtest(spark, data_sets["odd"], study),
    )


def test_actual_and_model_columns_are_configurable(spark, data_sets, tmp_path):
    options = f"--actual q50 --models q10 q50 --output {tmp_path}/scores".split()
    main(["forecast_custom_metrics", "--data-dir", data_sets["small"], *options])
    max_errors = dict(
        spark.read.parquet(f"{tmp_path}/scores")
        .groupBy("method")
        .max("max_error")
        .collect()
    )
    assert (
        max_errors.keys() == {"q10", "q50"}
        and max_errors["q10"] > max_errors["q50"] == 0
    )


def test_results_are_shown_or_written_but_never_overwritten(
    spark, data_sets, tmp_path, capsys
):
    arguments = [
        "tourism_lowest_series",
        "--data-dir",
        data_sets["small"],
        "--count",
        "3",
    ]
    main(arguments)
    assert "mean_y" in capsys.readouterr().out
    main([*arguments, "--output", f"{tmp_path}/lowest", "--format", "csv"])
    with pytest.raises(AnalysisException, match="already exists"):
        main([*arguments, "--output", f"{tmp_path}/lowest"])
    assert read_csv(spark, f"{tmp_path}/lowest").count() == 3
