"""End-to-end CLI tests, from input path to exit code."""

import pytest

from tests.helpers import stored
from widesift import cli
from widesift.sources.tables import TEST, TRAIN, table_path


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)


def test_train_then_score_with_best_model(odd_dir, tmp_path, output):
    models_dir = str(tmp_path / "models")
    options = [
        "--candidates",
        "logistic_regression",
        "--folds",
        "2",
        "--sample-size",
        "300",
    ]
    assert cli.main(["train", table_path(odd_dir, TRAIN), models_dir, *options]) == 0
    [summary] = stored(models_dir, "summary")
    assert (summary["n_rows"] + summary["n_rejected"], summary["n_features_80"]) == (
        615,
        None,
    )
    assert stored(models_dir, "feature_importance") == []

    assert (
        cli.main(["score", table_path(odd_dir, TEST), output, "--models", models_dir])
        == 0
    )
    assert len(stored(output, "predictions")) == 115


@pytest.mark.parametrize(
    "command",
    [
        "profile",
        "validate",
        "prepare",
        "split",
        "train --folds 2 --candidates random_forest",
    ],
)
def test_key_target_and_feature_columns_are_configurable(
    spark, tmp_path, output, capsys, command
):
    path = str(tmp_path / "loans.parquet")
    loans_df = spark.range(20).selectExpr(
        "id AS `loan no.`", "id % 2 AS label", "id * 1.5 AS x1"
    )
    loans_df.write.parquet(path)
    column_options = ["--key", "loan no.", "--target", "label", "--feature-prefix", "x"]
    assert cli.main([*command.split(), *column_options, path, output]) == 0
    assert "succeeded" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["validate", "prepare", "split"])
def test_key_is_optional_and_sample_size_is_train_only(
    spark, tmp_path, output, command
):
    path = str(tmp_path / "keyless.parquet")
    spark.range(20).selectExpr("id % 2 * 2 - 1 AS y", "id % 3 AS f1").write.parquet(
        path
    )
    assert cli.main([command, path, output, "--labels", "-1", "1"]) == 0
    with pytest.raises(SystemExit):
        cli.main([command, path, output, "--sample-size", "5"])


def test_report_runs_builtin_job_by_name(odd_dir, output):
    assert cli.main(["report", odd_dir, output, "preparation.save_preprocessor"]) == 0
    assert stored(output, "result") == stored(output, "data_preprocessor")
    with pytest.raises(SystemExit):
        cli.main(["report", odd_dir, output, "preparation.nothing"])


def test_invalid_input_returns_nonzero_exit_code(odd_dir, output, capsys):
    assert cli.main(["train", table_path(odd_dir, TEST), output]) == 1
    assert "lacks the target column: y" in capsys.readouterr().err
    assert cli.main(["audit", table_path(odd_dir, "nothing"), output]) == 1
