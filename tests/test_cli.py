"""End-to-end CLI tests, from raw files to scored requests."""

import json

import pytest

from tests.data_sets import request_body, request_row, write_parquet
from tests.support import to_pandas
from tillsight.cli import main
from tillsight.operators import marts
from tillsight.plans.catalog import PLANS
from tillsight.schema import REQUEST_SCHEMA
from tillsight.streaming.scoring import read_scoring_results


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command, asserts that it succeeds and returns its stdout."""

    def run_command(command: str) -> str:
        assert main(command.split()) == 0
        return capsys.readouterr().out

    return run_command


def test_build_merge_train_and_score(spark, run, sales_dir, tmp_path):
    table_arg = f"--table {tmp_path}/facts"
    model_arg = f"--model {tmp_path}/training/model"
    assert "|2022       |2023|" in run(
        f"build --source {sales_dir}/pos_extract.parquet {table_arg} --if-absent"
    )
    assert "|NULL       |2023|1 " in run(
        f"merge --feed {sales_dir}/pos_feed.parquet {table_arg}"
    )
    assert "|lasso " in run(
        f"train {table_arg} --out {tmp_path}/training --models lasso --folds 2 --test-year 2021"
    )
    assert json.loads(run(f"model-info {model_arg}"))["test_year"] == 2021
    assert (
        run(
            f"score --requests {sales_dir}/score_requests.parquet {model_arg} --out {tmp_path}/out"
        ).count("lasso")
        == 2
    )

    assert (
        "|acv_distribution_no_merch "
        in run(f"drivers {table_arg} {model_arg}").splitlines()[3]
    )

    write_parquet(
        tmp_path / "landing" / "first.parquet",
        [request_row(1, request_body())],
        REQUEST_SCHEMA,
    )
    run(
        f"watch requests {model_arg} --landing {tmp_path}/landing --out {tmp_path}/answers"
    )
    assert (
        read_scoring_results(spark, f"{tmp_path}/answers").first().model_name == "lasso"
    )


def test_plan_command_prints_result_or_writes_parquet(spark, run, sales_dir, tmp_path):
    assert "MOSSHILL" in run(f"plan top_brands --data {sales_dir}")
    assert not run(f"plan top_brands --data {sales_dir} --out {tmp_path}/top")
    assert spark.read.parquet(f"{tmp_path}/top").count() == 3


def test_plan_help_includes_every_plan_docstring(capsys):
    with pytest.raises(SystemExit):
        main(["plan", "--help"])
    help_text = capsys.readouterr().out
    assert all(plan.__doc__ in help_text for plan in PLANS.values())


def test_invalid_input_exits_with_error_message(spark, tmp_path, caplog):
    assert (
        main(["analyse", "--table", f"{tmp_path}/absent", "--out", str(tmp_path)]) == 1
    )
    assert "no finished table" in caplog.text
    with pytest.raises(SystemExit):
        main(["watch", "requests", "--landing", "in", "--out", "out"])
