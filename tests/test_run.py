"""End-to-end tests for the churn job: outputs, table reuse, restarts and the CLI."""

import csv
import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ebbwatch import DatasetSettings, RunConfig, TableStore, cell_rate, run_churn_job
from ebbwatch.catalog import QUERIES
from ebbwatch.cli import main
from ebbwatch.definitions import load_sql, expand_placeholders
from ebbwatch.plans.dataset import load_or_build_feature_tables
from ebbwatch.reports.sketches import estimate_top_client_cutoffs
from ebbwatch.sources.orders import MalformedDateError
from ebbwatch.sources.run_log import SCORES, RunLog
from tests.odd_tables import WALK_IN_CLIENT_ID
from tests.support import (
    prepare_input_files,
    assert_same_rows,
    make_order,
    raw_lines,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture
def config(odd_dir, tmp_path) -> RunConfig:
    return RunConfig(prepare_input_files(odd_dir, tmp_path), str(tmp_path / "out"))


def stop(*arguments):
    raise InterruptedError


def get_expected_scores(data_dir: str, window: int) -> list[float]:
    windows_pdf = run_sql(load_sql("window_comparison"), data_dir).to_pandas()
    return list(windows_pdf.set_index("train_window").loc[window, list(SCORES)])


def read_csv_rows(directory: str) -> list[dict]:
    files = Path(directory).glob("*.csv")
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_sliding_window_run_without_reuse_or_logging_writes_only_predictions(
    spark, config, odd_dir
):
    config = replace(config, window=2, reuse_tables=False, log_metrics=False)
    run = run_churn_job(spark, config, cell_rate())
    assert {path.name for path in Path(config.output_dir).iterdir()} == {
        "predictions",
        "runs",
    }
    assert [run.metrics[score] for score in SCORES] == pytest.approx(
        get_expected_scores(odd_dir, 2)
    )
    folds_pdf = run_sql(load_sql("window_folds"), odd_dir).to_pandas()
    live_fold = folds_pdf.query("train_window == 2 and kind == 'live'").iloc[0]
    assert (run.train_from, run.n_train) == (live_fold.train_from, live_fold.n_train)


def test_run_resumes_after_interruptions_and_is_logged_once(spark, config, monkeypatch):
    config = replace(config, run_id="nightly")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("ebbwatch.plans.run.backtest_and_score", stop)
        run_churn_job(spark, config, cell_rate())
    assert not Path(config.predictions_path).exists()

    monkeypatch.setattr("ebbwatch.plans.dataset.build_feature_tables", pytest.fail)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunLog, "append", stop)
        run_churn_job(spark, config, cell_rate())

    monkeypatch.setattr("ebbwatch.plans.run.backtest_and_score", pytest.fail)
    resumed_run, rerun = (run_churn_job(spark, config, cell_rate()) for _ in range(2))
    assert (
        resumed_run.reused_tables
        and resumed_run.predictions_path == rerun.predictions_path
    )
    assert collect_sorted_tuples(config.run_log(spark).records(), "run_id") == [
        ("nightly",)
    ]
    with pytest.raises(ValueError, match="other settings"):
        run_churn_job(spark, replace(config, window=1), cell_rate())


def test_rerun_requires_original_settings_and_does_not_republish(spark, config):
    def run_job(run_id: str, window: int):
        return run_churn_job(
            spark, replace(config, run_id=run_id, window=window), cell_rate()
        )

    first, second = run_job("a", -1), run_job("b", 1)
    with pytest.raises(ValueError, match="other settings"):
        run_job("a", 1)
    assert run_job("a", -1).metrics == first.metrics != second.metrics
    published_df = spark.read.csv(
        config.predictions_path, second.predictions.schema, header=True
    )
    assert_same_rows(published_df, second.predictions)


def test_order_on_max_date_becomes_live_period(spark, config, tmp_path):
    max_date_df = raw_lines(
        spark, make_order(WALK_IN_CLIENT_ID, "9999-12-31", 5, booked_at=None)
    )
    lines_df = spark.read.parquet(config.inputs.lines_path)
    lines_df.unionByName(max_date_df, allowMissingColumns=True).write.parquet(
        f"{tmp_path}/lines"
    )
    config = replace(
        config, inputs=replace(config.inputs, lines_path=f"{tmp_path}/lines")
    )
    run = run_churn_job(spark, config, cell_rate())
    assert collect_sorted_tuples(run.predictions, "client_id") == [(WALK_IN_CLIENT_ID,)]
    live_df = config.feature_store(spark).table("live")
    assert collect_sorted_tuples(
        estimate_top_client_cutoffs(live_df, [1]), "date", "n_rows"
    ) == [("+10000-01-01", 1)]


def test_rebuilds_corrupt_or_stale_tables(config, store):
    def load_tables(**settings):
        return load_or_build_feature_tables(
            store, config.inputs, DatasetSettings(**settings)
        )

    expected_totals = collect_sorted_tuples(load_tables().dataset.totals())
    assert load_tables().reused

    next(Path(store.latest().paths("live")[0]).glob("part-*")).write_bytes(b"PAR1")
    rebuilt_tables = load_tables()
    assert (
        not rebuilt_tables.reused
        and collect_sorted_tuples(rebuilt_tables.dataset.totals()) == expected_totals
    )

    two_client_tables = load_tables(n_clients=2)
    assert not two_client_tables.reused and two_client_tables.dataset.live.count() == 2

    with open(config.inputs.relations_path, "a") as ratings_file:
        ratings_file.write("44,loyal\n")
    assert not load_tables(n_clients=2).reused


def test_strict_dates_raises_on_both_build_and_reuse(config, store):
    strict_inputs = replace(config.inputs, strict_dates=True)
    with pytest.raises(MalformedDateError):
        load_or_build_feature_tables(store, strict_inputs)
    assert store.latest().version == 0
    load_or_build_feature_tables(store, config.inputs)
    with pytest.raises(MalformedDateError):
        load_or_build_feature_tables(store, strict_inputs)


@pytest.fixture
def command(spark, capsys):
    def run_cli(*arguments) -> dict:
        main([str(argument) for argument in arguments])
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_run_command_matches_train_then_score(command, config, tmp_path):
    input_args = [
        "--lines",
        config.inputs.lines_path,
        "--relations",
        config.inputs.relations_path,
    ]
    settings_args = "--period 2mo --churn-threshold -0.3 --n-clients all --classifier cell_rate".split()
    run_result = command(
        "run", *input_args, *settings_args, "--no-log", "--output", tmp_path / "run"
    )
    custom_estimator_args = [
        "--classifier",
        "ebbwatch.model.cell_rate:CellRateClassifier",
    ]
    command(
        "train",
        *input_args,
        *settings_args,
        *custom_estimator_args,
        "--model",
        tmp_path / "model",
    )
    score_result = command(
        "score",
        *input_args,
        "--model",
        tmp_path / "model",
        "--output",
        tmp_path / "new",
    )

    run_predictions, saved_model_predictions = (
        {
            row["client_id"]: row["predicted_churn_proba"]
            for row in read_csv_rows(result["predictions"])
        }
        for result in (run_result, score_result)
    )
    assert run_predictions and run_predictions == saved_model_predictions
    assert (
        run_result["backtest"]["model"] == "cell_rate"
        and not (tmp_path / "run" / "run_log").exists()
    )


def test_query_command_writes_result_and_detail_tables(
    spark, command, odd_dir, tmp_path
):
    name = "validate_order_lines"
    output_paths = command("query", name, "--data", odd_dir, "--output", tmp_path)
    assert_same_rows(
        pq.read_table(output_paths[name]), run_sql(load_sql(name), odd_dir)
    )
    quarantine_df = TableStore(spark, f"{tmp_path}/details/{name}").table("quarantine")
    assert {"line_note", "reason"} < set(
        quarantine_df.columns
    ) and quarantine_df.count() > 0


def test_stream_command_processes_available_files(command, odd_dir, tmp_path):
    options = [
        "client_profile",
        "--inbox",
        f"{odd_dir}/order_feed*",
        "--output",
        tmp_path,
    ]
    with pytest.raises(SystemExit, match="needs --data"):
        command("stream", *options)
    expected_profiles = run_sql(
        expand_placeholders("FROM {{client_profile raw_lines=lines_with_feed}}"),
        odd_dir,
    )
    assert (
        command("stream", *options, "--data", odd_dir)["n_rows"]
        == expected_profiles.num_rows
    )


def test_list_command_describes_all_queries(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
