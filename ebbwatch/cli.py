"""CLI for running the churn job, model training and scoring, streaming jobs and reports."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import pkgutil
import sys
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from ebbwatch import streaming
from ebbwatch.catalog import QUERIES
from ebbwatch.model import classifiers
from ebbwatch.model.folds import EXPANDING_WINDOW
from ebbwatch.model.saved import SavedModel
from ebbwatch.plans.run import RunConfig, run_churn_job
from ebbwatch.plans.scoring import build_live_rows, publish_scores, train_model
from ebbwatch.runtime.session import build_session
from ebbwatch.settings import STANDARD, DatasetSettings
from ebbwatch.sources.data_folder import DataFolder
from ebbwatch.sources.inputs import InputFiles
from ebbwatch.sources.store import TableStore

CLASSIFIER_FACTORIES = {
    "boosted_trees": classifiers.boosted_trees,
    "random_forest": classifiers.random_forest,
    "logistic": classifiers.logistic,
    "cell_rate": classifiers.cell_rate,
}

# Job name -> (job class, stream reader, additional constructor dependencies).
STREAMING_JOBS = {
    "land_feed": (streaming.FeedLanding, streaming.arriving_feed, ()),
    "period_close": (streaming.PeriodClose, streaming.arriving_feed, ()),
    "client_profile": (
        streaming.ClientProfiles,
        streaming.arriving_lines,
        ("lines", "relations"),
    ),
    "period_features": (
        streaming.PeriodFeatures,
        streaming.arriving_lines,
        ("relations",),
    ),
    "activity_spells": (streaming.ActivitySpells, streaming.arriving_lines, ()),
    "sales_drop_alerts": (
        streaming.SalesDropAlerts,
        streaming.arriving_feed,
        ("lines",),
    ),
    "live_scores": (
        streaming.LiveScores,
        streaming.arriving_feed,
        ("lines", "relations", "model"),
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and print its output."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("ebbwatch").setLevel(logging.INFO)
    try:
        print(run_command(argv))
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"ebbwatch: {error}") from error


def run_command(argv: Sequence[str] | None = None) -> str:
    """Run a CLI command and return its output, reusing the active SparkSession if there is one."""
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _handle_run(arguments: argparse.Namespace) -> str:
    config = RunConfig(
        inputs=_build_input_files(arguments),
        output_dir=arguments.output,
        settings=_build_dataset_settings(arguments),
        window=arguments.window,
        reuse_tables=arguments.reuse,
        log_metrics=arguments.log,
        run_id=arguments.run_id,
        predictions_dir=arguments.predictions,
        log_dir=arguments.log_dir,
    )
    result = run_churn_job(
        _get_or_create_session(), config, _resolve_classifier(arguments)
    )
    summary = {
        "run_id": result.run_id,
        "backtest": result.metrics,
        "malformed_dates": result.malformed_dates,
        "reused_tables": result.reused_tables,
        "predictions": result.predictions_path,
    }
    return json.dumps(summary, indent=2)


def _handle_train(arguments: argparse.Namespace) -> str:
    settings = _build_dataset_settings(arguments)
    spark = _get_or_create_session()
    lines_df, relations_df = _build_input_files(arguments).load(spark)
    model, _ = train_model(
        lines_df, relations_df, _resolve_classifier(arguments), settings
    )
    model.save(TableStore(spark, arguments.model))
    return json.dumps(
        {"model": model.scorer.description, "saved_in": arguments.model}, indent=2
    )


def _handle_score(arguments: argparse.Namespace) -> str:
    spark = _get_or_create_session()
    model = SavedModel.load(TableStore(spark, arguments.model))
    live_df = build_live_rows(model, *_build_input_files(arguments).load(spark))
    path = f"{arguments.output}/predictions"
    publish_scores(model, live_df, path)
    return json.dumps(
        {"model": model.scorer.description, "predictions": path}, indent=2
    )


def _handle_stream(arguments: argparse.Namespace) -> str:
    job_cls, read_stream, dependencies = STREAMING_JOBS[arguments.name]
    if dependencies and not arguments.data:
        raise ValueError(f"{arguments.name} needs --data")
    spark = _get_or_create_session()
    loaders = {
        "lines": lambda: DataFolder(spark, arguments.data).lines,
        "relations": lambda: DataFolder(spark, arguments.data).relations,
        "model": lambda: arguments.model
        and SavedModel.load(TableStore(spark, arguments.model)),
    }
    job = job_cls(spark, arguments.output, *[loaders[name]() for name in dependencies])
    job.run(
        read_stream(spark, arguments.inbox, arguments.files_per_batch), arguments.every
    )
    return json.dumps({"folder": job.folder, "n_rows": job.result().count()}, indent=2)


def _handle_query(arguments: argparse.Namespace) -> str:
    spark = _get_or_create_session()
    result_df = _execute_query(
        spark, arguments.name, arguments.data, f"{arguments.output}/details"
    )
    with TableStore(spark, arguments.output).update() as transaction:
        transaction.replace(arguments.name, result_df, arguments.format)
    return json.dumps({arguments.name: transaction.paths(arguments.name)[0]}, indent=2)


def _execute_query(
    spark: SparkSession, name: str, data_dir: str, details_dir: str
) -> DataFrame:
    query = QUERIES[name]
    if "out_dir" in inspect.signature(query).parameters:
        return query(spark, data_dir, out_dir=f"{details_dir}/{name}")
    return query(spark, data_dir)


def _handle_expired(arguments: argparse.Namespace) -> str:
    return "\n".join(
        TableStore(_get_or_create_session(), arguments.store).expired_paths(
            arguments.keep
        )
    )


def _handle_list(arguments: argparse.Namespace) -> str:
    return "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}" for name, query in QUERIES.items()
    )


def _build_input_files(arguments: argparse.Namespace) -> InputFiles:
    return InputFiles(
        arguments.lines,
        arguments.relations,
        arguments.strict_dates,
        arguments.multiline,
        arguments.added_lines,
    )


def _build_dataset_settings(arguments: argparse.Namespace) -> DatasetSettings:
    return DatasetSettings(
        arguments.period,
        arguments.churn_threshold,
        arguments.n_clients,
        arguments.recency_days,
    )


def _resolve_classifier(arguments: argparse.Namespace) -> classifiers.Classifier:
    """Resolve a built-in classifier, or import a custom classifier, estimator or factory."""
    name = arguments.classifier
    hyperparams = dict(arguments.tune)
    if name in CLASSIFIER_FACTORIES:
        return CLASSIFIER_FACTORIES[name](arguments.churn_weight, **hyperparams)
    if ":" not in name:
        raise ValueError(
            f"a classifier is module:attribute or one of {', '.join(CLASSIFIER_FACTORIES)}"
        )
    if os.getcwd() not in sys.path:
        sys.path.append(os.getcwd())
    resolved = pkgutil.resolve_name(name)
    resolved = resolved(**hyperparams) if callable(resolved) else resolved
    if isinstance(resolved, Estimator):
        return classifiers.Classifier(name, resolved, arguments.churn_weight)
    if not isinstance(resolved, classifiers.Classifier):
        raise ValueError(f"{name} is neither a pyspark.ml estimator nor a Classifier")
    return resolved


def count_or_all(text: str) -> int | None:
    """Parse an integer argument, returning ``None`` for ``all``."""
    return None if text == "all" else int(text)


def name_and_number(text: str) -> tuple[str, float]:
    """Parse an argument such as ``trees=100`` into a ``(name, number)`` pair."""
    name, number = text.split("=")
    return name, json.loads(number)


def _build_parser() -> argparse.ArgumentParser:
    flag_kwargs = {"action": argparse.BooleanOptionalAction, "default": True}
    input_parser = argparse.ArgumentParser(add_help=False)
    add_arg = input_parser.add_argument
    add_arg("--lines", required=True, help="order lines, as Parquet")
    add_arg(
        "--added-lines",
        help="further order lines, as Parquet, that lie apart from --lines",
    )
    add_arg("--relations", required=True, help="client ratings, as CSV with a header")
    add_arg("--strict-dates", action="store_true", help="fail on a malformed date")
    add_arg("--multiline", **flag_kwargs, help="let quoted labels span lines")

    training_parser = argparse.ArgumentParser(add_help=False)
    add_arg = training_parser.add_argument
    add_arg("--period", help="period width, such as 30d, 2w, 3mo or 1y")
    add_arg(
        "--churn-threshold", type=float, help="sales change below which a client churns"
    )
    add_arg(
        "--n-clients", type=count_or_all, help="top clients kept per period, or 'all'"
    )
    add_arg(
        "--recency-days",
        type=count_or_all,
        help="days kept of each history's end, or 'all'",
    )
    classifier_help = (
        f"{', '.join(CLASSIFIER_FACTORIES)}, or your own as module:attribute"
    )
    add_arg("--classifier", default="boosted_trees", help=classifier_help)
    add_arg("--churn-weight", type=float, help="weight of a churner in the fit")
    add_arg(
        "--tune",
        type=name_and_number,
        nargs="+",
        default=[],
        help="such as trees=30 depth=3",
    )
    training_parser.set_defaults(
        **vars(STANDARD), churn_weight=classifiers.CHURN_WEIGHT
    )

    parser = argparse.ArgumentParser(
        "ebbwatch", description="Customer-churn analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, help_text: str, *parents: argparse.ArgumentParser
    ):
        formatter = argparse.ArgumentDefaultsHelpFormatter
        subparser = subparsers.add_parser(
            name, help=help_text, parents=parents, formatter_class=formatter
        )
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    add_arg = add_command(
        "run",
        _handle_run,
        "build features, backtest and predict",
        input_parser,
        training_parser,
    )
    add_arg(
        "--output",
        required=True,
        help="folder for feature tables, predictions and the log",
    )
    add_arg(
        "--window",
        type=int,
        default=EXPANDING_WINDOW,
        help="training periods per fit; -1 is all",
    )
    add_arg(
        "--reuse", **flag_kwargs, help="save feature tables and reuse matching ones"
    )
    add_arg("--log", **flag_kwargs, help="append the metrics to the run log")
    add_arg("--run-id", help="give the same id again to finish a stopped run")
    add_arg(
        "--predictions", help="folder for the current predictions, if not in the output"
    )
    add_arg("--log-dir", help="folder of the run log, if not in the output")

    add_arg = add_command(
        "train", _handle_train, "fit a model and save it", input_parser, training_parser
    )
    add_arg("--model", required=True, help="folder to save the model in")

    add_arg = add_command(
        "score",
        _handle_score,
        "score the latest period with a saved model",
        input_parser,
    )
    add_arg("--model", required=True, help="folder of the saved model")
    add_arg("--output", required=True, help="folder for the predictions")

    add_arg = add_command(
        "stream", _handle_stream, "keep a table current as files of lines arrive"
    )
    add_arg("name", choices=STREAMING_JOBS, help="the job")
    add_arg("--inbox", required=True, help="folder in which Parquet files arrive")
    add_arg(
        "--output", required=True, help="folder for the job's tables and checkpoints"
    )
    add_arg(
        "--data",
        help="folder with the order history and ratings, for jobs that use them",
    )
    add_arg(
        "--model", help="folder of a saved model, for the first start of live_scores"
    )
    add_arg("--every", help="keep running at this interval, such as '5 minutes'")
    add_arg("--files-per-batch", type=int, help="most files in one batch")

    add_arg = add_command(
        "query", _handle_query, "write the result of a ready-made query"
    )
    add_arg(
        "name",
        choices=QUERIES,
        metavar="NAME",
        help="one of the names that 'list' shows",
    )
    add_arg(
        "--data", required=True, help="folder with one <table>.parquet per input table"
    )
    add_arg("--output", required=True, help="folder for the result")
    add_arg(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="format of the result",
    )

    add_arg = add_command(
        "expired", _handle_expired, "list a store's folders that can be removed"
    )
    add_arg("--store", required=True, help="folder that holds a 'versions' folder")
    add_arg(
        "--keep", type=int, default=2, help="newest versions that must stay readable"
    )

    add_command("list", _handle_list, "show the ready-made queries")
    return parser
