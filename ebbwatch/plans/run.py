"""End-to-end churn job: build features, backtest, publish live predictions and log metrics."""

from __future__ import annotations

import logging
import posixpath
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ebbwatch.model.backtest import format_predictions, backtest, predict_folds
from ebbwatch.model.classifiers import Classifier, boosted_trees
from ebbwatch.model.folds import EXPANDING_WINDOW, Fold, Timeline, validate_window
from ebbwatch.model.metrics import compute_pooled_metrics
from ebbwatch.operators.split import ChurnDataset
from ebbwatch.plans.dataset import build_feature_tables, load_or_build_feature_tables
from ebbwatch.runtime.scratch import materialize
from ebbwatch.settings import STANDARD, DatasetSettings
from ebbwatch.sources.inputs import InputFiles
from ebbwatch.sources.published import publish_csv
from ebbwatch.sources.run_log import RunLog, resolve_run_id
from ebbwatch.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunConfig:
    """Configuration for a single run, excluding the classifier.

    Attributes:
        inputs: Input files for order lines and ratings.
        output_dir: Root directory for ``features``, ``runs``, ``predictions`` and ``run_log``.
        settings: Period, churn threshold, client count and recency rule.
        window: Number of training periods per fit, or -1 for an expanding window.
        reuse_tables: Save the feature tables, and reuse them while settings and inputs match.
        log_metrics: Append the backtest metrics to the run log.
        run_id: Run identifier. Reuse an id to resume that run; it is logged only once.
        predictions_dir: Overrides the default predictions directory under ``output_dir``.
        log_dir: Overrides the default run log directory under ``output_dir``.
    """

    inputs: InputFiles
    output_dir: str
    settings: DatasetSettings = STANDARD
    window: int = EXPANDING_WINDOW
    reuse_tables: bool = True
    log_metrics: bool = True
    run_id: str | None = None
    predictions_dir: str | None = None
    log_dir: str | None = None

    def __post_init__(self) -> None:
        validate_window(self.window)

    def feature_store(self, spark: SparkSession) -> TableStore:
        """Return the store for the ``training`` and ``live`` feature tables."""
        return TableStore(spark, self._output("features"))

    def run_store(self, spark: SparkSession, run_id: str) -> TableStore:
        """Return the store for a run's settings, metrics and ``predictions`` table."""
        return TableStore(spark, self._output(f"runs/run-{resolve_run_id(run_id)}"))

    @property
    def predictions_path(self) -> str:
        """The CSV output directory, which holds only the latest run's predictions."""
        return self.predictions_dir or self._output("predictions")

    def run_log(self, spark: SparkSession) -> RunLog:
        """Return the run log used to record metrics."""
        return RunLog(spark, self.log_dir or self._output("run_log"))

    def _output(self, name: str) -> str:
        return posixpath.join(self.output_dir, name)


@dataclass(frozen=True)
class Evaluation:
    """Pooled backtest metrics, live predictions and the fold used for the final fit."""

    metrics: dict[str, Any]
    predictions: DataFrame
    final_fit: Fold


@dataclass(frozen=True)
class RunResult:
    """Outputs of a run. ``predictions`` remains readable after a later run publishes its own."""

    run_id: str
    metrics: dict[str, Any]
    predictions: DataFrame
    predictions_path: str
    train_from: date
    n_train: int
    malformed_dates: dict[str, int]
    reused_tables: bool


def backtest_and_score(
    dataset: ChurnDataset, classifier: Classifier, window: int = EXPANDING_WINDOW
) -> Evaluation:
    """Backtest a classifier and score the live rows, running the final fit alongside the folds."""
    timeline = Timeline.of(dataset).require(window)
    live_fold = timeline.live_fold(window)
    scored = predict_folds(
        dataset, [classifier], [*timeline.backtest_folds(window), live_fold]
    )
    metrics = (
        compute_pooled_metrics(scored.filter("split = 'training'")).first().asDict()
    )
    predictions = format_predictions(
        scored.filter(f"date = DATE'{live_fold.predict_date}'")
    )
    return Evaluation(
        {"model": classifier.description, **metrics}, predictions, live_fold
    )


def log_backtest(
    dataset: ChurnDataset,
    classifier: Classifier,
    run_log: RunLog,
    settings: DatasetSettings = STANDARD,
    window: int = EXPANDING_WINDOW,
) -> DataFrame:
    """Backtest a classifier, then log and return its pooled metrics. Live rows are not scored."""
    pooled = compute_pooled_metrics(backtest(dataset, classifier, window))
    metrics = materialize(
        pooled.select(lit(classifier.description).alias("model"), "*")
    )
    run_log.append(metrics.first().asDict(), settings, window)
    return metrics


def run_churn_job(
    spark: SparkSession, config: RunConfig, classifier: Classifier | None = None
) -> RunResult:
    """Run the churn job. ``classifier`` defaults to boosted trees.

    Tables, predictions and the log record are each written atomically, in that order, and a
    restarted run resumes after the last completed step. A completed run does not republish its
    output, and its id cannot be reused with different settings.
    """
    classifier = classifier or boosted_trees()
    run_id = resolve_run_id(config.run_id)
    request = {
        "model": classifier.description,
        "window": config.window,
        **{
            name: value
            for name, value in asdict(config.inputs).items()
            if value is not None
        },
        **asdict(config.settings),
    }
    store = config.run_store(spark, run_id)
    snapshot = store.latest()
    if snapshot.notes.get("request", request) != request:
        raise ValueError(
            f"run {run_id} was made with other settings: {snapshot.notes['request']}"
        )
    if not snapshot.is_complete("predictions"):
        snapshot = _evaluate(store, config, classifier, request)
    if not snapshot.notes["published"]:
        publish_csv(snapshot.table("predictions"), config.predictions_path)
        with store.update() as snapshot:
            snapshot.notes["published"] = True

    metadata = snapshot.notes
    log.info("backtest of run %s: %s", run_id, metadata["metrics"])
    if config.log_metrics:
        config.run_log(spark).append(
            metadata["metrics"], config.settings, config.window, run_id
        )
    return RunResult(
        run_id=run_id,
        metrics=metadata["metrics"],
        predictions=snapshot.table("predictions"),
        predictions_path=config.predictions_path,
        train_from=date.fromisoformat(metadata["train_from"]),
        n_train=metadata["n_train"],
        malformed_dates=metadata["malformed_dates"],
        reused_tables=metadata["reused_tables"],
    )


def _evaluate(
    store: TableStore,
    config: RunConfig,
    classifier: Classifier,
    request: dict[str, Any],
) -> Snapshot:
    spark = store.spark
    if config.reuse_tables:
        tables = load_or_build_feature_tables(
            config.feature_store(spark), config.inputs, config.settings
        )
    else:
        tables = build_feature_tables(spark, config.inputs, config.settings)
    evaluation = backtest_and_score(tables.dataset, classifier, config.window)
    with store.update() as draft:
        draft.replace("predictions", evaluation.predictions)
        draft.notes = {
            "request": request,
            "published": False,
            "metrics": evaluation.metrics,
            "train_from": str(evaluation.final_fit.train_from),
            "n_train": evaluation.final_fit.n_train,
            "malformed_dates": tables.malformed_dates,
            "reused_tables": tables.reused,
        }
    return draft
