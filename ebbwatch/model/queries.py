"""Backtest, model comparison and scoring queries over a data folder.

Queries that write output take ``out_dir``, which defaults to the scratch directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from ebbwatch.columns import KEY_COLUMNS
from ebbwatch.functions import literal_rows
from ebbwatch.model.backtest import (
    format_predictions,
    backtest,
    backtest_or_empty,
    fit_fold,
    build_empty_predictions,
    predict_folds,
)
from ebbwatch.model.calibration import predict_calibrated
from ebbwatch.model.cell_rate import compare_windows
from ebbwatch.model.classifiers import (
    CHURN_WEIGHT,
    Classifier,
    boosted_trees,
    cell_rate,
    logistic,
    random_forest,
)
from ebbwatch.model.explanations import explain_trees, typical_client
from ebbwatch.model.folds import EXPANDING_WINDOW, Timeline, build_fold_table
from ebbwatch.model.importance import compute_permutation_importance
from ebbwatch.model.linear import coefficients
from ebbwatch.model.matrix import build_feature_arrays
from ebbwatch.model.metrics import compute_pooled_metrics, with_outcome_flags
from ebbwatch.model.saved import SavedModel
from ebbwatch.model.segments import compute_rfm, segment_clients
from ebbwatch.model.trees import NODE_SCHEMA, TreeEnsemble, compare_ensemble_sizes
from ebbwatch.plans.dataset import build_dataset_from_folder
from ebbwatch.plans.scoring import publish_scores, train_model
from ebbwatch.runtime.scratch import materialize, scratch_path
from ebbwatch.runtime.session import run_concurrently
from ebbwatch.settings import FULL_HISTORY, STANDARD, DatasetSettings
from ebbwatch.sources.data_folder import DataFolder
from ebbwatch.sources.run_log import RunLog
from ebbwatch.sources.store import TableStore

PLANNED_WINDOWS = range(-2, 7)
SLIDING_WINDOW = 2
SWEPT_WEIGHTS = (1, 3.2, 4, 4.5, 5)
TREE_COUNTS = (10, 30, 100)
TREE_DEPTHS = (3, 5, 7)

_BACKTEST_COLUMNS = (*KEY_COLUMNS, "churn", "n_train", "probability", "predicted")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training and live row with its 15 features as an array of finite values."""
    return build_feature_arrays(build_dataset_from_folder(spark, data_dir))


def backtest_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the folds and final fit for each window from -2 to 6, or report it as rejected."""
    return build_fold_table(
        spark, Timeline.of(build_dataset_from_folder(spark, data_dir)), PLANNED_WINDOWS
    )


def backtest_expanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each training quarter with boosted trees fitted on all earlier quarters."""
    return backtest(build_dataset_from_folder(spark, data_dir), boosted_trees()).select(
        *_BACKTEST_COLUMNS
    )


def backtest_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each training quarter with boosted trees fitted on the previous two quarters."""
    predictions = backtest(
        build_dataset_from_folder(spark, data_dir), boosted_trees(), SLIDING_WINDOW
    )
    return predictions.select(
        *KEY_COLUMNS, "churn", "train_from", "n_train", "probability", "predicted"
    )


def backtest_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest boosted trees on all clients, training only on labels known at the time."""
    dataset = build_dataset_from_folder(spark, data_dir, FULL_HISTORY)
    return backtest_or_empty(dataset, boosted_trees()).select(*_BACKTEST_COLUMNS)


def custom_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the churn-rate baseline on all clients and flag each prediction's outcome."""
    predictions = backtest_or_empty(
        build_dataset_from_folder(spark, data_dir, FULL_HISTORY), cell_rate()
    )
    return with_outcome_flags(
        predictions.select(
            *KEY_COLUMNS, "sales_net", "churn", "probability", "predicted"
        )
    )


def window_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled baseline metrics for the expanding window and each valid sliding window."""
    return compare_windows(build_dataset_from_folder(spark, data_dir), CHURN_WEIGHT)


def tree_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold holdout AUC for 10, 30 and 100 boosted trees of depth 3, 5 and 7."""
    return compare_ensemble_sizes(
        build_dataset_from_folder(spark, data_dir), TREE_COUNTS, TREE_DEPTHS
    )


def churn_model_trees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the standard model's trees as a node table from which its scores can be reproduced."""
    training = build_dataset_from_folder(spark, data_dir).training
    n_rows, n_churn = training.selectExpr("count(*)", "count_if(churn = 1)").first()
    nodes = literal_rows(spark, [], NODE_SCHEMA)
    if 0 < n_churn < n_rows:
        scorer = boosted_trees().fit(training, (n_rows, n_churn))
        nodes = TreeEnsemble.of(spark, scorer.model).table(training)
    with TableStore(spark, out_dir or scratch_path(spark, "trees")).update() as draft:
        return draft.replace("trees", nodes)


def class_weight_sweep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and log pooled expanding-window backtest metrics for each churn class weight."""
    dataset = build_dataset_from_folder(spark, data_dir)
    folds = Timeline.of(dataset).require(EXPANDING_WINDOW).backtest_folds()
    classifiers = [
        replace(boosted_trees(weight), name=f"{weight:g}") for weight in SWEPT_WEIGHTS
    ]
    metrics = materialize(
        compute_pooled_metrics(predict_folds(dataset, classifiers, folds), "model")
    )
    _log_model_metrics(metrics, classifiers, STANDARD, out_dir)
    return metrics.withColumnRenamed("model", "weight")


def model_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the last labelled quarter with three classifiers and log the metrics of each."""
    dataset = build_dataset_from_folder(spark, data_dir, FULL_HISTORY)
    classifiers = [boosted_trees(), random_forest(), logistic()]
    predictions = predict_folds(
        dataset, classifiers, Timeline.of(dataset).backtest_folds()[-1:]
    )
    result = materialize(predictions.select("model", *_BACKTEST_COLUMNS))
    _log_model_metrics(
        compute_pooled_metrics(result, "model"), classifiers, FULL_HISTORY, out_dir
    )
    return result


def saved_model_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload boosted trees, then write the reloaded model's live scores as CSV.

    ``proba_before_saving`` is the score from the original in-memory model.
    """
    data = DataFolder(spark, data_dir)
    out_dir = out_dir or scratch_path(spark, "scoring")
    model_store = TableStore(spark, f"{out_dir}/model")
    fitted_model, dataset = train_model(
        data.lines, data.relations, boosted_trees(), FULL_HISTORY
    )
    fitted_model.save(model_store)
    published_scores = publish_scores(
        SavedModel.load(model_store), dataset.live, f"{out_dir}/predictions"
    )
    original_scores = fitted_model.scorer.score(dataset.live)
    return published_scores.join(
        original_scores.selectExpr(*KEY_COLUMNS, "probability AS proba_before_saving"),
        list(KEY_COLUMNS),
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's permutation importance as the drop in boosted-tree holdout AUC."""
    return compute_permutation_importance(
        build_dataset_from_folder(spark, data_dir, FULL_HISTORY), boosted_trees()
    )


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard model's feature contributions to each live client's churn log-odds."""
    dataset = build_dataset_from_folder(spark, data_dir)
    fit_fns = (boosted_trees().fit, typical_client)
    scorer, baseline = run_concurrently(
        spark, [partial(fit_fn, dataset.training) for fit_fn in fit_fns]
    )
    # Single-class training data yields a constant model with no feature contributions.
    has_trees = isinstance(scorer.model, GBTClassificationModel)
    nodes = TreeEnsemble.of(spark, scorer.model).nodes if has_trees else []
    return explain_trees(scorer, nodes, dataset.live, baseline)


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate boosted-tree scores to the churn rates observed in the last labelled quarter."""
    return predict_calibrated(
        build_dataset_from_folder(spark, data_dir, FULL_HISTORY), boosted_trees()
    )


def logistic_churn_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score all live clients with logistic regression and publish its coefficients as CSV."""
    dataset = build_dataset_from_folder(spark, data_dir, FULL_HISTORY)
    timeline = Timeline.of(dataset)
    terms, scored = {}, build_empty_predictions(dataset)
    if timeline.periods:
        scorer = fit_fold(dataset, logistic(), timeline.live_fold())
        terms, scored = coefficients(scorer.model), scorer.score(dataset.live)
    rows = [{"term": term, "coefficient": value} for term, value in terms.items()]
    with TableStore(
        spark, out_dir or scratch_path(spark, "logistic")
    ).update() as draft:
        table = literal_rows(spark, rows, "term string, coefficient double")
        draft.replace("coefficients", table, "csv")
    return format_predictions(scored, "date").drop("predicted_churn")


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into five k-means segments by recency, frequency and monetary value."""
    return segment_clients(compute_rfm(DataFolder(spark, data_dir).lines))


def _log_model_metrics(
    metrics: DataFrame,
    classifiers: Sequence[Classifier],
    settings: DatasetSettings,
    out_dir: str | None,
) -> None:
    spark = metrics.sparkSession
    run_log = RunLog(spark, f"{out_dir or scratch_path(spark, 'comparison')}/run_log")
    descriptions = {
        classifier.name: classifier.description for classifier in classifiers
    }
    for row in metrics.collect():
        run_log.append(
            {**row.asDict(), "model": descriptions[row.model]},
            settings,
            EXPANDING_WINDOW,
        )
