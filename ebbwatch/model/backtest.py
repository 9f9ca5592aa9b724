"""Concurrent training and scoring of walk-forward folds."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ebbwatch.functions import named
from ebbwatch.model.classifiers import Classifier, Scorer
from ebbwatch.model.folds import EXPANDING_WINDOW, Fold, Timeline, validate_window
from ebbwatch.operators.split import ChurnDataset
from ebbwatch.runtime.session import run_concurrently

# Columns that ``predict_folds`` adds to the dataset.
_PREDICTION_COLUMN_TYPES = {
    "probability": "double",
    "predicted": "int",
    "model": "string",
    "train_window": "int",
    "train_from": "date",
    "n_train": "bigint",
}


def fit_fold(dataset: ChurnDataset, classifier: Classifier, fold: Fold) -> Scorer:
    """Fit a new model on the fold's training rows."""
    return classifier.fit(fold.fitted_rows(dataset), (fold.n_train, fold.n_train_churn))


def predict_folds(
    dataset: ChurnDataset, classifiers: Sequence[Classifier], folds: Sequence[Fold]
) -> DataFrame:
    """Fit every classifier on every fold and union the predictions.

    Each fit runs as a separate distributed job, and folds with the same training rows share one
    fit. Adds ``probability``, ``predicted``, the classifier name as ``model``, and the fold's
    ``train_window``, ``train_from`` and ``n_train``.
    """

    def fit_and_predict(
        classifier: Classifier, fold_group: list[Fold]
    ) -> list[DataFrame]:
        scorer = fit_fold(dataset, classifier, fold_group[0])
        return [
            scorer.score(fold.predicted_rows(dataset)).select(
                "*",
                *named(
                    model=lit(classifier.name),
                    train_window=str(fold.train_window),
                    train_from=f"DATE'{fold.train_from}'",
                    n_train=f"{fold.n_train}L",
                ),
            )
            for fold in fold_group
        ]

    folds_by_train_filter = defaultdict(list)
    for fold in sorted(folds, key=lambda fold: -fold.n_train):
        folds_by_train_filter[fold.train_filter].append(fold)
    jobs = [
        partial(fit_and_predict, classifier, fold_group)
        for fold_group in folds_by_train_filter.values()
        for classifier in classifiers
    ]
    scored_dfs = [
        df
        for job_dfs in run_concurrently(dataset.rows.sparkSession, jobs)
        for df in job_dfs
    ]
    return (
        reduce(DataFrame.unionByName, scored_dfs)
        if scored_dfs
        else build_empty_predictions(dataset)
    )


def build_empty_predictions(dataset: ChurnDataset) -> DataFrame:
    """Return an empty DataFrame with the ``predict_folds`` schema, for when no fit is possible."""
    null_exprs = {
        name: f"CAST(NULL AS {dtype})"
        for name, dtype in _PREDICTION_COLUMN_TYPES.items()
    }
    return dataset.rows.select("*", *named(**null_exprs)).filter("false")


def backtest(
    dataset: ChurnDataset, classifier: Classifier, window: int = EXPANDING_WINDOW
) -> DataFrame:
    """Predict each training period from all earlier periods, or the previous ``window`` periods.

    Raises ``ValueError`` before fitting if the window is invalid or the history is too short.
    """
    validate_window(window)
    folds = Timeline.of(dataset).require(window).backtest_folds(window)
    return predict_folds(dataset, [classifier], folds)


def backtest_or_empty(dataset: ChurnDataset, classifier: Classifier) -> DataFrame:
    """Run an expanding-window backtest, returning no rows if the history is too short."""
    return predict_folds(dataset, [classifier], Timeline.of(dataset).backtest_folds())


def predict_live(
    dataset: ChurnDataset, classifier: Classifier, window: int = EXPANDING_WINDOW
) -> DataFrame:
    """Fit the final model and score the live rows without running a backtest."""
    fold = Timeline.of(dataset).require(window).live_fold(window)
    return predict_folds(dataset, [classifier], [fold])


def format_predictions(scored_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Project scored rows to the published output schema."""
    return scored_df.selectExpr(
        "client_id",
        *extra_cols,
        "predicted AS predicted_churn",
        "probability AS predicted_churn_proba",
    )
