"""Classification metrics, always computed over pooled rows rather than by averaging ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from ebbwatch.functions import named
from ebbwatch.operators.ranking import with_running_totals
from ebbwatch.runtime.scratch import materialize

_OUTCOME_CONDITIONS = {
    "true_positive": "churn = 1 AND predicted = 1",
    "false_positive": "churn = 0 AND predicted = 1",
    "false_negative": "churn = 1 AND predicted = 0",
}


def with_outcome_flags(df: DataFrame) -> DataFrame:
    """Add the 0/1 flags ``correct``, ``true_positive``, ``false_positive``, ``false_negative``."""
    outcomes = {"correct": "churn = predicted", **_OUTCOME_CONDITIONS}
    return df.select(
        "*",
        *named(**{name: f"int({condition})" for name, condition in outcomes.items()}),
    )


def confusion_counts() -> list[Column]:
    """Return aggregate expressions for the row, churner and confusion matrix counts."""
    outcomes = {
        name: f"count_if({condition})"
        for name, condition in _OUTCOME_CONDITIONS.items()
    }
    return named(n_rows="count(*)", n_churn="count_if(churn = 1)", **outcomes)


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add accuracy, precision and recall to confusion counts; each is null if undefined."""
    return counts_df.selectExpr(
        "*",
        "try_divide(n_rows - false_positive - false_negative, n_rows) AS accuracy",
        "try_divide(true_positive, true_positive + false_positive) AS precision",
        "try_divide(true_positive, true_positive + false_negative) AS recall",
    )


def compute_pooled_metrics(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute confusion counts and rates per group from the ``churn`` and ``predicted`` columns."""
    return with_rates(df.groupBy(*group_cols).agg(*confusion_counts()))


def compute_auc(df: DataFrame, group_cols: Sequence[str], score_col: str) -> DataFrame:
    """Compute the exact ROC ``auc`` per group.

    AUC is the fraction of churner/non-churner pairs in which the churner scores higher, with ties
    counting as half. To avoid a cross join, rows are aggregated by distinct score, and a running
    total gives the number of non-churners ranked below each churner.
    """
    score_counts_df = df.groupBy(*group_cols, score_col).agg(
        *named(churners="count_if(churn = 1)", stayers="count_if(churn = 0)")
    )
    return (
        with_running_totals(
            materialize(score_counts_df), group_cols, [score_col], stayers="stayers"
        )
        .groupBy(*group_cols)
        .agg(
            *named(
                n_churn="sum(churners)",
                n_stay="sum(stayers)",
                wins="sum(churners * (stayers_so_far - stayers / 2))",
            )
        )
        .selectExpr(
            *group_cols,
            "n_churn",
            "n_stay",
            "try_divide(wins, double(n_churn) * n_stay) AS auc",
        )
    )
