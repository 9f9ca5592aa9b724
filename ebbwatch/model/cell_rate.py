"""A churn-rate baseline that any model should beat, and an example of a custom estimator."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, lit

from ebbwatch.functions import literal_rows, named
from ebbwatch.model.folds import Timeline
from ebbwatch.model.matrix import get_finite_features
from ebbwatch.model.metrics import with_rates
from ebbwatch.operators.split import ChurnDataset
from ebbwatch.runtime.scratch import materialize

_CELL_KEY_SQL = """
    named_struct('relation', quali_relation,
                 'selling_more', sales_change > 0,
                 'invoiced_later', payment_time_change > 0) AS cell"""
_FOLD_PERIOD_SCHEMA = "train_window int, predict_date date, date date"


class CellRateClassifier(Estimator):
    """Predicts the weighted churn rate of the training rows in the same cell.

    Cells are keyed by relationship code, whether sales rose and whether the invoicing lag rose.
    Cells not seen in training fall back to the overall rate.
    """

    def _fit(self, dataset: DataFrame) -> CellRateModel:
        weight_aggs = named(
            churn_weight="sum(weight * label)", total_weight="sum(weight)"
        )
        return CellRateModel(
            materialize(dataset.groupBy(expr(_CELL_KEY_SQL)).agg(*weight_aggs))
        )


class CellRateModel(Model, MLReadable, MLWritable):
    """Fitted per-cell weights, kept in a DataFrame because the number of codes is unbounded."""

    def __init__(self, cells: DataFrame) -> None:
        super().__init__()
        self.cells = cells
        self.overall_rate = cells.selectExpr(
            "sum(churn_weight) / sum(total_weight)"
        ).first()[0]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rate = coalesce(expr("churn_weight / total_weight"), lit(self.overall_rate))
        return (
            dataset.selectExpr("*", _CELL_KEY_SQL)
            .join(self.cells, "cell", "left")
            .withColumns(
                {"probability": rate, "prediction": (rate > 0.5).cast("double")}
            )
            .drop(*self.cells.columns)
        )

    def write(self) -> MLWriter:
        return _CellRateModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _CellRateModelReader()


def compare_windows(dataset: ChurnDataset, churn_weight: float) -> DataFrame:
    """Compute the baseline's pooled backtest metrics for every window the dataset supports.

    The model consists of additive counts, so rows are pre-aggregated once by date and cell, and
    every fold of every window is computed by summing over that small table.
    """
    timeline = Timeline.of(dataset)
    fold_periods = [
        {"train_window": window, "predict_date": fold.predict_date, "date": period}
        for window in timeline.allowed_windows()
        for fold in timeline.backtest_folds(window)
        for period in timeline.periods
        if fold.train_from <= period <= fold.predict_date
    ]
    fold_periods = literal_rows(
        dataset.rows.sparkSession, fold_periods, _FOLD_PERIOD_SCHEMA
    )
    label_date_col = "label_date" if dataset.has_label_dates else "date"
    counts_df = (
        dataset.training.select(
            "date", "churn", *named(known_by=label_date_col), *get_finite_features()
        )
        .groupBy("date", "known_by", expr(_CELL_KEY_SQL))
        .agg(*named(churners="count_if(churn = 1)", stayers="count_if(churn = 0)"))
    )
    train_filter = "FILTER (WHERE date < predict_date AND known_by <= predict_date)"
    cells_df = (
        counts_df.join(broadcast(fold_periods), "date")
        .groupBy("train_window", "predict_date", "cell")
        .agg(
            *named(
                margin=f"{churn_weight}D * sum(churners) {train_filter} - sum(stayers) {train_filter}",
                churners="sum(if(date = predict_date, churners, 0))",
                stayers="sum(if(date = predict_date, stayers, 0))",
            )
        )
    )
    overall_margin_sql = "sum(margin) OVER (PARTITION BY train_window, predict_date)"
    predictions_df = cells_df.selectExpr(
        "*", f"coalesce(margin, {overall_margin_sql}) > 0 AS flagged"
    )
    confusion_aggs = named(
        n_folds="int(count(DISTINCT predict_date))",
        n_rows="sum(churners + stayers)",
        true_positive="sum(if(flagged, churners, 0))",
        false_positive="sum(if(flagged, stayers, 0))",
        false_negative="sum(if(flagged, 0, churners))",
    )
    return with_rates(predictions_df.groupBy("train_window").agg(*confusion_aggs))


class _CellRateModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.cells.write.parquet(f"{path}/cells")


class _CellRateModelReader(MLReader):
    def load(self, path: str) -> CellRateModel:
        return CellRateModel(self.sparkSession.read.parquet(f"{path}/cells"))
