"""Calibration of scores inflated by class weighting, so that they match observed churn rates."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from ebbwatch.columns import KEY_COLUMNS
from ebbwatch.functions import named
from ebbwatch.model.backtest import fit_fold, build_empty_predictions
from ebbwatch.model.classifiers import Classifier
from ebbwatch.model.folds import Timeline
from ebbwatch.operators.split import ChurnDataset
from ebbwatch.runtime.scratch import materialize

# The final step of isotonic regression runs on one machine, so bin scores at this resolution first.
_GRID_STEPS = 10_000


def correct_for_class_weight(proba_col: str, churn_weight: float) -> Column:
    """Return the probability with its odds divided by the churn class weight used in training."""
    return expr(
        f"{proba_col} / ({churn_weight}D - ({churn_weight}D - 1) * {proba_col})"
    )


def calibrate(scored_df: DataFrame, calibration_df: DataFrame) -> DataFrame:
    """Add ``calibrated_proba``, a non-decreasing function of ``probability``.

    Fits an isotonic regression on ``calibration_df``: scored rows with true ``churn`` labels that
    were held out from training. On those rows, the mean calibrated score equals the churn rate.
    """
    score_bin = expr(f"double(floor(probability * {_GRID_STEPS})) AS level")
    rates_df = calibration_df.groupBy(score_bin).agg(
        *named(label="avg(churn)", weight="double(count(*))")
    )
    regression = IsotonicRegression(
        featuresCol="level", weightCol="weight", predictionCol="calibrated_proba"
    )
    return (
        regression.fit(materialize(rates_df))
        .transform(scored_df.select("*", score_bin))
        .drop("level")
    )


def predict_calibrated(dataset: ChurnDataset, classifier: Classifier) -> DataFrame:
    """Return raw and calibrated scores for the last training period and the live rows.

    That period (split ``calibration``) is held out from the classifier and used to fit the
    calibrator. The result is empty if there is no data to train on.
    """
    fold = Timeline.of(dataset).holdout_fold()
    if fold is None:
        scored_df = build_empty_predictions(dataset).withColumn(
            "calibrated_proba", col("probability")
        )
    else:
        out_of_sample_df = dataset.rows.filter(f"date >= DATE'{fold.predict_date}'")
        scored_df = fit_fold(dataset, classifier, fold).score(out_of_sample_df)
        scored_df = materialize(
            scored_df.select(*KEY_COLUMNS, "split", "churn", "probability")
        )
        scored_df = calibrate(scored_df, scored_df.filter("split = 'training'"))
    return scored_df.selectExpr(
        *KEY_COLUMNS,
        "if(split = 'live', split, 'calibration') AS split",
        "churn",
        "probability AS raw_proba",
        "calibrated_proba",
    )
