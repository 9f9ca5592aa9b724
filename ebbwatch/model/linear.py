"""Logistic regression on log-transformed, standardized features."""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from ebbwatch.columns import FEATURES


def _signed_log_sql(col_name: str) -> str:
    return f"signum({col_name}) * log1p(abs({col_name}))"


class SignedLogScaler(Estimator):
    """Standardizes each feature's signed log to mean 0 and population variance 1.

    Outputs ``<feature>_scaled``. The log transform keeps very large sales and clamped infinities
    from dominating the fit. A feature that is constant in the training data always maps to 0.
    """

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        signed_log_df = dataset.selectExpr(
            *[f"{_signed_log_sql(name)} AS {name}" for name in FEATURES]
        )
        stats = signed_log_df.selectExpr(
            *[
                f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x})) AS {x}"
                for x in FEATURES
            ]
        ).first()
        scaled_exprs = [
            (
                f"({_signed_log_sql(name)} - ({mean!r}D)) / {stddev!r}D AS {name}_scaled"
                if has_variance
                else f"0D AS {name}_scaled"
            )
            for name, (mean, stddev, has_variance) in zip(FEATURES, stats)
        ]
        return SQLTransformer(
            statement=f"SELECT *, {', '.join(scaled_exprs)} FROM __THIS__"
        )


def build_logistic_pipeline(penalty: float) -> Pipeline:
    """Build a feature scaling and logistic regression pipeline.

    It minimizes the weighted mean log loss plus ``penalty`` times the sum of squared coefficients.
    """
    regression = LogisticRegression(
        featuresCol="scaled",
        weightCol="weight",
        regParam=2 * penalty,
        standardization=False,
        tol=1e-9,
        maxIter=500,
    )
    assembler = VectorAssembler(
        inputCols=[f"{x}_scaled" for x in FEATURES], outputCol="scaled"
    )
    return Pipeline(stages=[SignedLogScaler(), assembler, regression])


def coefficients(model: Transformer) -> dict[str, float]:
    """Return a fitted pipeline's intercept and the coefficient of each scaled feature.

    Returns an empty dict for the constant model produced by single-class training data.
    """
    if not isinstance(model, PipelineModel):
        return {}
    regression = model.stages[-1]
    weights = regression.coefficients.toArray().tolist()
    return {"intercept": regression.intercept, **dict(zip(FEATURES, weights))}
