"""The training and scoring interface shared by all jobs, and the built-in classifiers."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from ebbwatch.columns import KEY_COLUMNS
from ebbwatch.functions import named
from ebbwatch.model.cell_rate import CellRateClassifier
from ebbwatch.model.linear import build_logistic_pipeline
from ebbwatch.model.matrix import build_model_input
from ebbwatch.runtime.scratch import checkpoint_rows

CHURN_WEIGHT = 5.0
SEED = 42

# An iterative fit runs one stage per step, so partition count and size both scale with row count:
# one partition for 20,000 rows, 100 for 20 million, and 10,000 of 2 million rows for 20 billion.
_SINGLE_PARTITION_ROWS = 20_000
_PARTITION_GROWTH_EXPONENT = 2 / 3


@dataclass(frozen=True)
class Scorer:
    """A fitted classifier."""

    description: str
    model: Transformer
    cutoff: float | None = None

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the churn ``probability`` and ``predicted`` class to rows with feature columns."""
        scored_df = self.model.transform(
            build_model_input(rows, struct("*").alias("_row"))
        )
        probability = col("probability")
        if isinstance(scored_df.schema["probability"].dataType, VectorUDT):
            probability = vector_to_array(probability)[1]
        predicted = (
            col("prediction") if self.cutoff is None else probability > self.cutoff
        )
        output_cols = named(probability=probability, predicted=predicted.cast("int"))
        return scored_df.select("_row.*", *output_cols)


def build_constant_scorer(description: str, label: int) -> Scorer:
    """Build a scorer that returns ``label`` as both the class and the churn probability."""
    statement = (
        f"SELECT *, {label}D AS probability, {label}D AS prediction FROM __THIS__"
    )
    return Scorer(description, SQLTransformer(statement=statement))


@dataclass(frozen=True)
class Classifier:
    """Wraps any ``pyspark.ml`` estimator or pipeline for backtesting and live scoring.

    The estimator receives the finite features as individual columns and as the ``features`` vector,
    plus ``label`` and ``weight`` during training. Client IDs and dates are never exposed. Its model
    must add ``prediction`` and ``probability`` (a per-class vector or a scalar churn probability).

    Attributes:
        name: Short name used in reports.
        estimator: Copied for every fit and never mutated.
        churn_weight: Sample ``weight`` of churners. All other rows have weight 1.
        cutoff: Predict churn above this probability; ``None`` uses the model's ``prediction``.
        logged_as: Detailed name for the run log, including the key hyperparameters.
        iterative: Whether fitting makes multiple passes over the data. If so, rows are checkpointed
            in key order, making the model independent of the storage layout and the cluster.
    """

    name: str
    estimator: Estimator
    churn_weight: float = CHURN_WEIGHT
    cutoff: float | None = None
    logged_as: str | None = None
    iterative: bool = True

    @property
    def description(self) -> str:
        """The classifier's display name in the run log."""
        return self.logged_as or self.name

    def fit(self, rows: DataFrame, counts: tuple[int, int] | None = None) -> Scorer:
        """Fit on training rows. Supply ``counts`` as ``(n_rows, n_churn)`` to avoid an extra scan.

        Returns a constant scorer if the rows contain only one class.
        """
        n_rows, n_churn = (
            counts or rows.selectExpr("count(*)", "count_if(churn = 1)").first()
        )
        if n_rows == 0:
            raise ValueError("there are no training rows to fit on")
        if n_churn in (0, n_rows):
            return build_constant_scorer(self.description, int(n_churn > 0))
        target_cols = named(
            label="double(churn)", weight=f"if(churn = 1, {self.churn_weight}D, 1D)"
        )
        if self.iterative:
            train_df = checkpoint_rows(
                build_model_input(
                    _repartition_deterministically(rows, n_rows), *target_cols
                )
            )
        else:
            train_df = build_model_input(rows, *target_cols)
        return Scorer(
            self.description, self.estimator.copy().fit(train_df), self.cutoff
        )


def _repartition_deterministically(rows: DataFrame, n_rows: int) -> DataFrame:
    """Repartition and sort by key for reproducibility, as tree models sample bins per partition."""
    n_partitions = math.ceil(
        (n_rows / _SINGLE_PARTITION_ROWS) ** _PARTITION_GROWTH_EXPONENT
    )
    return rows.repartition(n_partitions, *KEY_COLUMNS).sortWithinPartitions(
        *KEY_COLUMNS
    )


def boosted_trees(
    churn_weight: float = CHURN_WEIGHT,
    trees: int = 100,
    depth: int = 5,
    step: float = 0.1,
    bins: int = 255,
    leaf_rows: int = 20,
) -> Classifier:
    """Build the default model, gradient-boosted trees. Fitting takes ``trees * depth`` passes."""
    estimator = GBTClassifier(
        weightCol="weight",
        maxIter=trees,
        maxDepth=depth,
        stepSize=step,
        minInstancesPerNode=leaf_rows,
        maxBins=bins,
        seed=SEED,
    )
    settings = {
        "trees": trees,
        "depth": depth,
        "step": step,
        "bins": bins,
        "leaf_rows": leaf_rows,
    }
    return _make_builtin_classifier(
        "boosted_trees", estimator, churn_weight, **settings
    )


def random_forest(
    churn_weight: float = CHURN_WEIGHT, trees: int = 60, depth: int = 7
) -> Classifier:
    """Build a random forest classifier. All trees are trained in the same passes over the data."""
    estimator = RandomForestClassifier(
        weightCol="weight",
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=20,
        seed=SEED,
    )
    return _make_builtin_classifier(
        "random_forest", estimator, churn_weight, trees=trees, depth=depth
    )


def logistic(churn_weight: float = CHURN_WEIGHT, penalty: float = 0.005) -> Classifier:
    """Build an L2-regularized logistic regression, which converges to a unique optimum."""
    return _make_builtin_classifier(
        "logistic", build_logistic_pipeline(penalty), churn_weight, penalty=penalty
    )


def cell_rate(churn_weight: float = CHURN_WEIGHT) -> Classifier:
    """Build the churn-rate baseline classifier."""
    logged_as = (
        None if churn_weight == CHURN_WEIGHT else f"cell_rate(weight={churn_weight:g})"
    )
    estimator = CellRateClassifier()
    return Classifier(
        "cell_rate", estimator, churn_weight, logged_as=logged_as, iterative=False
    )


def _make_builtin_classifier(
    name: str, estimator: Estimator, weight: float, **settings: float
) -> Classifier:
    details = ", ".join(
        f"{key}={value:g}" for key, value in {"weight": weight, **settings}.items()
    )
    return Classifier(
        name, estimator, weight, cutoff=0.5, logged_as=f"{name}({details})"
    )
