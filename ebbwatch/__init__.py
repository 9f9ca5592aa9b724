"""Customer-churn analytics on Apache Spark."""

from ebbwatch.model.backtest import backtest, predict_live
from ebbwatch.model.classifiers import (
    Classifier,
    Scorer,
    boosted_trees,
    cell_rate,
    logistic,
    random_forest,
)
from ebbwatch.model.saved import SavedModel
from ebbwatch.operators.split import ChurnDataset
from ebbwatch.plans.dataset import build_dataset
from ebbwatch.plans.run import RunConfig, RunResult, backtest_and_score, run_churn_job
from ebbwatch.runtime.session import build_session
from ebbwatch.settings import FULL_HISTORY, STANDARD, DatasetSettings
from ebbwatch.sources.inputs import InputFiles
from ebbwatch.sources.orders import type_lines
from ebbwatch.sources.store import TableStore

__all__ = [
    "FULL_HISTORY",
    "STANDARD",
    "ChurnDataset",
    "Classifier",
    "DatasetSettings",
    "InputFiles",
    "RunConfig",
    "RunResult",
    "SavedModel",
    "Scorer",
    "TableStore",
    "backtest",
    "backtest_and_score",
    "boosted_trees",
    "build_dataset",
    "build_session",
    "cell_rate",
    "logistic",
    "predict_live",
    "random_forest",
    "run_churn_job",
    "type_lines",
]
