"""Train a model once and reuse it to score newer orders in a separate application."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ebbwatch.model.backtest import format_predictions
from ebbwatch.model.classifiers import Classifier
from ebbwatch.model.saved import SavedModel
from ebbwatch.operators.ratings import build_codebook
from ebbwatch.operators.split import ChurnDataset
from ebbwatch.plans.dataset import build_dataset
from ebbwatch.settings import STANDARD, DatasetSettings
from ebbwatch.sources.published import publish_csv


def train_model(
    lines: DataFrame,
    relations: DataFrame,
    classifier: Classifier,
    settings: DatasetSettings = STANDARD,
) -> tuple[SavedModel, ChurnDataset]:
    """Fit a model on all training rows and return it, ready to save, with its dataset."""
    codebook = build_codebook(relations)
    dataset = build_dataset(lines, relations, settings, codebook)
    return SavedModel(classifier.fit(dataset.training), codebook, settings), dataset


def build_live_rows(
    model: SavedModel, lines: DataFrame, relations: DataFrame
) -> DataFrame:
    """Build the latest period's rows using the model's settings. Unseen labels are not encoded."""
    return build_dataset(lines, relations, model.settings, model.codebook).live


def publish_scores(model: SavedModel, live_df: DataFrame, path: str) -> DataFrame:
    """Score live rows without refitting and publish the predictions as CSV files at ``path``."""
    return publish_csv(format_predictions(model.scorer.score(live_df), "date"), path)
