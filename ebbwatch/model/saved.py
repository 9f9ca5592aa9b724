"""Save and load a fitted classifier with the metadata needed to rebuild its features."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from ebbwatch.columns import FEATURES
from ebbwatch.model.classifiers import Scorer
from ebbwatch.settings import DatasetSettings
from ebbwatch.sources.store import TableStore


@dataclass(frozen=True)
class SavedModel:
    """A scorer with the codebook and settings used to build its training data."""

    scorer: Scorer
    codebook: DataFrame
    settings: DatasetSettings

    def save(self, store: TableStore) -> None:
        """Publish the model, codebook and metadata as a single version of ``store``."""
        with store.update() as draft:
            folder = draft.new_folder("model")
            # PipelineModel records each stage's class, so any model type can be reloaded.
            PipelineModel([self.scorer.model]).save(f"{store.folder.path}/{folder}")
            draft.replace("codebook", self.codebook)
            draft.notes = {
                "model_folder": folder,
                "description": self.scorer.description,
                "cutoff": self.scorer.cutoff,
                "features": FEATURES,
                "settings": asdict(self.settings),
            }

    @classmethod
    def load(cls, store: TableStore) -> SavedModel:
        """Load the latest model. Raise ``ValueError`` if its feature names or order differ."""
        snapshot = store.latest()
        codebook = snapshot.table("codebook")
        metadata = snapshot.notes
        if tuple(metadata["features"]) != FEATURES:
            raise ValueError(
                f"the model was fitted on other features: {metadata['features']}"
            )
        (model,) = PipelineModel.load(
            f"{store.folder.path}/{metadata['model_folder']}"
        ).stages
        scorer = Scorer(metadata["description"], model, metadata["cutoff"])
        return cls(scorer, codebook, DatasetSettings(**metadata["settings"]))
