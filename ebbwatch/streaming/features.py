"""Streaming feature computation and scoring.

Gaps and distinct counts are not additive, and a late-arriving line can affect any later period.
Order lines are therefore stored, and each batch recomputes the client periods it may affect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbwatch.functions import QUARTER
from ebbwatch.model.backtest import format_predictions
from ebbwatch.model.saved import SavedModel
from ebbwatch.operators.labels import add_relative_changes
from ebbwatch.operators.measures import with_lifetime
from ebbwatch.operators.ratings import count_listings, rate_clients
from ebbwatch.operators.split import with_client_age
from ebbwatch.plans.incremental import (
    initialise_feature_tables,
    read_stored_features,
    update_features,
)
from ebbwatch.runtime.scratch import cached
from ebbwatch.sources.orders import deduplicate_feed, type_lines
from ebbwatch.sources.schemas import LINE_SCHEMA
from ebbwatch.sources.store import Draft, TableStore
from ebbwatch.streaming.job import StreamingMergeJob


class PeriodFeatures(StreamingMergeJob):
    """Incrementally maintains the output of ``compute_period_measures``.

    Order lines may arrive out of order. ``n_buckets`` is fixed on the first run; allow one bucket
    per 100 million expected lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        relations: DataFrame,
        period: str = QUARTER,
        n_buckets: int | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.relations = relations
        self.period = period
        self.n_buckets = n_buckets

    def result(self) -> DataFrame:
        return read_stored_features(self.store.latest())

    def _seed(self, draft: Draft) -> None:
        empty_history = type_lines(self._no_rows(LINE_SCHEMA))
        clients = count_listings(self.relations)
        initialise_feature_tables(
            draft, empty_history, clients, self.period, self.n_buckets
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return type_lines(stream)

    def _merge(self, batch: DataFrame, draft: Draft) -> None:
        update_features(draft, batch)


class LiveScores(StreamingMergeJob):
    """Maintains a score for each client in the latest period as the feed extends ``history``.

    The initial ``model`` is saved in the job's folder with its codebook and settings. A resumed
    job always loads the saved model, so ``model`` can be omitted and all stored scores come from
    the same model.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        relations: DataFrame,
        model: SavedModel | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.history = history
        self.relations = relations
        model_store = TableStore(spark, f"{folder}/model")
        if model is None or model_store.latest().version:
            model = SavedModel.load(model_store)
        else:
            model.save(model_store)
        self.model = model

    def result(self) -> DataFrame:
        return self.store.table("scores")

    def _seed(self, draft: Draft) -> None:
        clients = rate_clients(self.relations, self.model.codebook)
        initialise_feature_tables(
            draft, self.history, clients, self.model.settings.period
        )
        self._rescore(draft.table("features"), draft)

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return type_lines(deduplicate_feed(stream))

    def _merge(self, batch: DataFrame, draft: Draft) -> None:
        self._rescore(update_features(draft, batch), draft)

    def _rescore(self, measures: DataFrame, draft: Draft) -> None:
        scored_date = draft.notes.get("scored_date")
        features = with_client_age(add_relative_changes(with_lifetime(measures)))
        if scored_date:
            features = features.filter(col("date") >= scored_date)
        with cached(features):
            latest_date = (
                features.selectExpr("string(max(date))").first()[0] or scored_date
            )
            predictions = self.model.scorer.score(
                features.filter(col("date") == latest_date)
            )
            scores = format_predictions(predictions, "date", "sales_net")
            if latest_date and latest_date == scored_date:
                draft.upsert("scores", scores, ["client_id"])
            else:
                # Only updated clients can be in a newer period, so all other scores are stale.
                draft.replace("scores", scores)
        draft.notes["scored_date"] = latest_date
