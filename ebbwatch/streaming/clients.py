"""Per-client tables updated incrementally using only the current micro-batch and stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ebbwatch.functions import named
from ebbwatch.operators.activity import (
    INACTIVITY_DAYS,
    aggregate_client_days,
    build_client_profiles,
    merge_spells,
)
from ebbwatch.operators.ratings import rate_clients
from ebbwatch.sources.orders import type_lines
from ebbwatch.sources.schemas import LINE_SCHEMA
from ebbwatch.sources.store import Draft
from ebbwatch.streaming.job import StreamingMergeJob


def _union_stored_rows(updates_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Union ``updates_df`` with the stored rows for the same clients."""
    return stored_df.join(updates_df, "client_id", "left_semi").unionByName(updates_df)


class ClientProfiles(StreamingMergeJob):
    """Maintains first and last order dates for clients in ``relations``, seeded from ``history``.

    Min and max are idempotent, so redelivered lines do not require stateful deduplication.
    """

    def __init__(
        self, spark: SparkSession, folder: str, history: DataFrame, relations: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.history = history
        self.relations = relations

    def result(self) -> DataFrame:
        return self.store.table("profiles")

    def _seed(self, draft: Draft) -> None:
        ratings_df = draft.replace("ratings", rate_clients(self.relations))
        draft.replace("profiles", build_client_profiles(self.history, ratings_df))

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return type_lines(stream)

    def _merge(self, batch: DataFrame, draft: Draft) -> None:
        updates_df = build_client_profiles(batch, draft.table("ratings"))
        merged_df = (
            _union_stored_rows(updates_df, draft.table("profiles"))
            .groupBy("client_id", "quali_relation")
            .agg(
                *named(
                    date_order_first="min(date_order_first)",
                    date_order_last="max(date_order_last)",
                )
            )
        )
        draft.upsert("profiles", merged_df, ["client_id"])


class ActivitySpells(StreamingMergeJob):
    """Sessionizes each client's orders into activity spells. Late data can merge two spells."""

    def __init__(
        self, spark: SparkSession, folder: str, inactivity_days: int = INACTIVITY_DAYS
    ) -> None:
        super().__init__(spark, folder)
        self.silence_days = inactivity_days

    def result(self) -> DataFrame:
        return self.store.table("spells").withColumn(
            "sales_net", expr("double(sales_net)")
        )

    def _seed(self, draft: Draft) -> None:
        draft.replace(
            "spells", self._single_days(type_lines(self._no_rows(LINE_SCHEMA)))
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return type_lines(stream)

    def _merge(self, batch: DataFrame, draft: Draft) -> None:
        intervals_df = _union_stored_rows(
            self._single_days(batch), draft.table("spells")
        )
        draft.upsert(
            "spells", merge_spells(intervals_df, self.silence_days), ["client_id"]
        )

    @staticmethod
    def _single_days(lines_df: DataFrame) -> DataFrame:
        bounds = named(spell_start="date_order", spell_end="date_order")
        return aggregate_client_days(lines_df).select(
            "client_id", *bounds, "n_lines", "sales_net"
        )
