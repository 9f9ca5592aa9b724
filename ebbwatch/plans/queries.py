"""Queries that run the feature job on a data folder with different settings and sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.model.classifiers import boosted_trees
from ebbwatch.operators.compare import diff_rows
from ebbwatch.plans.backfill import replay_predictions, build_backfill_panel
from ebbwatch.plans.dataset import (
    build_dataset,
    build_dataset_from_folder,
    read_stored_dataset,
)
from ebbwatch.plans.incremental import (
    upsert_ratings_export,
    refresh_dataset,
    seed_dataset,
    seed_ratings,
)
from ebbwatch.runtime.scratch import materialize, scratch_path
from ebbwatch.runtime.session import run_concurrently
from ebbwatch.settings import FULL_HISTORY, DatasetSettings
from ebbwatch.sources.data_folder import DataFolder
from ebbwatch.sources.store import TableStore
from ebbwatch.sources.warehouse import build_warehouse_lines, build_warehouse_relations

KEY_ACCOUNT_SETTINGS = DatasetSettings(
    period="1mo", churn_threshold=-0.25, n_clients=500
)


def churn_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build quarterly training and live rows for the top 10,000 clients; churn is a 50% drop."""
    return build_dataset_from_folder(spark, data_dir).rows


def churn_dataset_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly early-warning dataset for the top 500 clients; churn is a 25% drop."""
    return build_dataset_from_folder(spark, data_dir, KEY_ACCOUNT_SETTINGS).rows


def churn_dataset_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset for every client and quarter, with the date each label became known."""
    return build_dataset_from_folder(spark, data_dir, FULL_HISTORY).rows


def churn_dataset_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training and live rows from the ``lineitem``, ``orders`` and ``customer`` tables."""
    data = DataFolder(spark, data_dir)
    line_items = data.table("lineitem")
    relations = build_warehouse_relations(data.table("customer"))
    lines, hot_ids = build_warehouse_lines(line_items, data.table("orders"))
    return build_dataset(lines, relations, hot=hot_ids, n_lines=line_items.count()).rows


def backfill_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill predictions as of each past quarter end, alongside the actual outcomes."""
    data = DataFolder(spark, data_dir)
    predictions = replay_predictions(
        build_backfill_panel(data.lines, data.relations), boosted_trees()
    )
    with TableStore(
        spark, out_dir or scratch_path(spark, "backfill")
    ).update() as draft:
        return draft.replace("prediction_history", predictions, partition_by=["date"])


def upsert_relations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the ratings exports into ``out_dir`` and return each client's old and new label."""
    data = DataFolder(spark, data_dir)
    store = TableStore(spark, out_dir or scratch_path(spark, "ratings"))
    before = seed_ratings(store, data.relations).table("ratings")
    after = upsert_ratings_export(store, data.table("relation_csv_lines")).table(
        "ratings"
    )
    return diff_rows(before, after.drop("line_no"), ["client_id"]).selectExpr(
        "client_id",
        "after.quali_relation",
        "before.quali_relation AS previous_relation",
        "action",
    )


def refresh_churn_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the order feed and ratings exports to the tables in ``out_dir`` and return the rows."""
    data = DataFolder(spark, data_dir)
    out_dir = out_dir or scratch_path(spark, "refresh")
    feature_store = TableStore(spark, f"{out_dir}/features")

    def refresh_ratings() -> DataFrame:
        store = TableStore(spark, f"{out_dir}/ratings")
        seed_ratings(store, data.relations)
        return materialize(
            upsert_ratings_export(store, data.table("relation_csv_lines")).table(
                "ratings"
            )
        )

    _, ratings = run_concurrently(
        spark,
        [
            lambda: seed_dataset(feature_store, data.lines, data.relations),
            refresh_ratings,
        ],
    )
    lines = data.lines.unionByName(data.feed_lines)
    return read_stored_dataset(refresh_dataset(feature_store, lines, ratings)).rows
