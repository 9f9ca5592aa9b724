"""Queries that expose each step of the feature pipeline over a data folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.columns import CHANGE_COLUMNS, LABEL_COLUMNS, PERIOD_COLUMNS
from ebbwatch.operators import ranking
from ebbwatch.operators.activity import build_client_profiles
from ebbwatch.operators.labels import (
    add_relative_changes,
    add_labels,
    add_calendar_labels,
)
from ebbwatch.operators.lines import build_lines_with_order_gaps
from ebbwatch.operators.measures import (
    compute_period_measures,
    compute_multi_period_measures,
)
from ebbwatch.operators.ratings import (
    count_listings,
    encode_relations,
    build_label_codes,
    rate_clients,
)
from ebbwatch.operators.skew import hot_keys
from ebbwatch.runtime.session import run_concurrently
from ebbwatch.settings import STANDARD
from ebbwatch.sources.data_folder import DataFolder

PERIOD_WIDTHS = ("30d", "2w", "1mo", "1y")


def relation_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each relationship label's encoded value with its row and client counts."""
    usage_counts = {"n_rows": "count(*)", "n_clients": "count(DISTINCT client_id)"}
    return build_label_codes(DataFolder(spark, data_dir).relations, **usage_counts)


def client_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed client's relationship code and first and last order dates."""
    data = DataFolder(spark, data_dir)
    return build_client_profiles(data.lines, rate_clients(data.relations))


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with ratings and the days since the client's previous order day."""
    data = DataFolder(spark, data_dir)
    tasks = [
        partial(encode_relations, data.relations),
        partial(hot_keys, data.lines, "client_id"),
    ]
    return build_lines_with_order_gaps(data.lines, *run_concurrently(spark, tasks))


def period_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, order cadence, distinct counts and invoicing lag per client and quarter."""
    data = DataFolder(spark, data_dir)
    return compute_period_measures(data.lines, count_listings(data.relations)).select(
        *PERIOD_COLUMNS
    )


def period_features_by_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client measures over 30-day, two-week, monthly and yearly periods."""
    data = DataFolder(spark, data_dir)
    measures = compute_multi_period_measures(
        data.lines, count_listings(data.relations), PERIOD_WIDTHS
    )
    return measures.select("period", *PERIOD_COLUMNS)


def change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly measures with their changes since the client's previous active quarter."""
    return add_relative_changes(period_features(spark, data_dir)).select(
        *CHANGE_COLUMNS
    )


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label a client quarter as churn if sales drop by over 50% in the next active quarter."""
    return add_labels(change_features(spark, data_dir)).select(*LABEL_COLUMNS)


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled rows and ranks for each quarter's top 10,000 clients by sales."""
    return ranking.top_clients(churn_labels(spark, data_dir), STANDARD.n_clients)


def calendar_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label churn against the next calendar quarter to include clients who stop buying."""
    return add_calendar_labels(period_features(spark, data_dir))
