"""Tests for the feature job on a set of order lines small enough to verify by hand."""

import math

import pytest

from ebbwatch import DatasetSettings, build_dataset, type_lines
from ebbwatch.columns import CHANGE_TO_MEASURE, KEY_COLUMNS, PERIOD_COLUMNS
from ebbwatch.operators.labels import labelled_panel
from ebbwatch.operators.measures import compute_period_measures
from ebbwatch.operators.ranking import top_clients
from ebbwatch.operators.ratings import build_codebook, rate_clients
from ebbwatch.sources.schemas import LINE_SCHEMA
from tests.support import make_ratings, table, collect_sorted_tuples

LINES = [
    # Unsorted orders on both sides of a quarter boundary; sales later drop by exactly 50%.
    (1, "2020-01-10", "2020-01-11", 999, "web", 1, 10),
    (1, "2020-03-31", "2020-04-02", 200, "phone", 2, 12),
    (1, "2020-02-10", "2020-02-11", 100, "web", 1, 10),
    (1, "2020-02-10", "2020-02-12", 100, "web", 1, 11),
    (1, "2020-04-01", "2020-04-03", 400, "web", 1, 10),
    (1, "2020-07-15", "2020-07-17", 200, "web", 1, 10),
    (1, "2020-10-15", "2020-10-16", 50, "web", 1, 10),
    # A single order date.
    (2, "2020-05-05", "2020-05-05", 70, "store", 1, 10),
    # Same-day invoices at first, then inactive for two quarters.
    (3, "2019-12-01", "2019-12-01", 10, "web", 1, 10),
    (3, "2019-12-11", "2019-12-11", 100, "web", 1, 10),
    (3, "2020-01-10", "2020-01-10", 100, "web", 1, 10),
    (3, "2020-10-06", "2020-10-09", 10, "web", 1, 10),
    # Client without a rating.
    (4, "2020-01-05", "2020-01-06", 500, "web", 1, 10),
    (4, "2020-02-05", "2020-02-06", 500, "web", 1, 10),
    # Returns, invoices dated before the order, and nulls, followed by no further orders.
    (5, "2020-01-01", "2020-01-01", 10, "web", 1, 10),
    (5, "2020-02-01", "2020-01-31", -60, None, 1, 10),
    (5, "2020-02-01", "2020-01-30", -40, "web", 1, 11),
    (5, "2020-05-01", None, -100, "web", 1, 10),
    (5, "2020-08-01", "2020-08-03", 100, "web", 1, 10),
    # Ties with client 1; the last order is exactly 90 days after a quarter boundary.
    (6, "2020-04-02", "2020-04-03", 10, "store", 3, 10),
    (6, "2020-05-02", "2020-05-03", 60, "store", 3, 10),
    (6, "2020-08-02", "2020-08-03", 60, "store", 3, 10),
    (6, "2020-12-30", "2020-12-31", 50, "store", 3, 10),
]
LABELS = {7: "fair", 6: "poor", 5: "good", 3: "fair", 2: "poor", 1: "good"}
SPLIT_ROWS = [
    (1, "2020-10-01", 265, 0, 1, "training"),
    (1, "2021-01-01", 357, 0, None, "live"),
    (3, "2021-01-01", 397, 2, None, "live"),
    (6, "2021-01-01", 274, 1, None, "live"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return type_lines(table(spark, LINE_SCHEMA, *LINES))


@pytest.fixture(scope="module")
def relations(spark):
    return make_ratings(spark, *LABELS.items())


def test_rating_codes_are_ordered_by_min_client_id(relations):
    assert collect_sorted_tuples(build_codebook(relations)) == [
        ("fair", 2),
        ("good", 0),
        ("poor", 1),
    ]


@pytest.mark.parametrize(
    "hot", [[], [1, 5], range(7)], ids=["none hot", "some hot", "all hot"]
)
def test_period_measures(lines, relations, hot):
    measures_df = compute_period_measures(lines, rate_clients(relations), hot=hot)
    assert collect_sorted_tuples(measures_df, *PERIOD_COLUMNS) == [
        (1, "2020-04-01", 400, 37, 2, 2, 3, 3, 1),
        (1, "2020-07-01", 400, 1, 1, 1, 1, 1, 2),
        (1, "2020-10-01", 200, 105, 1, 1, 1, 1, 2),
        (1, "2021-01-01", 50, 92, 1, 1, 1, 1, 1),
        (3, "2020-01-01", 100, 10, 1, 1, 1, 1, 0),
        (3, "2020-04-01", 100, 30, 1, 1, 1, 1, 0),
        (3, "2021-01-01", 10, 270, 1, 1, 1, 1, 3),
        (5, "2020-04-01", -100, 31, 2, 1, 2, 2, -1),
        (5, "2020-07-01", -100, 90, 1, 1, 1, 1, None),
        (5, "2020-10-01", 100, 92, 1, 1, 1, 1, 2),
        (6, "2020-07-01", 60, 30, 1, 1, 1, 1, 1),
        (6, "2020-10-01", 60, 92, 1, 1, 1, 1, 1),
        (6, "2021-01-01", 50, 150, 1, 1, 1, 1, 1),
    ]


def test_change_features_and_churn_labels(lines, relations):
    expected = [
        (1, "2020-07-01", 0, -0.9730, -0.5, -0.6667, -0.6667, 1, 0),
        (1, "2020-10-01", -0.5, 104, 0, 0, 0, 0, 1),
        (1, "2021-01-01", -0.75, -0.1238, 0, 0, 0, -0.5, None),
        (3, "2020-04-01", 0, 2, 0, 0, 0, math.nan, 1),
        (3, "2021-01-01", -0.9, 8, 0, 0, 0, math.inf, None),
        (5, "2020-10-01", -2, 0.0222, 0, 0, 0, -3, None),
        (6, "2020-10-01", 0, 2.0667, 0, 0, 0, 0, 0),
        (6, "2021-01-01", -0.1667, 0.6304, 0, 0, 0, 0, None),
    ]
    actual = collect_sorted_tuples(
        labelled_panel(lines, rate_clients(relations)),
        *KEY_COLUMNS,
        *CHANGE_TO_MEASURE,
        "churn",
    )
    assert actual == [pytest.approx(row, abs=1e-4, nan_ok=True) for row in expected]


def test_top_client_ties_are_broken_by_lowest_id(lines, relations):
    top_clients_df = top_clients(labelled_panel(lines, rate_clients(relations)), 1)
    assert collect_sorted_tuples(top_clients_df, "date", "client_id") == [
        ("2020-04-01", 3),
        ("2020-07-01", 1),
        ("2020-10-01", 1),
        ("2021-01-01", 1),
    ]


def test_recency_rule_and_split(lines, relations):
    dataset = build_dataset(lines, relations)
    columns = (*KEY_COLUMNS, "client_age", "quali_relation", "churn", "split")
    assert collect_sorted_tuples(dataset.rows, *columns) == SPLIT_ROWS
    assert "churn" not in dataset.live.columns


def test_rows_filtered_by_recency_rule_are_not_replaced(lines, relations):
    dataset = build_dataset(
        lines, relations, DatasetSettings(n_clients=1, recency_days=0)
    )
    assert collect_sorted_tuples(dataset.rows, *KEY_COLUMNS) == [(1, "2021-01-01")]


def test_string_ids_double_amounts_and_typed_dates_produce_same_rows(lines, relations):
    id_cast = {"client_id": "string(client_id)"}
    casts = {
        **id_cast,
        "product_id": "concat('p', product_id)",
        "sales_net": "double(sales_net)",
    }
    lines = lines.selectExpr(
        *[f"{casts.get(name, name)} AS {name}" for name in lines.columns]
    )
    relations = relations.selectExpr("string(client_id) AS client_id", "quali_relation")
    dataset_df = build_dataset(type_lines(lines), relations).rows
    actual = collect_sorted_tuples(
        dataset_df, *KEY_COLUMNS, "client_age", "quali_relation", "churn", "split"
    )
    assert actual == [(str(client_id), *rest) for client_id, *rest in SPLIT_ROWS]
