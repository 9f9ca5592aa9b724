"""Tests for the exact queries, each of which has a reference SQL definition."""

import pytest

from ebbwatch.catalog import QUERIES
from ebbwatch.definitions import is_defined
from ebbwatch.runtime.session import session_settings
from tests.support import LARGE_TABLE_SETTINGS, run_selected_queries

EXACT_QUERIES = [name for name in QUERIES if is_defined(name)]
NEEDS_TRAINING_ROWS = {"prediction_outcomes"}


@pytest.fixture(
    scope="module",
    params=[("small_dir", {}), ("odd_dir", LARGE_TABLE_SETTINGS), ("empty_dir", {})],
    ids=["sample", "odd rows on the plans for large tables", "no rows"],
)
def outcome(request, spark):
    fixture_name, settings = request.param
    data_dir = request.getfixturevalue(fixture_name)
    with session_settings(spark, settings):
        return data_dir, run_selected_queries(request, spark, QUERIES, data_dir)


def get_query_result(outcome, name):
    return outcome[1][name].result().to_pandas()


@pytest.mark.parametrize("name", ["sales_bridge"])
def test_bridge_opening_sales_match_previous_closing_sales(outcome, name):
    totals = (
        get_query_result(outcome, name)
        .groupby("date")[["sales_before", "sales_now"]]
        .sum()
    )
    assert list(totals.sales_before)[1:] == pytest.approx(list(totals.sales_now)[:-1])


@pytest.mark.parametrize("name", ["client_survival"])
def test_survival_curves_are_non_increasing(outcome, name):
    curves = (
        get_query_result(outcome, name).sort_values("tenure").groupby("quali_relation")
    )
    assert all(curve.survival.is_monotonic_decreasing for _, curve in curves)


@pytest.mark.parametrize("name", ["churn_state_forecast"])
def test_forecast_preserves_total_client_count(outcome, name):
    for _, forecast in get_query_result(outcome, name).groupby("quali_relation"):
        totals = forecast.groupby("step").expected_clients.sum()
        assert list(totals) == pytest.approx([totals[0]] * 9)


@pytest.mark.parametrize("name", ["dataset_funnel"])
def test_period_aggregation_preserves_client_count_and_sales(outcome, name):
    stages = get_query_result(outcome, name).set_index("stage")[
        ["n_clients", "sales_net"]
    ]
    assert list(stages.loc["order_gaps"]) == list(stages.loc["period_features"])
