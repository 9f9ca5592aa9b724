"""Tests for sketch estimates against exact counts, and for reports against hand-computed results."""

import pytest

from ebbwatch.catalog import QUERIES
from ebbwatch.definitions import load_sql
from ebbwatch.reports import actions, evaluation, sketches
from tests.support import assert_same_rows, run_sql, table, collect_sorted_tuples

PREDICTION_SCHEMA = "client_id bigint, predicted_churn int, predicted_churn_proba double, sales_net double"


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    "figure", ["client_breadth", "branch_retention", "top_client_cutoff"]
)
def test_estimates_are_exact_for_small_groups(request, spark, folder, figure):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(load_sql(f"exact_{figure}"), data_dir)
    assert_same_rows(QUERIES[f"approx_{figure}"](spark, data_dir), expected)


@pytest.fixture
def wide_lines(spark):
    """Build two quarters of 60,000 distinct IDs each, with 20,000 IDs in common."""
    return spark.range(0, 120_000, 1, 4).selectExpr(
        "if(id < 60000, id, id - 20000) AS member",
        "if(id < 60000, DATE'2022-02-01', DATE'2022-05-01') AS date_order",
    )


def test_large_sketches_are_accurate_size_bounded_and_ignore_duplicates(wide_lines):
    lines_df = wide_lines.selectExpr(
        "1L AS client_id", "member AS product_id", "date_order"
    )
    duplicated_df = lines_df.filter("product_id % 3 = 0").union(lines_df).repartition(7)
    estimates, estimates_with_duplicates = (
        collect_sorted_tuples(
            sketches.estimate_distinct_products(sketches.build_product_sketches(df)),
            "span",
            "n_products",
        )
        for df in (lines_df.coalesce(1), duplicated_df)
    )
    assert estimates == estimates_with_duplicates
    assert [n for _, n in estimates] == pytest.approx(
        [100_000, 60_000, 60_000, 100_000], rel=0.05
    )
    max_sketch_bytes = (
        sketches.build_product_sketches(lines_df)
        .selectExpr("max(length(sketch))")
        .first()[0]
    )
    assert max_sketch_bytes < 9 * 2**sketches.PRODUCT_SKETCH_BITS


def test_large_branch_retention_estimate_is_within_tolerance(wide_lines):
    lines_df = wide_lines.selectExpr(
        "1L AS branch_id", "member AS client_id", "date_order"
    )
    (actual,) = collect_sorted_tuples(
        sketches.branch_retention(lines_df), "n_lines", "n_clients", "n_retained"
    )
    assert actual == pytest.approx((60_000, 60_000, 20_000), rel=0.05)


def test_large_period_cutoffs_are_within_rank_error_bound(spark):
    n_rows = 400_000
    panel_df = spark.range(n_rows).selectExpr(
        "DATE'2022-04-01' AS date", f"-double(1 + id * 7919 % {n_rows}) AS sales_net"
    )
    cutoffs_df = sketches.estimate_top_client_cutoffs(
        panel_df, [10, 100, 10_000, 10**6]
    )
    for n_clients, cutoff in collect_sorted_tuples(cutoffs_df, "n_clients", "cutoff"):
        assert -cutoff == pytest.approx(min(n_clients, n_rows), abs=1 + n_rows / 10_000)


def test_cutoff_is_exclusive_and_bin_lower_bound_is_inclusive(spark):
    df = table(
        spark, "probability double, churn int", *[(n / 100, 1) for n in range(101)]
    )
    flagged_counts = collect_sorted_tuples(
        evaluation.compute_cutoff_curve(df), "cutoff_pct", "n_flagged"
    )
    assert flagged_counts == [(cutoff, 100 - cutoff) for cutoff in range(101)]
    bin_counts = collect_sorted_tuples(
        evaluation.compute_calibration_curve(df, 5.0), "bin", "n_rows"
    )
    assert bin_counts == [(n, 10) for n in range(9)] + [(9, 11)]


def test_priorities_break_ties_by_id_and_cumulative_share_reaches_one(
    spark, large_table_plans
):
    rows = [
        (4, 1, 0.75, 100),
        (3, 1, 0.75, 100),
        (1, 1, 0.9, -5),
        (2, 0, 0.5, 900),
        (5, 1, 1, 150),
    ]
    ranked_df = actions.prioritise_churners(table(spark, PREDICTION_SCHEMA, *rows))
    assert collect_sorted_tuples(
        ranked_df, "client_id", "value_at_risk", "priority", "cumulative_share"
    ) == [
        (1, 0, 4, 1),
        (2, 450, None, None),
        (3, 75, 2, 0.75),
        (4, 75, 3, 1),
        (5, 150, 1, 0.5),
    ]


def test_cumulative_share_is_null_when_value_at_risk_is_zero(spark):
    ranked_df = actions.prioritise_churners(
        table(spark, PREDICTION_SCHEMA, (1, 1, 0.9, -5))
    )
    assert collect_sorted_tuples(ranked_df, "priority", "cumulative_share") == [
        (1, None)
    ]


def test_budget_is_allocated_by_descending_roi(spark, large_table_plans):
    offer = actions.RetentionOffer(
        contact_cost=10, discount=0.1, save_rate=0.5, loss_share=1
    )
    # With a class weight of 3, a score of 0.75 corresponds to an unweighted probability of 0.5.
    rows = [
        (1, 1, 0.75, 1000),
        (2, 1, 1, 400),
        (3, 1, 0.75, 200),
        (4, 1, 1, 20),
        (5, 0, 0.4, 9000),
    ]
    plan_df = actions.plan_retention(
        table(spark, PREDICTION_SCHEMA, *rows), 160, 3.0, offer
    )
    assert collect_sorted_tuples(
        plan_df, "priority", "client_id", "cost", "expected_gain", "decision"
    ) == [
        (1, 2, 50, 150, "contact"),
        (2, 1, 110, 140, "contact"),
        (3, 3, 30, 20, "over_budget"),
        (4, 4, 12, -2, "not_worth_it"),
    ]


def test_allocation_skips_over_budget_clients_and_continues(spark):
    costs = [2025, 75, 930, 65, 861, 860, 0.01]
    rows = [
        (client_id, cost, cost * (9 - client_id))
        for client_id, cost in enumerate(costs)
    ]
    candidates_df = table(
        spark, "client_id bigint, cost double, expected_gain double", *rows
    )
    funded_df = actions.allocate_budget(candidates_df, 1000).filter(
        "decision = 'contact'"
    )
    assert collect_sorted_tuples(funded_df, "client_id", "cumulative_cost") == [
        (1, 75),
        (3, 140),
        (5, 1000),
    ]


def test_plan_actions_selects_highest_gain_action_with_sufficient_history(spark):
    schema = "kind string, size_band int, n_actions int, save_rate double, mean_cost decimal(9,2)"
    action_stats = [
        ("call", 1, 50, 0.25, 10),
        ("visit", 1, 50, 0.5, 500),
        ("gift", 1, 2, 1, 0),
    ]
    predictions_df = table(
        spark, PREDICTION_SCHEMA, (1, 1, 1, 1000), (2, 1, 1, 9000), (3, 1, 1, 999)
    )
    plan_df = actions.plan_actions(
        predictions_df, table(spark, schema, *action_stats), 100, 5.0, loss_share=1
    )
    assert collect_sorted_tuples(
        plan_df, "client_id", "kind", "expected_gain", "decision"
    ) == [
        (1, "call", 240, "contact"),
        (2, "visit", 4000, "over_budget"),
    ]
