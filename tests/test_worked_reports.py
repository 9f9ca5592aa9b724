"""Tests for reports against expected values calculated by hand, independently of any SQL."""

import math
from decimal import Decimal

import pytest

from ebbwatch import ChurnDataset, type_lines
from ebbwatch.catalog import QUERIES
from ebbwatch.columns import FEATURES
from ebbwatch.reports import (
    actions,
    churners,
    evaluation,
    features,
    labelling,
    quality,
    retention,
)
from ebbwatch.sources.schemas import LINE_SCHEMA
from ebbwatch.sources.warehouse import build_warehouse_lines
from tests.support import (
    make_order,
    make_ratings,
    raw_lines,
    run_selected_queries,
    table,
    collect_sorted_tuples,
)
from tests.test_worked_example import LABELS, LINES

Q0 = "2020-01-01"
Q1 = "2020-04-01"
Q2 = "2020-07-01"
Q3 = "2020-10-01"
Q4 = "2021-01-01"

# Maps each query name to a filter predicate followed by the expected rows for the worked example.
EXPECTED_ROWS = {
    "calendar_churn_labels": (
        "client_id IN (3, 5)",
        (3, Q0, True, 100, 100, 0),
        (3, Q1, True, 100, 0, 1),
        (3, Q2, False, 0, 0, None),
        (3, Q3, False, 0, 10, None),
        (3, Q4, True, 10, None, None),
        (5, Q1, True, -100, -100, None),
        (5, Q2, True, -100, 100, None),
        (5, Q3, True, 100, 0, 1),
        (5, Q4, False, 0, None, None),
    ),
    "label_settings_sweep": (
        f"n_clients = 100 AND date IN ('{Q2}', '{Q3}')",
        (25, 100, Q2, 1, 1, 1, 1, 1),
        (25, 100, Q3, 3, 2, 1, 0.5, 1),
        (50, 100, Q2, 1, 1, 0, 0, 1),
        (50, 100, Q3, 3, 2, 1, 0.5, 1),
        (75, 100, Q2, 1, 1, 0, 0, 1),
        (75, 100, Q3, 3, 2, 0, 0, 1),
    ),
    "label_revisions": ("true", (1, Q3, 1, 0, "flipped"), (5, Q3, None, 1, "revealed")),
    "recency_rule_bias": (
        "true",
        (Q1, 0, 1, None, 1, 1),
        (Q2, 0, 1, None, 0, 0),
        (Q3, 1, 1, 1, 0, 0.5),
    ),
    "validate_order_lines": (
        "n_failed > 0",
        ("invoice_before_order", 2, 2 / 23, -100),
        ("negative_sales", 3, 3 / 23, -200),
        ("null_invoice_date", 1, 1 / 23, -100),
        ("unlisted_client", 2, 2 / 23, 1000),
    ),
    "relation_join_audit": (
        "true",
        (4, "unlisted", 2, 0, 1000, 0),
        (7, "no_lines", 0, 1, 0, 0),
    ),
    "dataset_funnel": (
        "true",
        (1, "order_lines", 23, 6, 3429),
        (2, "load_lines", 21, 5, 2429),
        (3, "order_gaps", 16, 4, 1330),
        (4, "period_features", 13, 4, 1330),
        (5, "change_features", 8, 4, 970),
        (6, "top_clients", 8, 4, 970),
        (7, "training", 1, 1, 200),
        (8, "live", 3, 3, 110),
    ),
    "feature_summary": (
        "feature = 'sales_net' OR feature = 'payment_time_change' AND population != 'stay'",
        ("payment_time_change", "churn", 0, 1, 0, 1, 0, 0, 0, 0),
        ("payment_time_change", "live", 0, 0, 1, 2, -0.5, 0, -0.25, -0.5),
        ("sales_net", "churn", 0, 0, 0, 2, 100, 200, 150, 100),
        ("sales_net", "live", 0, 0, 0, 3, 10, 50, 110 / 3, 50),
        ("sales_net", "stay", 0, 0, 0, 2, 60, 400, 230, 60),
    ),
    "feature_correlations": (
        "feature_a = 'sales_net' AND feature_b IN ('order_time', 'n_channels')",
        ("sales_net", "n_channels", 4, None),
        ("sales_net", "order_time", 4, 1 - 6 * 14 / 60),
    ),
    "churn_rate_rollup": (
        f"slice = 'all' OR date = '{Q3}'",
        ("all", None, None, 8, 4, 2, 0.5, 970, 300),
        ("both", Q3, "good", 2, 1, 1, 1, 300, 200),
        ("both", Q3, "poor", 1, 1, 0, 0, 60, 0),
        ("date", Q3, None, 3, 2, 1, 0.5, 360, 200),
    ),
    "churn_by_branch_and_channel": (
        f"date = '{Q3}'",
        ("branch", "1", Q3, 1, 1, 1),
        ("branch", "3", Q3, 1, 0, 0),
        ("channel", "store", Q3, 1, 0, 0),
        ("channel", "web", Q3, 1, 1, 1),
    ),
    "churner_lost_products": ("true", (10, 2, 2, 0, 300, 60)),
    "lapsed_clients": (
        "true",
        (2, "2020-05-05", 239, 1, None, 70),
        (4, "2020-02-05", 329, 2, 31, 1000),
        (5, "2020-08-01", 151, 4, 71, -90),
    ),
    "sales_bridge": (
        f"date IN ('{Q2}', '{Q4}')",
        (Q2, "churned", 1, 1399, 400),
        (Q2, "lost", 2, 1100, 0),
        (Q2, "new", 2, 0, 140),
        (Q2, "shrunk", 1, -90, -100),
        (Q4, "churned", 1, 200, 50),
        (Q4, "lost", 1, 100, 0),
        (Q4, "returned", 1, 0, 10),
        (Q4, "shrunk", 1, 60, 50),
    ),
    "cohort_retention": (
        f"cohort = '{Q1}'",
        (Q1, 0, 3, 3, 1, 2309),
        (Q1, 1, 3, 2, 2 / 3, 300),
        (Q1, 2, 3, 2, 2 / 3, 300),
        (Q1, 3, 3, 1, 1 / 3, 50),
    ),
    "client_survival": (
        "true",
        (0, 7, 2, 1, 0, 0.5),
        (0, 9, 1, 0, 1, 0.5),
        (1, 0, 2, 1, 0, 0.5),
        (1, 9, 1, 0, 1, 0.5),
        (2, 10, 1, 0, 1, 1),
    ),
    "churn_state_forecast": (
        "step = 8 AND expected_clients > 0",
        (0, 8, "dropped", 1),
        (0, 8, "idle", 1),
        (1, 8, "steady", 1),
        (2, 8, "idle", 0.5),
        (2, 8, "steady", 0.5),
    ),
    "approx_timing_quantiles": (
        f"date = '{Q1}' AND order_channel = 'web'",
        (Q1, "web", "order_time", 4, 31, 31, 31),
        (Q1, "web", "payment_time", 4, 0, 2, 2),
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    feed_orders = make_order(1, "2020-11-01", 150, 1), make_order(
        5, "2020-11-02", 10, 2
    )
    tables = {
        "order_lines": table(spark, LINE_SCHEMA, *LINES),
        "client_relations": make_ratings(spark, *LABELS.items()),
        "order_feed": raw_lines(spark, *feed_orders),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return run_selected_queries(request, spark, QUERIES, str(data_dir))


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_matches_worked_example(spark, results, name):
    predicate, *expected = EXPECTED_ROWS[name]
    actual = collect_sorted_tuples(
        spark.createDataFrame(results[name].result()).filter(predicate)
    )
    assert actual == [pytest.approx(row) for row in expected]


def make_typed_lines(spark, *orders: tuple):
    return type_lines(raw_lines(spark, *[make_order(*line) for line in orders]))


def test_partial_quarter_drop_disappears_in_like_for_like_comparison(spark):
    sales = {"01-01": 1, "01-10": 10, "03-01": 90, "04-10": 10, "06-01": 90, "07-10": 4}
    lines_df = make_typed_lines(
        spark, *[(1, f"2020-{day}", amount) for day, amount in sales.items()]
    )
    drops_df = labelling.count_partial_quarter_drops(
        lines_df, make_ratings(spark, (1, "a"))
    )
    assert collect_sorted_tuples(drops_df) == [
        (Q2, 10, 1, 0, 1, 0),
        (Q3, 10, 1, 1, 1, 1),
    ]


def test_sales_drop_in_last_quarter_is_classified_as_too_early(spark):
    churn_rows = [(client, Q1, Q2, 1, 100) for client in (1, 2, 3, 4)]
    churn_rows += [(5, Q1, Q4, 1, 100), (6, Q3, Q4, 1, 100)]
    sales_drop_rows = [
        (client, label_date, None, None, 10)
        for client, _, label_date, _, _ in churn_rows
    ]
    follow_up_rows = [
        (1, Q3, None, None, 100),
        (2, Q4, None, None, 50),
        (3, Q3, None, None, 49),
    ]
    schema = "client_id bigint, date date, label_date date, churn int, sales_net double"
    recoveries_df = churners.summarise_recoveries(
        table(spark, schema, *churn_rows, *sales_drop_rows, *follow_up_rows)
    )
    assert collect_sorted_tuples(
        recoveries_df, "date", "outcome", "n_clients", "later_quarters", "share"
    ) == [
        (Q1, "no_orders", 1, 2, 0.25),
        (Q1, "partly_recovered", 1, 2, 0.25),
        (Q1, "recovered", 1, 2, 0.25),
        (Q1, "still_down", 1, 2, 0.25),
        (Q1, "too_early", 1, 0, None),
        (Q3, "too_early", 1, 0, None),
    ]


def test_weekly_buyer_is_overdue_after_two_weeks(spark):
    order_days = ("01-01", "01-08", "01-15", "01-22", "01-29", "02-05")
    lines_df = make_typed_lines(
        spark, *[(1, f"2020-{day}", 70) for day in order_days], (2, "2020-02-19", 1)
    )
    assert collect_sorted_tuples(retention.find_overdue_clients(lines_df)) == [
        (1, "2020-02-05", 6, 7, 7, 14, 70)
    ]


def test_lines_differing_only_by_note_are_not_duplicates(spark):
    lines_df = raw_lines(spark, make_order(1, Q1, 5))
    with_notes_df = lines_df.selectExpr(
        "*", "explode(array('a', 'a', 'a', 'b', '', NULL, NULL)) AS line_note"
    )
    defects_df = quality.count_defects(
        with_notes_df, make_ratings(spark, (1, "a"))
    ).filter("n_failed > 0")
    assert collect_sorted_tuples(defects_df) == [("repeated_row", 3, 3 / 7, 15)]


def test_metrics_aggregate_all_rows_in_each_slice(spark):
    schema = "date date, quali_relation int, churn int, predicted int"
    scored_df = table(spark, schema, (Q1, 0, 1, 1), (Q1, 1, 0, 1), (Q2, 0, 1, 0))
    assert collect_sorted_tuples(
        evaluation.compute_metrics_by_slice(scored_df).filter("slice != 'both'")
    ) == [
        ("all", None, None, 3, 1, 1, 1, 1 / 3, 0.5, 0.5),
        ("date", Q1, None, 2, 1, 1, 0, 0.5, 0.5, 1),
        ("date", Q2, None, 1, 0, 0, 1, 0, None, 0),
        ("relation", None, 0, 2, 1, 0, 1, 0.5, 1, 0.5),
        ("relation", None, 1, 1, 0, 1, 0, 0, 0, None),
    ]


def test_confidence_intervals_are_clustered_by_client(spark):
    rows = [(client, 1, client % 2) for client in range(4)] * 9
    scored_df = table(spark, "client_id bigint, churn int, predicted int", *rows)
    accuracy_df = evaluation.compute_confidence_intervals(scored_df).filter(
        "metric = 'accuracy'"
    )
    expected = (4, 0.5, math.sqrt(1 / 3 / 4))
    assert collect_sorted_tuples(
        accuracy_df, "n_clients", "estimate", "standard_error"
    ) == [pytest.approx(expected)]


def test_cumulative_gains_capture_each_churner_in_its_decile(spark):
    rows = [(n, Q1, int(n in (5, 10)), 0.5, 10 * n) for n in range(1, 11)]
    schema = (
        "client_id bigint, date date, churn int, probability double, sales_net double"
    )
    gains = collect_sorted_tuples(
        evaluation.compute_cumulative_gains(table(spark, schema, *rows)),
        "decile",
        "reached_share",
    )
    assert gains == [
        (decile, 100 / 150 if decile < 6 else 1) for decile in range(1, 11)
    ]


def test_prediction_outcomes_use_labels_from_same_date(spark):
    schema = (
        "client_id bigint, date date, sales_net double, predicted_churn int, "
        "predicted_churn_proba double"
    )
    predictions_df = table(
        spark, schema, *[(n, Q1, 10 * n, 1, 0.75) for n in (1, 2, 3, 4)]
    )
    label_rows = [(1, Q1, 1), (2, Q1, 0), (3, Q1, None), (4, Q2, 1)]
    labels_df = table(spark, "client_id bigint, date date, churn int", *label_rows)
    assert collect_sorted_tuples(
        evaluation.summarise_prediction_outcomes(predictions_df, labels_df)
    ) == [
        (1, "churned", 1, 0.75, 10),
        (1, "stayed", 1, 0.75, 20),
        (1, "unlabelled", 2, 0.75, 70),
    ]


def test_psi_is_high_when_all_live_rows_are_in_first_decile(spark):
    feature_exprs = [f"if(id > 10, 1, id) AS {name}" for name in FEATURES]
    dataset_df = spark.range(1, 21).selectExpr(
        "if(id > 10, 'live', 'training') AS split", *feature_exprs
    )
    expected_psi = 0.9 * math.log(10) + 9 * (0.0001 - 0.1) * math.log(0.001)
    drift = collect_sorted_tuples(
        features.compute_population_stability(ChurnDataset(dataset_df)).drop("feature")
    )
    assert drift == [pytest.approx((9, 10, 10, expected_psi))] * len(FEATURES)


def test_warehouse_lines_join_order_header_and_apply_discount(spark):
    item_schema = (
        "l_orderkey bigint, l_shipdate date, l_extendedprice double, l_discount double, "
        "l_suppkey bigint, l_partkey bigint"
    )
    header_schema = (
        "o_orderkey bigint, o_custkey bigint, o_orderdate date, o_orderpriority string"
    )
    item_rows = (
        (1, Q2, 19.994, 0.1, 7, 8),
        (1, None, 5, None, 7, 9),
        (2, Q2, 1, 0, 1, 1),
    )
    items_df = table(spark, item_schema, *item_rows)
    lines_df, hot_keys = build_warehouse_lines(
        items_df, table(spark, header_schema, (1, 42, Q1, "HIGH"))
    )
    assert hot_keys == [42]
    assert collect_sorted_tuples(lines_df) == [
        (42, Q1, None, None, "HIGH", 7, 9),
        (42, Q1, Q2, Decimal("17.991"), "HIGH", 7, 8),
    ]


def test_action_rates_use_client_size_as_of_action_date(spark):
    quarterly_sales = [(1, Q1, 999.99), (1, Q2, None), (1, Q3, 10_000)]
    action_rows = [
        (1, 1, "2020-03-31", "call", 9, "saved"),
        *[(2, 1, Q1, "call", "0.01", "saved")] * 2,
        (3, 1, "2020-09-30", "call", "0.02", "lost"),
        (4, 1, "2030-01-01", "call", 0, "lost"),
        (5, 1, Q3, "call", -1, "saved"),
        (6, 1, Q3, "call", 1, "Saved"),
        (7, None, Q3, "call", 1, "saved"),
    ]
    schema = (
        "action_id bigint, client_id bigint, action_date date, kind string, cost decimal(12,2), "
        "outcome string"
    )
    measures_df = table(
        spark, "client_id bigint, date date, sales_net double", *quarterly_sales
    )
    assert collect_sorted_tuples(
        actions.compute_action_rates(table(spark, schema, *action_rows), measures_df)
    ) == [
        ("call", 0, 2, 1, 0.5, Decimal("0.02")),
        ("call", 2, 1, 0, 0, 0),
    ]
