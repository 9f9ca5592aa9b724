"""Tests that partition counts scale with input size, bounding task size without changing results."""

import re

import pytest

from ebbwatch.definitions import load_sql
from ebbwatch.operators import queries
from ebbwatch.operators.labels import add_calendar_labels, labelled_panel
from ebbwatch.operators.measures import (
    compute_period_measures,
    compute_multi_period_measures,
)
from ebbwatch.operators.shortlist import compute_panel_sales
from ebbwatch.operators.skew import TASK_ROWS_CONF, hot_keys
from ebbwatch.reports.actions import compute_action_rates
from ebbwatch.reports.retention import forecast_states
from ebbwatch.runtime.scratch import materialize
from ebbwatch.runtime.session import session_settings
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with session_settings(
        spark, {TASK_ROWS_CONF: "100", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


def history(spark, n_clients: int):
    """Return order lines (10 per client, 40 days apart) and the matching client table."""
    date_expr = "date_add(DATE'2022-01-01', int(id % 10) * 40)"
    lines = spark.range(10 * n_clients).selectExpr(
        "id DIV 10 AS client_id",
        f"{date_expr} AS date_order",
        f"{date_expr} AS date_invoice",
        "5.00 AS sales_net",
        "'web' AS order_channel",
        "1L AS branch_id",
        "id AS product_id",
    )
    return lines, spark.range(n_clients).selectExpr(
        "id AS client_id", "1L AS n_listings"
    )


def make_quarterly_sales(spark, n_clients: int):
    """Return sales for each client in the first and third quarters of a year."""
    return spark.range(2 * n_clients).selectExpr(
        "id DIV 2 AS client_id",
        "add_months(DATE'2022-04-01', int(id % 2) * 6) AS date",
        "5D AS sales_net",
    )


def get_shuffle_partition_counts(key: str, df, capsys) -> list[int]:
    """Return the partition count of each shuffle that is hash-partitioned on ``key`` alone."""
    df.explain()
    pattern = rf"Exchange hashpartitioning\({key}#\w+, (\d+)\)"
    return [int(n) for n in re.findall(pattern, capsys.readouterr().out)]


@pytest.mark.parametrize(("n_clients", "tasks"), [(50, 20), (150, 60)])
def test_partition_count_scales_with_lines_and_period_widths(
    spark, capsys, n_clients, tasks
):
    measures = compute_multi_period_measures(
        *history(spark, n_clients), queries.PERIOD_WIDTHS
    )
    assert get_shuffle_partition_counts("client_id", measures, capsys) == [tasks] * 2


def test_key_exceeding_task_row_limit_is_hot_regardless_of_share(spark):
    keys = spark.range(20_000).selectExpr("if(id < 200, -1, id) AS key")
    assert hot_keys(keys, "key") == [-1]


def test_features_by_width_match_reference_sql_with_small_partitions(spark, odd_dir):
    expected = run_sql(load_sql("period_features_by_width"), odd_dir)
    assert_same_rows(queries.period_features_by_width(spark, odd_dir), expected)


def test_calendar_partition_count_scales_with_quarterly_rows(spark, capsys):
    calendar = add_calendar_labels(make_quarterly_sales(spark, 600))
    assert get_shuffle_partition_counts("client_id", calendar, capsys) == [12]
    totals = calendar.selectExpr("count(*)", "count_if(active)", "sum(churn)").first()
    assert totals == (1800, 1200, 600)


def test_forecast_reuses_calendar_partitioning(spark, capsys):
    ratings = spark.range(600).selectExpr("id AS client_id", "0 AS quali_relation")
    forecast = forecast_states(
        add_calendar_labels(make_quarterly_sales(spark, 600)), ratings
    )
    assert get_shuffle_partition_counts("client_id", forecast, capsys) == [12, 12]
    assert collect_sorted_tuples(
        forecast.filter("step = 1 AND expected_clients > 0")
    ) == [(0, 1, "idle", 600.0)]


def test_client_filter_reuses_order_line_partitioning(spark, capsys):
    lines, clients = history(spark, 200)
    measures = compute_period_measures(
        lines, clients, only=lines.filter("product_id % 20 = 0")
    )
    # One shuffle each for the order lines, the client filter and the client table.
    assert get_shuffle_partition_counts("client_id", measures, capsys).count(20) == 3
    assert measures.selectExpr(
        "count(DISTINCT client_id)", "sum(sales_net)"
    ).first() == (100, 4500)


def test_action_join_partition_count_scales_with_both_inputs(spark, capsys):
    actions = spark.range(600).selectExpr(
        "id AS action_id",
        "id AS client_id",
        "DATE'2022-05-01' AS action_date",
        "'call' AS kind",
        "2.50 AS cost",
        "if(id % 3 = 0, 'saved', 'lost') AS outcome",
    )
    rates = compute_action_rates(actions, make_quarterly_sales(spark, 600))
    assert get_shuffle_partition_counts("client_id", rates, capsys) == [18, 18]
    assert collect_sorted_tuples(rates, "kind", "n_actions", "n_saved") == [
        ("call", 600, 200)
    ]


def test_labelled_panel_reuses_measure_partitioning(spark, capsys):
    panel = labelled_panel(*history(spark, 200))
    assert get_shuffle_partition_counts("client_id", panel, capsys) == [20, 20]


def test_hot_key_measures_are_materialized_before_sorting_other_keys(spark, capsys):
    lines, clients = history(spark, 50)
    measures = compute_period_measures(lines, clients, hot=[7])
    measures.explain()
    # Only the hot-key plan replicates order lines, which shows up as a Generate node.
    assert "Generate" not in capsys.readouterr().out
    assert_same_rows(measures, compute_period_measures(lines, clients, hot=[]))


def test_hot_key_measures_are_materialized_before_labelling(spark, capsys):
    lines, clients = history(spark, 200)
    panel = labelled_panel(lines, clients, hot=[7, 8])
    panel.explain()
    assert "Generate" not in capsys.readouterr().out
    assert_same_rows(panel, labelled_panel(lines, clients, hot=[]))


@pytest.mark.parametrize(("n_clients", "tasks"), [(200, 20), (600, 60)])
def test_panel_sales_partition_count_scales_with_lines(spark, capsys, n_clients, tasks):
    sales = compute_panel_sales(*history(spark, n_clients), "3mo", 10 * n_clients)
    assert get_shuffle_partition_counts("client_id", sales, capsys) == [tasks] * 2


def get_join_strategies(df, capsys) -> list[str]:
    """Return the strategy of each join in the physical plan."""
    df.explain()
    return re.findall(r"(\w+)Join", capsys.readouterr().out)


def test_large_client_table_uses_shuffled_hash_join(spark, capsys):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        measures = compute_period_measures(*history(spark, 200), hot=[])
        assert get_join_strategies(measures, capsys) == ["ShuffledHash"]
        totals = measures.selectExpr(
            "count(DISTINCT client_id)", "sum(sales_net)"
        ).first()
    assert totals == (200, 9000)


def test_uses_spillable_sort_merge_join_when_clients_outnumber_lines(spark, capsys):
    (lines, _), (_, clients) = history(spark, 20), history(spark, 5000)
    assert get_join_strategies(
        compute_period_measures(lines, clients, hot=[]), capsys
    ) == ["SortMerge"]


def test_action_deduplication_partition_count_scales_with_input(
    spark, capsys, monkeypatch
):
    partition_counts = []

    def materialize_spy(df):
        partition_counts.extend(get_shuffle_partition_counts("action_id", df, capsys))
        return materialize(df)

    monkeypatch.setattr("ebbwatch.reports.actions.materialize", materialize_spy)
    actions = spark.range(1800).selectExpr(
        "id % 600 AS action_id",
        "id % 600 AS client_id",
        "DATE'2022-05-01' AS action_date",
        "'call' AS kind",
        "2.50 AS cost",
        "'saved' AS outcome",
    )
    assert collect_sorted_tuples(
        compute_action_rates(actions, make_quarterly_sales(spark, 600)), "n_actions"
    ) == [(600,)]
    assert partition_counts == [18]
