"""The plans for large and skewed tables: that they spread their work, and that they stay exact."""

import re
from itertools import accumulate

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, mode, spark_partition_id

from ebbwatch.definitions import load_sql
from ebbwatch.model.queries import window_comparison
from ebbwatch.operators import queries
from ebbwatch.operators.lines import join_ratings
from ebbwatch.operators.measures import compute_period_measures
from ebbwatch.operators.ranking import with_running_totals, top_clients
from ebbwatch.operators.ratings import count_listings
from ebbwatch.operators.skew import HOT_KEY_SHARE_CONF, hot_keys, skew_join
from ebbwatch.reports.quality import count_defects
from ebbwatch.reports.sketches import estimate_timing_quantiles
from ebbwatch.runtime.session import session_settings
from ebbwatch.sources.data_folder import DataFolder
from ebbwatch.sources.warehouse import build_warehouse_lines
from tests.odd_tables import WALK_IN_CLIENT_ID
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_same_rows,
    run_sql,
    table,
    collect_sorted_tuples,
)

FEW_EXAMPLES = settings(max_examples=4, deadline=None, database=None, derandomize=True)


def get_query_plan(rows, capsys) -> str:
    rows.explain()
    return capsys.readouterr().out


def largest_task_share(rows) -> float:
    sizes = [
        row["count"] for row in rows.groupBy(spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_hot_keys_are_found_from_a_sample(spark):
    keys = spark.range(300_000).selectExpr("array(-1, NULL, id)[int(id % 3)] AS key")
    assert hot_keys(keys, "key") == [-1]


def test_no_hot_key_is_left_out_however_many_there_are(spark):
    keys = spark.range(0, 500_000, 1, 2).selectExpr(
        "if(id < 480000, id % 12000, id) AS key"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        assert hot_keys(keys, "key") == list(range(12_000))


def test_the_walk_in_account_is_split_with_default_settings(spark, medium_dir):
    lines = DataFolder(spark, medium_dir).lines
    assert hot_keys(lines, "client_id") == [lines.agg(mode("client_id")).first()[0]]


@pytest.mark.parametrize("partitions", ["200", "20000"])
def test_few_rows_reach_the_one_ranking_exchange_even_if_all_tie(
    spark, capsys, partitions
):
    clients = spark.range(0, 60_000, 1, 2)
    panel = clients.selectExpr("id AS client_id", "1 AS date", "5D AS sales_net")
    plain = {"spark.sql.optimizer.windowGroupLimitThreshold": "-1"}
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions, **plain}):
        top = top_clients(panel, 100)
        assert sorted(row.client_id for row in top.collect()) == list(range(100))
        top.explain("formatted")
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    (n_shuffled,) = re.findall(r"ShuffleQueryStage.*rowCount=(\d+)\)", plan)
    assert 100 <= int(n_shuffled) < 150


def test_validation_reads_the_lines_once_and_shuffles_no_note(spark, small_dir, capsys):
    data = DataFolder(spark, small_dir)
    plan = get_query_plan(count_defects(data.raw_lines, data.relations), capsys)
    assert len(re.findall(r"FileScan.*date_order", plan)) == 1
    assert not re.search(r"Exchange.*line_note", plan)


def test_timing_quantiles_count_the_lines_before_any_shuffle(spark, small_dir, capsys):
    data = DataFolder(spark, small_dir)
    plan = get_query_plan(
        estimate_timing_quantiles(data.lines, count_listings(data.relations)), capsys
    )
    (below_first_shuffle,) = [
        part for part in plan.split("Exchange") if "date_invoice:" in part
    ]
    assert "partial_count" in below_first_shuffle


def test_warehouse_lines_are_not_copied(spark, small_dir):
    data = DataFolder(spark, small_dir)
    lines, _ = build_warehouse_lines(data.table("lineitem"), data.table("orders"))
    assert any("lineitem" in file for file in lines.inputFiles())


def test_all_windows_are_compared_in_one_scan(spark, small_dir, capsys):
    assert (
        get_query_plan(window_comparison(spark, small_dir), capsys).count("FileScan")
        == 1
    )


def test_lines_are_shuffled_once_from_scan_to_label(spark, small_dir, capsys):
    without_hot_clients = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        HOT_KEY_SHARE_CONF: "8",
    }
    with session_settings(spark, without_hot_clients):
        plan = get_query_plan(queries.churn_labels(spark, small_dir), capsys)
    # One exchange of lines and one of ratings.
    assert (
        re.findall(r"Exchange (\w+\(\w+)", plan) == ["hashpartitioning(client_id"] * 2
    )
    assert not re.search(r"line_note|Python|Expand|Cartesian|NestedLoop", plan)


def test_a_hot_key_is_not_gathered_by_a_join(spark):
    facts = spark.range(0, 90_000, 1, 8).selectExpr("if(id % 3 = 0, 0, id) AS key")
    lookup = spark.range(90_000).selectExpr("id AS key", "-id AS value")
    tuning = {
        **LARGE_TABLE_SETTINGS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "20000",
    }
    with session_settings(spark, tuning):
        assert largest_task_share(facts.join(lookup, "key")) > 1 / 3
        joined = skew_join(facts, lookup, ["key"])
        assert largest_task_share(joined) < 0.1
        assert joined.filter("value = -key").count() == 90_000


def test_a_group_of_ties_is_not_gathered_by_running_totals(spark, large_table_plans):
    rows = spark.range(30_000).selectExpr("id", "'one' AS part", "0 AS score")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        ranked = with_running_totals(rows, ["part"], ["score", "id"], n="1")
        assert largest_task_share(ranked.filter("n_so_far = id + 1")) < 0.25
        assert ranked.filter("n_so_far = id + 1 AND n_total = 30000").count() == 30_000


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.integers(-9, 9)), min_size=20
    )
)
@example([])
def test_running_totals_equal_a_loop(spark, pairs):
    rows = [(part, position, amount) for position, (part, amount) in enumerate(pairs)]
    expected = []
    for group in (None, "a", "b"):
        members = [row for row in reversed(rows) if row[0] == group]
        sums = list(accumulate(amount for _, _, amount in members))
        expected += reversed(
            [(*row, so_far, sums[-1]) for row, so_far in zip(members, sums)]
        )
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        amounts = table(spark, "part string, position int, amount int", *rows)
        totals = with_running_totals(amounts, ["part"], [desc("position")], x="amount")
        assert collect_sorted_tuples(totals) == expected


@FEW_EXAMPLES
@given(st.lists(st.integers(-2, 3), min_size=30), st.integers(1, 12))
def test_top_clients_equal_a_sort(spark, sales, n_clients):
    rows = [(client, client % 2, float(amount)) for client, amount in enumerate(sales)]
    expected = []
    for period in (0, 1):
        ranking = sorted(
            (row for row in rows if row[1] == period), key=lambda row: -row[2]
        )
        expected += [
            (*row, rank) for rank, row in enumerate(ranking[:n_clients], start=1)
        ]
    panel = table(spark, "client_id bigint, date int, sales_net double", *rows)
    assert collect_sorted_tuples(top_clients(panel, n_clients)) == sorted(expected)


def test_ratings_reach_the_lines_of_hot_and_ordinary_clients(
    spark, odd_dir, large_table_plans
):
    data = DataFolder(spark, odd_dir)
    assert WALK_IN_CLIENT_ID in hot_keys(data.lines, "client_id")
    rated = join_ratings(data.lines, data.relations)
    assert_same_rows(rated, run_sql(load_sql("rated_lines"), odd_dir))


@pytest.mark.parametrize("wanted", [(3, 4), (3, WALK_IN_CLIENT_ID)])
def test_measuring_some_clients_equals_filtering_all(
    spark, odd_dir, large_table_plans, wanted
):
    data = DataFolder(spark, odd_dir)
    clients = count_listings(data.relations)
    only = table(
        spark, "client_id bigint", *[(client,) for client in (*wanted, *wanted, None)]
    )
    everyone = compute_period_measures(data.lines, clients)
    assert_same_rows(
        compute_period_measures(data.lines, clients, only=only),
        everyone.filter(f"client_id IN {wanted}"),
    )
