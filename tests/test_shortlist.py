"""Tests that computing measures only for top-N candidates leaves the dataset unchanged."""

import pytest

from ebbwatch import DatasetSettings, InputFiles, RunConfig, cell_rate, run_churn_job
from ebbwatch.operators.labels import labelled_panel
from ebbwatch.operators.ranking import top_clients
from ebbwatch.operators.ratings import count_listings, rate_clients
from ebbwatch.operators.shortlist import compute_panel_sales
from ebbwatch.operators.skew import TASK_ROWS_CONF
from ebbwatch.operators.split import split_dataset
from ebbwatch.plans import dataset as datasets
from ebbwatch.runtime.scratch import materialize
from ebbwatch.runtime.session import session_settings
from tests.support import assert_same_rows

N_LINES = 3000
SMALL_TOP_N_SETTINGS = DatasetSettings(n_clients=4, recency_days=None)


def random_int_sql(salt: str, upper_bound: int) -> str:
    return f"int(pmod(xxhash64(id, '{salt}'), {upper_bound}))"


@pytest.fixture(scope="module")
def lines(spark):
    """Synthetic order lines with many nulls, refunds and ties. Client 0 has 10% of the rows."""
    date_expr = f"date_add(DATE'2022-01-01', 30 * {random_int_sql('day', 20)})"
    df = spark.range(0, N_LINES, 1, 2).selectExpr(
        f"bigint(if(id % 10 = 0, 0, nullif({random_int_sql('client', 400)}, 1))) AS client_id",
        f"if({random_int_sql('dated', 20)} > 0, {date_expr}, NULL) AS date_order",
        f"if({random_int_sql('invoiced', 3)} > 0, {date_expr}, NULL) AS date_invoice",
        f"if({random_int_sql('priced', 3)} > 0, {random_int_sql('price', 5)} - 1.00, NULL) AS sales_net",
        "'web' AS order_channel",
        f"{random_int_sql('branch', 2)} AS branch_id",
        f"{random_int_sql('product', 9)} AS product_id",
    )
    return materialize(df)


@pytest.fixture(scope="module")
def relations(spark):
    """Client ratings with the first 20 clients duplicated and the last 20 missing."""
    return spark.range(0, 400, 1, 1).selectExpr(
        "id % 380 AS client_id", "'a' AS quali_relation"
    )


@pytest.fixture
def measured(monkeypatch) -> list[int]:
    """Record the distinct client count of each panel built for a dataset."""
    client_counts = []

    def build_panel_spy(*args, **kwargs):
        panel = labelled_panel(*args, **kwargs)
        client_counts.append(panel.select("client_id").distinct().count())
        return panel

    monkeypatch.setattr(datasets, "labelled_panel", build_panel_spy)
    return client_counts


@pytest.mark.parametrize("period", ["3mo", "1w"])
def test_panel_sales_match_labelled_panel(lines, relations, period):
    clients = count_listings(relations)
    sales = compute_panel_sales(lines, clients, period, N_LINES)
    panel = labelled_panel(lines, clients, DatasetSettings(period=period), hot=[])
    assert_same_rows(sales, panel.select(*sales.columns))


def test_shortlist_prunes_clients_without_changing_dataset(lines, relations, measured):
    dataset = datasets.build_dataset(lines, relations, SMALL_TOP_N_SETTINGS)
    full_panel = labelled_panel(
        lines, rate_clients(relations), SMALL_TOP_N_SETTINGS, hot=[]
    )
    assert_same_rows(dataset.rows, split_dataset(top_clients(full_panel, 4), None).rows)
    assert not dataset.rows.filter("client_id = 0").isEmpty()
    # Upper bound: the top 4 clients in each of 6 quarters, plus the hot client.
    assert 4 < measured[0] <= 25


def test_sliding_window_run_uses_only_shortlisted_clients(
    spark, lines, relations, measured, tmp_path
):
    inputs = InputFiles(f"{tmp_path}/lines", f"{tmp_path}/ratings")
    lines.write.parquet(inputs.lines_path)
    relations.write.csv(inputs.relations_path, header=True)
    config = RunConfig(
        inputs, f"{tmp_path}/out", SMALL_TOP_N_SETTINGS, window=2, reuse_tables=False
    )
    run = run_churn_job(spark, config, cell_rate())
    assert len(measured) == 1 and measured[0] <= 25
    assert 0 < run.n_train <= 8 and run.predictions.count() == 4


def test_panel_sales_do_not_broadcast_large_client_table(
    spark, lines, relations, capsys
):
    with session_settings(spark, {TASK_ROWS_CONF: "300"}):
        compute_panel_sales(lines, count_listings(relations), "3mo", N_LINES).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


def test_ratings_are_filtered_to_shortlist_before_join(lines, relations, monkeypatch):
    def raise_with_client_count(lines, clients, *args):
        raise InterruptedError(clients.count())

    monkeypatch.setattr(datasets, "labelled_panel", raise_with_client_count)
    with pytest.raises(InterruptedError) as exc_info:
        datasets.build_dataset(lines, relations, SMALL_TOP_N_SETTINGS)
    assert 4 < exc_info.value.args[0] <= 25
