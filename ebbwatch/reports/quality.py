"""What is wrong with the inputs, and where rows and sales go on their way to the model."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, sha2, unhex

from ebbwatch.functions import money_total, named, to_day
from ebbwatch.operators.labels import add_relative_changes, add_labels
from ebbwatch.operators.lines import compute_order_gaps
from ebbwatch.operators.measures import compute_period_measures
from ebbwatch.operators.ranking import top_clients
from ebbwatch.operators.ratings import count_listings, rate_clients
from ebbwatch.operators.split import split_dataset
from ebbwatch.runtime.scratch import materialize
from ebbwatch.runtime.session import run_concurrently
from ebbwatch.settings import STANDARD, DatasetSettings
from ebbwatch.sources.orders import find_malformed_lines
from ebbwatch.sources.schemas import LINE_COLUMNS, require_columns
from ebbwatch.sources.store import Snapshot, TableStore

# Checks that a line fails on its own. order_day and invoice_day are the parsed dates.
_LINE_RULES = {
    "null_client": "client_id IS NULL",
    "null_order_date": "date_order IS NULL",
    "null_invoice_date": "date_invoice IS NULL",
    "null_sales": "sales_net IS NULL",
    "bad_order_date": "date_order IS NOT NULL AND order_day IS NULL",
    "bad_invoice_date": "date_invoice IS NOT NULL AND invoice_day IS NULL",
    "invoice_before_order": "invoice_day < order_day",
    "negative_sales": "sales_net < 0",
}

_JOIN_ISSUE = """
    CASE WHEN n_relation_rows IS NULL THEN 'unlisted'
         WHEN n_lines IS NULL THEN 'no_lines'
         WHEN n_labels > 1 THEN 'conflicting'
         WHEN n_relation_rows > 1 THEN 'repeated' END"""


def count_defects(raw: DataFrame, relations: DataFrame) -> DataFrame:
    """For each check of raw order lines: how many fail, their share of all, and their sales.

    A line can fail several checks. ``repeated_row`` counts all copies but one of lines that are
    equal in every column. The lines are read once, and free text is shuffled as its SHA-256.
    """
    require_columns(raw, LINE_COLUMNS, "order lines")
    further = [
        unhex(sha2(raw[name], 256)) if kind == "string" else raw[name]
        for name, kind in raw.dtypes
        if name not in LINE_COLUMNS
    ]
    days = named(
        order_day=to_day(raw, "date_order"), invoice_day=to_day(raw, "date_invoice")
    )
    tallies = {
        rule: _failure_totals_sql("copies", "copies * sales_net", test)
        for rule, test in _LINE_RULES.items()
    }
    tallies["repeated_row"] = _failure_totals_sql(
        "copies - 1", "(copies - 1) * sales_net", "copies > 1"
    )
    by_client = (
        raw.groupBy(*LINE_COLUMNS, *further)
        .agg(*named(copies="count(*)"))
        .select(*LINE_COLUMNS, "copies", *days)
        .groupBy("client_id")
        .agg(*named(own=_failure_totals_sql("copies", "copies * sales_net"), **tallies))
    )
    totals = {
        rule: _failure_totals_sql(f"{rule}.n_failed", f"{rule}.sales_net")
        for rule in tallies
    }
    unlisted = "client_id IS NOT NULL AND n_listings IS NULL"
    totals["unlisted_client"] = _failure_totals_sql(
        "own.n_failed", "own.sales_net", unlisted
    )
    return (
        by_client.join(count_listings(relations), "client_id", "left")
        .agg(*named(n_lines="sum(own.n_failed)", **totals))
        .unpivot("n_lines", list(totals), "rule", "tally")
        .selectExpr(
            "rule",
            "tally.n_failed",
            "try_divide(tally.n_failed, n_lines) AS failed_share",
            "double(tally.sales_net) AS sales_net",
        )
    )


def publish_validation(
    raw: DataFrame, relations: DataFrame, store: TableStore
) -> Snapshot:
    """Publish the table ``defects``, and the lines with a malformed date as ``quarantine``."""
    tables = {
        "defects": count_defects(raw, relations),
        "quarantine": find_malformed_lines(raw),
    }
    with store.update() as draft:
        run_concurrently(
            store.spark, [partial(draft.replace, *table) for table in tables.items()]
        )
    return draft


def audit_relation_join(lines: DataFrame, relations: DataFrame) -> DataFrame:
    """Clients whose sales vanish or multiply when lines meet ratings, or who have no lines.

    ``joined_sales`` is what the features see of the client's ``sales_net``.
    """
    listed = (
        relations.filter("client_id IS NOT NULL")
        .groupBy("client_id")
        .agg(
            *named(
                n_relation_rows="count(*)",
                n_labels="count(DISTINCT coalesce(quali_relation, ''))",
            )
        )
    )
    return (
        _aggregate_client_totals(lines)
        .join(listed, "client_id", "full")
        .select(
            "client_id",
            *named(
                issue=_JOIN_ISSUE,
                n_lines="coalesce(n_lines, 0)",
                n_relation_rows="coalesce(n_relation_rows, 0)",
                sales_net="double(coalesce(sales_net, 0))",
                joined_sales="double(coalesce(sales_net * n_relation_rows, 0))",
            ),
        )
        .filter("issue IS NOT NULL")
    )


def compute_stage_funnel(
    lines: DataFrame, relations: DataFrame, settings: DatasetSettings = STANDARD
) -> DataFrame:
    """Rows, clients and sales at each stage from the order lines to the training and live tables.

    The three line stages are tallied from daily totals, apart from the code that measures
    periods, so that agreement between ``order_gaps`` and ``period_features`` is a real check.
    """
    clients = materialize(rate_clients(relations))

    def line_stages() -> dict[str, DataFrame]:
        totals = named(n_rows="count(*)", sales_net="sum(sales_net)")
        days = materialize(lines.groupBy("client_id", "date_order").agg(*totals))
        rated = days.join(clients, "client_id").withColumns(
            {name: expr(f"{name} * n_listings") for name in ("n_rows", "sales_net")}
        )
        return {
            "order_lines": days,
            "load_lines": rated,
            "order_gaps": compute_order_gaps(rated),
        }

    def period_stages() -> dict[str, DataFrame]:
        measures = materialize(compute_period_measures(lines, clients, settings.period))
        top = changes = add_labels(
            add_relative_changes(measures), settings.churn_threshold
        )
        if settings.n_clients is not None:
            top = materialize(top_clients(changes, settings.n_clients))
        dataset = split_dataset(top, settings.recency_days)
        stages = {
            "period_features": measures,
            "change_features": changes,
            "top_clients": top,
            "training": dataset.training,
            "live": dataset.live,
        }
        return {
            name: rows.withColumn("n_rows", lit(1)) for name, rows in stages.items()
        }

    early, late = run_concurrently(lines.sparkSession, [line_stages, period_stages])
    summaries = [
        rows.agg(
            *named(
                stage_no=str(stage_no),
                stage=f"'{stage}'",
                n_rows="coalesce(sum(n_rows), 0)",
                n_clients="count(DISTINCT client_id)",
                sales_net=money_total("sales_net"),
            )
        )
        for stage_no, (stage, rows) in enumerate({**early, **late}.items(), start=1)
    ]
    return reduce(DataFrame.unionByName, summaries)


def _failure_totals_sql(n_lines: str, sales: str, fails: str = "true") -> str:
    return f"""named_struct(
        'n_failed', coalesce(sum({n_lines}) FILTER (WHERE {fails}), 0),
        'sales_net', coalesce(sum({sales}) FILTER (WHERE {fails}), 0))"""


def _aggregate_client_totals(lines: DataFrame) -> DataFrame:
    by_client = lines.filter("client_id IS NOT NULL").groupBy("client_id")
    return by_client.agg(*named(n_lines="count(*)", sales_net="sum(sales_net)"))
