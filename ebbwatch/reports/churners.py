"""Churn breakdowns by relationship, branch, channel and product.

Each report takes a quarterly panel from ``labelled_panel``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ebbwatch.columns import KEY_COLUMNS
from ebbwatch.functions import (
    latest_day,
    money_total,
    named,
    quarter_end,
    quarters_between,
)
from ebbwatch.functions.numbers import cast_money_sql
from ebbwatch.operators.skew import skew_join
from ebbwatch.runtime.scratch import materialize


def compute_churn_by_relation(panel: DataFrame, codebook: DataFrame) -> DataFrame:
    """Roll up churn rate and churned sales by date and relationship label, by date, and overall."""
    count_cols = ("n_rows", "n_labelled", "n_churn")
    totals_by_code = panel.groupBy("date", "quali_relation").agg(
        *named(
            n_rows="count(*)",
            n_labelled="count(churn)",
            n_churn="count_if(churn = 1)",
            sales_net=f"sum({cast_money_sql('sales_net')})",
            churned_sales=f"sum({cast_money_sql('churn * sales_net')})",
        )
    )
    return (
        totals_by_code.join(codebook, expr("quali_relation = code"), "left")
        .withColumnRenamed("label", "relation")
        .rollup("date", "relation")
        .agg(
            *named(
                slice="array('both', 'date', 'all')[grouping(date) + grouping(relation)]",
                **{name: f"sum({name})" for name in count_cols},
                churn_rate="try_divide(sum(n_churn), sum(n_labelled))",
                sales_net=money_total("sales_net"),
                churned_sales=money_total("churned_sales"),
            )
        )
        .filter("n_rows > 0")
        .selectExpr("slice", "* EXCEPT (slice)")
    )


def compute_churn_by_main_outlet(lines: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute quarterly churn rate by the branch or channel where a client has the most lines.

    Ties are broken by the smallest branch id or the first channel in code point order.
    """
    labelled = panel.filter("churn IS NOT NULL").select(
        *KEY_COLUMNS, "churn", "date_order_first"
    )
    line_counts = (
        _filter_lines_to_quarters(lines, labelled)
        .selectExpr(
            *KEY_COLUMNS,
            "churn",
            """stack(2, 'branch', branch_id, NULL, 'channel', NULL, order_channel)
               AS (dimension, branch, channel)""",
        )
        .filter("branch IS NOT NULL OR channel IS NOT NULL")
        .groupBy(*KEY_COLUMNS, "churn", "dimension", "branch", "channel")
        .agg(*named(n_lines="count(*)"))
    )
    main_outlets = line_counts.groupBy(*KEY_COLUMNS, "churn", "dimension").agg(
        *named(main="min(struct(-n_lines, branch, channel))")
    )
    member_cols = named(member="coalesce(string(main.branch), main.channel)")
    return main_outlets.groupBy("dimension", *member_cols, "date").agg(
        *named(
            n_clients="count(*)", n_churn="count_if(churn = 1)", churn_rate="avg(churn)"
        )
    )


def summarise_lost_products(lines: DataFrame, panel: DataFrame) -> DataFrame:
    """Summarise how often churners stopped buying each product, with sales before and after.

    Each row labelled as churn is one case, comparing its quarter with its ``label_date`` quarter.
    A product counts as purchased in a quarter if its sales in that quarter are positive.
    """
    quarters = panel.filter("churn = 1").selectExpr(
        "client_id",
        "n_listings",
        "date_order_first",
        "date AS case_date",
        "explode(array(date, label_date)) AS quarter",
    )
    lines_with_product = lines.filter("product_id IS NOT NULL")
    product_sales = (
        _filter_lines_to_quarters(
            lines_with_product, quarters.withColumnRenamed("quarter", "date")
        )
        .groupBy("client_id", "case_date", "product_id")
        .agg(
            *named(
                before="coalesce(sum(sales_net * n_listings) FILTER (WHERE date = case_date), 0)",
                after="coalesce(sum(sales_net * n_listings) FILTER (WHERE date > case_date), 0)",
            )
        )
        .filter("before > 0")
    )
    return product_sales.groupBy("product_id").agg(
        *named(
            n_cases="count(*)",
            n_clients="count(DISTINCT client_id)",
            n_dropped="count_if(after <= 0)",
            sales_before="double(sum(before))",
            sales_after="double(sum(after))",
        )
    )


def summarise_recoveries(panel: DataFrame) -> DataFrame:
    """Summarise sales recovery for each date's churn cohort after the quarter of the sales drop.

    ``outcome`` is ``recovered`` if a later quarter reached the pre-drop sales, ``partly_recovered``
    if one reached half of them, ``still_down`` if none did, and ``no_orders`` if the client had no
    later activity. If the drop is in the last observed quarter, the outcome is ``too_early`` and
    the client is excluded from ``share``. ``later_quarters`` is the mean number of quarters
    observed after the drop. Only churners with positive pre-drop sales are included.
    """
    max_later_sql = """max(sales_net) OVER (
        PARTITION BY client_id ORDER BY date DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)"""
    outcome_sql = """
        CASE WHEN observed = 0 THEN 'too_early'
             WHEN best_later IS NULL THEN 'no_orders'
             WHEN best_later >= sales_net THEN 'recovered'
             WHEN 2 * best_later >= sales_net THEN 'partly_recovered'
             ELSE 'still_down' END"""
    n_known_sql = "if(outcome = 'too_early', NULL, n_clients)"
    df = panel.select(
        "date", "label_date", "churn", "sales_net", *named(best_later=max_later_sql)
    )
    df = materialize(df)
    return (
        df.filter("churn = 1 AND sales_net > 0")
        .withColumn("last_date", latest_day(df))
        .withColumn("observed", quarters_between("last_date", "label_date"))
        .groupBy("date", *named(outcome=outcome_sql))
        .agg(
            *named(
                n_clients="count(*)",
                sales_before=money_total("sales_net"),
                later_quarters="avg(observed)",
            )
        )
        .selectExpr(
            "*", f"{n_known_sql} / sum({n_known_sql}) OVER (PARTITION BY date) AS share"
        )
    )


def _filter_lines_to_quarters(lines: DataFrame, quarters: DataFrame) -> DataFrame:
    """Join order lines to the given client quarters, excluding each client's first order day."""
    keyed_lines = lines.withColumn("date", quarter_end("date_order"))
    return skew_join(keyed_lines, materialize(quarters), KEY_COLUMNS).filter(
        "date_order > date_order_first"
    )
