"""Sensitivity of churn labels to settings, late-arriving orders and partial quarters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from ebbwatch.columns import KEY_COLUMNS
from ebbwatch.functions import latest_day, money_total, named, quarter_end
from ebbwatch.operators.activity import aggregate_client_days
from ebbwatch.operators.compare import diff_rows
from ebbwatch.operators.labels import CLIENT_HISTORY_WINDOW, labelled_panel
from ebbwatch.operators.lines import compute_order_gaps
from ebbwatch.operators.ranking import top_clients
from ebbwatch.operators.split import is_recent
from ebbwatch.runtime.scratch import materialize
from ebbwatch.settings import STANDARD, DatasetSettings


def sweep_label_settings(
    panel: DataFrame, thresholds_pct: Sequence[int], client_counts: Sequence[int]
) -> DataFrame:
    """Compute churn rate and sales coverage per date, for each threshold and top-client count.

    The labelled ``panel`` is ranked once; each smaller count is a prefix of that ranking.
    """
    panel = materialize(panel.select(*KEY_COLUMNS, "sales_net", "next_change"))
    total_sales = panel.groupBy("date").agg(*named(all_sales=money_total("sales_net")))
    return (
        top_clients(panel, max(client_counts))
        .withColumn("n_clients", explode(lit(list(client_counts))))
        .filter("sales_rank <= n_clients")
        .withColumn("drop_pct", explode(lit(list(thresholds_pct))))
        .groupBy("drop_pct", "n_clients", "date")
        .agg(
            *named(
                n_kept="count(*)",
                n_labelled="count(next_change)",
                n_churn="count_if(next_change < -drop_pct / 100)",
                kept_sales=money_total("sales_net"),
            )
        )
        .join(total_sales, "date")
        .selectExpr(
            "drop_pct",
            "n_clients",
            "date",
            "n_kept",
            "n_labelled",
            "n_churn",
            "try_divide(n_churn, n_labelled) AS churn_rate",
            "try_divide(kept_sales, all_sales) AS sales_share",
        )
    )


def find_revised_labels(
    history: DataFrame,
    new_lines: DataFrame,
    clients: DataFrame,
    settings: DatasetSettings = STANDARD,
) -> DataFrame:
    """Find labels ``added`` (new row), ``revealed`` (was null) or ``flipped`` by ``new_lines``.

    Labels are recomputed only for clients present in ``new_lines``.
    """
    new_lines = materialize(new_lines)
    before, after = (
        labelled_panel(lines, clients, settings, only=new_lines).select(
            *KEY_COLUMNS, "churn"
        )
        for lines in (history, history.unionByName(new_lines))
    )
    return (
        diff_rows(before, after, KEY_COLUMNS)
        .filter("action != 'unchanged' AND after.churn IS NOT NULL")
        .selectExpr(
            *KEY_COLUMNS,
            "before.churn AS churn_before",
            "after.churn AS churn_after",
            """CASE WHEN action = 'inserted' THEN 'added'
                    WHEN before.churn IS NULL THEN 'revealed'
                    ELSE 'flipped' END AS kind""",
        )
    )


def count_partial_quarter_drops(lines: DataFrame, clients: DataFrame) -> DataFrame:
    """Count sales drops over 50% per quarter when truncated to the latest quarter's elapsed days.

    ``n_full_drops`` compares full quarters. ``n_cut_drops`` compares the truncated quarter with the
    previous full quarter, as labels do at the end of the data. ``n_like_drops`` truncates both.
    """
    # Duplicate client rows scale both sides of each comparison equally, so they can be ignored.
    matched_days = compute_order_gaps(aggregate_client_days(lines)).join(
        clients, "client_id", "left_semi"
    )
    daily_sales = materialize(
        matched_days.select("client_id", "date_order", "sales_net")
    )
    daily_sales = daily_sales.withColumn(
        "last_day", latest_day(daily_sales, "date_order")
    )

    def day_of_quarter_sql(date_col: str) -> str:
        return f"datediff({date_col}, trunc({date_col}, 'quarter')) + 1"

    quarterly_sales = (
        daily_sales.select(
            "*",
            *named(
                date=quarter_end("date_order"),
                elapsed_days=day_of_quarter_sql("last_day"),
            ),
        )
        .groupBy(*KEY_COLUMNS, "elapsed_days")
        .agg(
            *named(
                whole="sum(sales_net)",
                cut=f"sum(if({day_of_quarter_sql('date_order')} <= elapsed_days, sales_net, 0))",
            )
        )
    )
    lag_exprs = {
        f"{x}_before": f"lag({x}) {CLIENT_HISTORY_WINDOW}"
        for x in ("date", "whole", "cut")
    }
    return (
        quarterly_sales.select("*", *named(**lag_exprs))
        .filter("add_months(date_before, 3) = date AND whole_before > 0")
        .groupBy("date", "elapsed_days")
        .agg(
            *named(
                n_clients="count(*)",
                n_full_drops="count_if(2 * whole < whole_before)",
                n_cut_drops="count_if(2 * cut < whole_before)",
                n_like_drops="count_if(cut_before > 0 AND 2 * cut < cut_before)",
            )
        )
    )


def measure_recency_rule_effect(panel: DataFrame, recency_days: int) -> DataFrame:
    """Compare per-date counts and churn rates of labelled rows the recency rule keeps and removes.

    The rule uses a client's last order overall, which was unknown at the row's date. Different
    rates indicate selection bias: training and backtest clients differ from those to be scored.
    """
    return (
        panel.filter("churn IS NOT NULL")
        .withColumn("kept", is_recent(recency_days))
        .groupBy("date")
        .agg(
            *named(
                n_kept="count_if(kept)",
                n_removed="count_if(NOT kept)",
                kept_churn_rate="avg(churn) FILTER (WHERE kept)",
                removed_churn_rate="avg(churn) FILTER (WHERE NOT kept)",
                churn_rate="avg(churn)",
            )
        )
    )
