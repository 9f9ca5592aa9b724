"""Finding the top clients from their sales alone, before the costlier measures are taken."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ebbwatch.columns import KEY_COLUMNS
from ebbwatch.functions import named, period_end
from ebbwatch.operators.ranking import top_clients
from ebbwatch.operators.skew import prepare_lookup, repartition_for_size, split_hot_keys
from ebbwatch.runtime.scratch import materialize

_PRECEDING_PERIODS_WINDOW = """
    OVER (PARTITION BY client_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def compute_panel_sales(
    lines: DataFrame, clients: DataFrame, period: str, n_lines: int
) -> DataFrame:
    """The keys and ``sales_net`` of exactly the rows of ``labelled_panel``. No line is sorted.

    Of the measures only the sales and the invoicing lag can be null. So the panel holds a period
    that has both, if the client's earlier periods also have both after its first order day.
    """
    dated = lines.select(
        "client_id",
        "date_order",
        "sales_net",
        *named(invoiced="date_invoice IS NOT NULL"),
    )
    periods = (
        repartition_for_size(dated, "client_id", n_lines)
        .groupBy("client_id", *named(date=period_end("date_order", period)))
        .agg(
            *named(
                sales_net="sum(sales_net)",
                first_day="min(date_order)",
                last_sold="max(date_order) FILTER (WHERE sales_net IS NOT NULL)",
                last_invoiced="max(date_order) FILTER (WHERE invoiced)",
            )
        )
    )
    complete = " AND ".join(
        f"{day} IS NOT NULL AND max({day}) {_PRECEDING_PERIODS_WINDOW} > min(first_day) {_PRECEDING_PERIODS_WINDOW}"
        for day in ("last_sold", "last_invoiced")
    )
    return (
        periods.withColumn("complete", expr(complete))
        .filter("complete")
        .join(prepare_lookup(clients, n_lines), "client_id")
        .selectExpr(*KEY_COLUMNS, "double(sales_net * n_listings) AS sales_net")
    )


def select_candidate_clients(
    lines: DataFrame,
    clients: DataFrame,
    period: str,
    n_clients: int,
    hot: Sequence,
    n_lines: int,
) -> DataFrame:
    """The ``hot`` clients, and those among the ``n_clients`` best of the others in any period.

    Every row that ``top_clients`` keeps of the whole panel belongs to one of them, so it keeps the
    same rows of their panel. Their number is bounded by the calendar, not by the history.
    """
    ordinary, _ = split_hot_keys(lines, "client_id", hot)
    _, heavy = split_hot_keys(clients, "client_id", hot)
    best = top_clients(
        compute_panel_sales(ordinary, clients, period, n_lines), n_clients
    )
    return materialize(
        best.select("client_id").union(heavy.select("client_id")).distinct()
    )
