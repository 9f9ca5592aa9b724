"""Period-over-period changes and the churn labels derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col

from ebbwatch.columns import CHANGE_TO_MEASURE, KEY_COLUMNS, MEASURES
from ebbwatch.functions import latest_day, named, quarters_between, relative_change
from ebbwatch.operators.measures import compute_period_measures
from ebbwatch.operators.skew import repartition_for_size
from ebbwatch.runtime.scratch import materialize
from ebbwatch.settings import STANDARD, DatasetSettings

# A client has at most one row per period, so the period count bounds each window partition.
CLIENT_HISTORY_WINDOW = "OVER (PARTITION BY client_id ORDER BY date)"


def add_relative_changes(panel: DataFrame) -> DataFrame:
    """Add each measure's relative change and drop rows with a null measure or change.

    Changes are relative to the client's previous non-null value, regardless of any inactive
    periods in between. Rows with NaN or infinite values are kept.
    """
    changes = {
        name: relative_change(
            measure, f"lag({measure}) IGNORE NULLS {CLIENT_HISTORY_WINDOW}"
        )
        for name, measure in CHANGE_TO_MEASURE.items()
    }
    all_not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in (*MEASURES, *CHANGE_TO_MEASURE)
    )
    return panel.withColumns(changes).filter(all_not_null)


def add_labels(
    changes: DataFrame, churn_threshold: float = STANDARD.churn_threshold
) -> DataFrame:
    """Add ``churn``: 1 if the client's next row has a sales change strictly below the threshold.

    ``next_change`` is that change and ``label_date`` is that row's date, when the label became
    known. All three are null on a client's last row.
    """
    lead_columns = named(
        next_change=f"lead(sales_change) {CLIENT_HISTORY_WINDOW}",
        label_date=f"lead(date) {CLIENT_HISTORY_WINDOW}",
    )
    churn = (col("next_change") < churn_threshold).cast("int")
    return changes.select("*", *lead_columns).withColumn("churn", churn)


def labelled_panel(
    lines: DataFrame,
    clients: DataFrame,
    settings: DatasetSettings = STANDARD,
    only: DataFrame | None = None,
    hot: Sequence | None = None,
    n_lines: int | None = None,
) -> DataFrame:
    """Compute measures, changes and labels. See ``compute_period_measures`` for the arguments."""
    measures = compute_period_measures(
        lines, clients, settings.period, only, hot, n_lines
    )
    return add_labels(add_relative_changes(measures), settings.churn_threshold)


def add_calendar_labels(quarters: DataFrame) -> DataFrame:
    """Label churn against the next calendar quarter, treating inactive quarters as zero sales.

    Unlike ``add_labels``, this detects clients who stop buying. Every client gets a row for each
    quarter from its first to the latest in the dataset; ``active`` flags those with orders.
    """
    sales = materialize(
        quarters.selectExpr(*KEY_COLUMNS, "coalesce(sales_net, 0) AS sales_net")
    )
    active_quarters = repartition_for_size(sales, "client_id", sales.count()).select(
        "*",
        *named(
            resumed_on=f"lead(date) {CLIENT_HISTORY_WINDOW}",
            resumed_with=f"lead(sales_net) {CLIENT_HISTORY_WINDOW}",
            horizon=add_months(latest_day(sales), 3),
        ),
    )
    # Fill gaps by exploding each active quarter into itself and the inactive quarters after it.
    n_quarters = quarters_between("coalesce(resumed_on, horizon)", "date")
    return (
        active_quarters.withColumn("stretch", n_quarters)
        .selectExpr("*", "explode(sequence(0, stretch - 1)) AS step")
        .selectExpr(
            "client_id",
            "add_months(date, 3 * step) AS date",
            "step = 0 AS active",
            "if(step = 0, sales_net, 0) AS sales_net",
            "if(step = stretch - 1, resumed_with, 0) AS next_sales",
        )
        .selectExpr(
            "*", "if(sales_net > 0, int(next_sales < sales_net / 2), NULL) AS churn"
        )
    )
