"""The seven measures per client and period: sales, cadence, distinct counts and invoicing lag.

This is the only step that reads the full order history, so it uses two equivalent plans to handle
skew. Lines of regular clients are shuffled once by client, and the gaps, measures and downstream
windows reuse that partitioning. More lines or period widths increase the task count rather than
the task size. Lines of hot clients are partially aggregated and then partitioned by value, so no
single task holds all of a client's lines or distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, explode, expr, inline, lit, struct

from ebbwatch.functions import QUARTER, named, period_end
from ebbwatch.operators.lines import compute_order_gaps
from ebbwatch.operators.skew import (
    prepare_lookup,
    hot_keys,
    repartition_for_size,
    split_hot_keys,
)
from ebbwatch.runtime.scratch import materialize

# Maps each distinct-count measure to its source column. Null counts as a distinct value.
DISTINCT_COUNT_COLUMNS = {
    "n_channels": "order_channel",
    "n_branches": "branch_id",
    "n_products": "product_id",
    "n_order": "date_invoice",
}

_GROUP_KEYS = ("client_id", "period", "date")
_INVOICE_LAG_SQL = "datediff(date_invoice, date_order)"
# The client's last order day before the period and last order day within it.
_ORDER_DAY_BOUNDS = {
    "previous_order_day": "min(date_sub(date_order, int(order_time)))",
    "last_order_day": "max(date_order)",
}


def compute_period_measures(
    lines: DataFrame,
    clients: DataFrame,
    period: str = QUARTER,
    only: DataFrame | None = None,
    hot: Sequence | None = None,
    n_lines: int | None = None,
) -> DataFrame:
    """Aggregate lines per listed client and period, excluding each client's first order day.

    Args:
        lines: Typed order lines.
        clients: One row per client, from ``count_listings`` or ``rate_clients``.
        period: Period width; ``date`` is the first day after the period.
        only: If given, restricts the result to the ``client_id`` values it contains.
        hot: Hot client ids, if already known.
        n_lines: Approximate number of lines to aggregate. Sizes partitions and avoids a count.

    Rows also include the columns of ``clients`` and the client's lifetime first and last order
    dates. ``order_time`` and ``payment_time`` are means over lines, truncated to whole days.
    """
    if only is not None:
        only = (
            only.select("client_id")
            .distinct()
            .withColumn("since", lit(None).cast("date"))
        )
    return with_lifetime(
        _compute_measures(lines, clients, [period], only, hot, n_lines).drop("period")
    )


def compute_multi_period_measures(
    lines: DataFrame, clients: DataFrame, periods: Sequence[str]
) -> DataFrame:
    """Compute measures for several widths, identified by ``period``, shuffling the lines once."""
    measures = _compute_measures(
        lines, clients, list(dict.fromkeys(periods)), None, None, None
    )
    return measures.drop("n_lines", *_ORDER_DAY_BOUNDS)


def compute_measures_since(
    lines: DataFrame,
    clients: DataFrame,
    period: str,
    start_dates: DataFrame | None = None,
    hot: Sequence | None = None,
    n_lines: int | None = None,
) -> DataFrame:
    """Compute measures, keeping ``n_lines`` and ``last_order_day`` for incremental updates.

    ``start_dates`` lists the clients to process. Its ``since`` column is the ``last_order_day`` to
    resume from, or null for the full history. That day is treated as the first order day: it is
    used to compute the next gap, but its own lines are excluded.
    """
    return _compute_measures(lines, clients, [period], start_dates, hot, n_lines).drop(
        "period"
    )


def with_lifetime(measures: DataFrame) -> DataFrame:
    """Add each client's first and last order dates and drop the incremental state columns.

    Converts ``compute_measures_since`` output to the ``compute_period_measures`` schema. The input
    must contain all of a client's rows.
    """
    # Use the same ordering as the downstream windows so they share one sort.
    history_window = (
        Window.partitionBy("client_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    lifetime_columns = {
        "date_order_first": F.min("previous_order_day").over(history_window),
        "date_order_last": F.max("last_order_day").over(history_window),
    }
    return measures.withColumns(lifetime_columns).drop("n_lines", *_ORDER_DAY_BOUNDS)


def _compute_measures(
    lines: DataFrame,
    clients: DataFrame,
    periods: Sequence[str],
    start_dates: DataFrame | None,
    hot: Sequence | None,
    n_lines: int | None,
) -> DataFrame:
    # Each line is sorted once per period width.
    n_rows = len(periods) * (lines.count() if n_lines is None else n_lines)
    hot = hot_keys(lines, "client_id", hot)
    regular_lines, hot_lines = split_hot_keys(lines, "client_id", hot)
    if start_dates is not None:
        regular_starts, hot_starts = split_hot_keys(start_dates, "client_id", hot)
        regular_starts = prepare_lookup(regular_starts, n_rows)
        # Unless the start dates are broadcast, the lines are shuffled to match their partitioning.
        regular_lines = _filter_from_start_dates(
            regular_lines, repartition_for_size(regular_starts, "client_id", n_rows)
        )
        # Safe to broadcast: at most one row per hot key, bounded by the shuffle partition count.
        hot_lines = _filter_from_start_dates(hot_lines, broadcast(hot_starts))
    measures = _aggregate_regular_clients(
        repartition_for_size(regular_lines, "client_id", n_rows), periods
    )
    if hot:
        # Materialize so the hot plan's final steps don't share task memory with the regular plan.
        hot_measures = materialize(_aggregate_hot_clients(hot_lines, periods))
        # A union of co-partitioned inputs needs no shuffle before the join.
        measures = measures.unionByName(
            repartition_for_size(hot_measures, "client_id", n_rows)
        )
    # Duplicate listings repeat every line, which affects the sum but not means or distinct counts.
    sales = expr("double(sales_net * n_listings)")
    return measures.join(prepare_lookup(clients, n_rows), "client_id").withColumn(
        "sales_net", sales
    )


def _filter_from_start_dates(lines: DataFrame, start_dates: DataFrame) -> DataFrame:
    join_condition = expr(
        "client_id = wanted_id AND (since IS NULL OR date_order >= since)"
    )
    return lines.join(
        start_dates.selectExpr("client_id AS wanted_id", "since"),
        join_condition,
        "left_semi",
    )


def _explode_periods(lines: DataFrame, periods: Sequence[str]) -> DataFrame:
    period_columns = [
        named(period=lit(width), date=period_end("date_order", width))
        for width in periods
    ]
    if len(period_columns) == 1:
        return lines.select("*", *period_columns[0])
    return lines.select(
        "*", inline(array(*[struct(*columns) for columns in period_columns]))
    )


def _aggregate_regular_clients(lines: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Compute measures for clients whose lines fit in one task.

    Uses ``collect_list`` to avoid the extra shuffles of ``count(DISTINCT)``.
    """
    values_sql = f"collect_list(struct({', '.join(DISTINCT_COUNT_COLUMNS.values())}))"
    distinct_counts = {
        name: f"bigint(size(array_distinct({values_sql}.{column})))"
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    }
    return (
        _explode_periods(compute_order_gaps(lines), periods)
        .groupBy(*_GROUP_KEYS)
        .agg(
            *named(
                sales_net="sum(sales_net)",
                order_time="sum(order_time) DIV count(*)",
                **distinct_counts,
                payment_time=f"sum({_INVOICE_LAG_SQL}) DIV nullif(count(date_invoice), 0)",
                n_lines="count(*)",
                **_ORDER_DAY_BOUNDS,
            )
        )
    )


def _aggregate_hot_clients(lines: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Compute measures for hot clients from additive daily aggregates.

    Each distinct value is attributed to the last day it occurs in its period. Excluding the first
    order day therefore removes exactly the values that occur on no other day.
    """
    # Explode each line: copy 0 feeds the daily totals, and each other copy one distinct count.
    value_columns = ("date_order", *DISTINCT_COUNT_COLUMNS.values())
    value_exprs = {
        f"value_{n}": f"if(copy = {n}, {column}, NULL)"
        for n, column in enumerate(value_columns)
    }
    totals = {
        "n_lines": "count(*)",
        "sales_net": "sum(sales_net)",
        "lag_days": f"sum({_INVOICE_LAG_SQL})",
        "n_lags": "count(date_invoice)",
    }
    value_aggregates = (
        _explode_periods(lines, periods)
        .withColumn("copy", explode(lit(list(range(len(value_columns))))))
        .groupBy(*_GROUP_KEYS, "copy", *named(**value_exprs))
        .agg(
            *named(
                date_order="max(date_order)",
                **{
                    name: f"{total} FILTER (WHERE copy = 0)"
                    for name, total in totals.items()
                },
            )
        )
    )
    daily_aggregates = value_aggregates.groupBy(*_GROUP_KEYS, "date_order").agg(
        *named(
            **{name: f"sum({name})" for name in totals},
            **{
                name: f"count_if(copy = {n})"
                for n, name in enumerate(DISTINCT_COUNT_COLUMNS, start=1)
            },
        )
    )
    return (
        compute_order_gaps(daily_aggregates)
        .groupBy(*_GROUP_KEYS)
        .agg(
            *named(
                sales_net="sum(sales_net)",
                order_time="sum(order_time * n_lines) DIV sum(n_lines)",
                **{name: f"sum({name})" for name in DISTINCT_COUNT_COLUMNS},
                payment_time="sum(lag_days) DIV nullif(sum(n_lags), 0)",
                n_lines="sum(n_lines)",
                **_ORDER_DAY_BOUNDS,
            )
        )
    )
