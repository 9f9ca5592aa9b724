"""When clients ordered and for how much, by day, by quarter and over their whole history.

These are plain sums, so tasks pre-aggregate them before the shuffle. However many lines a client
has, the calendar bounds the rows that remain of it, and windows over those rows are safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from ebbwatch.functions import named, quarter_end

# A client that has not ordered for this long counts as gone.
INACTIVITY_DAYS = 90


def aggregate_client_days(lines: DataFrame) -> DataFrame:
    """``n_lines`` and exact ``sales_net`` per client and order day; null amounts count as 0."""
    return _aggregate_client_totals(lines, col("date_order"))


def aggregate_client_quarters(lines: DataFrame) -> DataFrame:
    """``n_lines`` and exact ``sales_net`` per client and quarter; null amounts count as 0."""
    return _aggregate_client_totals(lines, quarter_end("date_order").alias("date"))


def build_client_profiles(lines: DataFrame, ratings: DataFrame) -> DataFrame:
    """Code and first and last order day of each client in both ``lines`` and ``rate_clients``."""
    spans = lines.groupBy("client_id").agg(
        *named(date_order_first="min(date_order)", date_order_last="max(date_order)")
    )
    return spans.join(ratings, "client_id").select(
        "client_id", "quali_relation", "date_order_first", "date_order_last"
    )


def merge_spells(spans: DataFrame, silence_days: int = INACTIVITY_DAYS) -> DataFrame:
    """Unite a client's spans of ordering that lie fewer than ``silence_days`` apart.

    Spans have ``spell_start``, ``spell_end``, ``n_lines`` and ``sales_net``, and may overlap.
    The result has the same columns, so it can be merged again with later days.
    """
    in_order = "PARTITION BY client_id ORDER BY spell_start"
    reach = f"max(spell_end) OVER ({in_order} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    opens = f"if(datediff(spell_start, {reach}) < {silence_days}, NULL, spell_start)"
    return (
        spans.selectExpr("*", f"{opens} AS opens")
        .withColumn("spell_start", expr(f"max(opens) OVER ({in_order})"))
        .groupBy("client_id", "spell_start")
        .agg(
            *named(
                spell_end="max(spell_end)",
                n_lines="sum(n_lines)",
                sales_net="sum(sales_net)",
            )
        )
    )


def _aggregate_client_totals(lines: DataFrame, span: Column) -> DataFrame:
    # Undated lines drop out after the aggregation: a filter in the scan would parse dates twice.
    return (
        lines.filter("client_id IS NOT NULL")
        .groupBy("client_id", span)
        .agg(
            *named(n_lines="count(date_order)", sales_net="coalesce(sum(sales_net), 0)")
        )
        .filter("n_lines > 0")
    )
