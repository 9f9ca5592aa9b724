"""Order line transformations: join ratings and add the days since the previous order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ebbwatch.operators.ratings import encode_relations
from ebbwatch.operators.skew import hot_keys, skew_join, split_hot_keys
from ebbwatch.runtime.scratch import materialize

_PREVIOUS_ORDER_DAY_SQL = """
    max(date_order) OVER (
        PARTITION BY client_id ORDER BY date_order
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def join_ratings(
    lines: DataFrame,
    relations: DataFrame,
    codebook: DataFrame | None = None,
    hot: Sequence | None = None,
) -> DataFrame:
    """Inner join order lines to their client's encoded ratings.

    Lines of unlisted clients are dropped, and lines of a client listed twice are duplicated.
    """
    return skew_join(
        lines, materialize(encode_relations(relations, codebook)), ["client_id"], hot
    )


def compute_order_gaps(df: DataFrame) -> DataFrame:
    """Add ``order_time``, the days since the client's previous order day; drop rows without one.

    A single task sorts all of a client's rows, so pass daily rows rather than lines for hot keys.
    """
    gap = expr(f"bigint(datediff(date_order, {_PREVIOUS_ORDER_DAY_SQL}))")
    return df.withColumn("order_time", gap).filter("order_time IS NOT NULL")


def build_lines_with_order_gaps(
    lines: DataFrame, clients: DataFrame, hot: Sequence | None = None
) -> DataFrame:
    """Join lines to ``clients`` and add ``order_time``, excluding each client's first order day.

    Regular clients need one shuffle, shared by the window and the join. For hot clients, gaps
    are computed on distinct order days and joined back without shuffling the lines.
    """
    columns = [*lines.columns, *clients.drop("client_id").columns, "order_time"]
    hot = hot_keys(lines, "client_id", hot)
    regular_lines, hot_lines = split_hot_keys(lines, "client_id", hot)
    result = (
        compute_order_gaps(regular_lines).join(clients, "client_id").select(*columns)
    )
    if not hot:
        return result
    daily_gaps = compute_order_gaps(
        hot_lines.select("client_id", "date_order").distinct()
    )
    daily_gaps = materialize(daily_gaps.join(clients, "client_id"))
    return result.unionByName(hot_lines.join(daily_gaps, ["client_id", "date_order"]))
