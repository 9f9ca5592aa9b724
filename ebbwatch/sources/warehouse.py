"""Build order lines and ratings from a warehouse's order header, line item and customer tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ebbwatch.functions import named, to_day
from ebbwatch.operators.skew import hot_keys, sample_keys, skew_join
from ebbwatch.runtime.scratch import materialize
from ebbwatch.sources.schemas import LINE_COLUMNS

# Round price and discount to two decimals first. Non-finite or overflowing values yield null.
_NET_AMOUNT = "try_cast(l_extendedprice AS DECIMAL(12, 2)) * (1 - try_cast(l_discount AS DECIMAL(4, 2)))"


def build_warehouse_lines(
    items_df: DataFrame, headers_df: DataFrame
) -> tuple[DataFrame, Sequence]:
    """Inner-join items to order headers and return the typed order lines and hot client keys.

    Ship date maps to invoice date, order priority to channel, and supplier to branch. Hot order
    and client keys are estimated from one small sample, so the full join runs only once.
    """
    items_df = items_df.select(
        *named(
            order_id="l_orderkey",
            date_invoice=to_day(items_df, "l_shipdate"),
            sales_net=_NET_AMOUNT,
            branch_id="l_suppkey",
            product_id="l_partkey",
        )
    )
    headers_df = headers_df.select(
        *named(
            order_id="o_orderkey",
            client_id="o_custkey",
            date_order=to_day(headers_df, "o_orderdate"),
            order_channel="o_orderpriority",
        )
    )
    sampled_orders_df = materialize(sample_keys(items_df.select("order_id")))
    sampled_clients_df = materialize(
        sampled_orders_df.join(headers_df, "order_id").select("client_id")
    )
    lines_df = skew_join(
        items_df, headers_df, ["order_id"], hot_keys(sampled_orders_df, "order_id")
    )
    return lines_df.select(*LINE_COLUMNS), hot_keys(sampled_clients_df, "client_id")


def build_warehouse_relations(customers_df: DataFrame) -> DataFrame:
    """Return one rating per customer, using the market segment as the label."""
    return customers_df.select(
        *named(client_id="c_custkey", quali_relation="c_mktsegment")
    )
