-- One typed order line per item that has a header. Amounts are rounded as they would be printed.
SELECT o_custkey AS client_id, o_orderdate::DATE AS date_order, l_shipdate::DATE AS date_invoice,
    TRY_CAST(l_extendedprice::VARCHAR AS DECIMAL(12, 2))
        * (1 - TRY_CAST(l_discount::VARCHAR AS DECIMAL(4, 2))) AS sales_net,
    o_orderpriority AS order_channel, l_suppkey AS branch_id, l_partkey AS product_id
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
