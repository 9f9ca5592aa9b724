-- The seven measures per period width, client and period.
SELECT period, client_id, date,
    sum(sales_net)::DOUBLE AS sales_net,
    trunc(avg(order_time))::BIGINT AS order_time,
    count(DISTINCT [order_channel]) AS n_channels,
    count(DISTINCT [branch_id]) AS n_branches,
    count(DISTINCT [product_id]) AS n_products,
    count(DISTINCT [date_invoice]) AS n_order,
    trunc(avg(date_invoice - date_order))::BIGINT AS payment_time
FROM {{lines_in_periods}}
GROUP BY period, client_id, date
