-- The order history and each feed line once.
SELECT client_id, date_order, date_invoice, sales_net, order_channel, branch_id, product_id
FROM (SELECT * FROM order_lines UNION ALL BY NAME SELECT * FROM {{distinct_feed}})
