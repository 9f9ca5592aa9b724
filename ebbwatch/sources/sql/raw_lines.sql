-- The order history in the columns that features use.
SELECT client_id, date_order, date_invoice, sales_net, order_channel, branch_id, product_id
FROM order_lines
