-- Order lines with typed dates.
SELECT client_id, order_day AS date_order, invoice_day AS date_invoice, sales_net,
    order_channel, branch_id, product_id
FROM {{parsed_lines}}
