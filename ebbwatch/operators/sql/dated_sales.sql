-- Lines with a client and an order day, with their quarter, and with null amounts as 0.
SELECT * REPLACE (coalesce(sales_net, 0) AS sales_net),
    (date_trunc('quarter', date_order) + INTERVAL 3 MONTH)::DATE AS date
FROM {{typed_lines}}
WHERE client_id IS NOT NULL AND date_order IS NOT NULL
