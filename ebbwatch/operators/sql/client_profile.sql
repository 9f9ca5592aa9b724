-- Each listed client's code and first and last order day.
SELECT client_id, min(quali_relation) AS quali_relation,
    min(date_order) AS date_order_first, max(date_order) AS date_order_last
FROM {{rated_lines}}
GROUP BY client_id
