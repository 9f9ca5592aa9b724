-- Clients whose last order lies 90 days or more before the latest of all.
SELECT client_id, date_order_last, (today - date_order_last)::INT AS days_silent,
    count(DISTINCT date_order) AS n_order_days,
    (date_order_last - min(date_order)) / nullif(n_order_days - 1, 0) AS mean_gap,
    (sum(sales_net) FILTER (date_order >= date_order_last - 364))::DOUBLE AS final_year_sales
FROM (
    SELECT *, max(date_order) OVER (PARTITION BY client_id) AS date_order_last,
        max(date_order) OVER () AS today
    FROM {{dated_sales}})
WHERE today - date_order_last >= 90
GROUP BY client_id, date_order_last, today
