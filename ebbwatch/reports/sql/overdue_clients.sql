-- Clients with six order days or more whose silence is their longest yet, but under 90 days.
WITH order_days AS (
    SELECT client_id, date_order, sum(sales_net) AS sales, max(date_order) OVER () AS today,
        date_order - lag(date_order) OVER (PARTITION BY client_id ORDER BY date_order) AS gap
    FROM {{dated_sales}}
    GROUP BY client_id, date_order
)
SELECT client_id, max(date_order) AS date_order_last, count(*) AS n_order_days,
    avg(gap) AS mean_gap, max(gap)::INT AS longest_gap,
    (max(today) - date_order_last)::INT AS days_silent,
    greatest(avg(sales), 0) / mean_gap * (days_silent - mean_gap) AS missed_sales
FROM order_days
GROUP BY client_id
HAVING n_order_days >= 6 AND longest_gap < days_silent AND days_silent < 90
