-- Churn rates of the labelled top-client rows that the recency rule keeps and removes.
SELECT date, count(*) FILTER (kept) AS n_kept, count(*) FILTER (NOT kept) AS n_removed,
    avg(churn) FILTER (kept) AS kept_churn_rate, avg(churn) FILTER (NOT kept) AS removed_churn_rate,
    avg(churn) AS churn_rate
FROM (
    SELECT date, churn, date_order_last - date < 90 AS kept
    FROM {{top_clients}} JOIN {{client_profile}} USING (client_id))
WHERE churn IS NOT NULL
GROUP BY date
