-- Every client quarter from the client's first on, labelled against the next calendar quarter.
WITH measured AS {{period_features}}, grid AS (
    SELECT client_id, unnest(generate_series(
        min(date), (SELECT max(date) FROM measured), INTERVAL 3 MONTH))::DATE AS date
    FROM measured
    GROUP BY client_id
), filled AS (
    SELECT client_id, date, n_order IS NOT NULL AS active, coalesce(sales_net, 0) AS sales_net
    FROM grid LEFT JOIN measured USING (client_id, date)
)
SELECT *, lead(sales_net) OVER (PARTITION BY client_id ORDER BY date) AS next_sales,
    CASE WHEN sales_net > 0 THEN (2 * next_sales < sales_net)::INT END AS churn
FROM filled
