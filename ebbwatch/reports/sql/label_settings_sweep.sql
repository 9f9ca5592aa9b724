-- Churn rate and share of sales for three thresholds and three numbers of top clients.
WITH ranked AS (
    SELECT date, sales_net::DECIMAL(18, 2) AS sales,
        lead(sales_change) OVER (PARTITION BY client_id ORDER BY date) AS next_change,
        row_number() OVER (PARTITION BY date ORDER BY sales_net DESC, client_id) AS sales_rank,
        sum(sales_net::DECIMAL(18, 2)) OVER (PARTITION BY date) AS all_sales
    FROM {{change_features}}
)
SELECT drop_pct, n_clients, date, count(*) AS n_kept, count(next_change) AS n_labelled,
    count(*) FILTER (next_change < -drop_pct / 100) AS n_churn,
    n_churn / nullif(n_labelled, 0) AS churn_rate,
    sum(sales)::DOUBLE / nullif(max(all_sales), 0)::DOUBLE AS sales_share
FROM ranked, (VALUES (25), (50), (75)) AS drops(drop_pct),
    (VALUES (100), (1000), (10000)) AS counts(n_clients)
WHERE sales_rank <= n_clients
GROUP BY drop_pct, n_clients, date
