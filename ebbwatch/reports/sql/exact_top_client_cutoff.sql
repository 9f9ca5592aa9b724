-- The sales at the last place among each date's top clients, which the summaries estimate.
SELECT date, n_clients, count(*) AS n_rows,
    list(sales_net ORDER BY sales_net DESC)[least(n_clients, count(*))] AS cutoff
FROM {{change_features}}, (VALUES (100), (1000), (10000)) AS counts(n_clients)
GROUP BY date, n_clients
