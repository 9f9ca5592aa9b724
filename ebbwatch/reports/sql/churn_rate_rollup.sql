-- Churn rate and churners' sales by date and relationship label, with subtotals.
SELECT CASE grouping(date, label) WHEN 0 THEN 'both' WHEN 1 THEN 'date' ELSE 'all' END AS slice,
    date, label AS relation, count(*) AS n_rows, count(churn) AS n_labelled,
    count(*) FILTER (churn = 1) AS n_churn, avg(churn) AS churn_rate,
    sum(sales_net::DECIMAL(18, 2))::DOUBLE AS sales_net,
    coalesce(sum(sales_net::DECIMAL(18, 2)) FILTER (churn = 1), 0)::DOUBLE AS churned_sales
FROM {{churn_labels}} JOIN {{client_profile}} USING (client_id)
LEFT JOIN {{relation_codes}} ON quali_relation = code
GROUP BY ROLLUP (date, label)
HAVING count(*) > 0
