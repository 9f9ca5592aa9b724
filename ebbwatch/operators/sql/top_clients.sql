-- The highest-selling labelled rows of each date.
SELECT labelled.*,
    (row_number() OVER (PARTITION BY date ORDER BY sales_net DESC, client_id))::INT AS sales_rank
FROM {{churn_labels}} AS labelled, {{settings}}
QUALIFY sales_rank <= n_clients
