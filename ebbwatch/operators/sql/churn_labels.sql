-- Change rows, labelled by the sales change of the client's next one.
SELECT changes.*,
    (lead(sales_change) OVER (PARTITION BY client_id ORDER BY date) < churn_threshold)::INT AS churn
FROM {{change_features}} AS changes, {{settings}}
