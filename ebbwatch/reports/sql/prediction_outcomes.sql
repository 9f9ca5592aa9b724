-- The baseline's live predictions against the labels that the feed reveals.
SELECT predicted_churn,
    CASE churn WHEN 1 THEN 'churned' WHEN 0 THEN 'stayed' ELSE 'unlabelled' END AS outcome,
    count(*) AS n_clients, avg(predicted_churn_proba) AS mean_probability,
    sum(predictions.sales_net::DECIMAL(18, 2))::DOUBLE AS sales_net
FROM {{baseline_predictions}} AS predictions
LEFT JOIN {{churn_labels raw_lines=lines_with_feed}} USING (client_id, date)
GROUP BY predicted_churn, outcome
