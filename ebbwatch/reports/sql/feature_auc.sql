-- Each feature's AUC, from the churners' sum of mean ranks.
WITH ranked AS (
    SELECT feature, churn, rank() OVER (PARTITION BY feature ORDER BY value)
        + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
    FROM {{history_values}}
    WHERE split = 'training' AND NOT isnan(value)
)
SELECT feature, count(*) FILTER (churn = 1) AS n_churn, count(*) FILTER (churn = 0) AS n_stay,
    (sum(mean_rank * churn) - n_churn * (n_churn + 1) / 2) / nullif(n_churn * n_stay, 0) AS auc
FROM {{feature_names}} LEFT JOIN ranked USING (feature)
GROUP BY feature
