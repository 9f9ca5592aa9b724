-- The baseline's pooled metrics with standard errors from each client's residual.
WITH judged AS (
    SELECT client_id, unnest(['accuracy', 'precision', 'recall']) AS metric,
        unnest([(churn = predicted)::INT, if(predicted = 1, churn, NULL),
            if(churn = 1, predicted, NULL)]) AS hit
    FROM {{baseline_backtest}}
), residuals AS (
    SELECT metric, estimate, count(*) AS n, sum(hit - estimate) AS residual
    FROM (SELECT *, avg(hit) OVER (PARTITION BY metric) AS estimate FROM judged)
    WHERE hit IS NOT NULL
    GROUP BY metric, estimate, client_id
)
SELECT metric, count(*) AS n_clients, estimate,
    sqrt(sum(residual ** 2) * n_clients / nullif(n_clients - 1, 0)) / sum(n) AS standard_error,
    greatest(estimate - 1.96 * standard_error, 0) AS lower_bound,
    least(estimate + 1.96 * standard_error, 1) AS upper_bound
FROM residuals
GROUP BY metric, estimate
