-- Churn rate against the baseline's probability in ten bins.
SELECT least(10 * churn_weight // total_weight, 9)::INT AS bin, count(*) AS n_rows,
    avg(churn) AS churn_rate, avg(probability) AS mean_probability,
    avg(unweighted) AS mean_unweighted, avg((probability - churn) ** 2) AS brier,
    avg((unweighted - churn) ** 2) AS brier_unweighted
FROM (SELECT *, probability / (5 - 4 * probability) AS unweighted FROM {{baseline_backtest}})
GROUP BY 1
