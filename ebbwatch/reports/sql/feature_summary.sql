-- Kinds of value, range, mean and lower median per feature and population.
SELECT feature,
    CASE WHEN split = 'live' THEN 'live' WHEN churn = 1 THEN 'churn' ELSE 'stay' END AS population,
    count(*) FILTER (value IS NULL) AS n_null, count(*) FILTER (isnan(value)) AS n_nan,
    count(*) FILTER (isinf(value)) AS n_infinite, count(number) AS n_finite,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
    list(number ORDER BY number NULLS LAST)[(count(number) + 1) // 2] AS median_value
FROM (SELECT *, if(isfinite(value), value, NULL) AS number FROM {{history_values}})
GROUP BY feature, population
