-- The baseline's pooled metrics by date and code, with subtotals.
SELECT ['both', 'date', 'relation', 'all'][grouping(date, quali_relation) + 1] AS slice,
    date, quali_relation, count(*) AS n_rows,
    sum(churn * predicted)::BIGINT AS true_positive,
    sum((1 - churn) * predicted)::BIGINT AS false_positive,
    sum(churn * (1 - predicted))::BIGINT AS false_negative,
    avg((churn = predicted)::INT) AS accuracy,
    avg(churn) FILTER (predicted = 1) AS "precision", avg(predicted) FILTER (churn = 1) AS recall
FROM {{baseline_backtest}}
GROUP BY CUBE (date, quali_relation)
HAVING count(*) > 0
