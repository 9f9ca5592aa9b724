-- What each whole-percent cutoff flags in the baseline's backtest, in exact fractions.
WITH judged AS (
    SELECT cutoff_pct, churn, (100 * churn_weight > cutoff_pct * total_weight)::INT AS flagged
    FROM (SELECT unnest(range(101))::INT AS cutoff_pct) LEFT JOIN {{baseline_backtest}} ON true
)
SELECT cutoff_pct, count(*) FILTER (flagged = 1) AS n_flagged,
    count(*) FILTER (flagged = 1 AND churn = 1) AS true_positive,
    count(*) FILTER (flagged = 1 AND churn = 0) AS false_positive,
    count(*) FILTER (flagged = 0 AND churn = 1) AS false_negative,
    avg((churn = flagged)::INT) AS accuracy,
    avg(churn) FILTER (flagged = 1) AS "precision", avg(flagged) FILTER (churn = 1) AS recall
FROM judged
GROUP BY cutoff_pct
