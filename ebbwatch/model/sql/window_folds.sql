-- The backtest folds and the final fit of every allowed window.
WITH periods AS (
    SELECT date, split, count(*) AS n, count(*) FILTER (churn = 1) AS n_churn,
        row_number() OVER (ORDER BY date) AS period_no,
        count(*) FILTER (split = 'training') OVER () AS n_periods
    FROM {{churn_dataset}}
    GROUP BY date, split
), windows AS (
    SELECT -1 AS k FROM periods WHERE n_periods >= 2
    UNION
    SELECT period_no FROM periods WHERE period_no < n_periods - 1
)
SELECT k::INT AS train_window, (target.period_no - greatest(k, 1))::INT AS fold_no,
    if(target.split = 'live', 'live', 'backtest') AS kind,
    min(fitted.date) AS train_from, max(fitted.date) AS train_to, target.date AS predict_date,
    sum(fitted.n)::BIGINT AS n_train, sum(fitted.n_churn)::BIGINT AS n_train_churn,
    target.n AS n_predict
FROM windows, periods AS target, periods AS fitted
WHERE target.period_no > k AND fitted.period_no < target.period_no
    AND (k = -1 OR fitted.period_no >= target.period_no - k)
GROUP BY ALL
