-- Pooled metrics of the baseline for every allowed window.
WITH dataset AS {{rows_in_cells}}, cells AS (
    SELECT train_window, predict_date AS date, cell,
        2 * sum(weight * churn) - sum(weight) AS margin
    FROM {{window_folds}} JOIN dataset ON dataset.date BETWEEN train_from AND train_to
    WHERE kind = 'backtest'
    GROUP BY train_window, predict_date, cell
), overall AS (
    SELECT train_window, date, sum(margin) AS margin FROM cells GROUP BY train_window, date
), predictions AS (
    SELECT train_window, date, churn, (coalesce(cells.margin, overall.margin) > 0)::INT AS predicted
    FROM dataset JOIN overall USING (date) LEFT JOIN cells USING (train_window, date, cell)
)
SELECT train_window, count(DISTINCT date)::INT AS n_folds, count(*) AS n_rows,
    sum(churn * predicted)::BIGINT AS true_positive,
    sum((1 - churn) * predicted)::BIGINT AS false_positive,
    sum(churn * (1 - predicted))::BIGINT AS false_negative,
    avg((churn = predicted)::INT) AS accuracy,
    avg(churn) FILTER (predicted = 1) AS "precision", avg(predicted) FILTER (churn = 1) AS recall
FROM predictions
GROUP BY train_window
