-- The baseline's backtest with each hit and miss flagged.
SELECT client_id, date, sales_net, churn, probability, predicted,
    (churn = predicted)::INT AS correct, churn * predicted AS true_positive,
    (1 - churn) * predicted AS false_positive, churn * (1 - predicted) AS false_negative
FROM {{baseline_backtest}}
