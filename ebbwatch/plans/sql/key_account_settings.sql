-- The settings of the monthly early warning.
SELECT 1 AS period_months, -0.25::DOUBLE AS churn_threshold, 500 AS n_clients
