-- The standard settings.
SELECT 3 AS period_months, -0.5::DOUBLE AS churn_threshold, 10000 AS n_clients
