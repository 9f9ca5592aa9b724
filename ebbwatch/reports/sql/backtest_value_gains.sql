-- Churners' sales by tenth of each date's clients, in order of probability times value.
WITH placed AS (
    SELECT date, churn, value::DECIMAL(18, 2) AS value,
        row_number() OVER (PARTITION BY date ORDER BY probability * value DESC, client_id) AS r,
        count(*) OVER (PARTITION BY date) AS n
    FROM (SELECT *, greatest(sales_net, 0) AS value FROM {{baseline_backtest}})
), deciles AS (
    SELECT date, (1 + 10 * (r - 1) // n)::INT AS decile, count(*) AS n_clients,
        sum(churn)::BIGINT AS n_churn, sum(churn * value) AS churned
    FROM placed
    GROUP BY date, decile
)
SELECT * EXCLUDE (churned), churned::DOUBLE AS churned_sales,
    (sum(churned) OVER (PARTITION BY date ORDER BY decile))::DOUBLE
        / nullif(sum(churned) OVER (PARTITION BY date), 0)::DOUBLE AS reached_share
FROM deciles
