-- Percentiles of order gaps and invoicing lags per quarter and channel.
WITH sorted AS (
    SELECT date, order_channel, measure, count(*) AS n_values, list(n ORDER BY n) AS in_order
    FROM (
        SELECT date, order_channel, unnest(['order_time', 'payment_time']) AS measure,
            unnest([order_time, date_invoice - date_order]) AS n
        FROM {{lines_in_periods}})
    WHERE order_channel IS NOT NULL AND n IS NOT NULL
    GROUP BY date, order_channel, measure
)
SELECT * EXCLUDE (in_order), in_order[(50 * n_values + 99) // 100] AS p50,
    in_order[(90 * n_values + 99) // 100] AS p90, in_order[(99 * n_values + 99) // 100] AS p99
FROM sorted
