-- Complete period rows with each measure's change from its latest earlier value.
WITH paired AS (
    SELECT *, [
        [sales_net, last_value(sales_net IGNORE NULLS) OVER earlier],
        [order_time, last_value(order_time IGNORE NULLS) OVER earlier],
        [n_channels, last_value(n_channels IGNORE NULLS) OVER earlier],
        [n_products, last_value(n_products IGNORE NULLS) OVER earlier],
        [n_order, last_value(n_order IGNORE NULLS) OVER earlier],
        [payment_time, last_value(payment_time IGNORE NULLS) OVER earlier]]::DOUBLE[][] AS pairs
    FROM {{period_features}}
    WINDOW earlier AS (
        PARTITION BY client_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), changed AS (
    SELECT * EXCLUDE (pairs), list_transform(pairs, lambda pair:
        CASE WHEN pair[2] = 0 THEN sign(pair[1]) * 'Infinity'::DOUBLE
             WHEN pair[1] = pair[2] THEN 0
             ELSE (pair[1] - pair[2]) / pair[2] END) AS changes
    FROM paired
)
SELECT * EXCLUDE (changes), changes[1] AS sales_change, changes[2] AS order_time_change,
    changes[3] AS channel_change, changes[4] AS product_change, changes[5] AS order_n_change,
    changes[6] AS payment_time_change
FROM changed
WHERE list_count(changes) = 6
