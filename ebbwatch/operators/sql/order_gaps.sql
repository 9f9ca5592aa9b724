-- Rated lines with the days since the client's previous order day.
WITH lines AS {{rated_lines}}, gaps AS (
    SELECT client_id, date_order,
        date_order - lag(date_order) OVER (PARTITION BY client_id ORDER BY date_order) AS order_time
    FROM (SELECT DISTINCT client_id, date_order FROM lines WHERE date_order IS NOT NULL)
)
SELECT * FROM lines JOIN gaps USING (client_id, date_order) WHERE order_time IS NOT NULL
