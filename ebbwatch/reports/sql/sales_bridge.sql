-- Each quarter's sales against the preceding one's, by how the clients moved.
WITH quarters AS (
    SELECT client_id, date, sum(sales_net) AS sales,
        date = min(date) OVER (PARTITION BY client_id) AS is_first
    FROM {{dated_sales}}
    GROUP BY client_id, date
), shifted AS (
    SELECT client_id, (date + INTERVAL 3 MONTH)::DATE AS date, sales AS earlier FROM quarters
)
SELECT date,
    CASE WHEN is_first THEN 'new' WHEN earlier IS NULL THEN 'returned'
         WHEN sales IS NULL THEN 'lost' WHEN earlier > 0 AND 2 * sales < earlier THEN 'churned'
         WHEN sales < earlier THEN 'shrunk' WHEN sales > earlier THEN 'grown'
         ELSE 'flat' END AS movement,
    count(*) AS n_clients, coalesce(sum(earlier), 0)::DOUBLE AS sales_before,
    coalesce(sum(sales), 0)::DOUBLE AS sales_now
FROM quarters FULL JOIN shifted USING (client_id, date)
WHERE date > (SELECT min(date) FROM quarters) AND date <= (SELECT max(date) FROM quarters)
GROUP BY date, movement
