-- The clients and retained clients per branch and quarter that the sketches estimate.
WITH visits AS (
    SELECT branch_id, date, count(*) AS n, max(date) OVER () AS last_date,
        lead(date) OVER (PARTITION BY branch_id, client_id ORDER BY date) AS next_date
    FROM {{dated_sales}}
    WHERE branch_id IS NOT NULL
    GROUP BY branch_id, client_id, date
)
SELECT branch_id, date, sum(n)::BIGINT AS n_lines, count(*) AS n_clients,
    count(*) FILTER (next_date = date + INTERVAL 3 MONTH) AS n_retained
FROM visits
WHERE date < last_date
GROUP BY branch_id, date
