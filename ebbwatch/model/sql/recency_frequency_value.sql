-- The three axes on which clients are segmented.
SELECT client_id, ln(1 + (max(max(date_order)) OVER () - max(date_order))) AS recency,
    ln(1 + count(DISTINCT date_order)) AS frequency,
    ln(1 + greatest(sum(sales_net), 0)::DOUBLE) AS monetary
FROM {{dated_sales}}
GROUP BY client_id
