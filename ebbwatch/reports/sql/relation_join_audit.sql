-- Clients that are unlisted, listed more than once, or listed without lines.
WITH sold AS (
    SELECT client_id, count(*) AS n, sum(sales_net) AS sales FROM order_lines GROUP BY client_id
), listed AS (
    SELECT client_id, count(*) AS n, count(DISTINCT coalesce(quali_relation, '')) AS n_labels
    FROM client_relations
    GROUP BY client_id
)
SELECT client_id,
    CASE WHEN listed.n IS NULL THEN 'unlisted' WHEN sold.n IS NULL THEN 'no_lines'
         WHEN n_labels > 1 THEN 'conflicting' WHEN listed.n > 1 THEN 'repeated' END AS issue,
    coalesce(sold.n, 0) AS n_lines, coalesce(listed.n, 0) AS n_relation_rows,
    coalesce(sales, 0)::DOUBLE AS sales_net, coalesce(sales * listed.n, 0)::DOUBLE AS joined_sales
FROM sold FULL JOIN listed USING (client_id)
WHERE client_id IS NOT NULL AND issue IS NOT NULL
